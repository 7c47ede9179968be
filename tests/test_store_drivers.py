from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.test_store_models import _design
from tidewater.plans import store as S
from tidewater.plans import store_drivers as SD
from tidewater.plans import store_models as SM


def _least_norm(x, y):
    w = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=1e-9)[0]
    return y.mean() - x.mean(0) @ w, w


def _names(rows):
    return [f"num__{c}" for c in SM.NUMERIC] + [f"cat__{c}_{int(v)}" for c in SM.CATEGORICAL for v in sorted(rows[c].dropna().unique())[1:]]


def _r2(x, y):
    b, w = _least_norm(x, y) if x.shape[1] else (y.mean(), np.zeros(0))
    return 1 - ((y - b - x @ w) ** 2).sum() / ((y - y.mean()) ** 2).sum()


@pytest.fixture(params=["small", "odd", "dependent"])
def sales_dir(request, small_dir, odd_dir, tmp_path):
    """Two given tables, and one whose features depend on each other: prices fixed for each store, one year only."""
    if request.param != "dependent":
        return {"small": small_dir, "odd": odd_dir}[request.param]
    rows = pd.read_parquet(f"{small_dir}/store_sales.parquet")
    rows = rows[rows.week_date.isna() | rows.week_date.str.endswith("2011")]
    rows = rows.assign(fuel_price=3 + rows.store % 7, cpi=200 + rows.store % 3, unemployment=8 + rows.store % 2)
    rows.to_parquet(tmp_path / "store_sales.parquet")
    return str(tmp_path)


def test_drivers_and_estimates_equal_numpy(spark, sales_dir):
    rows = S.store_sales_features(spark, sales_dir).toPandas()
    x, y, names = _design(rows, rows), rows.weekly_sales.to_numpy(), _names(rows)
    b, w = _least_norm(x, y)
    got = SD.store_sales_drivers(spark, sales_dir).toPandas().sort_values("rank")
    assert sorted(got.feature) == sorted(names) and list(got["rank"]) == list(range(1, len(names) + 1))
    scale = np.abs(w).max()
    assert got.set_index("feature").coefficient[names].to_numpy() == pytest.approx(w, abs=1e-6 * scale)
    assert (got.coefficient.abs().diff().dropna() <= 0).all()
    size = got.assign(size=got.coefficient.abs()).groupby("attribute")["size"].max()
    kept = sorted(size.index, key=lambda a: (-size[a], a))[:2]
    assert set(got.attribute[got.kept]) == set(kept)
    chosen = [i for i, n in enumerate(names) if got.set_index("feature").kept[n]]
    assert got.r2_all.unique() == pytest.approx([_r2(x, y)], abs=1e-8)
    assert got.r2_kept.unique() == pytest.approx([_r2(x[:, chosen], y)], abs=1e-8)

    raw = S.load_store_sales(spark, sales_dir)
    gaps = S.fill_flag_from_calendar(raw.where("weekly_sales IS NULL"), S.holiday_calendar_for(raw)).toPandas()
    date = pd.to_datetime(gaps.week_date, format="%d-%m-%Y")
    gaps = gaps.assign(year=date.dt.year, month=date.dt.month, day=date.dt.day)
    found = SD.store_sales_estimates(spark, sales_dir)
    assert found.dtypes == [("store", "int"), ("week_date", "string"), ("estimate", "double")]
    found = found.toPandas()
    assert len(found) == len(gaps) > 0
    assert np.sort(found.estimate) == pytest.approx(np.sort(b + _design(gaps, rows) @ w), abs=1e-6 * scale)


def test_no_figures_give_no_estimates(spark, small_dir, tmp_path):
    rows = pd.read_parquet(f"{small_dir}/store_sales.parquet").head(5).assign(weekly_sales=None).astype({"weekly_sales": "float64"})
    rows.to_parquet(tmp_path / "store_sales.parquet")
    found = SD.store_sales_estimates(spark, str(tmp_path)).collect()
    assert len(found) == 5 and all(r.estimate is None for r in found)
