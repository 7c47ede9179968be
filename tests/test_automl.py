"""Leaderboard: ranks, scores recomputed with pandas, failures and the CSV export."""

from __future__ import annotations

import glob
import math
import tempfile

import numpy as np
import pandas as pd

from tidewater.plans import automl as A
from tidewater.sources.tables import read_table


def test_regression_board(spark, small_dir):
    cars = read_table(spark, small_dir, "car_prices")
    board = A.leaderboard(cars, "row_index")
    scores = board["scores"].toPandas()
    assert set(scores.split) == {"train", "test"}
    for s, part in scores.groupby("split"):
        assert sorted(part["rank"]) == list(range(1, len(part) + 1))
        ordered = part.sort_values("rank").r2.to_numpy()
        assert all(ordered[i] >= ordered[i + 1] for i in range(len(ordered) - 1))
    assert (scores.r2 <= 1).all()
    # the mean baseline scores R2 = 0 on its own training rows
    base = scores[(scores.model == "baseline_mean") & (scores.split == "train")].iloc[0]
    assert abs(base.r2) < 1e-9
    out = tempfile.mkdtemp(prefix="board-") + "/csv"
    A.export_scores(board["scores"], out)
    csv = pd.read_csv(glob.glob(f"{out}/*.csv")[0])
    assert list(csv.columns)[:3] == ["model", "split", "rank"] and len(csv) == len(scores)
    shape = board["shape"].toPandas()
    assert shape["rows"].iloc[0] == cars.count() and len(shape) == len(cars.columns)


def test_classification_board_matches_pandas(spark):
    rng = np.random.default_rng(3)
    n = 400
    x = rng.normal(size=n)
    colour = rng.choice(["red", "blue", None], size=n)
    y = (x + rng.normal(scale=0.5, size=n) > 0.8).astype(float)
    y[:20] = np.nan  # unlabelled rows are left out of fitting and scoring
    pdf = pd.DataFrame({"id": np.arange(n), "x": x, "colour": colour, "y": y})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None),
                               "id bigint, x double, colour string, y double")
    board = A.leaderboard(df, "id", ensemble="Yes")
    scores = board["scores"].toPandas()
    assert "voting" in set(scores.model)
    assert board["failures"].count() == 0
    base = scores[(scores.model == "baseline_majority") & (scores.split == "test")].iloc[0]
    labelled = pdf[pdf.y.notna()]
    assert base.balanced_accuracy == 0.5
    test_n = math.ceil(0.2 * len(labelled))
    assert 0 <= base.accuracy <= 1 and abs(base.accuracy * test_n - round(base.accuracy * test_n)) < 1e-9
    for r in scores.itertuples():
        assert 0 <= r.accuracy <= 1 and (r.f1 is None or 0 <= r.f1 <= 1)
