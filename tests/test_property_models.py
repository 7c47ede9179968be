"""Flat price model and valuation report, checked against a pandas recomputation."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from tidewater.plans import housing as H
from tidewater.plans import property_models as P


def test_model_and_report(spark, mid_dir):
    model = P.property_price_model(spark, mid_dir).toPandas()
    assert (model.importance >= 0).all()
    assert math.isclose(model.importance.sum(), 1.0, rel_tol=1e-9)
    assert (model.r2_train <= 1).all() and (model.r2_test <= 1).all()
    assert model.r2_train.nunique() == 1 and model.r2_test.nunique() == 1
    assert set(model.feature) >= set(P.NUMERIC)

    report = P.property_valuation_report(spark, mid_dir).toPandas().sort_values("subject_no")
    sales = H.property_dataset(spark, mid_dir).toPandas()
    subjects = sales.sort_values(["adresse", "valeur_fonciere", "surface", "nombre_pieces_principales",
                                  "nature_mutation"]).reset_index(drop=True)
    assert list(report.subject_no) == list(range(len(subjects)))
    lat, lon = sales.latitude.to_numpy(), sales.longitude.to_numpy()
    for i in range(0, len(subjects), max(1, len(subjects) // 40)):
        s, r = subjects.iloc[i], report.iloc[i]
        near = sales[(np.abs(lat - s.latitude) < 0.005) & (np.abs(lon - s.longitude) < 0.01)]
        local = near.valeur_fonciere.mean() / near.surface.mean()
        assert math.isclose(r.local_price_per_m2, local, rel_tol=1e-9)
        gap = 100 * (r.estimate / s.surface - local) / local
        assert math.isclose(r.gap_pct, gap, rel_tol=1e-9)
        assert r.estimate_text == f"{r.estimate:,.0f}".replace(",", " ") + " €"
        assert r.surface_text == f"{s.surface:.0f} m²"
        assert r.gap_text == f"{gap:.2f}%"


def test_plain_number_rounds_half_even(spark):
    pdf = pd.DataFrame({"v": [44.5, 45.5, -3.125, 1234.5]})
    got = spark.createDataFrame(pdf).select(P.plain_number("v", 0).alias("a"), P.plain_number("v", 2).alias("b"))
    rows = [tuple(r) for r in got.collect()]
    assert rows == [(f"{v:.0f}", f"{v:.2f}") for v in pdf.v]
