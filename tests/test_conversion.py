from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tidewater.plans import conversion as CV


def test_baseline_laws(spark, mid_dir):
    out = CV.conversion_baseline(spark, mid_dir).toPandas()
    split = CV.split_rows(spark, mid_dir).groupBy("split").count().toPandas().set_index("split")["count"]
    for s, g in out.groupby("split"):
        assert g.rows.sum() == split[s]
        tp = g[(g.actual == 1) & (g.predicted == 1)].rows.sum()
        fp = g[(g.actual == 0) & (g.predicted == 1)].rows.sum()
        fn = g[(g.actual == 1) & (g.predicted == 0)].rows.sum()
        assert g.f1.iloc[0] == pytest.approx(2 * tp / (2 * tp + fp + fn))
    assert out[out.split == "test"].f1.iloc[0] > 0


def test_logistic_matches_numpy_optimum(spark, small_dir):
    # the fitted L2 logistic model should sit at the penalised optimum (C = 1)
    from pyspark.ml.classification import LogisticRegression
    from pyspark.sql import functions as F

    data = CV.split_rows(spark, small_dir)
    train = data.where(F.col("split") == "train")
    enc = CV.ConversionEncoding(train, ["total_pages_visited"], [])
    feats = CV.encoded(train, enc).toPandas()
    x = np.array([v[0] for v in feats.features])
    y = feats.label.to_numpy()
    n = len(y)
    model = LogisticRegression(regParam=1.0 / n, standardization=False, maxIter=200, tol=1e-10).fit(
        CV.encoded(train, enc))
    w, b = model.coefficients[0], model.intercept
    z = b + w * x
    p = 1 / (1 + np.exp(-z))
    grad_w = ((p - y) * x).sum() + w
    grad_b = (p - y).sum()
    assert abs(grad_w) < 1e-3 * n and abs(grad_b) < 1e-3 * n


def test_search_log_and_scoring(spark, small_dir, tmp_path):
    res = CV.conversion_model_search(spark, small_dir).toPandas()
    assert set(res.family) >= {"logistic_regression", "linear_svm", "linear_discriminant", "decision_tree",
                               "random_forest", "extra_trees", "gradient_boosting"}
    for fam, g in res.groupby("family"):
        assert sorted(g["rank"]) == list(range(1, len(g) + 1))
        top = g[g["rank"] == 1].iloc[0]
        assert top.mean_cv_f1 == g.mean_cv_f1.max()
        assert g[g["rank"] > 1].f1_test.isna().all()
    log = CV.experiment_log(spark, small_dir).toPandas()
    assert list(log["rank"]) == [1, 2, 3, 4, 5]
    assert log.mean_cv_f1.is_monotonic_decreasing
    scored = CV.conversion_scoring(spark, small_dir, output_csv=str(tmp_path / "pred"),
                                   model_dir=str(tmp_path / "model")).toPandas()
    visits = pd.read_parquet(f"{small_dir}/visits.parquet")
    assert sorted(scored.visit_id) == sorted(visits[visits.converted.isna()].visit_id)
    assert set(scored.converted) <= {0, 1}


def test_sweeps(spark, small_dir):
    w = CV.conversion_weight_sweep(spark, small_dir).toPandas()
    assert len(w) == 100 and w.chosen.sum() == 1
    chosen = w[w.chosen].iloc[0]
    assert chosen.f1_val == w.f1_val.max() and chosen.w == w[w.f1_val == w.f1_val.max()].w.min()
    h = CV.conversion_holdout_sweep(spark, small_dir).toPandas()
    assert len(h) == 40 and h.chosen.sum() == 1 and (h.trees >= 1).all()


def test_ensembles(spark, small_dir):
    st = CV.stacking_ensemble(spark, small_dir).toPandas()
    assert st.probability.between(0, 1).all()
    assert ((st.probability > 0.5).astype(int) == st.predicted).all()
    bag = CV.balanced_bagging(spark, small_dir).toPandas()
    assert bag.votes.between(0, 10).all()
    assert ((bag.votes * 2 > 10).astype(int) == bag.predicted).all()
    ada = CV.adaboost_classifier(spark, small_dir, rounds=10).toPandas()
    assert (ada.error < 0.5).all() and len(ada) >= 1


def test_cuts_of_several_hashes_are_those_of_each(spark):
    from pyspark.sql import functions as F

    from tidewater.functions.columns import seeded_hash
    from tidewater.operators.rows import ALL_ROWS, smallest_k_cutoff, smallest_k_cutoffs

    rows = spark.range(3000).withColumnRenamed("id", "visit_id")
    hashes = [seeded_hash("visit_id", b) for b in range(3)]
    assert smallest_k_cutoffs(rows, hashes, "visit_id", 700) == [smallest_k_cutoff(rows.withColumn("_h", h), "_h", "visit_id", 700) for h in hashes]
    same = [F.lit("a" * 32), hashes[0]]
    assert smallest_k_cutoffs(rows, same, "visit_id", 5)[0] == ("a" * 32, 4)
    assert smallest_k_cutoffs(rows, same, "visit_id", 3001) == [ALL_ROWS] * 2
    assert smallest_k_cutoffs(rows, same, "visit_id", 0) == [None] * 2


def test_folds_follow_the_hash_order_without_ordering_all_rows(spark, capsys):
    import hashlib

    from pyspark.sql import functions as F

    from tidewater.operators.models import stratified_folds

    rows = spark.range(2000).select(F.col("id").alias("k"), F.when(F.col("id") % 7 > 0, F.col("id") % 2).alias("y"))
    folds = stratified_folds(rows, "k", "y", 3, 42)
    expected = {}
    for y in (0, 1, None):
        keys = sorted((k for k in range(2000) if (k % 2 if k % 7 else None) == y), key=lambda k: hashlib.md5(f"42:{k}".encode()).hexdigest())
        expected |= {k: (y, i % 3) for i, k in enumerate(keys)}
    assert {r["k"]: (r["y"], r["fold"]) for r in folds.collect()} == expected
    folds.explain()
    plan = capsys.readouterr().out
    assert "Range (" in plan and "rangepartitioning" not in plan
