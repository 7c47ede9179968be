from __future__ import annotations

import pytest

from tests.conftest import compare_with_sql
from tidewater.plans import visits as W

CASES = [
    ("class_balance", "CLASS_BALANCE_SQL"),
    ("pages_histogram_by_class", "PAGES_HISTOGRAM_BY_CLASS_SQL"),
    ("age_density_by_class", "AGE_DENSITY_BY_CLASS_SQL"),
    ("visits_stratified_split", "VISITS_STRATIFIED_SPLIT_SQL"),
    ("visits_undersample", "VISITS_UNDERSAMPLE_SQL"),
    ("source_label_encoding", "SOURCE_LABEL_ENCODING_SQL"),
    ("conversion_metrics", "CONVERSION_METRICS_SQL"),
    ("probability_metrics", "PROBABILITY_METRICS_SQL"),
    ("voting_ensemble", "VOTING_ENSEMBLE_SQL"),
    ("visit_features", "VISIT_FEATURES_SQL"),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES)
def test_visit_jobs_match_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    compare_with_sql(getattr(W, job)(spark, d), d, getattr(W, sql), rel=1e-7, abs_tol=1e-9)


def test_split_laws(spark, mid_dir):
    out = W.visits_stratified_split(spark, mid_dir).toPandas()
    assert out.visit_id.is_unique
    for cls, g in out.groupby("converted"):
        share = (g.split == "test").mean()
        assert abs(share - 0.1) < 1.0 / len(g)


def test_hard_vote_ties(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1, 1, 0, 0), (1, 1, 1, 0), (0, 0, 0, 1)], "a int, b int, c int, d int")
    votes, pred = W.hard_vote([F.col("a"), F.col("b"), F.col("c"), F.col("d")])
    got = [(r[0], r[1]) for r in df.select(votes, pred).collect()]
    assert got == [(2, 0), (3, 1), (1, 0)]
