from __future__ import annotations

import pytest

from tests.conftest import compare_with_sql
from tidewater.plans import survey as V


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_survey_jobs_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    compare_with_sql(V.survey_person_profile(spark, d), d, V.SURVEY_PERSON_PROFILE_SQL)
    compare_with_sql(V.survey_decision_correlations(spark, d), d, V.SURVEY_DECISION_CORRELATIONS_SQL, rel=1e-6)
    compare_with_sql(V.survey_top_correlates(spark, d), d, V.SURVEY_TOP_CORRELATES_SQL)
    compare_with_sql(V.survey_expectation_gap(spark, d), d, V.SURVEY_EXPECTATION_GAP_SQL)
    compare_with_sql(V.survey_gap_buckets(spark, d), d, V.SURVEY_GAP_BUCKETS_SQL)
    compare_with_sql(V.survey_pair_stats(spark, d), d, V.SURVEY_PAIR_STATS_SQL)
    compare_with_sql(V.survey_correlation_heatmap(spark, d), d, V.SURVEY_CORRELATION_HEATMAP_SQL, rel=1e-6)


def test_first_non_null_by_partner(spark):
    df = spark.createDataFrame(
        [(1, 0, 1, 5, None, None, "2,000.5", None, 0, 1),
         (1, 0, 1, 3, 30.0, None, None, 2.0, 1, 1),
         (1, 0, 1, None, 25.0, "Paris", "oops", None, 1, 0)],
        "iid long, gender int, wave int, pid long, age double, `from` string, income string, "
        "match_es double, dec int, `match` int").selectExpr(
        "*", "CAST(NULL AS DOUBLE) AS race", "CAST(NULL AS DOUBLE) AS field_cd")
    r = V.person_profile(df).collect()[0]
    assert r.age == 30.0 and r["from"] == "Paris" and r.income == 2000.5 and r.match_es == 2.0
    assert r.meetings == 3 and r.yes_count == 2 and r.matches == 2


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_clean_table_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    compare_with_sql(V.survey_clean_table(spark, d), d, V.SURVEY_CLEAN_TABLE_SQL)
