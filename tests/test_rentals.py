from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import compare_with_sql
from tidewater.plans import rentals as R


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_delay_thresholds_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    compare_with_sql(R.rental_delay_thresholds(spark, d), d, R.RENTAL_DELAY_THRESHOLDS_SQL)


def test_delay_thresholds_shape(spark, small_dir):
    out = R.rental_delay_thresholds(spark, small_dir)
    per_type = out.groupBy("checkin_type").count().collect()
    assert all(r["count"] == 49 for r in per_type)
    # counts never rise as the threshold grows
    rows = out.orderBy("checkin_type", "threshold").collect()
    for a, b in zip(rows, rows[1:]):
        if a["checkin_type"] == b["checkin_type"]:
            assert b["impacted"] <= a["impacted"]


def test_threshold_edges(spark):
    df = spark.createDataFrame(
        [("m", 10.0), ("m", 10.5), ("m", 500.0), ("m", 490.0), ("m", 0.0), ("m", None), ("c", 20.0)],
        "checkin_type string, delay_at_checkout_in_minutes double",
    )
    out = {(r.checkin_type, r.threshold): r.impacted for r in R.delay_thresholds(df).collect()}
    # 10 is not above 10; 10.5 is; 500 is above 490; 490 is not
    assert out[("m", 10)] == 3
    assert out[("m", 20)] == 2
    assert out[("m", 490)] == 1
    assert out[("c", 10)] == 1 and out[("c", 20)] == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_cleaning_and_links(spark, request, which):
    d = request.getfixturevalue(which)
    compare_with_sql(R.rental_cleaning(spark, d), d, R.RENTAL_CLEANING_SQL)
    compare_with_sql(R.rental_cleaning_report(spark, d), d, R.RENTAL_CLEANING_REPORT_SQL)
    compare_with_sql(R.rental_link_check(spark, d), d, R.RENTAL_LINK_CHECK_SQL)
    compare_with_sql(R.rental_conflicts(spark, d), d, R.RENTAL_CONFLICTS_SQL)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_shares_and_rates(spark, request, which):
    d = request.getfixturevalue(which)
    compare_with_sql(R.rental_checkin_share(spark, d), d, R.RENTAL_CHECKIN_SHARE_SQL)
    compare_with_sql(R.rental_cancel_rate(spark, d), d, R.RENTAL_CANCEL_RATE_SQL)
    compare_with_sql(R.rental_delay_histogram(spark, d), d, R.RENTAL_DELAY_HISTOGRAM_SQL)


def test_quantiles_within_rank_error(spark, small_dir):
    out = R.rental_delay_quantiles_approx(spark, small_dir).collect()
    src = R.load_rentals(spark, small_dir).where(F.col(R.DELAY).isNotNull()).toPandas()
    for r in out:
        vals = src[src.checkin_type == r.checkin_type][R.DELAY]
        assert len(vals) == r.n
        frac = (vals <= r.value).mean()
        assert abs(frac - r.q) <= 0.01 + 1.0 / r.n


def test_cleaning_report(spark):
    df = spark.createDataFrame(
        [(1, "canceled", 5.0), (2, "ended", None), (3, "ended", 1.0), (4, "canceled", None)],
        "rental_id long, state string, delay_at_checkout_in_minutes double",
    )
    r = R.cleaning_report(df).collect()[0]
    assert (r.canceled_with_delay, r.rows_before, r.rows_after) == (1, 4, 3)
