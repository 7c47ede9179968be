from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import compare_with_sql
from tidewater.functions.holidays import us_federal_holidays
from tidewater.plans import store as S


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_store_jobs_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    compare_with_sql(S.holiday_calendar(spark, d), d, S.HOLIDAY_CALENDAR_SQL)
    compare_with_sql(S.store_sales_features(spark, d), d, S.STORE_SALES_FEATURES_SQL, rel=1e-7)
    compare_with_sql(S.store_weekly_totals(spark, d), d, S.STORE_WEEKLY_TOTALS_SQL, rel=1e-7)
    compare_with_sql(S.store_correlation_matrix(spark, d), d, S.STORE_CORRELATION_MATRIX_SQL, rel=1e-6)
    compare_with_sql(S.store_box_stats(spark, d), d, S.STORE_BOX_STATS_SQL, rel=1e-7)
    compare_with_sql(S.store_impute(spark, d), d, S.STORE_IMPUTE_SQL, rel=1e-7)
    compare_with_sql(S.describe_columns(spark, d), d, S.DESCRIBE_COLUMNS_SQL, rel=1e-7)
    compare_with_sql(S.constant_columns(spark, d), d, S.CONSTANT_COLUMNS_SQL)


def test_holidays_observed_across_year(spark):
    # 1 Jan 2022 is a Saturday, observed Friday 31 Dec 2021
    out = us_federal_holidays(spark, dt.date(2021, 12, 1), dt.date(2022, 1, 31)).collect()
    got = {(r.holiday_date, r.name) for r in out}
    assert (dt.date(2021, 12, 31), "New Year's Day") in got
    assert (dt.date(2021, 12, 24), "Christmas") in got
    assert (dt.date(2022, 1, 17), "Martin Luther King Jr. Day") in got
    assert len(got) == 3


def test_juneteenth_from_2021(spark):
    out = us_federal_holidays(spark, dt.date(2020, 6, 1), dt.date(2021, 6, 30)).collect()
    names = sorted((r.holiday_date.isoformat(), r.name) for r in out)
    assert ("2021-06-18", "Juneteenth") in names  # 19 June 2021 was a Saturday
    assert not any(d.startswith("2020") and n == "Juneteenth" for d, n in names)
