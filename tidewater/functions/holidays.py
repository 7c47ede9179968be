"""Observed US federal holidays as a Spark table.

Days of the requested span are generated with ``sequence`` (one row per
calendar day, so the size follows the span, not the data) and kept when they
match a rule. Fixed-date holidays falling on a Saturday are observed on the
Friday before and on a Sunday on the Monday after, which can cross a year
boundary; one extra day on each side of the span catches those.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rule names as published, in calendar order.
HOLIDAY_NAMES = [
    "New Year's Day",
    "Martin Luther King Jr. Day",
    "Presidents Day",
    "Memorial Day",
    "Juneteenth",
    "Independence Day",
    "Labor Day",
    "Columbus Day",
    "Veterans Day",
    "Thanksgiving",
    "Christmas",
]


def _rules(d: Column) -> list[tuple[str, Column, bool]]:
    """(name, predicate on the actual date, fixed-date?) for each rule."""
    m, day, wd, y = F.month(d), F.dayofmonth(d), F.weekday(d), F.year(d)
    monday, thursday = 0, 3
    return [
        ("New Year's Day", (m == 1) & (day == 1), True),
        ("Martin Luther King Jr. Day", (m == 1) & (wd == monday) & day.between(15, 21), False),
        ("Presidents Day", (m == 2) & (wd == monday) & day.between(15, 21), False),
        ("Memorial Day", (m == 5) & (wd == monday) & (day >= 25), False),
        ("Juneteenth", (m == 6) & (day == 19) & (y >= 2021), True),
        ("Independence Day", (m == 7) & (day == 4), True),
        ("Labor Day", (m == 9) & (wd == monday) & day.between(1, 7), False),
        ("Columbus Day", (m == 10) & (wd == monday) & day.between(8, 14), False),
        ("Veterans Day", (m == 11) & (day == 11), True),
        ("Thanksgiving", (m == 11) & (wd == thursday) & day.between(22, 28), False),
        ("Christmas", (m == 12) & (day == 25), True),
    ]


def us_federal_holidays(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Observed holidays with ``start <= holiday_date <= end``: (holiday_date, name)."""
    lo = start - dt.timedelta(days=1)
    hi = end + dt.timedelta(days=1)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 DAY"))).alias("d")
    )
    d = F.col("d")
    name = F.lit(None).cast("string")
    fixed = F.lit(False)
    for rule_name, pred, is_fixed in reversed(_rules(d)):
        name = F.when(pred, F.lit(rule_name)).otherwise(name)
        if is_fixed:
            fixed = fixed | pred
    wd = F.weekday(d)
    saturday, sunday = 5, 6
    observed = (
        F.when(fixed & (wd == saturday), F.date_sub(d, 1))
        .when(fixed & (wd == sunday), F.date_add(d, 1))
        .otherwise(d)
    )
    return (
        days.select(observed.alias("holiday_date"), name.alias("name"))
        .where(F.col("name").isNotNull())
        .where(F.col("holiday_date").between(F.lit(start), F.lit(end)))
    )
