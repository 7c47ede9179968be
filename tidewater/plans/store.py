"""Weekly store figures: holiday calendar, feature table, profiles and imputations.

The raw table has one row per store and week (``week_date`` as ``dd-MM-yyyy``
text, store codes written as doubles) with nulls in every other column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import date_parts_from_text, parse_date
from tidewater.functions.holidays import us_federal_holidays
from tidewater.operators.cleaning import drop_constant_columns, fill_statistics, sigma_clip
from tidewater.operators.profile import (
    box_stats,
    column_distinct_flags,
    corr_pairs,
    describe_columns as describe_table,
)
from tidewater.sources.tables import read_table

DATE_PATTERN = "dd-MM-yyyy"
MEASURES = ["weekly_sales", "temperature", "fuel_price", "cpi", "unemployment"]
CLIPPED = ["temperature", "fuel_price", "cpi", "unemployment"]
CORRELATED = ["weekly_sales", "holiday_flag", "temperature", "fuel_price", "cpi", "unemployment"]
STORE_COLUMNS = ["store", "week_date", "weekly_sales", "holiday_flag", "temperature", "fuel_price",
                 "cpi", "unemployment"]
FEATURE_COLUMNS = ["store", "weekly_sales", "holiday_flag", "temperature", "fuel_price", "cpi",
                   "unemployment", "year", "month", "day"]


def load_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_sales").select(
        F.col("store").cast("double"), "week_date",
        *[F.col(c).cast("double") for c in STORE_COLUMNS[2:]],
    )


def date_range(df: DataFrame, col: str = "week_date") -> tuple[dt.date | None, dt.date | None]:
    """Smallest and largest parsed date of a text column (two numbers to the driver)."""
    d = parse_date(col, DATE_PATTERN)
    lo, hi = df.agg(F.min(d), F.max(d)).collect()[0]
    return lo, hi


def holiday_calendar_for(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    lo, hi = date_range(df)
    if lo is None:
        return spark.createDataFrame([], "holiday_date date, name string")
    return us_federal_holidays(spark, lo, hi)


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed US federal holidays between the first and last week of the store figures."""
    return holiday_calendar_for(load_store_sales(spark, data_dir))


def fill_flag_from_calendar(df: DataFrame, calendar: DataFrame, flag: str = "holiday_flag",
                            date_col: str = "week_date") -> DataFrame:
    """Where the flag is null and the date is not, set 1 on a holiday and 0 otherwise.

    The calendar has about eleven rows per year of the span, so it is
    broadcast to the scan instead of shuffling the figures.
    """
    cal = F.broadcast(calendar.select(F.col("holiday_date").alias("_hd")).distinct())
    staged = df.withColumn("_d", parse_date(date_col, DATE_PATTERN))
    joined = staged.join(cal, staged["_d"] == cal["_hd"], "left")
    filled = F.when(
        F.col(flag).isNull() & F.col(date_col).isNotNull(),
        F.when(F.col("_hd").isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0)),
    ).otherwise(F.col(flag))
    return joined.withColumn(flag, filled).drop("_d", "_hd")


def feature_steps(raw: DataFrame) -> list[DataFrame]:
    """The five cleaning steps; element i is the table after step i + 1."""
    calendar = holiday_calendar_for(raw)
    s1 = raw.where(F.col("weekly_sales").isNotNull())
    s2 = fill_flag_from_calendar(s1, calendar)
    s3 = s2.where(F.col("week_date").isNotNull())
    parts = date_parts_from_text("week_date")
    s4 = s3.select(*[c for c in s3.columns if c != "week_date"],
                   parts["year"].alias("year"), parts["month"].alias("month"), parts["day"].alias("day"))
    s5 = sigma_clip(s4, CLIPPED, 3.0)
    return [s1, s2, s3, s4, s5]


def sales_features(raw: DataFrame) -> DataFrame:
    final = feature_steps(raw)[-1]
    return final.select(F.col("store").cast("int").alias("store"), *FEATURE_COLUMNS[1:])


def features_report(raw: DataFrame) -> DataFrame:
    """Row count after each of the five cleaning steps."""
    spark = raw.sparkSession
    counts = [(i + 1, s.count()) for i, s in enumerate(feature_steps(raw))]
    return spark.createDataFrame(counts, "step int, rows bigint")


def store_sales_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled, dated, holiday-filled, 3-sigma-clipped weekly figures with date parts."""
    return sales_features(load_store_sales(spark, data_dir))


def store_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: rows, rows with sales, total and mean sales, holiday weeks."""
    df = load_store_sales(spark, data_dir)
    agg = df.groupBy("store").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("weekly_sales").alias("sales_rows"),
        F.coalesce(F.sum("weekly_sales"), F.lit(0.0)).alias("total_sales"),
        F.count_if(F.col("holiday_flag") == 1).alias("holiday_rows"),
    )
    return agg.select(
        F.col("store").cast("int").alias("store"), F.col("rows").cast("bigint"),
        F.col("sales_rows").cast("bigint"), "total_sales",
        F.try_divide(F.col("total_sales"), F.col("sales_rows")).alias("mean_sales"),
        F.col("holiday_rows").cast("bigint"),
    )


def store_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson matrix of the store figures (36 ordered pairs)."""
    pairs = corr_pairs(load_store_sales(spark, data_dir), CORRELATED)
    return pairs.select("col_a", "col_b", F.bround("corr", 2).alias("value"), "corr", "n")


def store_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of each numeric figure."""
    return box_stats(load_store_sales(spark, data_dir), MEASURES)


def store_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means for measures, the most frequent flag, 'missing' for an absent date."""
    df = load_store_sales(spark, data_dir)
    return fill_statistics(df, means=MEASURES, modes=["holiday_flag"],
                           constants={"week_date": "missing"}).select(*STORE_COLUMNS)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every column of the store figures."""
    return describe_table(load_store_sales(spark, data_dir))


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct counts and the constant flag of every column of the feature table."""
    features = store_sales_features(spark, data_dir)
    return column_distinct_flags(features, features.columns)


def features_without_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with its constant columns dropped."""
    return drop_constant_columns(store_sales_features(spark, data_dir))[0]


HOLIDAY_CALENDAR_SQL = """
WITH rng AS (
  SELECT CAST(min(try_strptime(week_date, '%d-%m-%Y')) AS DATE) AS lo,
         CAST(max(try_strptime(week_date, '%d-%m-%Y')) AS DATE) AS hi FROM store_sales),
days AS (
  SELECT CAST(g.d AS DATE) AS d FROM rng,
         generate_series(CAST(rng.lo - 1 AS TIMESTAMP), CAST(rng.hi + 1 AS TIMESTAMP), INTERVAL 1 DAY) g(d)),
named AS (
  SELECT d,
    CASE WHEN month(d) = 1 AND day(d) = 1 THEN 'New Year''s Day'
         WHEN month(d) = 1 AND isodow(d) = 1 AND day(d) BETWEEN 15 AND 21 THEN 'Martin Luther King Jr. Day'
         WHEN month(d) = 2 AND isodow(d) = 1 AND day(d) BETWEEN 15 AND 21 THEN 'Presidents Day'
         WHEN month(d) = 5 AND isodow(d) = 1 AND day(d) >= 25 THEN 'Memorial Day'
         WHEN month(d) = 6 AND day(d) = 19 AND year(d) >= 2021 THEN 'Juneteenth'
         WHEN month(d) = 7 AND day(d) = 4 THEN 'Independence Day'
         WHEN month(d) = 9 AND isodow(d) = 1 AND day(d) BETWEEN 1 AND 7 THEN 'Labor Day'
         WHEN month(d) = 10 AND isodow(d) = 1 AND day(d) BETWEEN 8 AND 14 THEN 'Columbus Day'
         WHEN month(d) = 11 AND day(d) = 11 THEN 'Veterans Day'
         WHEN month(d) = 11 AND isodow(d) = 4 AND day(d) BETWEEN 22 AND 28 THEN 'Thanksgiving'
         WHEN month(d) = 12 AND day(d) = 25 THEN 'Christmas' END AS name,
    (month(d) = 1 AND day(d) = 1) OR (month(d) = 6 AND day(d) = 19 AND year(d) >= 2021)
      OR (month(d) = 7 AND day(d) = 4) OR (month(d) = 11 AND day(d) = 11)
      OR (month(d) = 12 AND day(d) = 25) AS fixed
  FROM days),
obs AS (
  SELECT CASE WHEN fixed AND isodow(d) = 6 THEN d - 1 WHEN fixed AND isodow(d) = 7 THEN d + 1 ELSE d END
           AS holiday_date, name
  FROM named WHERE name IS NOT NULL)
SELECT CAST(holiday_date AS DATE) AS holiday_date, name FROM obs, rng
WHERE holiday_date BETWEEN rng.lo AND rng.hi
"""


def _clip_cte(prev: str, col: str, nxt: str) -> str:
    return (
        f"st_{col} AS (SELECT avg({col}) AS m, stddev_samp({col}) AS s FROM {prev}),\n"
        f"{nxt} AS (SELECT {prev}.* FROM {prev}, st_{col} WHERE {col} IS NULL "
        f"OR ({col} > m - 3 * s AND {col} < m + 3 * s))"
    )


STORE_SALES_FEATURES_SQL = f"""
WITH cal AS ({HOLIDAY_CALENDAR_SQL}),
s1 AS (SELECT * FROM store_sales WHERE weekly_sales IS NOT NULL),
s2 AS (SELECT store, week_date, weekly_sales,
         CASE WHEN holiday_flag IS NULL AND week_date IS NOT NULL THEN
           CASE WHEN CAST(try_strptime(week_date, '%d-%m-%Y') AS DATE) IN (SELECT holiday_date FROM cal)
                THEN 1.0 ELSE 0.0 END
         ELSE holiday_flag END AS holiday_flag,
         temperature, fuel_price, cpi, unemployment FROM s1),
s3 AS (SELECT * FROM s2 WHERE week_date IS NOT NULL),
s4 AS (SELECT store, weekly_sales, holiday_flag, temperature, fuel_price, cpi, unemployment,
              TRY_CAST(substr(week_date, 7, 4) AS INTEGER) AS year,
              TRY_CAST(substr(week_date, 4, 2) AS INTEGER) AS month,
              TRY_CAST(substr(week_date, 1, 2) AS INTEGER) AS day FROM s3),
{_clip_cte("s4", "temperature", "c1")},
{_clip_cte("c1", "fuel_price", "c2")},
{_clip_cte("c2", "cpi", "c3")},
{_clip_cte("c3", "unemployment", "c4")}
SELECT CAST(store AS INTEGER) AS store, weekly_sales, holiday_flag, temperature, fuel_price, cpi,
       unemployment, year, month, day FROM c4
"""

STORE_WEEKLY_TOTALS_SQL = """
SELECT CAST(store AS INTEGER) AS store, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(weekly_sales) AS BIGINT) AS sales_rows,
       coalesce(sum(weekly_sales), 0.0) AS total_sales,
       CASE WHEN count(weekly_sales) > 0 THEN coalesce(sum(weekly_sales), 0.0) / count(weekly_sales) END
         AS mean_sales,
       CAST(count(*) FILTER (WHERE holiday_flag = 1) AS BIGINT) AS holiday_rows
FROM store_sales GROUP BY store
"""


def _corr_sql(table: str, columns: list[str]) -> str:
    parts = []
    for a in columns:
        for b in columns:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            r = ("CASE WHEN count(*) FILTER (WHERE " + both + ") >= 2 "
                 f"AND stddev_samp({a}) FILTER (WHERE {both}) > 0 "
                 f"AND stddev_samp({b}) FILTER (WHERE {both}) > 0 THEN "
                 + ("1.0" if a == b else f"covar_samp({a}, {b}) / (stddev_samp({a}) FILTER (WHERE {both}) "
                                         f"* stddev_samp({b}) FILTER (WHERE {both}))")
                 + " END")
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, round_even({r}, 2) AS value, {r} AS corr, "
                f"CAST(count(*) FILTER (WHERE {both}) AS BIGINT) AS n FROM {table}")
    return "\nUNION ALL\n".join(parts)


STORE_CORRELATION_MATRIX_SQL = _corr_sql("store_sales", CORRELATED)


def _box_sql(table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        parts.append(f"""
SELECT '{c}' AS column, CAST(count({c}) AS BIGINT) AS n, q1, med AS median, q3, q3 - q1 AS iqr,
       min({c}) FILTER (WHERE {c} >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max({c}) FILTER (WHERE {c} <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       CAST(CASE WHEN count({c}) > 0 THEN count(*) FILTER (WHERE {c} < q1 - 1.5 * (q3 - q1)
            OR {c} > q3 + 1.5 * (q3 - q1)) END AS BIGINT) AS outliers
FROM {table}, (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS med,
                      quantile_cont({c}, 0.75) AS q3 FROM {table}) q
GROUP BY q1, med, q3""")
    return "\nUNION ALL\n".join(parts)


STORE_BOX_STATS_SQL = _box_sql("store_sales", MEASURES)

STORE_IMPUTE_SQL = """
WITH m AS (SELECT avg(weekly_sales) AS ws, avg(temperature) AS te, avg(fuel_price) AS fp, avg(cpi) AS cp,
                  avg(unemployment) AS un FROM store_sales),
f AS (SELECT holiday_flag AS hf FROM store_sales WHERE holiday_flag IS NOT NULL
      GROUP BY holiday_flag ORDER BY count(*) DESC, holiday_flag LIMIT 1)
SELECT store, coalesce(week_date, 'missing') AS week_date, coalesce(weekly_sales, ws) AS weekly_sales,
       coalesce(holiday_flag, (SELECT hf FROM f)) AS holiday_flag, coalesce(temperature, te) AS temperature,
       coalesce(fuel_price, fp) AS fuel_price, coalesce(cpi, cp) AS cpi, coalesce(unemployment, un) AS unemployment
FROM store_sales, m
"""

CONSTANT_COLUMNS_SQL = f"""
WITH f AS ({STORE_SALES_FEATURES_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct, count(DISTINCT {c}) <= 1 AS constant FROM f"
    for c in FEATURE_COLUMNS)

DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(
    [f"""SELECT '{c}' AS column, 'numeric' AS kind, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean,
       stddev_samp({c}) AS std, min({c}) AS min, quantile_cont({c}, 0.25) AS q25,
       quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, max({c}) AS max,
       CAST(NULL AS BIGINT) AS unique, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq
FROM store_sales""" for c in STORE_COLUMNS if c != "week_date"]
    + ["""SELECT 'week_date', 'other', CAST(count(week_date) AS BIGINT), NULL, NULL, NULL, NULL, NULL, NULL,
       NULL, CASE WHEN count(week_date) > 0 THEN CAST(count(DISTINCT week_date) AS BIGINT) END,
       (SELECT week_date FROM store_sales WHERE week_date IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
       (SELECT CAST(count(*) AS BIGINT) FROM store_sales WHERE week_date IS NOT NULL GROUP BY week_date
        ORDER BY count(*) DESC LIMIT 1)
FROM store_sales"""])
