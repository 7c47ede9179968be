"""Car-rental delay analysis: cleaning, late-return thresholds, chained-rental conflicts.

The rental log holds one row per rental with its check-in channel, state,
checkout delay in minutes (negative = early) and an explicit link to the
previous rental of the same car with the gap between the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.profile import (
    equal_width_histogram,
    share_within_group,
    threshold_exceedance,
)
from tidewater.sources.tables import read_table

DELAY = "delay_at_checkout_in_minutes"
RENTAL_COLUMNS = [
    "rental_id", "car_id", "checkin_type", "state", DELAY,
    "previous_ended_rental_id", "time_delta_with_previous_rental_in_minutes",
]


def load_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rentals").select(
        F.col("rental_id").cast("bigint"),
        F.col("car_id").cast("bigint"),
        "checkin_type",
        "state",
        F.col(DELAY).cast("double"),
        F.col("previous_ended_rental_id").cast("bigint"),
        F.col("time_delta_with_previous_rental_in_minutes").cast("double"),
    )


def clean_rentals(df: DataFrame) -> DataFrame:
    """Blank the delay of canceled rentals, then delete ended rentals with no delay.

    Rows of any other state stay as they are.
    """
    blanked = df.withColumn(
        DELAY, F.when(F.col("state") == "canceled", F.lit(None).cast("double")).otherwise(F.col(DELAY))
    )
    drop = (F.col("state") == "ended") & F.col(DELAY).isNull()
    return blanked.where(~F.coalesce(drop, F.lit(False)))


def cleaning_report(df: DataFrame) -> DataFrame:
    """One row: canceled rentals that carried a delay, rows before and after deletion."""
    ended_no_delay = (F.col("state") == "ended") & F.col(DELAY).isNull()
    return df.agg(
        F.count_if((F.col("state") == "canceled") & F.col(DELAY).isNotNull()).alias("canceled_with_delay"),
        F.count(F.lit(1)).alias("rows_before"),
        (F.count(F.lit(1)) - F.count_if(ended_no_delay)).alias("rows_after"),
    )


def rental_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canceled rentals that carried a delay, and rows before and after the cleaning deletion."""
    return cleaning_report(load_rentals(spark, data_dir))


def rental_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rental log (all columns)."""
    return clean_rentals(load_rentals(spark, data_dir)).select(*RENTAL_COLUMNS)


def late_returns(df: DataFrame, max_delay: float = 500.0) -> DataFrame:
    """Rows with 0 < delay <= ``max_delay``."""
    d = F.col(DELAY)
    return df.where((d > 0) & (d <= max_delay))


def delay_thresholds(df: DataFrame, start: int = 10, stop: int = 490, step: int = 10) -> DataFrame:
    """Per check-in type and threshold: late returns above it and their share."""
    return threshold_exceedance(
        late_returns(df).select("checkin_type", DELAY), DELAY, ["checkin_type"], start, stop, step
    )


def rental_delay_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late returns above each threshold 10..490 min per check-in type (uncleaned log)."""
    return delay_thresholds(load_rentals(spark, data_dir))


def lookup_thresholds(table: DataFrame, chosen: list[int]) -> DataFrame:
    """The rows of the chosen thresholds, for display."""
    return table.where(F.col("threshold").isin(chosen))


def link_check(cleaned: DataFrame) -> DataFrame:
    """How many previous-rental links exist, point to a present rental, or dangle."""
    ids = cleaned.select(F.col("rental_id").alias("_target")).distinct()
    links = cleaned.select("previous_ended_rental_id")
    joined = links.join(ids, links["previous_ended_rental_id"] == ids["_target"], "left")
    counts = joined.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("previous_ended_rental_id").alias("with_link"),
        F.count("_target").alias("present"),
    )
    return counts.select(
        "rows", "with_link", "present", (F.col("with_link") - F.col("present")).alias("dangling")
    )


def rental_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_check(clean_rentals(load_rentals(spark, data_dir)))


def conflicts(cleaned: DataFrame, threshold: float = 100.0, max_delay: float = 500.0) -> DataFrame:
    """Late returns joined to every successor rental of the same car.

    The link is explicit (successor.previous_ended_rental_id = rental_id), so
    this is an equi-join; a rental with two successors yields two rows.
    """
    current = late_returns(cleaned, max_delay).select("rental_id", "checkin_type", F.col(DELAY).alias("delay"))
    successors = cleaned.where(
        F.col("previous_ended_rental_id").isNotNull()
        & F.col("time_delta_with_previous_rental_in_minutes").isNotNull()
    ).select(
        F.col("previous_ended_rental_id").alias("rental_id"),
        F.col("rental_id").alias("next_rental_id"),
        F.col("time_delta_with_previous_rental_in_minutes").alias("time_delta_with_next"),
    )
    pairs = current.join(successors, "rental_id", "inner")
    diff = F.col("time_delta_with_next") - F.col("delay")
    return pairs.select(
        "rental_id", "next_rental_id", "checkin_type", "delay", "time_delta_with_next",
        diff.alias("difference"),
        (diff < 0).alias("conflict"),
        ((diff < 0) & (F.col("delay") > threshold)).alias("above_threshold"),
    )


def conflict_report(pairs: DataFrame) -> DataFrame:
    """One row: pairs, conflicts and conflicts above the threshold."""
    return pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if("conflict").alias("conflicts"),
        F.count_if("above_threshold").alias("above_threshold"),
    )


def rental_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return conflicts(clean_rentals(load_rentals(spark, data_dir)))


def rental_checkin_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals per (check-in type, state) and their share of the check-in type."""
    df = load_rentals(spark, data_dir).select("checkin_type", "state")
    return share_within_group(df, ["checkin_type"], ["state"]).select(
        "checkin_type", "state", F.col("rows").cast("bigint"), "pct")


def cancel_rates(df: DataFrame) -> DataFrame:
    """Cancellation percentage and late-return percentage per check-in type and overall.

    One grouped pass builds per-type partial counts; the overall row is summed
    from those few rows instead of rescanning the log.
    """
    d = F.col(DELAY)
    ended = F.col("state") == "ended"
    per_type = df.groupBy("checkin_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("state") == "canceled").alias("_canceled"),
        F.count_if(ended & d.isNotNull()).alias("_ended_timed"),
        F.count_if(ended & (d > 0)).alias("_late"),
    )
    overall = per_type.agg(
        F.lit("all").alias("checkin_type"),
        F.sum("rows").alias("rows"),
        F.sum("_canceled").alias("_canceled"),
        F.sum("_ended_timed").alias("_ended_timed"),
        F.sum("_late").alias("_late"),
    )
    both = per_type.unionByName(overall)
    return both.select(
        "checkin_type",
        F.col("rows").cast("bigint"),
        (F.lit(100.0) * F.col("_canceled") / F.col("rows")).alias("canceled_pct"),
        F.try_divide(F.lit(100.0) * F.col("_late"), F.col("_ended_timed")).alias("late_pct"),
    )


def rental_cancel_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancel_rates(load_rentals(spark, data_dir))


def rental_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty 50-minute bins of checkout delay over [-500, 500] per check-in type."""
    df = load_rentals(spark, data_dir).select("checkin_type", DELAY)
    return equal_width_histogram(df, DELAY, -500.0, 500.0, 20, by=["checkin_type"])


# Percentiles reported by the approximate delay profile.
DELAY_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def delay_quantiles_approx(df: DataFrame, quantiles: list[float] = DELAY_QUANTILES,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate delay percentiles per check-in type, rank error at most 1/accuracy.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so memory does not grow with the log.
    """
    d = F.col(DELAY)
    qs = F.array(*[F.lit(q) for q in quantiles])
    agg = df.where(d.isNotNull()).groupBy("checkin_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(d, qs, accuracy).alias("_v"),
    )
    return agg.select(
        "checkin_type",
        F.posexplode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))).alias("_p", "_z"),
        "n",
    ).select("checkin_type", F.col("_z.q").cast("double").alias("q"),
             F.col("_z.value").cast("double").alias("value"), F.col("n").cast("bigint"))


def rental_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_quantiles_approx(load_rentals(spark, data_dir))


# DuckDB statements over tables registered as views under their own names;
# each states the result of the job of the same name.

RENTAL_DELAY_THRESHOLDS_SQL = """
WITH late AS (
  SELECT checkin_type, delay_at_checkout_in_minutes AS delay FROM rentals
  WHERE delay_at_checkout_in_minutes > 0 AND delay_at_checkout_in_minutes <= 500),
types AS (SELECT checkin_type, count(*) AS n FROM late GROUP BY 1),
grid AS (SELECT CAST(t AS INTEGER) AS threshold FROM range(10, 500, 10) r(t))
SELECT ty.checkin_type, g.threshold,
       CAST(count(l.delay) AS BIGINT) AS impacted,
       round(100.0 * count(l.delay) / ty.n, 4) AS impacted_pct
FROM types ty CROSS JOIN grid g
LEFT JOIN late l ON l.checkin_type = ty.checkin_type AND l.delay > g.threshold
GROUP BY ty.checkin_type, g.threshold, ty.n
"""

RENTAL_CLEANING_REPORT_SQL = """
SELECT CAST(count(*) FILTER (WHERE state = 'canceled' AND delay_at_checkout_in_minutes IS NOT NULL) AS BIGINT)
         AS canceled_with_delay,
       CAST(count(*) AS BIGINT) AS rows_before,
       CAST(count(*) - count(*) FILTER (WHERE state = 'ended' AND delay_at_checkout_in_minutes IS NULL) AS BIGINT)
         AS rows_after
FROM rentals
"""

RENTAL_CLEANING_SQL = """
SELECT rental_id, car_id, checkin_type, state,
       CASE WHEN state = 'canceled' THEN NULL ELSE delay_at_checkout_in_minutes END
         AS delay_at_checkout_in_minutes,
       previous_ended_rental_id, time_delta_with_previous_rental_in_minutes
FROM rentals
WHERE NOT (state = 'ended' AND delay_at_checkout_in_minutes IS NULL)
"""

RENTAL_LINK_CHECK_SQL = f"""
WITH c AS ({RENTAL_CLEANING_SQL})
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(previous_ended_rental_id) AS BIGINT) AS with_link,
       CAST(count(*) FILTER (WHERE previous_ended_rental_id IN (SELECT rental_id FROM c)) AS BIGINT) AS present,
       CAST(count(previous_ended_rental_id)
            - count(*) FILTER (WHERE previous_ended_rental_id IN (SELECT rental_id FROM c)) AS BIGINT) AS dangling
FROM c
"""

RENTAL_CONFLICTS_SQL = f"""
WITH c AS ({RENTAL_CLEANING_SQL}),
cur AS (SELECT * FROM c WHERE delay_at_checkout_in_minutes > 0 AND delay_at_checkout_in_minutes <= 500)
SELECT cur.rental_id, n.rental_id AS next_rental_id, cur.checkin_type,
       cur.delay_at_checkout_in_minutes AS delay,
       n.time_delta_with_previous_rental_in_minutes AS time_delta_with_next,
       n.time_delta_with_previous_rental_in_minutes - cur.delay_at_checkout_in_minutes AS difference,
       n.time_delta_with_previous_rental_in_minutes - cur.delay_at_checkout_in_minutes < 0 AS conflict,
       (n.time_delta_with_previous_rental_in_minutes - cur.delay_at_checkout_in_minutes < 0)
         AND cur.delay_at_checkout_in_minutes > 100 AS above_threshold
FROM cur JOIN c n ON n.previous_ended_rental_id = cur.rental_id
WHERE n.time_delta_with_previous_rental_in_minutes IS NOT NULL
"""

RENTAL_CHECKIN_SHARE_SQL = """
SELECT checkin_type, state, CAST(count(*) AS BIGINT) AS rows,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY checkin_type) AS pct
FROM rentals GROUP BY checkin_type, state
"""

RENTAL_CANCEL_RATE_SQL = """
WITH per AS (
  SELECT checkin_type, count(*) AS rows,
         count(*) FILTER (WHERE state = 'canceled') AS canceled,
         count(*) FILTER (WHERE state = 'ended' AND delay_at_checkout_in_minutes IS NOT NULL) AS timed,
         count(*) FILTER (WHERE state = 'ended' AND delay_at_checkout_in_minutes > 0) AS late
  FROM rentals GROUP BY checkin_type
  UNION ALL
  SELECT 'all', count(*),
         count(*) FILTER (WHERE state = 'canceled'),
         count(*) FILTER (WHERE state = 'ended' AND delay_at_checkout_in_minutes IS NOT NULL),
         count(*) FILTER (WHERE state = 'ended' AND delay_at_checkout_in_minutes > 0)
  FROM rentals)
SELECT checkin_type, CAST(rows AS BIGINT) AS rows, 100.0 * canceled / rows AS canceled_pct,
       CASE WHEN timed > 0 THEN 100.0 * late / timed END AS late_pct
FROM per
"""

RENTAL_DELAY_HISTOGRAM_SQL = """
WITH d AS (
  SELECT checkin_type, LEAST(CAST(floor((delay_at_checkout_in_minutes + 500) / 50) AS INTEGER), 19) AS bin
  FROM rentals WHERE delay_at_checkout_in_minutes BETWEEN -500 AND 500),
types AS (SELECT DISTINCT checkin_type FROM d),
bins AS (SELECT CAST(b AS INTEGER) AS bin FROM range(0, 20) r(b))
SELECT t.checkin_type, b.bin, CAST(-500 + 50 * b.bin AS DOUBLE) AS lower,
       CAST(-450 + 50 * b.bin AS DOUBLE) AS upper,
       CAST(count(d.bin) AS BIGINT) AS rows
FROM types t CROSS JOIN bins b LEFT JOIN d ON d.checkin_type = t.checkin_type AND d.bin = b.bin
GROUP BY t.checkin_type, b.bin
"""
