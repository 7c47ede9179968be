"""Continuously maintained count tables: pick-ups per weekday-hour and late-return thresholds.

Both aggregate into a bounded key space (168 slots; check-in types x 50
threshold buckets), so the state never grows with the data or with time and
needs no watermark: a late row (a time from an earlier month arriving in a
later file) just adds to its slot whenever it comes. The state and progress
live in the checkpoint; every trigger rewrites the small sink table from the
state, so a restart neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.profile import exceedance_from_partials, exceedance_partials
from tidewater.plans.pickups import select_files, typed_pickups, with_slot
from tidewater.plans.rentals import DELAY, late_returns
from tidewater.session import scratch_path
from tidewater.streaming.files import run_to_end, snapshot_writer, start, table_stream

THRESHOLDS = (10, 490, 10)


def slot_count_stream(spark: SparkSession, data_dir: str, sink: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the weekday-hour pick-up count stream over the pickups files of ``data_dir``."""
    rows = with_slot(typed_pickups(select_files(table_stream(spark, data_dir, "pickups", max_files_per_trigger))))
    counts = rows.groupBy("weekday", "hour").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(snapshot_writer(sink))
    return start(writer, checkpoint, available_now)


def read_slot_counts(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select("weekday", "hour", "rows")


def pickup_slot_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty weekday-hour slots and their pick-ups, kept by a checkpointed stream.

    The stream drains every pickups file present now; a later call with the
    same sink and checkpoint would add only files that arrived since.
    """
    root = scratch_path(spark, "pickup-slot-stream")
    run_to_end(slot_count_stream(spark, data_dir, f"{root}/sink", f"{root}/checkpoint"))
    return read_slot_counts(spark, f"{root}/sink")


def delay_partial_stream(spark: SparkSession, data_dir: str, sink: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream of late-return counts per check-in type and exceeded-threshold count."""
    rentals = table_stream(spark, data_dir, "rentals", max_files_per_trigger)
    late = late_returns(rentals.select("checkin_type", F.col(DELAY).cast("double")))
    partial = exceedance_partials(late, DELAY, ["checkin_type"], *THRESHOLDS)
    writer = partial.writeStream.outputMode("complete").foreachBatch(snapshot_writer(sink))
    return start(writer, checkpoint, available_now)


def read_delay_thresholds(spark: SparkSession, sink: str) -> DataFrame:
    """The threshold table derived from the partial counts in ``sink``."""
    return exceedance_from_partials(spark.read.parquet(sink), ["checkin_type"], *THRESHOLDS)


def rental_delay_thresholds_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late returns above each threshold per check-in type, maintained by a checkpointed stream."""
    root = scratch_path(spark, "delay-threshold-stream")
    run_to_end(delay_partial_stream(spark, data_dir, f"{root}/sink", f"{root}/checkpoint"))
    return read_delay_thresholds(spark, f"{root}/sink")


# DuckDB statements of the final tables, for comparing with the batch definitions.
PICKUP_SLOT_COUNTS_STREAM_SQL = """
SELECT isodow(ts) - 1 AS weekday, hour(ts) AS hour, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT CAST(try_strptime(date_time, '%m/%d/%Y %H:%M:%S') AS TIMESTAMP) AS ts FROM pickups
      WHERE contains(source_file, 'raw') AND contains(source_file, '2026'))
WHERE ts IS NOT NULL
GROUP BY 1, 2
"""

RENTAL_DELAY_THRESHOLDS_STREAM_SQL = """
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
