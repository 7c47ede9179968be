"""Streaming jobs: stop and restart over arriving files, compared with brute-force counts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd

from tests.conftest import compare_with_sql
from tidewater.streaming import counts
from tidewater.streaming.files import run_to_end


def _drop(folder: str, name: str, pdf: pd.DataFrame) -> None:
    os.makedirs(folder, exist_ok=True)
    pdf.to_parquet(f"{folder}/{name}", index=False, coerce_timestamps="us")


def _pickups(rows):
    return pd.DataFrame(rows, columns=["date_time", "lat", "lon", "base", "source_file"])


def test_slot_counts_survive_restart(spark):
    root = tempfile.mkdtemp(prefix="slot-stream-")
    landing = f"{root}/in/pickups.parquet"
    f = "raw-data-apr2026.csv"
    _drop(landing, "a.parquet", _pickups([
        ("4/6/2026 0:11:00", 40.7, -73.9, "B1", f),       # Monday 00
        ("4/6/2026 0:59:59", 40.7, -73.9, "B1", f),       # Monday 00
        ("4/12/2026 23:00:00", 40.7, -73.9, "B2", f),     # Sunday 23
        ("not a time", 40.7, -73.9, "B2", f),             # unparsable: left out
    ]))
    _drop(landing, "b.parquet", _pickups([
        ("4/7/2026 13:30:00", 40.7, -73.9, "B1", "raw-data-apr2025.csv"),  # file not selected
        ("4/7/2026 13:30:00", 40.7, -73.9, "B1", f),
    ]))
    sink, ckpt = f"{root}/sink", f"{root}/ckpt"
    run_to_end(counts.slot_count_stream(spark, f"{root}/in", sink, ckpt, max_files_per_trigger=1))
    first = {(r.weekday, r.hour): r.rows for r in counts.read_slot_counts(spark, sink).collect()}
    assert first == {(0, 0): 2, (6, 23): 1, (1, 13): 1}
    # a later file holding a row of an earlier month, plus the same slot again
    _drop(landing, "c.parquet", _pickups([
        ("3/2/2026 0:05:00", 40.7, -73.9, "B3", "raw-data-may2026.csv"),   # Monday 00, late
        ("5/4/2026 13:00:00", 40.7, -73.9, "B3", "raw-data-may2026.csv"),  # Monday 13
    ]))
    run_to_end(counts.slot_count_stream(spark, f"{root}/in", sink, ckpt, max_files_per_trigger=1))
    run_to_end(counts.slot_count_stream(spark, f"{root}/in", sink, ckpt))  # nothing new: unchanged
    got = {(r.weekday, r.hour): r.rows for r in counts.read_slot_counts(spark, sink).collect()}
    assert got == {(0, 0): 3, (6, 23): 1, (1, 13): 1, (0, 13): 1}


def test_delay_thresholds_survive_restart(spark):
    root = tempfile.mkdtemp(prefix="delay-stream-")
    landing = f"{root}/in/rentals.parquet"
    cols = ["rental_id", "car_id", "checkin_type", "state", "delay_at_checkout_in_minutes",
            "previous_ended_rental_id", "time_delta_with_previous_rental_in_minutes"]
    batches = [
        [(1, 1, "mobile", "ended", 10.0, None, None), (2, 1, "mobile", "ended", 10.5, None, None),
         (3, 2, "connect", "ended", 500.0, None, None), (4, 2, "connect", "ended", None, None, None)],
        [(5, 3, "mobile", "ended", 501.0, None, None), (6, 3, "mobile", "canceled", 250.0, None, None),
         (7, 4, "mobile", "ended", -5.0, None, None), (8, 4, "connect", "ended", 0.1, None, None)],
    ]
    sink, ckpt = f"{root}/sink", f"{root}/ckpt"
    seen = []
    for i, rows in enumerate(batches):
        _drop(landing, f"part-{i}.parquet", pd.DataFrame(rows, columns=cols))
        seen += rows
        run_to_end(counts.delay_partial_stream(spark, f"{root}/in", sink, ckpt, max_files_per_trigger=1))
    got = {(r.checkin_type, r.threshold): (r.impacted, r.impacted_pct)
           for r in counts.read_delay_thresholds(spark, sink).collect()}
    late = [(r[2], r[4]) for r in seen if r[4] is not None and 0 < r[4] <= 500]
    expected = {}
    for t in ("mobile", "connect"):
        ds = [d for c, d in late if c == t]
        for thr in range(10, 500, 10):
            hit = sum(d > thr for d in ds)
            expected[(t, thr)] = (hit, round(100.0 * hit / len(ds), 4))
    assert got == expected


def test_small_files_share_a_trigger(spark):
    root = tempfile.mkdtemp(prefix="slot-files-")
    for i in range(6):
        _drop(f"{root}/in/pickups.parquet", f"{i}.parquet", _pickups([("4/6/2026 0:11:00", 40.7, -73.9, "B1", "raw-data-apr2026.csv")]))
    before = set(os.listdir(spark.conf.get("spark.checkpoint.dir")))
    assert [tuple(r) for r in counts.pickup_slot_counts_stream(spark, f"{root}/in").collect()] == [(0, 0, 6)]
    kept = spark.conf.get("spark.checkpoint.dir")
    made = next(x for x in os.listdir(kept) if x not in before and x.startswith("pickup-slot-stream"))
    assert len([x for x in os.listdir(f"{kept}/{made}/checkpoint/commits") if x.isdigit()]) == 1


def test_thresholds_stream_matches_sql(spark, small_dir):
    compare_with_sql(counts.rental_delay_thresholds_stream(spark, small_dir), small_dir,
                     counts.RENTAL_DELAY_THRESHOLDS_STREAM_SQL)
    compare_with_sql(counts.pickup_slot_counts_stream(spark, small_dir), small_dir,
                     counts.PICKUP_SLOT_COUNTS_STREAM_SQL)


def _request(i, body, minute):
    t = dt.datetime(2026, 4, 1, 8, minute)
    return (i, t, t + dt.timedelta(seconds=1), body)
