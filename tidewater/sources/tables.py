"""Parquet table loading.

Each job reads its input tables from one folder holding ``<name>.parquet``.
Columns are selected by the callers, so the scans read only what a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def table_version(spark: SparkSession, data_dir: str, name: str) -> int:
    """A number that changes when files of the table are added, removed or written anew."""
    files = read_table(spark, data_dir, name).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0] or 0
