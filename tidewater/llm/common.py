"""Helpers shared by the corpus operators: words, stored intermediate tables, stable samples."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import scratch_path

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Rows sent to Python at a time while a table is stored or counted; whole texts of more rows fill an executor's memory.
STORED_BATCH_ROWS = 1000


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes: what lies between spaces, tabs and line ends."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def text_blocks(texts: list[str | None], chars: int = 2_000_000) -> Iterator[list[str | None]]:
    """Successive texts in lists of about ``chars`` characters, so what is made of them stays small."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= chars:
            yield texts[start:i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield texts[start:]


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Hold a session setting at ``value`` inside the block."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def released_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of each query inside the block as soon as the query ends."""
    return _setting(spark, _CLEANUP, "true")


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Send few rows to Python at a time in the queries inside the block."""
    return _setting(spark, _BATCH_ROWS, str(STORED_BATCH_ROWS))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The table cuts the lineage, so an executor lost later costs a re-read and
    not a new computation, and the shuffle files behind it are released.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    with released_shuffles(spark), small_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stable_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``, chosen by the hash of ``key``: the same ones on every run."""
    return df.orderBy(F.xxhash64(key), key).limit(rows)
