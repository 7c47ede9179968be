"""File stream sources and sinks shared by the streaming jobs."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidewater.session import local_path
from tidewater.sources.tables import table_path

#: Size of the files that one trigger takes in.
BYTES_PER_TRIGGER = 8 << 30


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` in ``data_dir``.

    A table stored as a folder of files (the usual layout at scale) is
    streamed as that folder, so every file added to it later is picked up. A
    table stored as a single file is streamed from its parent folder with a
    file-name filter. The schema is taken from the files already present. Unless
    the number of files is given, a trigger takes files up to BYTES_PER_TRIGGER, so
    that many small files cost no trigger each.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    if "://" not in path or path.startswith("file:"):
        if not os.path.isdir(local_path(path)):
            return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def snapshot_writer(sink: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that replaces ``sink`` with each batch's full result.

    Used with the complete output mode: every trigger emits the whole (small,
    bounded) aggregate, so writing it again after a failed batch is harmless.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    return write


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start ``writer`` with its checkpoint; ``available_now`` drains what is there and stops."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its failure if it had one."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
