"""Structured Streaming merges into keyed tables.

Each micro-batch is merged into a :class:`~ledgerloom.sources.keyed.KeyedTable` and
writes only the buckets of its keys.  The stream's checkpoint records what was
consumed, so a restart loses nothing; a batch that is replayed after a failure must
change nothing, which is up to the merge.  ``trigger(availableNow=True)`` drains what
has arrived and stops.

:func:`stream_merge` does so for landing files.  It compares ``loaded_at`` per key, so a
load split across micro-batches is not skipped, and keeps stored rows on ties.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.sources.incremental import merge_newer_than_stored
from ledgerloom.sources.keyed import Combine, KeyedTable


def read_files(spark: SparkSession, source_dir: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files that arrive in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def drain(stream: DataFrame, table: KeyedTable, combine: Combine, checkpoint: str, output_mode: str = "append", timeout_seconds: float | None = None) -> DataFrame:
    """Merge all that ``stream`` has into ``table`` and return the table's rows.

    Starting again with the same ``checkpoint`` resumes after the last micro-batch.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        table.merge(batch, combine)
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(merge).outputMode(output_mode)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
        raise TimeoutError("the stream did not end in time")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return table.read()


def stream_merge(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    table_root: str,
    checkpoint_location: str,
    keys: Sequence[str],
    ts: str = "loaded_at",
    stage: Callable[[DataFrame], DataFrame] | None = None,
    max_files_per_trigger: int | None = None,
    timeout_seconds: float | None = None,
) -> DataFrame:
    """Drain the Parquet files in ``source_dir`` into the table and return its rows."""

    def combine(stored: DataFrame | None, rows: DataFrame) -> DataFrame:
        return merge_newer_than_stored(stored, stage(rows) if stage is not None else rows, keys, ts)

    stream = read_files(spark, source_dir, schema, max_files_per_trigger)
    return drain(stream, KeyedTable(spark, table_root, keys), combine, checkpoint_location, timeout_seconds=timeout_seconds)
