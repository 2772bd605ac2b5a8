"""Tables and binary files that jobs keep on the cluster's shared storage."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.store import scratch_root

BATCH_BYTES = 4 << 20


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts`` as they are; from now on the session sends rows to Python a few
    megabytes at a time, so that workers hold few long texts at once."""
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return texts


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new folder name on shared storage, as a URI that tasks can open."""
    folder = scratch_root(spark, label)
    if folder.startswith("/"):
        return f"file://{folder}"
    return re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "file:///", folder))


def write_file(folder: str, name: str, content: bytes) -> None:
    """Write one file so that readers see it whole or not at all.

    A repeated task writes the same name again with the same content.
    """
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    part = f"{root}/.{name}.{id(content):x}.part"
    with files.open_output_stream(part, compression=None) as out:
        out.write(content)
    files.move(part, f"{root}/{name}")


def read_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """``path`` and ``content`` of each file that fits the pattern."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return found.select("path", "content")


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of Arrow batches, one after the other."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from batch.slice(start, 256).to_pylist()


def in_batches(found: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Pack tuples into Arrow batches of at most ``size`` rows."""
    held: list[tuple] = []
    for row in found:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(held: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(values, f.type) for values, f in zip(zip(*held, strict=True), schema, strict=True)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)
