"""A training corpus from raw documents, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps;
``folder`` holds further tables, such as ``benchmark``.  ``run`` stores every
stage's result and gives it to the next.  All stages but the last keep the
columns of ``documents``; the last adds ``shard`` and ``slot``.

Documents must come from files: their places there tell rows apart.  So rows with equal
or null document ids are judged on their own, and columns of any name survive, but for
``shard`` and ``slot``, which the last stage replaces.  Null texts have no words and are
rejected by the quality rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm import decontamination, mixing, ngram_join, quality_rules, sharding
from ledgerloom.llm.storage import in_small_batches
from ledgerloom.operators.sizing import broadcast_if_bounded
from ledgerloom.sources.reader import read_table
from ledgerloom.sources.store import stored

SHARDS = 16


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that fail a hard rule, or a soft one clearly or on a host
    where many do."""
    counted = in_small_batches(docs).select(F.struct("*").alias("doc"), F.col("source").alias("host"), quality_rules.statistics().alias("counts"))
    measured = stored(counted, "text-counts")
    hosts = quality_rules.host_limits(measured, "host", "counts")
    return quality_rules.judge(measured, hosts, "host", "counts").where("kept").select("doc.*")


def numbered(docs: DataFrame) -> DataFrame:
    """``row, text, doc``: each document and a number of its own.

    That is its id, or, where the id is null or shared, a number below all ids that
    comes from the document's place in the files.
    """
    place = docs.select(F.struct("*").alias("doc"), "text", F.col("doc_id").alias("id"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    files = docs.select(F.col("_metadata.file_path").alias("file")).distinct()
    listed = stored(files.select("file", F.row_number().over(Window.orderBy("file")).cast("long").alias("number")), "files")
    shared = stored(docs.groupBy(F.col("doc_id").alias("shared")).count().where("count > 1 AND shared IS NOT NULL").select("shared"), "shared-ids")
    lowest = min(docs.agg(F.min("doc_id")).first()[0] or 0, 0)
    found = place.join(broadcast_if_bounded(listed), "file").join(broadcast_if_bounded(shared), F.col("id") == F.col("shared"), "left")
    own = F.when(F.col("shared").isNull() & F.col("id").isNotNull(), F.col("id"))
    return found.select(F.coalesce(own, F.lit(lowest) - F.shiftleft("number", 32) - F.col("place")).alias("row"), "text", "doc")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the lowest number of each group of near copies."""
    rows = numbered(in_small_batches(docs))
    groups = ngram_join.near_duplicates(rows, "row")
    copies = stored(groups.where("id <> component_id").select(F.col("id").alias("row")), "copies")
    return rows.join(broadcast_if_bounded(copies), "row", "left_anti").select("doc.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a benchmark's passages are a twentieth or more."""
    found = decontamination.contamination(in_small_batches(docs), read_table(spark, folder, "benchmark"))
    return docs.select(F.struct("*").alias("doc"), found.alias("found")).where(~decontamination.contaminated("found")).select("doc.*")


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put documents in an order that keeps the sources' target weights."""
    mixed = mixing.mix_sources(docs.select(F.struct("*").alias("doc"), "doc_id", "source"))
    return mixed.repartitionByRange("mix_position").sortWithinPartitions("mix_position").select("doc.*")


def assign_to_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Spread the documents over shards of equal size.

    The order in which the files hold the documents, which is the mixed one, is kept
    within each shard.
    """
    place = F.struct("_metadata.file_name", "_metadata.row_index").alias("mixed_place")
    placed = sharding.assign_shards(docs.select(F.struct("*").alias("doc"), "doc_id", place), SHARDS, ties=["mixed_place"])
    own = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return placed.repartitionByRange("shard", "mixed_place").sortWithinPartitions("shard", "mixed_place").select(*own, "shard", "slot")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_by_source),
    ("sharding", assign_to_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
