"""One job per corpus operator, over the tables of a folder.

Every function takes ``(spark, folder)``, reads whole tables and returns one
row per document, page or file record.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import decontamination, lexical_search, merge_automaton, mixing, ngram_join, periodic_runs, personal_data, pitman_yor, preference_ranking, quality_rules, sharding, token_files, warc
from ledgerloom.llm.storage import in_small_batches
from ledgerloom.sources.reader import read_table
from ledgerloom.sources.store import stored

TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

SHARDS = 16


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data and credentials in every document."""
    docs = read_table(spark, folder, "documents")
    scanned = stored(docs.select("doc_id", personal_data.scan().alias("found")), "personal-data")
    spans = personal_data.all_spans(personal_data.accepted_features(scanned))
    counts = [personal_data.number_of(kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    digest = F.sha2(personal_data.listed(F.col("found.base")), 256).alias("base_sha256")
    return scanned.select("doc_id", *counts, digest, personal_data.listed(spans).alias("spans"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Order all documents so that sources keep their target weights: the square
    root of their size, which lifts small sources."""
    return mixing.mix_sources(read_table(spark, folder, "documents").select("doc_id", "source"))


def host_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its own counts and by the record of its source."""
    docs = read_table(spark, folder, "documents")
    measured = stored(docs.select("doc_id", "source", quality_rules.statistics().alias("counts")), "text-counts")
    hosts = quality_rules.host_limits(measured, "source", "counts")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = quality_rules.judge(measured, hosts, "source", "counts")
    return judged.select("doc_id", *[f"counts.{c}" for c in counts], "base_failed", "kept")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark passages in every document."""
    docs = read_table(spark, folder, "documents")
    found = decontamination.contamination(docs, read_table(spark, folder, "benchmark"))
    return docs.select("doc_id", found.alias("found")).select(
        "doc_id",
        "found.n_words",
        decontamination.hit_words("found").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        decontamination.contaminated("found").alias("contaminated"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality; a quarter of the labels is held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, folder, "labels").where(~held_out)
    measured = stored(docs.select("doc_id", preference_ranking.measured().alias("features")), "text-features")
    scored = measured.select("doc_id", held_out.alias("held_out"), preference_ranking.score(measured, labels).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= preference_ranking.CUT).cast("int"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, folder, "documents").select("doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(docs, SHARDS, ties=["text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Store crawled pages as web archives that keep each payload once."""
    return warc.archive_pages(read_table(spark, folder, "pages"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents as token files; where each document lies in them.

    The tokenizer file is looked up in the folder named by ``TOKENIZER_DIR``.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_files.encode_corpus(in_small_batches(read_table(spark, folder, "documents")), path)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share three quarters of their five-word shingles."""
    return ngram_join.near_duplicates(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model; a seventh is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return pitman_yor.score_texts(read_table(spark, folder, "documents"), held_out).withColumnRenamed("id", "doc_id")


def documents_of_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    index = stored(lexical_search.build_index(in_small_batches(read_table(spark, folder, "documents"))), "posting-lists")
    return lexical_search.search(index, read_table(spark, folder, "benchmark"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document: token counts, and digests of the ids and of
    the decoded text.

    The tokenizer file is looked up in the folder named by ``TOKENIZER_DIR``.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    found = in_small_batches(read_table(spark, folder, "documents")).select("doc_id", merge_automaton.tokenized("text", path).alias("found"))
    ids = F.array_join(F.col("found.ids").cast("array<string>"), " ")
    return found.select("doc_id", F.size("found.ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("found.decoded", 256).alias("decoded_sha256"))


def repeated_phrases(docs: DataFrame) -> DataFrame:
    """Per document: how many runs of a repeated phrase it has, the one with most
    repeats, and digests of all runs and of the text with each phrase said once."""
    found = in_small_batches(docs).select("doc_id", periodic_runs.periodic_runs("text").alias("found"))
    most = F.array_max(F.transform("found.runs", lambda x: F.struct(x["length"] / x["period"], -x["start"], -x["period"], x["length"].alias("length"))))
    listed = F.array_join(F.transform("found.runs", lambda x: F.format_string("%d,%d,%d\n", x["start"], x["length"], x["period"])), "")
    return found.select("doc_id", F.size("found.runs").cast("long").alias("n_runs"), most.alias("most"), listed.alias("listed"), "found.collapsed").select(
        "doc_id",
        "n_runs",
        (-F.col("most.col2")).alias("start"),
        "most.length",
        (-F.col("most.col3")).alias("period"),
        F.expr("1000 * most.length div -most.col3").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
