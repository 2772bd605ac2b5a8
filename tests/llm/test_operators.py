"""Corpus operators on small tables with odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import decontamination, ngram_join, pitman_yor, quality_rules, sharding, warc

SCHEMA = "doc_id long, text string, source string, shard string"
BASE = [f"w{i}" for i in range(60)]
ROWS = [
    (1, " ".join(BASE), "a", "x"),
    (2, " ".join(BASE).upper(), "a", "x"),
    (3, " ".join([*BASE[:-1], "other"]), None, None),
    (4, " ".join(BASE[30:]), "b", "x"),
    (5, None, "b", "x"),
    (6, "", "b", "x"),
    (7, "two words", "b", "x"),
    (8, "Two  words", "b", "x"),
    (None, "long " * 30_000, "b", "x"),
]


@pytest.fixture(scope="module")
def docs(spark, scratch):
    spark.createDataFrame(ROWS, SCHEMA).write.mode("overwrite").parquet(f"{scratch}/odd-docs")
    return spark.read.parquet(f"{scratch}/odd-docs")


def test_near_duplicates(docs):
    found = {r.id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert found == {1: (56, 1), 2: (56, 1), 3: (56, 1), 4: (26, 4), 5: (0, 5), 6: (0, 6), 7: (1, 7), 8: (1, 7), None: (1, None)}


def test_shards_are_equal_and_replace_clashing_columns(docs):
    rows = sharding.assign_shards(docs, 4, ties=["text"]).collect()
    assert len(rows) == len(ROWS)
    sizes = [sorted(r.slot for r in rows if r.shard == s) for s in range(4)]
    assert sorted(map(len, sizes)) == [2, 2, 2, 3] and all(x == list(range(len(x))) for x in sizes)
    assert sharding.assign_shards(docs.limit(0), 4).count() == 0


def test_quality_statistics_of_odd_rows(docs):
    counts = {r.doc_id: r.c.n_words for r in docs.select("doc_id", quality_rules.statistics().alias("c")).collect()}
    assert counts[5] == counts[6] == 0 and counts[None] == 30_000


def test_clear_failures_cost_a_place_on_any_host_and_slight_ones_on_bad_hosts(spark):
    # Counts are made up for the test: 100 words, of which some are symbols.
    symbols = {"clean": [0] * 98 + [11, 40], "bad": [12] * 98 + [0, 11]}
    rows = [(host, k, (100, 500, n, 0, 0, 5)) for host, found in symbols.items() for k, n in enumerate(found)]
    measured = spark.createDataFrame(rows, "host string, k int, counts struct<" + ", ".join(f"{x}: long" for x in quality_rules.FIELDS) + ">")
    judged = quality_rules.judge(measured, quality_rules.host_limits(measured, "host", "counts"), "host", "counts")
    kept = {(r.host, r.k): r.kept for r in judged.where("k > 97").collect()}
    assert kept == {("clean", 98): True, ("clean", 99): False, ("bad", 98): True, ("bad", 99): False}


def test_contamination(spark, docs):
    benchmark = spark.createDataFrame([(1, " ".join(BASE[40:55])), (2, None), (None, "two words")], "item_id long, text string")
    found = docs.select("doc_id", decontamination.contamination(docs, benchmark).alias("f")).select("doc_id", decontamination.hit_words("f").alias("n"), "f.items")
    rows = {r.doc_id: (r.n, r["items"]) for r in found.collect()}
    assert rows[1] == rows[4] == (15, ["1"]) and rows[7] == (2, ["null"]) and rows[5] == (0, [])


def test_model_beats_word_frequencies_on_held_out_text(docs):
    rows = {r.id: r for r in pitman_yor.score_texts(docs, F.col("doc_id") == 3).collect()}
    assert len(rows) == len(ROWS) and rows[3].held_out and rows[5].n_tokens == 1
    assert rows[3].score > rows[3].base_score


def test_unseen_strings_are_less_likely_than_known_words(spark):
    # All texts are made up for the test.
    texts = [(1, " ".join(BASE)), (2, " ".join(BASE[::2])), (3, " ".join(BASE[1::2])), (4, " ".join(f"x{i}" for i in range(30)))]
    rows = {r.id: r.score for r in pitman_yor.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") > 2).collect()}
    assert rows[4] < rows[3]


def test_each_preceding_word_is_a_context_of_its_own(spark):
    # All texts are made up for the test.
    texts = [*[(k, ("northern lights", "southern winds")[k % 2]) for k in range(10)], (10, "northern lights"), (11, "northern winds")]
    rows = {r.id: r.score for r in pitman_yor.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") > 9).collect()}
    assert rows[10] > rows[11] + 0.3


def test_pairs_take_few_bytes_and_any_number_of_blocks(spark, monkeypatch):
    # The words are made up for the test.
    words = [f"w{k}" for k in random.Random(1).choices(range(300), k=60_000)]
    docs = spark.createDataFrame([(k, " ".join(words[k * 600 : k * 600 + 600])) for k in range(100)], "doc_id long, text string").coalesce(2)
    written, store = [], pitman_yor.stored

    def keep_size(df, label):
        found = store(df, label)
        files = found.select("_metadata.file_path", "_metadata.file_size").distinct()
        written.append(files.agg(F.sum("file_size")).first()[0] or 0)
        return found

    monkeypatch.setattr(pitman_yor, "stored", keep_size)
    scores = {r.id: r.score for r in pitman_yor.score_texts(docs, F.col("doc_id") % 7 == 2).collect()}
    assert sum(written) < 6 * len(words)
    monkeypatch.setattr(pitman_yor, "stored", store)
    monkeypatch.setattr(pitman_yor, "BLOCK_TOKENS", 8_000)
    assert scores == {r.id: r.score for r in pitman_yor.score_texts(docs, F.col("doc_id") % 7 == 2).collect()}


def test_shingles_travel_in_few_bytes(spark):
    # The words are made up for the test.
    texts = [(k, " ".join(f"w{k * 300 + i}" for i in range(300))) for k in range(100)]
    sent = spark.createDataFrame(texts, "id long, text string").select("id", F.col("text").cast("binary")).coalesce(1).mapInArrow(ngram_join._send(4), ngram_join.PACKED)
    size = sum((F.coalesce(F.length(x), F.lit(0)) for x in ("hashes", "docs", "counts", "marks")), F.lit(0))
    assert sent.agg(F.sum(size)).first()[0] < 10 * 100 * 296


def test_archives_keep_each_payload_once(spark):
    pages = spark.createDataFrame([(3, "u3", "<p>é"), (1, None, "<p>é"), (2, "u 2", None), (4, "u4", "")], "page_id long, url string, html string")
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.archive_pages(pages).collect()}
    assert found == {1: (5, "response", None), 3: (5, "revisit", 1), 2: (0, "response", None), 4: (0, "revisit", 2)}
