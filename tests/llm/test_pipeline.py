"""The corpus pipeline on documents with odd ids and columns."""

from __future__ import annotations

import random

import corpus_pipeline


def made_up(seed: int, n: int = 80) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdefghij", k=6)) for _ in range(n))


A, B, C, D = map(made_up, range(4))
COLUMNS = "doc_id long, text string, source string, mixed_place string, mix_block string, mix_position int, doc string, row int"


def written(spark, folder, rows, benchmark=((1, None),)):
    full = [(*row, "kept", "kept", 5, "kept", 6) for row in rows]
    spark.createDataFrame(full, COLUMNS).repartition(2).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(benchmark), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_one_document_of_each_group_stays_whatever_its_id(spark, tmp_dir):
    rows = [(7, A, "s"), (7, B, "s"), (3, A, "t"), (12, B, "t"), (None, C, None), (None, C + " more", "s"), (5, D, "s"), (5, D, "s")]
    rows += [(20, None, "s"), (21, "", "s"), (22, "too few words", "s")]
    found = corpus_pipeline.run(spark, written(spark, tmp_dir, rows))
    assert found.columns == [*[x.split()[0] for x in COLUMNS.split(", ")], "shard", "slot"]
    kept = found.collect()
    assert sorted(r.text.removesuffix(" more") for r in kept) == sorted([A, B, C, D])
    assert {(r.mixed_place, r.mix_block, r.mix_position, r.doc, r.row) for r in kept} == {("kept", "kept", 5, "kept", 6)}
    assert len({r.shard for r in kept}) == 4


def test_drops_benchmark_passages(spark, tmp_dir):
    passage = " ".join(B.split()[10:40])
    found = corpus_pipeline.run(spark, written(spark, tmp_dir, [(1, A, "s"), (2, B, "s")], [(1, passage)]))
    assert [r.doc_id for r in found.collect()] == [1]


def test_no_documents(spark, tmp_dir):
    assert corpus_pipeline.run(spark, written(spark, tmp_dir, [])).count() == 0
