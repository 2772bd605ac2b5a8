"""Runs of repeated phrases against trying every period."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerloom.llm import periodic_runs


def every_run(words):
    found = set()
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                part = words[start:end]
                smaller = any(part[q:] == part[:-q] for q in range(1, period))
                if len(part) >= max(24, 3 * period) and not smaller:
                    found.add((start, len(part), period))
                start = end - period + 1
    return sorted(found, key=lambda x: (x[0], x[2]))


def made_up(chance):
    """Phrases repeated and cut off, copies of earlier parts, and loose words."""
    words: list[str] = []
    for _ in range(chance.randint(0, 6)):
        letters = chance.choice(["ab", "abcdefgh"])
        phrase = chance.choices(letters, k=chance.randint(1, 14))
        first = chance.randrange(len(words) + 1)
        words += chance.choice([(phrase * 60)[: chance.randint(1, 60)], words[first : first + 30], phrase])
    return words


def test_finds_every_run(spark):
    chance = random.Random(11)
    texts = [made_up(chance) for _ in range(1500)]
    rows = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(texts)], "k int, text string")
    found = {r.k: r.found for r in rows.select("k", periodic_runs.periodic_runs("text").alias("found")).collect()}
    assert sum(len(x.runs) for x in found.values()) > 500
    for k, words in enumerate(texts):
        runs = every_run(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(x) for x in found[k].runs] == runs
        assert found[k].collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_odd_texts(spark):
    texts = [None, "", " \t\n", "one word", "na " * 23, "na " * 24, "la\n" * 50_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string").select("k", periodic_runs.periodic_runs(F.col("text")).alias("x"))
    found = {r.k: ([tuple(y) for y in r.x.runs], r.x.collapsed) for r in rows.collect()}
    assert [found[k] for k in range(4)] == [([], ""), ([], ""), ([], ""), ([], "one word")]
    assert found[4] == ([], " ".join(["na"] * 23))
    assert found[5] == ([(0, 24, 1)], "na") and found[6] == ([(0, 50_000, 1)], "la")
    assert rows.limit(0).count() == 0
