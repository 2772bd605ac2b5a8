"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from ledgerloom.llm import lexical_search
from ledgerloom.sources.store import stored

DOCS = "doc_id long, text string, item_id string, score double"
ITEMS = "item_id long, text string, doc_id string"


def counted(text):
    return Counter(re.findall(r"[^\x00-/:-@\[-`{-\x7f]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or "")))


def best(docs, items, limit):
    bags = [(doc, counted(text)) for doc, text in docs if counted(text)]
    words, n = sum(sum(bag.values()) for _, bag in bags), len(bags)
    queries: dict = {}
    for item, text in set(items):
        queries[item] = queries.get(item, Counter()) + counted(text)
    found = []
    for item, query in queries.items():
        scored = []
        for doc, bag in bags:
            m, score = 100 - 75 + 75 * sum(bag.values()) * n // words, 0
            for term in query.keys() & bag.keys():
                holders = sum(term in other for _, other in bags)
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holders + 1)))
                score += query[term] * weight * (10**9 * bag[term] // (1000 * bag[term] + 8 * m))
            if score:
                scored.append((-score, -1 if doc is None else doc))
        found += [(item, rank, None if doc < 0 else doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:limit], 1)]
    return found


def by_item(rows):
    return sorted(rows, key=lambda x: (x[0] is None, x[0], x[1]))


def searched(spark, docs, items, limit=10):
    index = stored(lexical_search.build_index(spark.createDataFrame([(*x, "", 0.5) for x in docs], DOCS).repartition(3)), "index")
    return by_item(map(tuple, lexical_search.search(index, spark.createDataFrame([(*x, "") for x in items], ITEMS), limit).collect()))


def test_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "WIDTH", 4)
    chance = random.Random(7)
    words = [f"w{k}" for k in range(40)] + ["Été", "ÉTÉ", "x1", "X1"]
    text = lambda most: " ".join(words[int(len(words) * chance.random() ** 3)] + chance.choice(["", ".", "-"]) for _ in range(chance.randint(0, most)))
    docs = [(k, text(60)) for k in range(300)] + [(1000 + k, "copy of w39 w38") for k in range(40)] + [(900, None), (901, ""), (902, "w1 " * 5000)]
    items = [(k, text(12)) for k in range(25)] + [(50, None), (51, "w39 w39 copy"), (51, "w38"), (51, "w38"), (None, "w1"), (52, "?!")]
    assert searched(spark, docs, items) == by_item(best(docs, items, 10))


def test_documents_without_an_id_come_first_among_equals(spark):
    docs = [(3, "same words"), (None, "same words"), (3, "same words"), (4, "others")]
    assert [x[2] for x in searched(spark, docs, [(1, "words")])] == [None, 3, 3]


def test_empty_tables(spark):
    assert searched(spark, [], [(1, "a")]) == searched(spark, [(1, "a")], []) == searched(spark, [(1, None)], [(1, "a")]) == []
