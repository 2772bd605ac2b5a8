"""Documents whose word n-grams overlap: an exact Jaccard join.

Two documents link when the Jaccard similarity of their sets of five-word
shingles is at least ``PERCENT``.  Linked documents then share at least that
part of either set, which gives the filters:

1. Shingles of a single document can't be shared.  A document with more than
   ``100 - PERCENT`` percent of such shingles has no link and is done.  This
   settles most documents before anything is compared.
2. For the others, prefix filtering: in any global order of shingles, linked
   documents share one of the first ``n - ceil(PERCENT * n / 100) + 1``.
   Candidates must share one under each of several orders: by rarity among
   different texts, and by two random ones.
   What follows the first shared shingle must also suffice for the similarity.
3. The pairs that pass all orders are verified on the whole sets.

Groups of copies aren't expanded into pairs.  Equal sets are one node.  Each
prefix shingle first pairs its documents with a few of them only: the one with
the smallest id and ``PIVOTS`` random ones.  Then only pairs across the components found so far are left to compare, and all of these
are.  So no link between components is lost, and a group of ``m`` near copies
costs about ``m`` comparisons per such document.

Shingles travel as packed arrays of hashes, sorted and cut into buckets; a
shingle that many documents hold is sent once per chunk of documents.  Chunks
follow the order of rows in the input, so pass a stored table.

A null or empty text has an empty set and no link.  A text of fewer than five
words has one shingle.  A null id is kept and is never a component's name
unless it is alone.  Repeated ids are one document with several texts: a link
of one is a link of all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from ledgerloom.llm.packing import numbers, sorted_numbers, squeeze, squeeze_sorted
from ledgerloom.llm.text import WORDS, mix, windows
from ledgerloom.operators.graph import components
from ledgerloom.sources.store import stored

WORDS_PER_SHINGLE = 5
PERCENT = 75
#: Random documents with which the others of a prefix shingle are compared first.
PIVOTS = 2
#: Bytes of text in a chunk of documents.
CHUNK_BYTES = 8_000_000
#: Stands for a null document id, and for "several documents of the chunk".
NO_ID, SEVERAL = (1 << 63) - 1, (1 << 32) - 1

PACKED = "key long, chunk long, hashes binary, docs binary, counts binary, marks binary, ids binary, sizes binary"
_PACKED = pa.schema([("key", pa.int64()), ("chunk", pa.int64()), *((x, pa.binary()) for x in ("hashes", "docs", "counts", "marks", "ids", "sizes"))])
SETS = "id long, n long, shingles array<long>, rare array<long>, second array<int>, third array<int>"
_SETS = pa.schema([("id", pa.int64()), ("n", pa.int64()), *((x, pa.list_(pa.int64())) for x in ("shingles", "rare")), *((x, pa.list_(pa.int32())) for x in ("second", "third"))])


def shingles(text: bytes) -> np.ndarray:
    """Distinct 48-bit shingle hashes, ascending."""
    words = WORDS.of(text.lower().split())
    return np.unique(windows(words, min(WORDS_PER_SHINGLE, len(words))) >> np.uint64(16)) if len(words) else words


def _pack(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), _PACKED, strict=True)], schema=_PACKED)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    ids, sets, size = [], [], 0
    for batch in batches:
        for k in range(batch.num_rows):
            text = batch.column(1)[k].as_py() or b""
            ids.append(batch.column(0)[k].as_py())
            sets.append(shingles(text))
            size += len(text)
            if size >= CHUNK_BYTES:
                yield ids, sets
                ids, sets, size = [], [], 0
    if ids:
        yield ids, sets


def _mark(found: np.ndarray) -> int:
    """A short mark that equal sets share."""
    return int(found.sum(dtype=np.uint64)) * 0x9E3779B97F4A7C15 >> 48 & 0xFFFF


def _send(buckets: int):
    """Tasks send each distinct shingle of a chunk to its bucket, and what they
    know themselves to the chunk's own key."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, (ids, sets) in enumerate(_chunks(batches)):
            chunk = part << 32 | number
            sizes = np.array([len(x) for x in sets], np.int64)
            hashes, docs = np.concatenate(sets), np.repeat(np.arange(len(ids), dtype=np.uint32), sizes)
            order = np.argsort(hashes)
            hashes, docs = hashes[order], docs[order]
            distinct, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            several = np.repeat(counts > 1, counts)
            own = np.array([NO_ID if x is None else x for x in ids], np.int64)
            yield _pack([(-1 - chunk, chunk, squeeze_sorted(hashes[several]), squeeze(docs[several]), None, None, own.tobytes(), sizes.tobytes())])
            holder = np.where(counts > 1, SEVERAL, docs[first]).astype(np.uint32)
            marks = np.array([_mark(x) for x in sets], np.uint16)[docs[first]]
            edges = np.searchsorted(distinct >> np.uint64(16), (np.arange(1, buckets, dtype=np.uint64) << np.uint64(32)) // np.uint64(buckets))
            parts = [np.split(x, edges) for x in (distinct, holder, counts.astype(np.uint32), marks)]
            sent = [(k, chunk, squeeze_sorted(h), squeeze(d), squeeze(c), squeeze(m, 2), None, None) for k, (h, d, c, m) in enumerate(zip(*parts, strict=True)) if len(h)]
            if sent:
                yield _pack(sent)

    return send


def _answer(table: pa.Table) -> pa.Table:
    """A bucket tells each chunk which of its shingles are shared, and how common
    they are: the number of different sets, as far as marks tell, so that many
    copies of one text don't make its shingles common.  What chunks know
    themselves passes through."""
    if table.column("key")[0].as_py() < 0:
        return table
    rows = table.select(["chunk", "hashes", "docs", "counts", "marks"]).to_pylist()
    hashes = np.concatenate([sorted_numbers(r["hashes"]) for r in rows])
    counts = np.concatenate([numbers(r["counts"]) for r in rows])
    marks = np.concatenate([numbers(r["marks"], 2) for r in rows])
    _, place = np.unique(hashes, return_inverse=True)
    total = np.bincount(place, weights=counts)[place]
    common = np.bincount(np.unique(place << 16 | marks) >> 16).astype(np.uint32)[place]
    out, at = [], 0
    for r in rows:
        docs = numbers(r["docs"])
        own = slice(at, at := at + len(docs))
        shared = total[own] > 1
        if shared.any():
            out.append((0, r["chunk"], squeeze_sorted(hashes[own][shared]), squeeze(docs[shared]), squeeze(common[own][shared]), None, None, None))
    return pa.Table.from_batches([_pack(out)] if out else [], schema=_PACKED)


def _sets(table: pa.Table) -> pa.Table:
    """Put a chunk's answers together: one row per document, with shingles only
    where it may have a link."""
    rows = table.to_pylist()
    known = next(r for r in rows if r["ids"] is not None)
    ids, sizes = np.frombuffer(known["ids"], np.int64), np.frombuffer(known["sizes"], np.int64)
    told = [(sorted_numbers(r["hashes"]), numbers(r["docs"]), numbers(r["counts"])) for r in rows if r["ids"] is None]
    told = [np.concatenate(x) for x in zip(*told, strict=True)] if told else [np.zeros(0, np.int64)] * 3
    several = told[1] == SEVERAL
    names, order = told[0][several], np.argsort(told[0][several])
    hashes, docs = sorted_numbers(known["hashes"]), numbers(known["docs"])
    counts = told[2][several][order][np.searchsorted(names[order], hashes)] if len(hashes) else told[2][:0]
    hashes, docs, counts = (np.concatenate([a, b[~several]]) for a, b in zip((hashes, docs, counts), told, strict=True))
    order = np.lexsort((hashes, docs))
    hashes, counts, docs = hashes[order], counts[order], docs[order]
    edges = np.searchsorted(docs, np.arange(len(ids) + 1))
    out: list[list] = [[] for _ in _SETS]
    for k, (name, n) in enumerate(zip(ids.tolist(), sizes.tolist(), strict=True)):
        own, rarity = hashes[edges[k] : edges[k + 1]], counts[edges[k] : edges[k + 1]]
        row = [None] * 4
        if n and 100 * len(own) >= PERCENT * n:
            prefix = n - -(-PERCENT * n // 100) + 1 - (n - len(own))
            rare = own[np.lexsort((own, rarity))[:prefix]]
            others = (np.sort(mix(own.view(np.uint64), seed))[:prefix].astype(np.uint32).view(np.int32) for seed in (1, 2))
            row = [own.tolist(), rare.tolist(), *(x.tolist() for x in others)]
        for column, value in zip(out, (name, n, *row), strict=True):
            column.append(value)
    return pa.Table.from_arrays([pa.array(x, f.type) for x, f in zip(out, _SETS, strict=True)], schema=_SETS)


def shingle_sets(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """``SETS`` for all documents; ``shingles`` holds the shared ones."""
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    read = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    sent = read.mapInArrow(_send(buckets), PACKED)
    told = sent.groupBy("key").applyInArrow(_answer, PACKED)
    return told.groupBy("chunk").applyInArrow(_sets, SETS)


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` that pass the other orders and the exact test."""
    side = lambda x: sets.select(*[F.col(c).alias(f"{c}_{x}") for c in ("id", "n", "shingles", "second", "third")])
    joined = pairs.join(side("a"), F.col("a") == F.col("id_a")).join(side("b"), F.col("b") == F.col("id_b"))
    filtered = joined.where(F.arrays_overlap("second_a", "second_b") & F.arrays_overlap("third_a", "third_b"))
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return filtered.where(100 * shared >= PERCENT * (F.col("n_a") + F.col("n_b") - shared)).select("a", "b")


def _fits(n: str, m: str) -> Column:
    """Whether sets of these sizes can reach the similarity."""
    return (100 * F.col(n) >= PERCENT * F.col(m)) & (100 * F.col(m) >= PERCENT * F.col(n))


def _reach() -> Column:
    """Whether sets of ``n`` and ``m`` shingles can be similar enough if the
    first one that they share leaves ``room`` and ``space``."""
    return (100 + PERCENT) * F.least("room", "space") >= PERCENT * (F.col("n") + F.col("m"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_shingles, component_id`` for every document; the component is the
    smallest id that can be reached by links."""
    sets = stored(shingle_sets(docs, id_col, text), "shingle-sets")
    own = F.when(F.size("shingles") < F.col("n"), F.col("id"))  # with a shingle of its own, a set equals no other
    content = F.struct("n", own, F.xxhash64("shingles"), F.xxhash64(F.lit(1), "shingles"))
    alike = sets.where("shingles IS NOT NULL").select("id", content.alias("content"))
    firsts = alike.groupBy("content").agg(F.min("id").alias("first"))
    members = stored(alike.join(firsts, "content").select("id", "first").distinct(), "equal-sets")
    nodes = stored(sets.where("shingles IS NOT NULL").join(members.where("id = first").select("id"), "id", "left_semi"), "distinct-sets")

    room = (F.size("shingles") - F.col("at")).alias("room")  # shared shingles from this one on
    held = nodes.select("id", "n", "shingles", F.posexplode("rare").alias("at", "shingle")).select("id", "n", "shingle", room)
    pivots = [F.min(F.struct(F.xxhash64("id", F.lit(k)) if k else F.lit(0), "id", "n")) for k in range(PIVOTS + 1)]
    chosen = held.groupBy("shingle").agg(F.array_distinct(F.transform(F.array(*pivots), lambda p: F.struct(p["id"].alias("b"), p["n"].alias("m")))).alias("pivots"), F.count("*").alias("holders"))
    stars = held.join(chosen.where("holders > 1"), "shingle").select("id", "n", F.inline("pivots")).where((F.col("id") != F.col("b")) & _fits("n", "m"))
    stars = stars.select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b")).distinct()
    links = stored(linked(stars, nodes), "star-links")
    found = components(links.union(members.where("id > first").select("id", "first")))

    label = F.coalesce("component", "id").alias("component")
    placed = stored(held.join(found, "id", "left").select("shingle", "id", "n", "room", label), "held-shingles")
    split = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
    mixed = placed.join(split, "shingle", "left_semi")
    groups = mixed.groupBy("shingle", "component").agg(F.min("n").alias("n"), F.max("room").alias("room"))
    others = groups.select("shingle", F.col("component").alias("other"), F.col("n").alias("m"), F.col("room").alias("space"))
    both = ["shingle", "component", "other"]
    across = groups.join(others, "shingle").where((F.col("component") < F.col("other")) & _reach()).select(*both, "m", "space")
    left = across.join(mixed, ["shingle", "component"]).where(_reach()).select(*both, F.col("id").alias("a"), "n", "room")
    right = mixed.select("shingle", F.col("component").alias("other"), F.col("id").alias("b"), F.col("n").alias("m"), F.col("room").alias("space"))
    rest = left.join(right, ["shingle", "other"]).where(_fits("n", "m") & _reach()).select("a", "b").distinct()
    more = stored(linked(rest, nodes), "cross-links")
    if not more.isEmpty():
        found = components(more.union(found.select("id", "component").where("id > component")))
    named = sets.select("id", "n").join(found, "id", "left").select("id", "n", label)
    real = lambda c: F.when(F.col(c) != NO_ID, F.col(c))
    return named.select(real("id").alias("id"), F.col("n").alias("n_shingles"), real("component").alias("component_id"))
