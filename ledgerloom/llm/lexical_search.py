"""Ranked search for words: the best documents of each query, exactly.

The index holds posting lists by chunk: the documents of a chunk that hold a term,
and how often.  A document's score adds up what each term of the query is worth in
it: more for rare terms, for repeated ones and in short documents.

A search goes through a chunk's documents best first.  Each posting list of a query
has a sparse table that tells the greatest worth within any interval in two lookups.
The sum of these over all terms bounds every score in the interval.  The interval with
the highest bound is split at the document where a single term is worth most: this
document is scored, and both sides go on with bounds of their own.  The search ends
when no bound reaches the scores found.  Many intervals are split at once.

Null texts and texts without terms are not found and don't count; queries without terms
find nothing.  A null document id sorts first among equal scores.  Rows with equal document
ids are found on their own.  Query rows with one id, or none, are one query of all
their terms; exact repeats count once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from ledgerloom.sources.store import stored

#: Words in a chunk of documents, and queries that search a chunk in one task.
CHUNK_WORDS, QUERIES = 2_000_000, 500
#: Intervals split at once.
WIDTH = 128
NO_ID = -(1 << 63)

#: A row without a term lists the chunk's documents and their lengths.
INDEX = "chunk long, term binary, holders long, words long, docs binary, counts binary"
_INDEX = pa.schema([("chunk", pa.int64()), ("term", pa.binary()), ("holders", pa.int64()), ("words", pa.int64()), ("docs", pa.binary()), ("counts", pa.binary())])
FOUND = "item_id long, doc_id long, score long"
_FOUND = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])

#: Only letters and digits of ASCII, in lower case, and all bytes of other characters are kept.
_KEPT = bytes(x if chr(x).isalnum() or x > 127 else 32 for x in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8."""
    return (text or b"").translate(_KEPT).split()


class _Numbers(dict):
    """Numbers terms in the order in which they come."""

    def __missing__(self, term: bytes) -> int:
        self[term] = len(self)
        return len(self) - 1


def _cut(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between each two edges."""
    offsets = (edges * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _posting_lists(chunk: int, numbers: _Numbers, ids: list[int], texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """A chunk's documents in the order of their ids, and the lists of its terms."""
    names, sizes = np.array(ids, np.int64), np.array([len(x) for x in texts], np.int64)
    order = np.argsort(names, kind="stable")
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    found, counts = np.unique(np.concatenate(texts) * len(ids) + np.repeat(place, sizes), return_counts=True)
    term, doc = np.divmod(found, len(ids))
    edges = np.searchsorted(term, np.arange(len(numbers) + 1))
    head = [[chunk], [None], [len(ids)], [int(sizes.sum())], [names[order].tobytes()], [sizes[order].tobytes()]]
    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(head, _INDEX, strict=True)], schema=_INDEX)
    holders = np.diff(edges)
    columns = [np.full(len(numbers), chunk), pa.array(numbers, pa.binary()), holders, np.zeros_like(holders)]
    lists = [_cut(doc.astype(np.int32), edges), _cut(counts.astype(np.int32), edges)]
    yield pa.RecordBatch.from_arrays([*(x if isinstance(x, pa.Array) else pa.array(x) for x in columns), *lists], schema=_INDEX)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = TaskContext.get().partitionId() << 32
    numbers, ids, texts, size = _Numbers(), [], [], 0
    for batch in batches:
        for k in range(batch.num_rows):
            words = terms(batch.column(1)[k].as_py())
            if words:
                ids.append(batch.column(0)[k].as_py())
                texts.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                size += len(words)
            if size >= CHUNK_WORDS:
                yield from _posting_lists(chunk, numbers, ids, texts)
                numbers, ids, texts, size, chunk = _Numbers(), [], [], 0, chunk + 1
    if ids:
        yield from _posting_lists(chunk, numbers, ids, texts)


def build_index(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``INDEX`` of all documents."""
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)), F.col(text).cast("binary")).mapInArrow(_index, INDEX)


class Postings:
    """The posting lists of a chunk with the range maxima of their worth."""

    def __init__(self, docs: list[np.ndarray], worth: list[np.ndarray], documents: int) -> None:
        self.documents = documents
        self.edges = np.cumsum([0, *map(len, docs)])
        self.docs, flat = np.concatenate(docs).astype(np.int64), np.concatenate(worth)
        self.keys = np.repeat(np.arange(len(docs)), np.diff(self.edges)) * documents + self.docs
        self.worth = np.append(flat, 0)
        #: Postings by worth; a rank tells both the greatest worth and where it is.
        self.ranked = np.append(np.argsort(flat, kind="stable"), len(flat))
        ranks = np.empty(len(flat), np.int32)
        ranks[self.ranked[:-1]] = np.arange(len(flat), dtype=np.int32)
        levels = int(np.diff(self.edges).max()).bit_length()
        self.table = np.zeros((levels, len(flat)), np.int32)
        self.table[0] = ranks
        for k in range(1, levels):
            half, width = 1 << k - 1, len(flat) - (1 << k) + 1
            np.maximum(self.table[k - 1, :width], self.table[k - 1, half : half + width], out=self.table[k, :width])
        self.level = np.array([max(0, n.bit_length() - 1) for n in range(int(np.diff(self.edges).max()) + 1)], np.int32)

    def greatest(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The rank of the worthiest posting of each interval, -1 if it is empty."""
        level = self.level[end - first]
        last = np.maximum(end - (1 << level), 0)
        ranks = np.maximum(self.table[level, np.minimum(first, len(self.docs) - 1)], self.table[level, last])
        return np.where(end > first, ranks, -1)

    def search(self, lists: np.ndarray, repeats: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """The best documents for the terms with these lists, and their scores."""
        first, end, low = self.edges[lists][None], self.edges[lists + 1][None], np.zeros(1, np.int64)
        best = self.greatest(first, end)
        bound = self.worth[self.ranked[best]] @ repeats
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while len(bound):
            now = np.argpartition(-bound, WIDTH)[:WIDTH] if len(bound) > WIDTH else np.arange(len(bound))
            a, b, postings = first[now], end[now], self.ranked[best[now]]
            top = np.argmax(self.worth[postings] * repeats, axis=1)
            split = self.docs[postings[np.arange(len(now)), top]]
            at = np.searchsorted(self.keys, lists * self.documents + split[:, None])
            holds = at < b
            holds &= self.docs[np.minimum(at, len(self.docs) - 1)] == split[:, None]
            docs = np.concatenate([docs, split])
            scores = np.concatenate([scores, np.where(holds, self.worth[at], 0) @ repeats])
            order = np.lexsort((docs, -scores))[:limit]
            docs, scores = docs[order], scores[order]

            new_first, new_end = np.concatenate([a, at + holds]), np.concatenate([at, b])
            new_best = self.greatest(new_first, new_end)
            rest = np.ones(len(bound), bool)
            rest[now] = False
            bound = np.concatenate([bound[rest], self.worth[self.ranked[new_best]] @ repeats])
            low = np.concatenate([low[rest], low[now], split + 1])
            least, last = (scores[-1], docs[-1]) if len(scores) == limit else (0, -1)
            open_ = (bound > least) | (bound == least) & (low < last)
            first, end, best = (np.concatenate([x[rest], y])[open_] for x, y in ((first, new_first), (end, new_end), (best, new_best)))
            bound, low = bound[open_], low[open_]
        return docs[scores > 0], scores[scores > 0]


def _searcher(documents: int, words: int, limit: int) -> Callable[[pa.Table], pa.Table]:
    def search(table: pa.Table) -> pa.Table:
        lists = table.filter(table.column("term").is_valid())
        whole = table.filter(table.column("term").is_null())
        if not len(lists) or not len(whole):
            return _FOUND.empty_table()
        head = whole.to_pylist()[0]
        names, sizes = np.frombuffer(head["docs"], np.int64), np.frombuffer(head["counts"], np.int64)
        length = 25 + 75 * sizes * documents // words
        docs, worth = [], []
        for weight, held, counts in zip(*(lists.column(x).to_pylist() for x in ("weight", "docs", "counts")), strict=True):
            docs.append(np.frombuffer(held, np.int32))
            n = np.frombuffer(counts, np.int32).astype(np.int64)
            worth.append(weight * (1_000_000_000 * n // (1000 * n + 8 * length[docs[-1]])))
        postings, number = Postings(docs, worth, len(names)), {x: k for k, x in enumerate(lists.column("term").to_pylist())}
        out = []
        for query in head["queries"]:
            known = [(number[x["term"]], x["repeats"]) for x in query["terms"] if x["term"] in number]
            if known:
                best, scores = postings.search(*np.array(known, np.int64).T, limit)
                out += [(query["item_id"], None if name == NO_ID else name, score) for name, score in zip(names[best].tolist(), scores.tolist(), strict=True)]
        return pa.Table.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out, strict=True) if out else ((),) * 3, _FOUND, strict=True)], schema=_FOUND)

    return search


def search(index: DataFrame, items: DataFrame, limit: int = 10, id_col: str = "item_id", text: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``limit`` best documents of each query.

    ``index`` is a stored ``build_index``.
    """
    spark = index.sparkSession
    documents, words = index.where("term IS NULL").agg(F.sum("holders"), F.sum("words")).first()
    cut = F.arrow_udf(lambda texts: pa.array([terms(x) for x in texts.to_pylist()], pa.list_(pa.binary())), "array<binary>")
    asked = items.select(F.col(id_col).cast("long").alias("item_id"), F.col(text).cast("binary").alias("text")).distinct()
    bags = stored(asked.select("item_id", F.explode(cut("text")).alias("term")).groupBy("item_id", "term").agg(F.count("*").alias("repeats")), "query-terms")
    queries = bags.select("item_id").distinct().count()
    if not documents or not queries:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    blocks = -(-queries // QUERIES)
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks)).alias("block")
    packed = bags.groupBy(block, "item_id").agg(F.collect_list(F.struct("term", "repeats")).alias("terms")).groupBy("block").agg(F.collect_list(F.struct("item_id", "terms")).alias("queries"))

    wanted = bags.select("term").distinct()
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.sum("holders") + 1)))
    weights = index.select("term", "holders").join(wanted, "term", "left_semi").groupBy("term").agg(weight.alias("weight"))
    lists = index.join(bags.select("term", block).distinct().join(weights, "term"), "term").select("chunk", "block", "term", "weight", "docs", "counts")
    heads = index.where("term IS NULL").select("chunk", "docs", "counts", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block")).join(packed, "block")
    rows = lists.unionByName(heads, allowMissingColumns=True)
    found = rows.groupBy("chunk", "block").applyInArrow(_searcher(documents, words, limit), FOUND)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= limit)
