"""Benchmark passages in documents, found with winnowing fingerprints.

Texts are lower-cased and cut into words.  Every run of five words has a hash,
and of each nine neighbouring runs only the smallest hash is kept.  Nine runs of
five span thirteen words, so a document and a benchmark item that share thirteen
words in a row keep the same fingerprint there.  Where a document's fingerprint
is one of an item's, the hit is extended: the thirteen words around it are
compared, and all words of shared passages are marked.

Items shorter than thirteen words are compared whole at every position, as no
fingerprint is certain to fall into them.  Items without words match nothing.
The benchmark is sent to the tasks in blocks of bounded size; each block is a
set of queries against all documents, which are not shuffled at all.

A null text has no words.  A null item id is called ``null``; items with equal
ids count once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import WORDS, covered, windows

RUN, KEEP = 5, 9
SPAN = RUN + KEEP - 1
#: Words of benchmark items sent to the tasks at once.
BLOCK_WORDS = 2_000_000
#: ASCII other than digits and letters separates words; letters become small.
_TABLE = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()

RESULT = "n_words long, spans array<struct<start: long, end: long>>, items array<string>"


def words(text: bytes) -> np.ndarray:
    return WORDS.of(text.translate(_TABLE).split())


def fingerprints(found: np.ndarray) -> np.ndarray:
    """The smallest run hash for each start of a thirteen-word span."""
    runs = windows(found, RUN)
    if len(runs) < KEEP:
        return np.zeros(0, np.uint64)
    return np.lib.stride_tricks.sliding_window_view(runs, KEEP).min(axis=1)


class Index:
    """Fingerprints and spans of one block of benchmark items."""

    def __init__(self, items: list[tuple[str, np.ndarray]]) -> None:
        kept = [np.zeros(0, np.uint64)]
        self.owners: dict[int, dict[int, set[str]]] = defaultdict(lambda: defaultdict(set))
        for name, found in items:
            size = min(SPAN, len(found))
            if size == SPAN:
                kept.append(fingerprints(found))
            for span in windows(found, size).tolist() if size else ():
                self.owners[size][span].add(name)
        self.fingerprints = np.unique(np.concatenate(kept))
        self.spans = {size: np.array(sorted(x), np.uint64) for size, x in self.owners.items()}
        self.owners = {size: dict(x) for size, x in self.owners.items()}

    def hits(self, found: np.ndarray) -> tuple[np.ndarray, set[str]]:
        """Which words are hit, and by which items."""
        hit, items = np.zeros(len(found), bool), set()
        for size, spans in self.spans.items():
            own = windows(found, size)
            if size == SPAN:
                starts = np.flatnonzero(_among(fingerprints(found), self.fingerprints))
            else:
                starts = np.arange(len(own))
            starts = starts[_among(own[starts], spans)]
            if len(starts):
                hit |= covered(starts, size, len(found))
                items.update(*(self.owners[size][x] for x in np.unique(own[starts]).tolist()))
        return hit, items


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str, np.ndarray]]]:
    held, size = [], 0
    rows = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("null")), F.col(text).cast("binary"))
    for name, content in rows.toLocalIterator():
        held.append((name, words(bytes(content or b""))))
        size += len(held[-1][1])
        if size >= BLOCK_WORDS:
            yield held
            held, size = [], 0
    if held:
        yield held


def contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> Column:
    """A struct column for ``docs``: the number of words, the hit words as spans
    (word numbers, end exclusive) and the ids of the items found, sorted."""
    context = docs.sparkSession.sparkContext
    sent = [context.broadcast(Index(block)) for block in _blocks(benchmark, item_id, item_text)]

    def find(texts: pa.Array) -> pa.Array:
        counts, spans, items = [], [], []
        for x in texts:
            found = words(x.as_py() or b"")
            hit, names = np.zeros(len(found), bool), set()
            for index in sent:
                own, more = index.value.hits(found)
                hit |= own
                names |= more
            edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)).tolist()
            counts.append(len(found))
            spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)])
            items.append(sorted(names))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(spans, kind), pa.array(items, pa.list_(pa.string()))], names=["n_words", "spans", "items"]
        )

    return F.arrow_udf(find, RESULT)(F.col(text).cast("binary"))


def hit_words(found: str) -> Column:
    """Number of hit words, from a column that ``contamination`` made."""
    return F.aggregate(F.col(f"{found}.spans"), F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])


def contaminated(found: str) -> Column:
    """Whether at least a twentieth of the words are hit."""
    return (hit_words(found) > 0) & (20 * hit_words(found) >= F.col(f"{found}.n_words"))
