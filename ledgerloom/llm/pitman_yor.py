"""Text likelihood under a hierarchical Pitman-Yor model.

Each word is a context and has a Chinese restaurant of its own, whose customers
are the training tokens that follow that word.  A new table there sends a customer
to the parent that all contexts share, which so learns after how many words
another one occurs.  The parent's new tables draw their word evenly from all known
words and an unseen one.  A word's probability in a context thus falls back on the
parent, and an unseen word has only its own share of the probability of a new
table there.

Seating is sampled by Gibbs: a round seats the customers of every context and word
anew, given the tables that all others had in the round before.  A word that
followed a context once has one table, so only pairs that occur again take part.
Probabilities are averaged over the rounds after ``BURN_IN``.

Documents are packed into chunks.  Words are dealt into ``g`` rows by their 64-bit
hashes and numbered there, and pairs of a context and a word into ``g * g`` blocks, by
the rows of both.  So a frequent word is spread over ``g`` blocks, and a block needs
the tables of only two rows of words.  Chunks and blocks exchange sorted numbers as
compressed arrays, a few bytes a pair.  Only totals of rows reach the driver.  Chunks
follow the order of rows, so pass a stored table.

A null text is empty and consists of the end alone.  Null and repeated ids keep
their rows.  Without training documents every word is a new one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from ledgerloom.llm.packing import numbers, sorted_numbers, squeeze, squeeze_sorted
from ledgerloom.llm.text import WORDS, mix
from ledgerloom.sources.store import stored

CHUNK_BYTES = 8_000_000
#: Tokens for each block of pairs.
BLOCK_TOKENS = 3_000_000
BURN_IN, ROUNDS = 2, 5
KEPT = range(BURN_IN + 1, ROUNDS + 1)
DISCOUNT, STRENGTH = 0.7, 1.0
NO_ID = -(1 << 63)


def _table(**columns: str) -> tuple[pa.Schema, str]:
    """The same columns for Arrow and for Spark."""
    kinds = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "double": pa.float64()}
    return pa.schema([(name, kinds[kind]) for name, kind in columns.items()]), ", ".join(f"{name} {kind}" for name, kind in columns.items())


_CHUNKS, CHUNKS = _table(chunk="long", length="long", ids="binary", held_out="binary", sizes="binary", tokens="binary", words="binary")
#: The words of a chunk in a row: where the chunk has them, and their hashes, then their numbers.
_WORDS, WORD_LISTS = _table(row="long", chunk="long", places="binary", words="binary", n="binary", distinct="long", known="long", total="long")
_PAIRS, PAIRS = _table(block="long", chunk="long", pairs="binary", n="binary")
#: A block's pairs: ``n`` of all, and of those that occur again their numbers, tables and,
#: over the kept rounds, sums of tables; the tables of each word and context of the block.
_BLOCKS, BLOCKS = _table(block="long", chunk="long", pairs="binary", n="binary", tables="binary", sums="binary", heads="binary", tails="binary")
_TABLES, TABLES = _table(row="long", heads="binary", tails="binary", served="long")
#: What a chunk is told about its words in a row, or its pairs in a block.
_TOLD, TOLD = _table(chunk="long", row="long", block="long", places="binary", words="binary", n="binary", heads="binary", tails="binary", sums="binary")
_SCORES, SCORES = _table(id="long", held_out="boolean", n_tokens="long", n_known="long", log_counts="double", score="double")


def _filled(schema: pa.Schema, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def _joined(parts: list[np.ndarray]) -> tuple[np.ndarray, list[slice]]:
    """All parts as one array, and where each lies in it."""
    ends = np.cumsum([len(x) for x in parts]).tolist()
    return np.concatenate(parts), [slice(end - len(x), end) for x, end in zip(parts, ends, strict=True)]


def _added(parts: list[np.ndarray]) -> np.ndarray:
    """The sum of arrays that may end early."""
    total = np.zeros(max(map(len, parts), default=0), np.int64)
    for x in parts:
        total[: len(x)] += x
    return total


def _packed(chunk: int, words: list[bytes], docs: list[tuple], tokens: list[np.ndarray]) -> pa.RecordBatch:
    ids = np.array([NO_ID if x[0] is None else x[0] for x in docs], np.int64)
    held, sizes = np.array([x[1] for x in docs], bool), np.array([len(x) for x in tokens], np.int64)
    row = [chunk, int(sizes.sum()), ids.tobytes(), held.tobytes(), sizes.tobytes(), squeeze(np.concatenate(tokens)), WORDS.of(words).tobytes()]
    return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, _CHUNKS, strict=True)], schema=_CHUNKS)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut documents into tokens, chunk by chunk."""
    chunk = TaskContext.get().partitionId() << 32
    index: dict[bytes, int] = {b"": 0}
    docs, tokens, size = [], [], 0
    for batch in batches:
        for k in range(batch.num_rows):
            name, held, text = (column[k].as_py() for column in batch.columns)
            words = (text or b"").lower().split()
            tokens.append(np.array([*[index.setdefault(w, len(index)) for w in words], 0], np.int64))
            docs.append((name, held))
            size += len(text or b"")
            if size >= CHUNK_BYTES:
                yield _packed(chunk, list(index), docs, tokens)
                index, docs, tokens, size, chunk = {b"": 0}, [], [], 0, chunk + 1
    if docs:
        yield _packed(chunk, list(index), docs, tokens)


def _learnt(chunk: dict) -> np.ndarray:
    """Which tokens of a chunk the model learns from."""
    return ~np.repeat(np.frombuffer(chunk["held_out"], bool), np.frombuffer(chunk["sizes"], np.int64))


def _list_words(g: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send the words of each chunk, with their training tokens, to their rows."""
    starts = np.arange(1, g, dtype=np.uint64) * np.uint64((1 << 64) // g if g > 1 else 0)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _rows(batches):
            words = np.frombuffer(chunk["words"], np.uint64)
            n = np.bincount(numbers(chunk["tokens"])[_learnt(chunk)], minlength=len(words))
            order = np.argsort(words)
            parts = np.split(order, np.searchsorted(words[order], starts))
            rows = [{"row": k, "chunk": chunk["chunk"], "places": squeeze(x), "words": squeeze_sorted(words[x]), "n": squeeze(n[x])} for k, x in enumerate(parts) if len(x)]
            yield from _filled(_WORDS, rows).to_batches()

    return send


def _number_words(table: pa.Table) -> pa.Table:
    """Number the words of a row, and count their training tokens in all chunks."""
    rows = table.to_pylist()
    words, spans = _joined([sorted_numbers(r["words"]).view(np.uint64) for r in rows])
    distinct, number = np.unique(words, return_inverse=True)
    n = np.bincount(number, np.concatenate([numbers(r["n"]) for r in rows])).astype(np.int64)
    for r, span in zip(rows, spans, strict=True):
        r |= {"words": squeeze_sorted(number[span]), "n": squeeze(n[number[span]]), "distinct": 0, "known": 0, "total": 0}
    rows[0] |= {"distinct": len(distinct), "known": int((n > 0).sum()), "total": int(n.sum())}
    return _filled(_WORDS, rows)


class Grid:
    """Numbers for pairs: their block, and within it the context's and the word's number."""

    def __init__(self, sizes: list[int]) -> None:
        self.g, self.width = len(sizes), max(sizes)
        self.firsts = np.cumsum([0, *sizes[:-1]])

    def keys(self, chunk: dict, words: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of a chunk, and the pair of each with the token before it."""
        tokens, count = numbers(chunk["tokens"]), sum(int.from_bytes(r["places"][:8], "little") for r in words)
        context, word = np.zeros(count, np.int64), np.zeros(count, np.int64)
        for r in words:
            places, own = numbers(r["places"]), sorted_numbers(r["words"])
            context[places] = r["row"] * self.g * self.width**2 + own * self.width
            word[places] = r["row"] * self.width**2 + own
        return tokens, np.roll(context[tokens], 1) + word[tokens]  # a text follows the end of another

    def send_pairs(self, docs: pa.Table, words: pa.Table) -> pa.Table:
        """Send the distinct pairs of a chunk, with their training tokens, to their blocks."""
        chunk = docs.to_pylist()[0]
        pairs, pair = np.unique(self.keys(chunk, words.to_pylist())[1], return_inverse=True)
        n = np.bincount(pair[_learnt(chunk)], minlength=len(pairs))
        edges = np.searchsorted(pairs, np.arange(1, self.g**2) * self.width**2)
        parts = enumerate(zip(np.split(pairs, edges), np.split(n, edges), strict=True))
        return _filled(_PAIRS, [{"block": k, "chunk": chunk["whole"], "pairs": squeeze_sorted(x - k * self.width**2), "n": squeeze(c)} for k, (x, c) in parts if len(x)])

    def meet(self, table: pa.Table) -> pa.Table:
        """Count the pairs of a block over all chunks, and seat each at one table.  A row
        per chunk keeps which pairs it holds."""
        rows = table.to_pylist()
        pairs, spans = _joined([sorted_numbers(r["pairs"]) for r in rows])
        pairs, place = np.unique(pairs, return_inverse=True)
        n = np.bincount(place, np.concatenate([numbers(r["n"]) for r in rows])).astype(np.int64)
        context, word = np.divmod(pairs[n > 0], self.width)
        again = pairs[n > 1]
        block = {"block": rows[0]["block"], "pairs": squeeze_sorted(again), "n": squeeze(n), "tables": squeeze(np.ones(len(again))), "sums": squeeze(np.zeros(len(again)))}
        held = [{"block": r["block"], "chunk": r["chunk"], "pairs": squeeze_sorted(place[span])} for r, span in zip(rows, spans, strict=True)]
        return _filled(_BLOCKS, [block | {"heads": squeeze(np.bincount(word)), "tails": squeeze(np.bincount(context))}, *held])

    def sample(self, served: int, words: int, number: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Seat the pairs of each block anew in a round, given all tables of the round before."""

        def seated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _rows(batches):
                (context, word), last, n = np.divmod(sorted_numbers(block["pairs"]), self.width), numbers(block["tables"]), numbers(block["n"])
                first = [self.firsts[k].astype(np.uint64) for k in divmod(block["block"], self.g)]
                random = mix(mix(context.astype(np.uint64) + first[0], number) ^ mix(word.astype(np.uint64) + first[1]))
                heads, tails = numbers(block.pop("all_heads"))[word] - last, numbers(block.pop("all_tails"))[context] - last
                tables = seat(n[n > 1], heads, tails, served - last, new_word(words), random).astype(np.int64)
                for side, of in (("heads", word), ("tails", context)):
                    block[side] = squeeze(_added([numbers(block[side]), np.bincount(of, tables - last).astype(np.int64)]))
                block |= {"tables": squeeze(tables), "sums": squeeze(numbers(block["sums"]) + tables * (number in KEPT))}
                yield from _filled(_BLOCKS, [block]).to_batches()

        return seated

    def score(self, totals: list[int], words: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        """Sum up the words of each document of a chunk; ``totals`` are all tables in the kept rounds."""

        def scored(docs: pa.Table, told: pa.Table) -> pa.Table:
            chunk, told = docs.to_pylist()[0], told.to_pylist()
            lists = [r for r in told if r["row"] is not None]
            tokens, keys = self.keys(chunk, lists)
            _, first, pair = np.unique(keys, return_index=True, return_inverse=True)
            places = np.argsort(np.concatenate([numbers(r["places"]) for r in lists]))
            n = np.concatenate([numbers(r["n"]) for r in lists])[places]
            heads, tails = (np.concatenate([numbers(r[x]).reshape(len(KEPT), -1) for r in lists], axis=1)[:, places] for x in ("heads", "tails"))
            blocks = sorted((r for r in told if r["row"] is None), key=lambda r: r["block"])
            count, sums = (np.concatenate([numbers(r[x]) for r in blocks]) for x in ("n", "sums"))
            own = count - DISCOUNT * np.where(count > 1, sums / len(KEPT), count)
            before, word = tokens[first - 1], tokens[first]
            likely = own / (STRENGTH + n[before])
            for h, t, total in zip(heads, tails, totals, strict=True):
                parent = (np.where(h > 0, h - DISCOUNT, 0.0) + new_word(words)) / (STRENGTH + total)
                likely += ((STRENGTH + DISCOUNT * t) / (STRENGTH + n))[before] * parent[word] / len(KEPT)
            each = ((n > 0).astype(np.int64)[tokens], np.log10(n + 1)[tokens], np.log10(likely)[pair])
            ids, held, sizes = (np.frombuffer(chunk[x], kind) for x, kind in (("ids", np.int64), ("held_out", bool), ("sizes", np.int64)))
            starts = np.cumsum(sizes) - sizes
            rows = [pa.array(ids, mask=ids == NO_ID), pa.array(held), pa.array(sizes), *(pa.array(np.add.reduceat(x, starts)) for x in each)]
            return pa.Table.from_arrays(rows, schema=_SCORES)

        return scored


def new_word(words: int) -> float:
    """Weight of each word, known or unseen, at the parent's new tables."""
    return (STRENGTH + DISCOUNT * words) / (words + 1)


def seat(counts: np.ndarray, heads: np.ndarray, tails: np.ndarray, served: np.ndarray, new: float, random: np.ndarray) -> np.ndarray:
    """Tables that ``counts`` customers of a word take in a context.

    The word has ``heads`` tables in other contexts, the context ``tails`` for other
    words, and all contexts ``served`` besides; ``random`` seeds each pair.  Where
    there are many customers, they come in groups of up to a sixteenth of those
    seated, with one chance each, as the chance hardly changes meanwhile.
    """
    tables = (counts > 0).astype(np.float64)
    left, seated, step = np.flatnonzero(counts > 1), 1, 0
    while len(left):
        own, group = tables[left], np.minimum(max(1, seated // 16), counts[left] - seated)
        parent = (heads[left] + own - DISCOUNT + new) / (STRENGTH + served[left] + own)
        opening = (STRENGTH + DISCOUNT * (tails[left] + own)) * parent
        chance = opening / (seated - DISCOUNT * own + opening)
        draw = (mix(random[left], step) >> np.uint64(11)).astype(np.float64) / (1 << 53)
        tables[left] += np.minimum(np.floor(group * chance + draw), group)
        seated, step = seated + max(1, seated // 16), step + 1
        left = left[counts[left] > seated]
    return tables


def _add_tables(table: pa.Table) -> pa.Table:
    """Add up the tables of a row's words over all blocks."""
    rows = table.to_pylist()
    heads, tails = (_added([numbers(r[x]) for r in rows if r[x] is not None]) for x in ("heads", "tails"))
    return _filled(_TABLES, [{"row": rows[0]["row"], "heads": squeeze(heads), "tails": squeeze(tails), "served": int(heads.sum())}])


def count_tables(blocks: DataFrame, g: int) -> tuple[DataFrame, int]:
    """The tables of all words, as words and as contexts, by row; and how many there are."""
    heads = blocks.select((F.col("block") % g).alias("row"), "heads")
    tails = blocks.select(F.floor(F.col("block") / g).alias("row"), "tails")
    tables = stored(heads.unionByName(tails, allowMissingColumns=True).groupBy("row").applyInArrow(_add_tables, TABLES), "tables")
    return tables, tables.agg(F.sum("served")).first()[0]


def train(blocks: DataFrame, grid: Grid, words: int) -> tuple[DataFrame, list[DataFrame], list[int]]:
    """The blocks after the last round; all tables after each kept round, and their number."""
    tables, served = count_tables(blocks, grid.g)
    kept = []
    for number in range(1, ROUNDS + 1):
        heads = tables.select(F.col("row").alias("word_row"), F.col("heads").alias("all_heads"))
        tails = tables.select(F.col("row").alias("context_row"), F.col("tails").alias("all_tails"))
        given = blocks.join(heads, F.col("block") % grid.g == F.col("word_row")).join(tails, F.floor(F.col("block") / grid.g) == F.col("context_row"))
        blocks = stored(given.drop("word_row", "context_row").mapInArrow(grid.sample(served, words, number), BLOCKS), "blocks")
        tables, served = count_tables(blocks, grid.g)
        if number in KEPT:
            kept.append((tables.withColumn("round", F.lit(number)), served))
    return blocks, *map(list, zip(*kept, strict=True))


def _tell_tables(words: pa.Table, tables: pa.Table) -> pa.Table:
    """Tell each chunk the tables of its words in the kept rounds."""
    kept = sorted(tables.to_pylist(), key=lambda r: r["round"])
    heads, tails = ([numbers(r[x]) for r in kept] for x in ("heads", "tails"))
    rows = words.to_pylist()
    for r in rows:
        own = sorted_numbers(r["words"])
        size = int(own[-1]) + 1
        r |= {name: squeeze(np.concatenate([_added([x, np.zeros(size, np.int64)])[own] for x in side])) for name, side in (("heads", heads), ("tails", tails))}
    return _filled(_TOLD, [{x: r.get(x) for x in _TOLD.names} for r in rows])


def _tell_seats(held: pa.Table, block: pa.Table) -> pa.Table:
    """Tell each chunk how often its pairs occur, and the tables of those that occur again."""
    found = block.to_pylist()[0]
    n = numbers(found["n"])
    sums = np.zeros(len(n), np.int64)
    sums[n > 1] = numbers(found["sums"])
    own = ((r, sorted_numbers(r["pairs"])) for r in held.to_pylist())
    return _filled(_TOLD, [{"chunk": r["chunk"], "block": r["block"], "n": squeeze(n[x]), "sums": squeeze(sums[x])} for r, x in own])


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    The model learns from documents that aren't held out.  ``base_score`` is the
    log10 likelihood under add-one word frequencies, ``score`` under the model;
    perplexity is ``10 ** (-score / n_tokens)``.
    """
    read = docs.select(F.col(id_col).cast("long"), F.coalesce(held_out, F.lit(False)), F.col(text).cast("binary"))
    chunks = stored(read.mapInArrow(_pack, CHUNKS), "tokens")
    g = math.ceil(math.sqrt((chunks.agg(F.sum("length")).first()[0] or 1) / BLOCK_TOKENS))
    words = stored(chunks.mapInArrow(_list_words(g), WORD_LISTS).groupBy("row").applyInArrow(_number_words, WORD_LISTS), "vocabulary")
    rows = {r["row"]: r for r in words.groupBy("row").agg(*[F.sum(x).alias(x) for x in ("distinct", "known", "total")]).collect()}
    total, known_words = (sum(r[x] for r in rows.values()) for x in ("total", "known"))
    grid = Grid([rows[k]["distinct"] if k in rows else 0 for k in range(g)])

    whole = chunks.select(F.col("chunk").alias("whole"), "ids", "held_out", "sizes", "tokens").groupBy("whole")
    pairs = whole.cogroup(words.groupBy("chunk")).applyInArrow(lambda docs, found: grid.send_pairs(docs, found), PAIRS)
    met = stored(pairs.groupBy("block").applyInArrow(lambda sent: grid.meet(sent), BLOCKS), "pairs")
    blocks, tables, totals = train(met.where("chunk IS NULL"), grid, known_words)

    of_words = words.groupBy("row").cogroup(reduce(DataFrame.union, tables).groupBy("row")).applyInArrow(_tell_tables, TOLD)
    of_pairs = met.where("chunk IS NOT NULL").groupBy("block").cogroup(blocks.groupBy("block")).applyInArrow(_tell_seats, TOLD)
    result = whole.cogroup(of_words.union(of_pairs).groupBy("chunk")).applyInArrow(grid.score(totals, known_words), SCORES)
    base = F.col("log_counts") - F.col("n_tokens") * F.log10(F.lit(float(total + known_words + 1)))
    return result.select("id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
