"""Token-id files whose document boundaries are Elias-Fano encoded.

A corpus becomes a series of files in ascending document order.  A file holds
the ids of its documents as one array, each document closed by an end id, and
where each document ends as an Elias-Fano sequence: about two bits a document
plus the logarithm of the mean document length, where a plain table takes 64.
``Boundaries.end(k)`` selects one boundary without decoding the others.

Layout, little-endian: magic ``LLTF``, bytes per id, low bits (2 x uint8), two
zero bytes, documents, ids, upper bytes, lower bytes (4 x uint64), then the
document ids (int64), the upper bits, the lower bits and the token ids.

A null text counts as empty and gives the end id alone.  A null document id
comes first in the order and is read back as null.  Repeated document ids keep one entry each, in text order.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from ledgerloom.llm.storage import in_batches, read_files, rows, shared_folder, write_file
from ledgerloom.sources.store import stored

MAGIC = b"LLTF"
HEADER = struct.Struct("<4sBBxxQQQQ")
#: A file is closed once it holds this many ids, so that a task can hold one whole.
IDS_PER_FILE = 4_000_000
#: Bytes of upper bits between two select samples.
SAMPLE = 512
#: Stands for a null document id in the files.
NO_ID = -(1 << 63)


class Boundaries:
    """Ascending document ends as an Elias-Fano sequence with select."""

    def __init__(self, count: int, low_bits: int, upper: np.ndarray, lower: np.ndarray) -> None:
        self.count, self.low_bits, self.upper, self.lower = count, low_bits, upper, lower
        ones = np.cumsum(np.bitwise_count(upper), dtype=np.uint64)
        self.sampled = ones[SAMPLE - 1 :: SAMPLE]

    @classmethod
    def encode(cls, ends: np.ndarray) -> Boundaries:
        """``ends``: ascending, equal values allowed."""
        count, last = len(ends), int(ends[-1]) if len(ends) else 0
        low_bits = max(0, (last // count).bit_length() - 1) if count else 0
        ends = ends.astype(np.uint64)
        bits = np.zeros((last >> low_bits) + count + 1, np.uint8)
        bits[(ends >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)] = 1
        places = np.arange(low_bits, dtype=np.uint64)
        lower = ((ends[:, None] >> places) & np.uint64(1)).astype(np.uint8)
        return cls(count, low_bits, np.packbits(bits, bitorder="little"), np.packbits(lower.ravel(), bitorder="little"))

    def end(self, k: int) -> int:
        """Where document ``k`` ends (the ids before and in it)."""
        if not 0 <= k < self.count:
            raise IndexError(k)
        block = int(np.searchsorted(self.sampled, k, side="right"))
        before = int(self.sampled[block - 1]) if block else 0
        part = np.unpackbits(self.upper[block * SAMPLE : (block + 1) * SAMPLE], bitorder="little")
        high = block * SAMPLE * 8 + int(np.flatnonzero(part)[k - before]) - k
        first = k * self.low_bits
        low = np.unpackbits(self.lower[first // 8 : (first + self.low_bits + 7) // 8], bitorder="little")
        value = sum(int(bit) << i for i, bit in enumerate(low[first % 8 :][: self.low_bits]))
        return high << self.low_bits | value

    def ends(self) -> np.ndarray:
        """All document ends."""
        ones = np.flatnonzero(np.unpackbits(self.upper, bitorder="little"))[: self.count]
        low = np.unpackbits(self.lower, bitorder="little")[: self.count * self.low_bits]
        weights = np.int64(1) << np.arange(self.low_bits, dtype=np.int64)
        return ((ones - np.arange(self.count)) << self.low_bits) + low.reshape(self.count, self.low_bits) @ weights


def pack(doc_ids: list[int], documents: list[np.ndarray]) -> bytes:
    """One file of the given documents."""
    ids = np.concatenate(documents) if documents else np.zeros(0, np.uint16)
    found = Boundaries.encode(np.cumsum([len(x) for x in documents], dtype=np.int64))
    head = HEADER.pack(MAGIC, ids.itemsize, found.low_bits, len(doc_ids), len(ids), len(found.upper), len(found.lower))
    return b"".join([head, np.array(doc_ids, "<i8").tobytes(), found.upper.tobytes(), found.lower.tobytes(), ids.tobytes()])


def unpack(content: bytes) -> tuple[np.ndarray, Boundaries, np.ndarray]:
    """Document ids, boundaries and token ids of a file."""
    magic, width, low_bits, documents, ids, upper, lower = HEADER.unpack_from(content)
    if magic != MAGIC:
        raise ValueError("not a token file")
    at = HEADER.size + 8 * documents
    bits = np.frombuffer(content, np.uint8, upper + lower, at)
    found = Boundaries(documents, low_bits, bits[:upper], bits[upper:])
    kind = {2: "<u2", 4: "<u4"}[width]
    return np.frombuffer(content, "<i8", documents, HEADER.size), found, np.frombuffer(content, kind, ids, at + upper + lower)


class Encoder:
    """Encodes whole texts, looking up each distinct piece only once.

    The tokenizer never merges across a space or line feed that something
    visible follows, nor a letter with a full stop or comma, so a text can be
    cut there; the pieces give the ids of the whole text.  Only texts with three
    or more white-space characters in a row are encoded at once, and those with the
    string of an added token, which stands for that token.
    """

    LIMIT = 1_000_000  # pieces remembered; the memory is then emptied

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.at_once = re.compile("|".join([_LONG_SPACE, *map(re.escape, added)]))
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str], end_id: int) -> list[np.ndarray]:
        if len(self.known) > self.LIMIT:
            self.known.clear()
        cut = [self.pieces(text) for text in texts]
        new = list(set().union(*cut) - self.known.keys())
        stems = [x[:-1] if x[-1:] in (".", ",") and x[-2:-1].isalpha() else x for x in new]
        missing = list({*stems, ".\r", ",\r"} - self.known.keys())
        found = self.tokenizer.encode_batch_fast([self.whole(x) for x in missing], add_special_tokens=False)
        self.known.update((x, np.array(y.ids, self.kind).tobytes()) for x, y in zip(missing, found, strict=True))
        self.known.update((x, self.known[y] + self.known[f"{x[-1]}\r"]) for x, y in zip(new, stems, strict=True) if x != y)
        end = np.array([end_id], self.kind).tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, x)) + end, self.kind) for x in cut]

    def pieces(self, text: str) -> list[str]:
        """Words without the space before them, a line feed before them kept.
        What no space precedes is marked by a carriage return at its end."""
        if self.at_once.search(text):
            return [f"{text}\r"]
        first, *rest = text.replace("\n", " \n").split(" ")
        return [f"{first}\r", *rest]

    @staticmethod
    def whole(piece: str) -> str:
        """The text that a piece stands for."""
        if piece.endswith("\r"):
            return piece[:-1]
        return piece if piece.startswith("\n") else f" {piece}"


_LONG_SPACE = r"\s\s\s|\r|\s\s\Z"
_encoders: dict[str, Encoder] = {}


def write_token_files(
    docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode all texts into files under ``folder`` (a URI on shared storage).

    ``tokenizer`` is a ``tokenizers`` JSON file that every executor can open.
    Returns the stored list of files: ``file, first_doc, documents, ids``.
    """
    schema = pa.schema([("file", pa.string()), ("first_doc", pa.int64()), ("documents", pa.int64()), ("ids", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if tokenizer not in _encoders:
            _encoders[tokenizer] = Encoder(tokenizer)
        encoder, part = _encoders[tokenizer], TaskContext.get().partitionId()

        def files() -> Iterator[tuple]:
            number, names, held, ids = 0, [], [], 0
            for group in _groups(batches):
                names += [x["id"] for x in group]
                new = encoder.encode([x["text"] for x in group], end_id)
                held, ids = held + new, ids + sum(map(len, new))
                if ids >= IDS_PER_FILE:
                    yield _write(folder, part, number, names, held)
                    number, names, held, ids = number + 1, [], [], 0
            if names:
                yield _write(folder, part, number, names, held)

        yield from in_batches(files(), schema)

    ordered = (
        docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
    )
    return stored(ordered.mapInArrow(write, "file string, first_doc long, documents long, ids long"), "token-file-list")


def _groups(batches: Iterator[pa.RecordBatch], chars: int = 4_000_000) -> Iterator[list[dict]]:
    """Rows in groups of about ``chars`` characters, a longer text alone."""
    held, size = [], 0
    for row in rows(batches):
        held.append(row)
        size += len(row["text"])
        if size >= chars:
            yield held
            held, size = [], 0
    if held:
        yield held


def _write(folder: str, part: int, number: int, names: list[int], held: list[np.ndarray]) -> tuple:
    file = f"ids-{part:06d}-{number:06d}.tok"
    write_file(folder, file, pack(names, held))
    return file, names[0], len(names), sum(map(len, held))


def read_token_files(spark: SparkSession, folder: str, listed: DataFrame) -> DataFrame:
    """Read files back: ``doc_id, start, n_tokens, ids_crc32`` per document.

    ``start`` counts the ids of all documents before it in the whole series.
    ``ids_crc32`` is taken over the ids as little-endian unsigned 32-bit values.
    """
    schema = pa.schema([("file", pa.string()), ("doc_id", pa.int64()), ("at", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def documents() -> Iterator[tuple]:
            for batch in batches:
                for k in range(batch.num_rows):
                    name = batch.column(0)[k].as_py().rpartition("/")[2]
                    doc_ids, found, ids = unpack(batch.column(1)[k].as_py())
                    start = 0
                    for doc, end in zip(doc_ids.tolist(), found.ends().tolist(), strict=True):
                        yield name, doc, start, end - start, zlib.crc32(ids[start:end].astype("<u4").tobytes())
                        start = end

        yield from in_batches(documents(), schema)

    before = F.sum("ids").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    offsets = listed.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    found = read_files(spark, folder, "*.tok").mapInArrow(read, "file string, doc_id long, at long, n_tokens long, ids_crc32 long")
    doc_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id")
    return found.join(offsets, "file").select(doc_id, (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def encode_corpus(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Write all documents as token files on shared storage and read them back."""
    folder = shared_folder(docs.sparkSession, "token-files")
    listed = write_token_files(docs, tokenizer, folder, end_id)
    if listed.isEmpty():
        return docs.sparkSession.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long")
    return read_token_files(docs.sparkSession, folder, listed)
