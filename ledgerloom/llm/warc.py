"""Web archives in which each payload is stored once.

Only headers are shuffled to find copies: the record with the smallest id among
those of equal payload digest stays a ``response``; the others become
``revisit`` records that name it.  The archives are then written anew, each
record with fresh WARC headers, gzip member by member, so that readers can seek.

A null payload is an empty one.  A null URL gets ``urn:page:<id>``.  Records
with equal ids and payloads are told apart by their URL; the first URL is the
response and the rest refer to it, and exact repeats of a row share its type.  A null id is written as ``none`` and read
back as null; it comes after all other ids.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from ledgerloom.llm.storage import in_batches, read_files, rows, shared_folder, write_file
from ledgerloom.sources.store import stored

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: An archive is closed once its compressed records reach this size.
FILE_BYTES = 16_000_000


def resolve_revisits(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Decide which records repeat an earlier payload.

    ``records`` has ``id, uri, payload`` (binary).  Adds ``refers_to`` and
    ``refers_uri``, null for responses.  Payloads under ``min_bytes`` are all
    responses.  Each group of copies is reduced inside the map tasks first, so a
    page copied a million times sends one header per task.
    """
    keyed = records.withColumn("digest", F.sha1("payload"))
    headers = keyed.where(F.length("payload") >= min_bytes)
    first = F.min(F.struct(F.col("id").isNull().alias("late"), "id", "uri")).alias("first")
    found = keyed.join(headers.groupBy("digest").agg(first), "digest", "left")
    own = (F.length("payload") < min_bytes) | (F.col("first.id").eqNullSafe(F.col("id")) & F.col("first.uri").eqNullSafe(F.col("uri")))
    pick = lambda name: F.when(~own, F.coalesce(F.col(f"first.{name}").cast("string"), F.lit("none")))
    return found.select("id", "uri", "payload", pick("id").alias("refers_to"), pick("uri").alias("refers_uri"))


def _record(row: dict, date: str) -> bytes:
    payload, revisit = row["payload"], row["refers_to"] is not None
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = "none" if row["id"] is None else row["id"]
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {row['uri']}",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if revisit:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{row['refers_to']}>", f"WARC-Refers-To-Target-URI: {row['refers_uri']}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write resolved records as ``.warc.gz`` files; returns the stored list of
    files with their record counts.  ``date`` is the capture time to state."""
    schema = pa.schema([("file", pa.string()), ("records", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()

        def files() -> Iterator[tuple]:
            number, held, size = 0, [], 0
            for row in rows(batches):
                held.append(gzip.compress(_record(row, date), 6, mtime=0))
                size += len(held[-1])
                if size >= FILE_BYTES:
                    yield close(number, held)
                    number, held, size = number + 1, [], 0
            if held:
                yield close(number, held)

        def close(number: int, held: list[bytes]) -> tuple:
            file = f"pages-{part:06d}-{number:06d}.warc.gz"
            write_file(folder, file, b"".join(held))
            return file, len(held)

        yield from in_batches(files(), schema)

    ordered = records.sortWithinPartitions("id", "uri", "refers_to")
    return stored(ordered.mapInArrow(write, "file string, records long"), "archive-list")


def parse(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an archive.

    Records are unpacked one after the other, so the time grows with the size of
    the archive, however many gzip members it has.
    """
    with gzip.open(io.BytesIO(content)) as archive:
        while archive.readline():  # the version
            headers = {}
            while (line := archive.readline()) != b"\r\n":
                name, value = line.decode().split(":", 1)
                headers[name.lower()] = value.strip()
            yield headers, archive.read(int(headers["content-length"]))
            archive.read(4)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all archives in a folder: ``id, uri, payload_bytes,
    payload_digest, record_type, refers_to, payload`` (null for revisits).

    The digest of a response is taken from the payload as read, and a payload
    that contradicts its header is an error.
    """
    kinds = {"id": "string", "uri": "string", "payload_bytes": "long", "payload_digest": "string", "record_type": "string", "refers_to": "string", "payload": "binary"}
    schema = pa.schema([(k, {"long": pa.int64(), "binary": pa.binary()}.get(v, pa.string())) for k, v in kinds.items()])

    def name(value: str | None) -> str | None:
        found = value and value.removeprefix("<urn:page:").removesuffix(">")
        return None if found == "none" else found

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for batch in batches:
                for k in range(batch.num_rows):
                    for headers, block in parse(batch.column(1)[k].as_py()):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = headers["warc-payload-digest"].removeprefix("sha1:")
                        whole = headers["warc-type"] == "response"
                        if whole and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"damaged record {headers['warc-record-id']}")
                        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        yield name(headers["warc-record-id"]), headers["warc-target-uri"], size, digest, headers["warc-type"], name(headers.get("warc-refers-to")), payload if whole else None

        yield from in_batches(found(), schema, 256)

    return read_files(spark, folder, "*.warc.gz").mapInArrow(read, ", ".join(f"{k} {v}" for k, v in kinds.items()))


def page_records(pages: DataFrame) -> DataFrame:
    """``id, uri, payload`` of crawled pages (``page_id, url, html``)."""
    uri: Column = F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20"), F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none"))))
    return pages.select(F.col("page_id").alias("id"), uri.alias("uri"), F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))


def archive_pages(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Write all pages as archives without repeated payloads and read them back."""
    spark = pages.sparkSession
    folder = shared_folder(spark, "archives")
    if write_archives(resolve_revisits(page_records(pages), min_bytes), folder).isEmpty():
        return spark.createDataFrame([], "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
    return read_archives(spark, folder).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")
    )
