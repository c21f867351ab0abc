"""Web archives: pages written as WARC records, and archives read as a table of chunks.

A payload is a sequence of rows (record, chunk number, bytes), both on the way
into an archive and out of it, with a digest that is carried from chunk to chunk.
So no task ever holds a whole record in Python, however large it is. Pages with
equal payloads are stored once; the others become revisit records that name
the first one.

An archive is a row of gzip members, one per record, so any record can be read
by itself from its offset.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pacepark.llm.common import Batches, whole_text, written
from pacepark.session import new_work_dir
from pacepark.sources.tables import read_table

CHUNK = 1 << 20
RESPONSE, REVISIT = "response", "revisit"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Record ids are this prefix and the page's key.
RECORD_PREFIX = "urn:page:"
ENTRY_TYPES = {"record_id": pa.string(), "record_type": pa.string(), "archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}
CHUNK_TYPES = {
    "record_id": pa.string(), "record_type": pa.string(), "url": pa.string(), "refers_to": pa.string(),
    "declared_bytes": pa.int64(), "declared_digest": pa.string(),
    "chunk": pa.int64(), "is_last": pa.bool_(), "data": pa.binary(), "bytes_so_far": pa.int64(), "digest_so_far": pa.string(),
}


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _file_system(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(folder if "://" in folder else f"file://{os.path.abspath(folder.removeprefix('file:'))}")


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(key, digest, refers_to) of the pages whose payload a page with a smaller key has.

    Payloads of fewer than ``least_bytes`` bytes are never revisited. Only
    digests are shuffled, and each group of copies is reduced where it lies.
    """
    digests = written(pages.select("key", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size")), "payload-digests")
    first = digests.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("key").alias("refers_to"))
    later = (F.col("size") >= least_bytes) & (F.col("key") != F.col("refers_to"))
    return digests.join(first, "digest").where(later).select("key", "digest", "refers_to").distinct()


def _chunked(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """A row per chunk of each record's payload, in order; revisits have one empty chunk."""
    payload, size = F.col("payload"), F.octet_length("payload")
    last = F.when(F.col("refers_to").isNull(), F.floor(F.greatest(size - 1, F.lit(0)) / chunk_bytes)).otherwise(0).cast("int")
    part = F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.when(F.col("refers_to").isNull(), F.substring(payload, i * chunk_bytes + 1, F.lit(chunk_bytes))).otherwise(F.lit(b"")),
    )
    return records.select(
        "key", "url", "refers_to", F.sha1("payload").alias("digest"), size.cast("long").alias("size"), last.alias("last"),
        F.posexplode(part).alias("chunk", "data"),
    )


def _headers(key: int | None, url: str | None, refers_to: int | None, digest: str, size: int, written_at: str) -> bytes:
    """The head of a record, with the HTTP head that its block starts with."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    # Line breaks would end the field.
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    fields = {
        "WARC-Type": RESPONSE if refers_to is None else REVISIT,
        "WARC-Record-ID": f"<{RECORD_PREFIX}{'' if key is None else key}>",
        "WARC-Date": written_at,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{base32(bytes.fromhex(digest))}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (size if refers_to is None else 0),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{RECORD_PREFIX}{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + http


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, chunk_bytes: int = CHUNK, written_at: dt.datetime | None = None) -> DataFrame:
    """Write a record for every row of ``pages`` (key, url, payload) to archives under ``folder``.

    Returns where each record lies: record_id, record_type, archive, offset and
    length in bytes. ``folder`` is any location that pyarrow can write to. An
    archive appears under its name only when complete, so a repeated task
    replaces it.

    Of equal payloads of ``least_bytes`` or more, the page with the smallest key
    is stored whole and the others refer to it; repeated rows of that page are
    stored again. Null payloads count as empty. Rows without a key are stored
    whole under an id without a number. An empty table writes no archive.
    """
    at = (written_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("key", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    known = written(revisits(rows, least_bytes), "revisits").withColumnsRenamed({"key": "_key", "digest": "_digest"})
    same = (F.col("key") == F.col("_key")) & (F.sha1("payload") == F.col("_digest"))

    def write(batches: Batches) -> Iterator[pa.RecordBatch]:
        chunks = (row for batch in batches for row in zip(*batch.columns, strict=True))
        first = next(chunks, None)
        if first is None:
            return
        files, root = _file_system(folder)
        files.create_dir(root)
        name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        unfinished = f"{root}/.{name}.{uuid.uuid4().hex}"
        entries: list[tuple] = []
        with files.open_output_stream(unfinished, compression=None) as out:
            start, row = 0, first
            while row is not None:
                key, url, refers_to, digest, size, last, chunk = (value.as_py() for value in row[:-1])
                if chunk == 0:
                    start, packer, running = out.tell(), zlib.compressobj(wbits=31), hashlib.sha1()
                    out.write(packer.compress(_headers(key, url, refers_to, digest, size, at)))
                data = row[-1].as_buffer()
                running.update(data)
                out.write(packer.compress(data))
                if chunk == last:
                    if refers_to is None and running.hexdigest() != digest:
                        raise ValueError(f"chunks of page {key} don't add up to its payload")
                    out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                    kind = RESPONSE if refers_to is None else REVISIT
                    entries.append((f"{RECORD_PREFIX}{'' if key is None else key}", kind, name, start, out.tell() - start))
                    if len(entries) == 10_000:
                        yield _batch(entries, ENTRY_TYPES)
                        entries = []
                row = next(chunks, None)
        files.move(unfinished, f"{root}/{name}")
        yield _batch(entries, ENTRY_TYPES)

    records = rows.join(known, same, "left")
    return written(_chunked(records, chunk_bytes).mapInArrow(write, from_arrow_schema(pa.schema(ENTRY_TYPES))), "archive-entries")


def _batch(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ([] for _ in types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], list(types))


def _fields(stream: BinaryIO) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name."""
    found = {}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def record_chunks(stream: BinaryIO, chunk_bytes: int = CHUNK) -> Iterator[tuple]:
    """The payload of every response and revisit record of an open archive, chunk by chunk, as rows of ``CHUNK_TYPES``."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = _fields(stream)
        left = int(head["content-length"])
        kind = head["warc-type"]
        if kind not in (RESPONSE, REVISIT):
            while left:
                left -= len(stream.read(min(left, chunk_bytes))) or left
            continue
        counted = _Counted(stream)
        counted.readline()
        http = _fields(counted)
        left -= counted.bytes
        named = [head.get(name, "").strip("<>") or None for name in ("warc-record-id", "warc-refers-to")]
        digest = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
        about = (named[0], kind, head.get("warc-target-uri"), named[1], int(http.get("content-length", left)), digest)
        running, size, chunk = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise EOFError(f"record {named[0]} is cut off")
            left -= len(data)
            size += len(data)
            running.update(data)
            yield (*about, chunk, not left, data, size, base32(running.digest()))
            chunk += 1
            if not left:
                break


class _Counted:
    """Reads lines and counts their bytes."""

    def __init__(self, stream: BinaryIO):
        self.stream, self.bytes = stream, 0

    def readline(self) -> bytes:
        line = self.stream.readline()
        self.bytes += len(line)
        return line


def read_archives(spark: SparkSession, folder: str, chunk_bytes: int = CHUNK) -> DataFrame:
    """All response and revisit records of the ``.warc.gz`` files in ``folder``, a row per payload chunk.

    ``bytes_so_far`` and ``digest_so_far`` (base32 SHA-1) cover the payload up to
    and with the chunk, so in the row with ``is_last`` they are those of the whole.
    A revisit has one empty chunk; the bytes and digest it declares are those of
    the record it refers to. Each archive is read by one task as a stream.
    """
    files, root = _file_system(folder)
    found = files.get_file_info(pyarrow.fs.FileSelector(root, allow_not_found=True))
    paths = sorted(f.path for f in found if f.base_name.endswith(".warc.gz") and not f.base_name.startswith("."))

    def read(batches: Batches) -> Iterator[pa.RecordBatch]:
        for number in (i for batch in batches for i in batch.column("id").to_pylist()):
            with files.open_input_stream(paths[number], compression=None) as file:
                rows, held = [], 0
                for row in record_chunks(io.BufferedReader(gzip.GzipFile(fileobj=file)), chunk_bytes):
                    rows.append(row)
                    held += len(row[8]) + 500
                    if held > 8 * CHUNK:
                        yield _batch(rows, CHUNK_TYPES)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows, CHUNK_TYPES)

    # A partition for each archive.
    return spark.range(0, len(paths), 1, max(1, len(paths))).mapInArrow(read, from_arrow_schema(pa.schema(CHUNK_TYPES)))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``pages`` to new archives, read them back, and say of each page how its payload is kept."""
    folder = f"{new_work_dir(spark, 'archives')}/warc"
    pages = read_table(spark, tables_dir, "pages")
    write_archives(pages.select(F.col("page_id").alias("key"), "url", whole_text("html").cast("binary").alias("payload")), folder)
    whole = read_archives(spark, folder).where("is_last")
    stored = F.col("record_type") == RESPONSE

    def key(name: str) -> Column:
        return F.substring(name, len(RECORD_PREFIX) + 1, 30).try_cast("long")

    return whole.select(
        key("record_id").alias("page_id"),
        F.when(stored, F.col("bytes_so_far")).otherwise(F.col("declared_bytes")).alias("payload_bytes"),
        F.when(stored, F.col("digest_so_far")).otherwise(F.col("declared_digest")).alias("payload_digest"),
        "record_type",
        key("refers_to").alias("refers_to"),
    )
