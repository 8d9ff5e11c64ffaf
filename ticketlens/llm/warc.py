"""WARC archives written and read by many tasks, with payloads handled in chunks.

Each writing task makes one ``.warc.gz`` file, with a gzip member per record as
the format asks.  Reading yields a table of chunks: record, chunk number, and a
digest that covers the payload up to there, so that no payload has to be held
whole.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.sources.store import written

CHUNK_BYTES = 1 << 20
#: Smaller payloads are written again rather than referred to.
MIN_REVISIT_BYTES = 1000

CHUNKS = ("record_id string, chunk_no int, record_type string, refers_to string, n_bytes long, sha1 string, "
          "payload_bytes long, data binary")


def revisits(pages: DataFrame, key: str, payload: str, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Return ``key`` and ``refers_to`` for payloads that the record with the largest key also has."""
    digests = written(pages.select(F.col(key).alias("key"), F.sha1(F.col(payload).cast("binary")).alias("sha1"),
                                   F.octet_length(payload).alias("bytes")).where(F.col("bytes") >= min_bytes),
                      "payload-digests")
    kept = digests.groupBy("sha1").agg(F.max("key").alias("refers_to"), F.min("key").alias("least")).where(
        "least < refers_to")
    return digests.join(kept, "sha1").where("key < refers_to").select(F.col("key").alias(key), "refers_to").distinct()


def record_parts(record_id: str, url: str, payload: memoryview, refers_to: str | None,
                 date: str) -> Iterator[bytes | memoryview]:
    """A response record, or a revisit that leaves out the payload, in parts of at most ``CHUNK_BYTES``."""
    sha1 = hashlib.sha1()
    for at in range(0, len(payload), CHUNK_BYTES):
        sha1.update(payload[at:at + CHUNK_BYTES])
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {' '.join(url.split())}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(sha1.digest()).decode()}"]
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = payload[:0]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    yield ("\r\n".join(head) + "\r\n\r\n" + http).encode()
    for at in range(0, len(payload), CHUNK_BYTES):
        yield payload[at:at + CHUNK_BYTES]
    yield b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write a record per row and return the archives' ``path`` and ``n_records``.

    Of rows with equal payloads of at least ``min_revisit_bytes``, that with
    the largest key is written whole and the others refer to it.  Null payloads
    and addresses count as empty.  Rows with equal keys make records with equal
    ids, and rows without a key are left out.  Other columns are ignored.

    ``folder`` is one that all executors reach and that pyarrow can open.  Each
    attempt of a task writes a file of its own; only the returned ones count.
    """
    rows = (pages.where(F.col(key).isNotNull()).select(key, url, payload)
            .join(revisits(pages, key, payload, min_revisit_bytes), key, "left"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        path, n = f"{base}/{uuid.uuid4().hex}.warc.gz", 0
        store.create_dir(base, recursive=True)
        with store.open_output_stream(path, compression=None, buffer_size=CHUNK_BYTES) as out:
            for batch in batches:
                body = batch.column(2).cast(pa.binary())
                for k, (page, address, other) in enumerate(zip(*(batch.column(c).to_pylist() for c in (0, 1, 3)))):
                    whole = body[k].as_buffer()
                    refers = None if other is None else f"urn:page:{other}"
                    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                    for part in record_parts(f"urn:page:{page}", address or "", memoryview(whole or b""), refers, date):
                        out.write(packer.compress(part))
                    out.write(packer.flush())
                    n += 1
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([n], pa.int64())], ["path", "n_records"])

    return written(rows.mapInArrow(run, "path string, n_records long").where("n_records > 0"), "archives")


def _headers(stream) -> dict[str, str]:
    lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    return {name.strip().lower(): value.strip() for name, _, value in (x.decode().partition(":") for x in lines)}


def read_records(stream, with_data: bool = False, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Chunk rows of an unpacked archive; every record has one at least, numbered from 0."""
    while first := stream.readline():
        if not first.strip():
            continue
        head = _headers(stream)
        stream.readline()  # the status line of the answer that the record holds
        http = _headers(stream)
        size = int(http["content-length"])
        about = head["warc-record-id"].strip("<>"), head["warc-type"], head.get("warc-refers-to", "").strip("<>") or None
        if about[1] == "revisit":
            digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
            yield about[0], 0, *about[1:], 0, digest, size, None
            continue
        sha1, number, left = hashlib.sha1(), 0, size
        while left or not number:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise EOFError(f"{about[0]} ends early")
            sha1.update(data)
            left -= len(data)
            yield about[0], number, *about[1:], len(data), sha1.hexdigest(), size - left, data if with_data else None
            number += 1


def read_archives(archives: DataFrame, folder: str, with_data: bool = False,
                  chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of archives: a row for each ``record_id`` and ``chunk_no``.

    ``n_bytes`` is the chunk's own size; ``payload_bytes`` and ``sha1`` cover the
    payload up to and with the chunk, so the last chunk has those of the whole.
    A revisit has one chunk without bytes, with the size and digest of the
    payload it refers to.  ``data`` is null unless asked for.
    """
    names = [c.split()[0] for c in CHUNKS.split(", ")]
    types = [pa.string(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            rows: list[tuple] = []
            with store.open_input_stream(path, compression=None, buffer_size=CHUNK_BYTES) as packed, \
                    gzip.GzipFile(fileobj=packed) as stream:
                for row in read_records(stream, with_data, chunk_bytes):
                    rows.append(row)
                    if len(rows) >= (16 if with_data else 5000):
                        yield batch(rows)
                        rows = []
            if rows:
                yield batch(rows)

    return archives.select("path").repartition(max(1, archives.count()), "path").mapInArrow(run, CHUNKS)


def payloads(chunks: DataFrame) -> DataFrame:
    """One row per record: ``record_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``."""
    last = F.max_by(F.struct("payload_bytes", "sha1", "record_type", "refers_to"), "chunk_no").alias("last")
    return chunks.groupBy("record_id").agg(last).select(
        "record_id", "last.payload_bytes", F.col("last.sha1").alias("payload_digest"), "last.record_type",
        "last.refers_to")
