"""Web archives: write pages as gzipped WARC records, read archives in parallel byte ranges."""

from __future__ import annotations

import base64
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.llm.staging import staged

_MAGIC = b"\x1f\x8b\x08"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLOCK = 1 << 20

RECORD_SCHEMA = ("record_id string, target_uri string, record_type string, payload_digest string, "
                 "payload_bytes long, refers_to string, payload binary")


def _record(page: dict, date: str) -> bytes:
    """One gzip member holding one WARC record."""
    payload = (page["html"] or "").encode()
    digest = base64.b32encode(bytes.fromhex(page["sha1"])).decode()
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    name = f"urn:page:{page['id']}"
    uri = re.sub(r"[\x00-\x20\x7f<>]", lambda m: f"%{ord(m[0]):02X}", page["url"] or name)
    kind, more = "response", ""
    if page["refers_to"] is not None:
        kind = "revisit"
        more = f"WARC-Refers-To: <urn:page:{page['refers_to']}>\r\nWARC-Profile: {_REVISIT}\r\n"
        payload = b""
    head = (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{name}>\r\nWARC-Target-URI: {uri}\r\n"
            f"WARC-Date: {date}\r\nWARC-Payload-Digest: sha1:{digest}\r\n{more}"
            f"Content-Type: application/http; msgtype=response\r\n"
            f"Content-Length: {len(http) + len(payload)}\r\n\r\n").encode()
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + http + payload + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_revisit_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page under `folder`; returns the files as (path, bytes).

    Of pages with equal payloads of at least `min_revisit_bytes`, the one with the
    smallest id is stored as a response; the others become revisit records that
    name it and carry no payload.  A null payload is empty, a null url becomes the
    record's own name, and pages without an id are responses of their own.

    `folder` must be one that executors can write, local or remote (any address
    pyarrow opens).  Each task attempt writes a file of its own, and only files of
    finished tasks are listed, so retried tasks leave no doubles.
    """
    digests = pages.select(
        F.col(id_col).alias("id"), F.sha1(F.coalesce(payload_col, F.lit(""))).alias("sha1"),
        F.octet_length(F.coalesce(payload_col, F.lit(""))).alias("size"))
    digests = staged(digests.filter(F.col("size") >= min_revisit_bytes), "payload-digests")
    # Equal payloads meet as one row per digest; only repeats are joined back,
    # on the page id, so a payload that fills a third of the pages stays spread.
    repeated = digests.groupBy("sha1").agg(F.min("id").alias("refers_to"), F.max("id").alias("last")) \
        .filter("refers_to < last").drop("last")
    revisits = (digests.join(repeated, "sha1").filter("id > refers_to")
                .select("id", "sha1", "refers_to").distinct())
    records = (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                            F.col(payload_col).alias("html"),
                            F.sha1(F.coalesce(payload_col, F.lit(""))).alias("sha1"))
               .join(revisits, ["id", "sha1"], "left"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        out, path, size = None, f"{uuid.uuid4().hex}.warc.gz", 0
        for batch in batches:
            for page in batch.to_pylist():
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{path}", compression=None)
                size += out.write(member := _record(page, date)) or len(member)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder.rstrip('/')}/{path}"], "bytes": [size]})

    return staged(records.mapInArrow(write, "path string, bytes long"), "archive-files")


class _Blocks:
    """Random access to a file through one buffered block."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size, self.at, self.data = file, file.size(), 0, b""

    def read(self, at: int, n: int) -> bytes:
        if not self.at <= at <= at + n <= self.at + len(self.data) and at < self.size:
            self.file.seek(at)
            self.at, self.data = at, self.file.read(max(n, _BLOCK))
        return self.data[at - self.at:at - self.at + n]


def _member(blocks: _Blocks, at: int) -> tuple[bytes, int] | None:
    """The gzip member at `at` and its length, or None if no WARC record begins there."""
    unpack, data, begin = zlib.decompressobj(31), [], at
    while not unpack.eof:
        chunk = blocks.read(at, 16 << 10)
        if not chunk:
            return None
        try:
            data.append(unpack.decompress(chunk))
        except zlib.error:
            return None
        at += len(chunk)
        if len(data) == 1 and not data[0].startswith(b"WARC/"):
            return None
    return b"".join(data), at - len(unpack.unused_data) - begin


def _members(blocks: _Blocks, start: int, end: int) -> Iterator[bytes]:
    """Decoded members that begin in [start, end), wherever they end."""
    at = start
    while at < end:
        window = blocks.read(at, min(_BLOCK // 4, blocks.size - at))
        found = window.find(_MAGIC)
        if found < 0:
            if at + len(window) >= blocks.size:
                return
            at += max(len(window) - len(_MAGIC) + 1, 1)
            continue
        at += found
        if at >= end:
            return
        member = _member(blocks, at)
        if member is None:
            at += 1
        else:
            yield member[0]
            at += member[1]


def _headers(text: bytes) -> dict[str, str]:
    lines = text.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _parsed(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    head = _headers(head)
    http, _, payload = block[:int(head["content-length"])].partition(b"\r\n\r\n")
    name = lambda key: head[key].strip("<>") if key in head else None
    kind = head["warc-type"]
    return {
        "record_id": name("warc-record-id"), "target_uri": head.get("warc-target-uri"),
        "record_type": kind, "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:"),
        "payload_bytes": len(payload) if kind != "revisit" else int(_headers(http)["content-length"]),
        "refers_to": name("warc-refers-to"), "payload": payload if kind != "revisit" else None,
    }


def read_archives(spark: SparkSession, files: DataFrame, split_bytes: int = 32 << 20,
                  most_tasks: int = 20_000) -> DataFrame:
    """Records of gzipped archives given as (path, bytes), read in ranges of `split_bytes`.

    A range's task looks for gzip members from its first byte on, accepts those
    that decode to a WARC header, and owns the records that begin inside the
    range, so each record is read exactly once and one large file feeds many tasks.
    Ranges are dealt out one to a task, up to `most_tasks` tasks.
    """
    ranges = (files.filter("bytes > 0")
              .select("path", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(split_bytes))).alias("start"))
              .withColumn("end", F.col("start") + split_bytes))
    # Adaptive execution would merge these few bytes into one task; a stated number stays.
    ranges = ranges.repartition(min(max(ranges.count(), 1), most_tasks))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("target_uri", pa.string()), ("record_type", pa.string()),
                            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                            ("refers_to", pa.string()), ("payload", pa.binary())])
        for part in (row for batch in batches for row in batch.to_pylist()):
            store, path = fs.FileSystem.from_uri(part["path"])
            with store.open_input_file(path) as file:
                rows, held = [], 0
                for record in _members(_Blocks(file), part["start"], part["end"]):
                    rows.append(_parsed(record))
                    held += len(record)
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.mapInArrow(read, RECORD_SCHEMA)
