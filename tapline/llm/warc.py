"""Web archives: writing pages as WARC records, and a reader that salvages damaged files.

Each record is a gzip member of its own, so a reader can start at any record.
When a record fails a check (the member does not unpack, a length or the payload's
digest is wrong, the end is missing), the reader looks for the next member, or in
an unpacked archive the next version line, that starts a sound record, and reports
the bytes in between as a gap instead of giving up the rest of the file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from tapline.session import new_workspace
from tapline.sources.tables import read_table

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 64 << 20
_END = b"\r\n\r\n"
_MEMBER = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_START = re.compile(_MEMBER + rb"|" + _VERSION.pattern)
_PIECE = 1 << 14
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page's HTTP response, or its head alone where it revisits another page."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + _END
    block = head if refers_to is not None else head + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url or "about:blank"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        **({} if refers_to is None else {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _PROFILE}),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    return b"WARC/1.1\r\n" + "\r\n".join(f"{k}: {v}" for k, v in fields.items()).encode() + _END + block + _END


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class ArchiveWriter(DataSourceArrowWriter):
    """Each task writes archives under a hidden name; those of successful tasks get their final name at the end."""

    def __init__(self, path: str):
        self.path = path

    def _folder(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.path) if ":" in self.path else (fs.LocalFileSystem(), self.path)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, (store, folder) = [], self._folder()
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        store.create_dir(folder, recursive=True)
        out = None
        for batch in iterator:
            for page, url, html, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to")), strict=True):
                if out is None:
                    files.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(f"{folder}/.{files[-1]}", compression=None)
                record = record_bytes(page.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date)
                out.write(gzip.compress(record, 4, mtime=0))
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = self._folder()
        for name in (name for m in messages if m for name in m.files):
            store.move(f"{folder}/.{name}", f"{folder}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        store, folder = self._folder()
        for name in (name for m in messages if m for name in m.files):
            store.delete_file(f"{folder}/.{name}")


class ArchiveSink(DataSource):
    """The write format ``warc``, for rows of ``page_id, url, html, refers_to``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def writer(self, schema: StructType, overwrite: bool) -> ArchiveWriter:
        return ArchiveWriter(self.options["path"])


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write ``pages`` (``page_id, url, html``) as archives into a new ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one with
    the largest page_id is written whole and the others as revisits of it.  Null
    html is an empty payload; pages without page_id are always written whole.
    Rows that share a page_id but not their payload are told apart by its digest.
    """
    spark = pages.sparkSession
    spark.dataSource.register(ArchiveSink)
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    large = rows.where((F.octet_length("html") >= min_revisit_bytes) & F.col("page_id").isNotNull())
    digest = F.sha1(F.col("html").cast("binary")).alias("digest")
    digests = large.select("page_id", digest)
    whole = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to")
    revisits = digests.join(whole, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    rows.select("*", digest).join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to").write.format("warc").mode("append").save(folder)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _record(data: bytes, at: int) -> tuple[int, dict[str, str], bytes]:
    """End, fields and payload of the record at ``at``; ValueError if it fails a check."""
    if not _VERSION.match(data, at):
        raise ValueError("no version line")
    head = data.find(_END, at)
    fields = _fields(data[at:head]) if head >= 0 else {}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no length")
    start, end = head + 4, head + 4 + int(fields["content-length"])
    if data[end : end + 4] != _END:
        raise ValueError("wrong length or cut short")
    block = data[start:end]
    if "msgtype=response" in fields.get("content-type", ""):
        http, _, block = block.partition(_END)
        fields["payload-length"] = _fields(http).get("content-length", "")
    digest = fields.get("warc-payload-digest", "")
    if fields.get("warc-type") == "response" and digest.startswith("sha1:"):
        if base64.b32encode(hashlib.sha1(block).digest()).decode() != digest[5:]:
            raise ValueError("payload does not match its digest")
    return end + 4, fields, block


def _member(data: bytes, at: int) -> tuple[int, dict[str, str], bytes]:
    """The same for a record in a gzip member of its own."""
    unpack, parts, read, view = zlib.decompressobj(31), [], at, memoryview(data)
    try:
        while not unpack.eof and read < len(data):  # in pieces: what follows the member is copied each time
            parts.append(unpack.decompress(view[read : read + _PIECE]))
            read = min(read + _PIECE, len(data))
    except zlib.error as e:
        raise ValueError("member does not unpack") from e
    if not unpack.eof:
        raise ValueError("member is cut short")
    record = b"".join(parts)
    end, fields, block = _record(record, 0)
    if end != len(record):
        raise ValueError("member holds more than a record")
    return read - len(unpack.unused_data), fields, block


def read_records(data: bytes) -> Iterator[tuple[int, int, str | None, dict[str, str], bytes]]:
    """``start, end, problem, fields, payload`` for every record and every gap of an archive, in order."""
    at, gap, problem = 0, None, ""
    while at < len(data):
        packed = data.startswith(_MEMBER, at)
        try:
            end, fields, payload = _member(data, at) if packed else _record(data, at)
        except ValueError as e:
            if gap is None:
                gap, problem = at, str(e)
            found = _START.search(data, at + 1)
            at = found.start() if found else len(data)
            continue
        if gap is not None:
            yield gap, at, problem, {}, b""
            gap = None
        yield at, end, None, fields, payload
        at = end
    if gap is not None:
        yield gap, len(data), problem, {}, b""


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives in ``folder``; a gap has a ``problem`` and no ``record_type``.

    A task holds one archive at a time, so archives should be of moderate size,
    as written here.  ``payload_bytes`` and ``payload_digest`` (hex) are those of
    the full payload, for revisits as their heads state them.  ``payload`` is null
    unless ``payloads``.
    """
    schema = (
        "archive string, start long, end long, problem string, record_type string, record_id string, refers_to string, "
        "uri string, payload_bytes long, payload_digest string, payload binary"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                rows = []
                for start, end, problem, f, payload in read_records(content.as_buffer().to_pybytes()):
                    kind, digest = f.get("warc-type"), f.get("warc-payload-digest", "")
                    size = int(f["payload-length"]) if kind == "revisit" and f.get("payload-length", "").isdecimal() else len(payload)
                    rows.append(
                        {
                            "archive": path, "start": start, "end": end, "problem": problem, "record_type": kind,
                            "record_id": f.get("warc-record-id"), "refers_to": f.get("warc-refers-to"), "uri": f.get("warc-target-uri"),
                            "payload_bytes": None if problem else size,
                            "payload_digest": base64.b32decode(digest[5:]).hex() if digest.startswith("sha1:") else None,
                            "payload": payload if payloads and not problem else None,
                        }
                    )
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema=wire)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=wire)

    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    wire = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in schema.split(", "))])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc*").load(folder).select("path", "content")
    return files.mapInArrow(run, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives in the shared folder and read them back."""
    folder = new_workspace(spark, "warc")
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder, payloads=False).select(
        F.expr("try_cast(regexp_extract(record_id, '<urn:page:(-?[0-9]+)>', 1) AS bigint)").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.expr("try_cast(regexp_extract(refers_to, '<urn:page:(-?[0-9]+)>', 1) AS bigint)").alias("refers_to"),
    )
