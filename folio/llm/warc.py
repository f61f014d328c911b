"""WARC archives: a deduplicating writer and a reader that splits files.

An archive is a row of gzip members, one for each record, so a reader can start at
any member.  Nothing lists where members start: a task scans its byte range for
the gzip magic, takes a hit for real only if it decodes to a WARC header, and owns
the records that start inside its range.

Archives are opened through ``pyarrow.fs``: local and mounted folders, S3, GCS and
HDFS (where libhdfs is installed).
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GZIP_MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 32 << 20
READ_BYTES = 1 << 20
#: Payloads shorter than this are stored again and again: a reference would save nothing.
MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _record(page_id: object, url: str | None, payload: bytes, digest: str, size: int, original: object) -> bytes:
    """One record; a revisit has the HTTP header of the full payload but no payload."""
    revisit = original is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % size + (b"" if revisit else payload)
    header = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<urn:page:{original}>" if revisit else None,
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write one record per page to archives in ``folder``; return their (path, length).

    Of equal payloads from ``MIN_REVISIT_BYTES`` on, the page with the largest id
    holds the payload and the others refer to it.  Null payloads are empty, null
    urls are left out.  The list names only archives that were finished: what a
    lost task leaves behind has another name and is never read.  An empty table
    gives no archive.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    records = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumns(
        {"digest": F.sha1("payload"), "size": F.octet_length("payload")}
    )
    shared = records.filter(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("times"))
    marked = records.join(shared.filter("times > 1").drop("times"), "digest", "left")
    refers_to = F.when(F.col("original") != F.col("id"), F.col("original"))
    needed = F.when(refers_to.isNull(), F.col("payload"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        name, length = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        stream = None
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                page_id, url, body, digest, size, original = row
                stream = stream or system.open_output_stream(f"{root}/{name}", compression=None)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(_record(page_id, url, body or b"", digest, size, original)) + packer.flush()
                stream.write(member)
                length += len(member)
        if stream:
            stream.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder.rstrip('/')}/{name}"], "length": [length]})

    return marked.select("id", "url", needed, "digest", "size", refers_to).mapInArrow(run, "path string, length long").checkpoint()


class Record(NamedTuple):
    """A record's place, headers by lower-case name, and content."""

    position: int
    headers: dict[str, str]
    content: bytes


def _decode(data: bytearray, start: int, source: BinaryIO) -> tuple[bytes, int] | None:
    """Decode the WARC record in the gzip member at ``start``, reading on as needed.

    Returns the record and where the member ends in ``data``, or None if no whole
    member with a WARC header starts there.
    """
    unpacker, out, at = zlib.decompressobj(31), bytearray(), start
    while not unpacker.eof:
        if at == len(data):
            more = source.read(READ_BYTES)
            if not more:
                return None
            data += more
        # Little at first: most false hits show at once.
        step = bytes(data[at : at + (512 if at == start else READ_BYTES)])
        try:
            out += unpacker.decompress(step)
        except zlib.error:
            return None
        at += len(step)
        if len(out) >= 5 and not out.startswith(b"WARC/"):
            return None
    return (bytes(out), at - len(unpacker.unused_data)) if out.startswith(b"WARC/") else None


def records_between(source: BinaryIO, start: int, end: int) -> Iterator[Record]:
    """The records whose members start from ``start`` up to before ``end``."""
    source.seek(start)
    data, base, at = bytearray(), start, 0
    while True:
        found = data.find(GZIP_MAGIC, at)
        if found < 0:
            # The magic may lie across two reads.
            keep = max(at, len(data) - len(GZIP_MAGIC) + 1)
            base, data, at = base + keep, data[keep:], 0
            more = source.read(READ_BYTES) if base < end else b""
            if not more:
                return
            data += more
            continue
        if base + found >= end:
            return
        member = _decode(data, found, source)
        if member is None:
            at = found + 1
            continue
        record, at = member
        head, _, rest = record.partition(b"\r\n\r\n")
        fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        headers = {name.strip().lower(): value.strip() for name, _, value in fields}
        length = headers.get("content-length", "")
        yield Record(base + found, headers, rest[: int(length)] if length.isdecimal() else rest)
        if at > 4 * READ_BYTES:
            base, data, at = base + at, data[at:], 0


def _row(path: str, record: Record) -> tuple:
    named = lambda header: (record.headers.get(header) or "").strip("<>") or None
    head, _, payload = record.content.partition(b"\r\n\r\n")
    is_http = record.headers.get("content-type", "").startswith("application/http")
    size = re.search(rb"(?i)^content-length:\s*(\d+)", head, re.M) if is_http else None
    payload = payload if is_http else record.content
    kind = record.headers.get("warc-type")
    digest = (record.headers.get("warc-payload-digest") or "").rpartition(":")[2] or None
    full = int(size[1]) if kind == "revisit" and size else len(payload)
    return path, record.position, kind, named("warc-record-id"), record.headers.get("warc-target-uri"), named("warc-refers-to"), digest, full, payload


_SCHEMA = pa.schema(
    [("path", pa.string()), ("position", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()), ("url", pa.string())]
    + [("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the records of archives given as (path, length), one row per record.

    Each archive is cut into byte ranges that tasks read on their own, so one huge
    file is read as fast as many small ones.  A record is read whole, even if it
    ends in another range.  ``payload_bytes`` is the size of the full payload, also
    for a revisit, which has none itself.  Damaged and unfinished members are
    passed over.  No archives, or empty ones, give no rows.
    """
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")))
    ranges = archives.filter("length > 0").select("path", starts.alias("start"))
    tasks = max(1, ranges.count())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                system, name = _open(path)
                rows, held = [], 0
                with system.open_input_file(name) as source:
                    for record in records_between(source, start, start + split_bytes):
                        rows.append(_row(path, record))
                        held += len(record.content)
                        if held > READ_BYTES * 4:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)

    kinds = "path string, position long, record_type string, record_id string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary"
    return ranges.repartition(tasks).mapInArrow(run, kinds)
