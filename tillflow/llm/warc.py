"""Write web pages as WARC archives, and read the archives back.

An archive is a ``.warc.gz`` file as other tools know it: each record is a gzip member of its
own.  Pages whose bytes equal those of another page are written as revisits, which refer to
the record that has the payload.

Archives are written and read through Spark's file sources, so they can lie in any store
that Spark reaches.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A task starts a new archive once the open one has so many bytes.
ARCHIVE_BYTES = 8 << 20
#: Compressed bytes that the reader takes at a time.
READ_BYTES = 64 << 10

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _member(headers: dict[str, str], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _safe(url: str | None) -> str:
    """A URL can't break out of its header line: white space and controls are percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "") or "about:blank"


def page_record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One record; ``original`` is the page that has the payload if this is a revisit.

    The block of a revisit is the HTTP header alone, which still tells the payload's length.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _safe(url),
        "WARC-Payload-Digest": "sha1:" + _digest(payload),
        "WARC-Block-Digest": "sha1:" + _digest(block),
    }
    if original is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{original}>", "WARC-Profile": _PROFILE}
    return _member(headers | {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}, block)


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, date: datetime | None = None) -> None:
    """Writes one record for each row of ``pages`` (page_id, url, html) to a new folder.

    Of pages with equal bytes, at least ``least_revisit_bytes`` of them, the one with the
    largest id is the response and the others revisit it.  A NULL html is an empty page.
    Pages without an id, and rows that repeat the response's id, are responses themselves.
    Other columns are not read.

    Copies are counted by digest before anything is joined, so a page with very many copies
    is one row to the join, and its copies are split like any skewed key.
    """
    rows = pages.select(
        pages.page_id.cast("long").alias("page_id"),
        pages.url.cast("string").alias("url"),
        F.encode(F.coalesce(pages.html.cast("string"), F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    copied = (
        rows.where(F.octet_length("payload") >= least_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("digest", "original")
    )
    linked = rows.join(copied, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("original") != F.col("page_id"), F.col("original")).alias("original")
    )
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def archive(members: list[bytes]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], names=["archive"])

        members, size = [_member({"WARC-Type": "warcinfo", "WARC-Record-ID": "<urn:info:0>", "WARC-Date": stamp, "Content-Length": "0"}, b"")], 0
        header = members[:]
        for batch in batches:
            for page_id, url, payload, original in zip(*(column for column in batch.columns)):
                members.append(page_record(page_id.as_py(), url.as_py(), payload.as_py(), original.as_py(), stamp))
                size += len(members[-1])
                if size >= ARCHIVE_BYTES:
                    yield archive(members)
                    members, size = header[:], 0
        if size:
            yield archive(members)

    # The text source writes the bytes as they are, one archive to a file.  It must end a
    # row with something: a zero byte, which gzip readers skip as padding after the last member.
    archives = linked.mapInArrow(run, "archive binary").select(F.col("archive").cast("string").alias("value"))
    archives.write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(folder)


def read_members(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive, read from front to back.

    Members are unpacked as their bytes arrive.  Raises ValueError where an archive is cut
    short or where a length or digest doesn't match.
    """
    unpacker, parts = zlib.decompressobj(31), []
    begun = False
    for chunk in chunks:
        while chunk:
            if not begun:
                chunk = chunk.lstrip(b"\0")
                begun = bool(chunk)
                continue
            parts.append(unpacker.decompress(chunk))
            chunk = unpacker.unused_data
            if unpacker.eof:
                yield _record(b"".join(parts))
                unpacker, parts, begun = zlib.decompressobj(31), [], False
    if begun:
        raise ValueError("the archive ends inside a record")


def _record(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    headers = dict(line.split(": ", 1) for line in lines)
    size = int(headers["Content-Length"])
    if rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{headers['WARC-Record-ID']}: the block doesn't have {size} bytes")
    block = rest[:size]
    if "WARC-Block-Digest" in headers and headers["WARC-Block-Digest"] != "sha1:" + _digest(block):
        raise ValueError(f"{headers['WARC-Record-ID']}: the block doesn't match its digest")
    return headers, block


def _page_number(uri: str | None) -> int | None:
    number = uri.removeprefix("<urn:page:").removesuffix(">") if uri else ""
    return int(number) if number else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each page record of the archives in ``folder``.

    Columns: ``page_id``, ``url``, ``record_type``, ``payload`` (NULL for a revisit),
    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) of the full payload, ``refers_to``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                data, rows, size = memoryview(content.as_buffer()), [], 0
                for headers, block in read_members(bytes(data[at : at + READ_BYTES]) for at in range(0, len(data), READ_BYTES)):
                    if headers["WARC-Type"] not in ("response", "revisit"):
                        continue
                    http, _, payload = block.partition(b"\r\n\r\n")
                    length = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    whole = headers["WARC-Type"] == "response"
                    if whole and (len(payload), _digest(payload)) != (length, digest):
                        raise ValueError(f"{headers['WARC-Record-ID']}: the payload doesn't match its length or digest")
                    rows.append(
                        {
                            "page_id": _page_number(headers["WARC-Record-ID"]), "url": headers["WARC-Target-URI"], "record_type": headers["WARC-Type"],
                            "payload": payload if whole else None, "payload_bytes": length, "payload_digest": digest, "refers_to": _page_number(headers.get("WARC-Refers-To")),
                        }
                    )
                    size += len(payload)
                    if size >= ARCHIVE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())]
    )
    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(run, "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long")
