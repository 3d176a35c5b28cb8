"""Web archives: write legacy ARC files, convert them to WARC, read WARC files.

An ARC file begins with a record that names its version and the fields of each
header line; a record's length is declared there and its content may hold
anything. The converter reads each line by the fields of its file and makes up
what ARC lacks: record identifiers, dates in ISO form, record types and payload
digests. Pages with equal payloads keep one response; the others become revisits
that refer to it.

Archives are written as Zstandard frames, one a record, so that they can be read
from any record on; archives of gzip members and plain ones are read as well.
Spark's text writer puts the frames down as they are, with an empty one between
two records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from datetime import datetime
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GZIP, ZSTD = b"\x1f\x8b", b"\x28\xb5\x2f\xfd"
ARC_FIELDS = {
    1: "URL IP-address Archive-date Content-type Archive-length",
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
#: URL, address, date and the other fields; URLs and content types may hold blanks.
ARC_LINE = re.compile(r"(.*) (\S+) ([0-9]{14}) (.*)")
#: The header that carries a page's id through both formats.
ID_HEADER = b"X-Page-Id"
RECORD = "page_id long, uri string, date string, payload_bytes long, payload_digest string, member binary"


def _member(data: bytes) -> bytes:
    return zstandard.compress(data, 3)


def _opened(content: bytes) -> io.BufferedIOBase:
    file = io.BytesIO(content)
    if content.startswith(GZIP):
        return gzip.open(file)
    if content.startswith(ZSTD):
        return io.BufferedReader(zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True), 1 << 16)
    return file


def _headers(block: bytes) -> dict[bytes, bytes]:
    lines = (line.partition(b":") for line in block.split(b"\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _write(members: DataFrame, path: str) -> None:
    """Write a column of packed records; each task writes one file."""
    members.select(members[0].cast("string")).write.option("encoding", "ISO-8859-1").option(
        "lineSep", _member(b"").decode("latin-1")).text(path)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("content")


def write_arc(pages: DataFrame, path: str, version: int = 1, id_col: str = "page_id", url_col: str = "url",
              html_col: str = "html", date: str = "20000101000000") -> None:
    """Write one ARC record per page: an HTTP response with the html in UTF-8."""
    fields = ARC_FIELDS[version]
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.col(html_col).cast("binary").alias("html"))

    def line(uri: str, kind: str, length: int) -> bytes:
        more = "200 - - 0 - " if version == 2 else ""
        return f"{uri} 0.0.0.0 {date} {kind} {more}{length}\n".encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        about = f"{version} 0 curbside\n{fields}\n".encode()
        out = [_member(line("filedesc://pages.arc", "text/plain", len(about)) + about + b"\n")]
        for batch in batches:
            for i, url, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                html = html or b""
                named = b"" if i is None else b"%s: %d\r\n" % (ID_HEADER, i)
                block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n%sContent-Length: %d\r\n\r\n%s" % (
                    named, len(html), html)
                uri = quote(url or "-", safe="%/:=&?~#+!$,;'@()*[]")
                out.append(_member(line(uri, "text/html", len(block)) + block + b"\n"))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["member"])
            out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["member"])

    _write(rows.mapInArrow(run, "member binary"), path)


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and content of each record of an ARC file. Lines that are
    no header where one is due are passed over, up to the next header."""
    names = ARC_FIELDS[1].split()
    with _opened(content) as file:
        while head := file.readline():
            line = ARC_LINE.fullmatch(head.decode("utf-8", "replace").rstrip("\r\n"))
            about = line and line[1].startswith("filedesc:")
            expected = ARC_FIELDS[1].split() if about else names
            values = [*line.groups()[:3], *line[4].rsplit(" ", len(expected) - 4)] if line else []
            if len(values) != len(expected) or not values[-1].isdecimal():
                continue
            content = file.read(int(values[-1]))
            if about:
                names = content.split(b"\n")[1].decode().split()
            else:
                yield dict(zip(names, values, strict=True)), content


def _warc_record(kind: str, uri: str, date: str, name: str, digest: str, block: bytes, more: str = "") -> bytes:
    head = (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:{name}>\r\nWARC-Date: {date}\r\n"
            f"WARC-Target-URI: {uri}\r\nWARC-Payload-Digest: sha1:{digest}\r\n{more}"
            f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n")
    return _member(head.encode() + block + b"\r\n\r\n")


def converted(arc: DataFrame, whole: bool = True) -> DataFrame:
    """ARC files to records, with each record as a WARC response if ``whole``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for fields, block in arc_records(content.as_py()):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    page = _headers(head).get(ID_HEADER.lower())
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    date = datetime.strptime(fields["Archive-date"], "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
                    member = _warc_record("response", fields["URL"], date, page.decode() if page else "", digest, block) if whole else b""
                    rows.append((int(page) if page else None, fields["URL"], date, len(payload), digest, member))
                    size += len(member)
                    if size > 4 << 20 or len(rows) == 10_000:
                        yield _rows(rows)
                        rows, size = [], 0
                if rows:
                    yield _rows(rows)
    return arc.mapInArrow(run, RECORD)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                      ["page_id", "uri", "date", "payload_bytes", "payload_digest", "member"])


def _revisit(record: Column) -> Column:
    """The WARC record of a page whose payload another page's response holds."""
    @F.pandas_udf("binary")
    def revisits(rows: pd.DataFrame) -> pd.Series:
        out = []
        for r in rows.itertuples(index=False):
            block = b"HTTP/1.1 200 OK\r\n%s: %d\r\nContent-Length: %d\r\n\r\n" % (ID_HEADER, r.page_id, r.payload_bytes)
            more = (f"WARC-Refers-To: <urn:page:{r.refers_to}>\r\n"
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n")
            out.append(_warc_record("revisit", r.uri, r.date, str(r.page_id), r.payload_digest, block, more))
        return pd.Series(out, dtype=object)
    return revisits(record)


def arc_to_warc(spark: SparkSession, arc: str, warc: str, least_bytes: int = 0) -> None:
    """Convert the ARC files in folder ``arc`` to WARC files in ``warc``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest id is the response and the others revisit it; records without a
    page id are always responses. The ids and digests alone decide that: payloads
    take one way, already packed, to the files.
    """
    files = _files(spark, arc)
    marks = converted(files, whole=False).where((F.col("payload_bytes") >= least_bytes) & F.col("page_id").isNotNull())
    latest = marks.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = marks.join(latest, "payload_digest").where(F.col("page_id") < F.col("refers_to")).select(
        "page_id", "payload_digest", "refers_to").distinct()
    records = converted(files).join(revisits, ["page_id", "payload_digest"], "left")
    again = records.where(F.col("refers_to").isNotNull())
    fields = F.struct("page_id", "uri", "date", "payload_bytes", "payload_digest", "refers_to")
    _write(records.where(F.col("refers_to").isNull()).select("member"), f"{warc}/responses")
    _write(again.select(_revisit(fields).alias("member")), f"{warc}/revisits")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per response or revisit record of the WARC files in ``path``:
    ``page_id, payload_bytes, payload_digest, record_type, refers_to, payload``
    (the payload is NULL for revisits; the bytes and digest are of the full one)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in warc_records(content.as_py()):
                    rows.append(record)
                    size += len(record[-1] or b"")
                    if size > 4 << 20 or len(rows) == 10_000:
                        yield out(rows)
                        rows, size = [], 0
                if rows:
                    yield out(rows)

    def out(rows: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                          ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content").mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def warc_records(content: bytes) -> Iterator[tuple]:
    with _opened(content) as file:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                continue
            head = line
            while (line := file.readline()).strip():
                head += line
            fields = _headers(head)
            block = file.read(int(fields[b"content-length"]))
            http, _, payload = block.partition(b"\r\n\r\n")
            named = _headers(http)
            page, kind, to = named.get(ID_HEADER.lower()), fields[b"warc-type"].decode(), fields.get(b"warc-refers-to")
            yield (int(page) if page else None, int(named[b"content-length"]),
                   fields[b"warc-payload-digest"].removeprefix(b"sha1:").decode(), kind,
                   int(to.removeprefix(b"<urn:page:").removesuffix(b">")) if to else None,
                   payload if kind == "response" else None)
