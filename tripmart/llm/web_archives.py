"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file opens with a version block that names the fields of its record
lines: five in version 1, ten in version 2.  Each record line declares how many
bytes follow it, and only that length says where the record ends.  ARC has no
record ids, types or digests; they are made up here from what it does hold, so
that the same file in the same place always converts to the same WARC records.

Archives are read and written by Spark as gzip files, in any store it reaches.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Smaller payloads are kept in each record, as a reference would save nothing.
MIN_SHARED_BYTES = 1000
RECORDS_PER_FILE = 20_000
ARC_FIELDS = {
    "1": ("url", "ip", "date", "content_type", "length"),
    "2": ("url", "ip", "date", "content_type", "result", "checksum", "location", "offset", "filename", "length"),
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_RECORDS = (
    "record_id string, type string, date string, url string, ip string, content_type string, "
    "http_head string, payload binary, payload_bytes long, payload_sha1 string"
)
_NAMES = [f.split()[0] for f in _RECORDS.split(", ")]
_TYPES = [pa.string()] * 7 + [pa.binary(), pa.int64(), pa.string()]
BATCH_BYTES = 8 << 20


class _Reader:
    """Lines and byte counts from a gzip file held in memory, unpacked as it is read."""

    def __init__(self, data: bytes):
        self.left, self.ready, self.at = data, b"", 0
        self.unpack = zlib.decompressobj(31) if data[:2] == b"\x1f\x8b" else None

    def _more(self) -> bool:
        if not self.left:
            return False
        if self.unpack is None:
            new, self.left = self.left, b""
        else:
            new = self.unpack.decompress(self.left, 1 << 22)
            self.left = self.unpack.unconsumed_tail
            if self.unpack.eof:  # a file may hold several gzip members
                self.left, self.unpack = self.unpack.unused_data, zlib.decompressobj(31)
        self.ready, self.at = self.ready[self.at :] + new, 0
        return True

    def line(self) -> bytes | None:
        """The next line without its end; None at the end of the file."""
        start = self.at
        while (end := self.ready.find(b"\n", start)) < 0:
            if not self._more():
                rest, self.at = self.ready[self.at :], len(self.ready)
                return rest or None
            start = self.at
        line, self.at = self.ready[self.at : end], end + 1
        return line.removesuffix(b"\r")

    def take(self, count: int) -> bytes:
        while len(self.ready) - self.at < count and self._more():
            pass
        data = self.ready[self.at : self.at + count]
        if len(data) < count:
            raise ValueError(f"a record declares {count} bytes, but only {len(data)} follow")
        self.at += count
        return data


def read_arc(data: bytes) -> Iterator[dict]:
    """Records of one ARC file as ``url, ip, date, content_type, block``, without its version block.

    Raises ``ValueError`` for an unknown version, a line with other fields than
    the version has, and a record that ends early.
    """
    reader, fields = _Reader(data), None
    while (line := reader.line()) is not None:
        if not line.strip():
            continue
        values = line.decode("utf-8", "replace").split(" ")
        if values[0].startswith("filedesc://"):
            block = reader.take(int(values[-1]))
            version = block.split(None, 1)[0].decode("ascii", "replace") if block.split() else ""
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown ARC version {version!r}")
            fields = ARC_FIELDS[version]
            continue
        if fields is None or len(values) < len(fields):
            raise ValueError(f"not a record line of this ARC version: {line[:200]!r}")
        # Some crawlers left blanks in addresses; the other fields never have any.
        extra = len(values) - len(fields)
        record = dict(zip(fields, [" ".join(values[: extra + 1]), *values[extra + 1 :]]))
        yield record | {"block": reader.take(int(record["length"]))}


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers with the empty line after them, and the payload.  Old servers end lines in a bare line feed."""
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[: end.end()], block[end.end() :]) if end else (block, b"")


def _as_warc(record: dict, place: str) -> tuple:
    """``record`` with what WARC needs; ``place``, its archive and number there, tells equal records apart."""
    block, url = record["block"], record["url"]
    head, payload = b"", block
    if block.startswith(b"HTTP/"):
        head, payload = _split_http(block)
        kind, content_type = "response", "application/http; msgtype=response"
    else:
        kind, content_type = "resource", record["content_type"]
    digits = record["date"].ljust(14, "0")
    date = f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:14]}Z"
    digest = hashlib.sha1(payload)
    name = f"{url} {digits} {record['ip']} {hashlib.sha1(block).hexdigest()} {place}"
    record_id = f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}"
    return record_id, kind, date, url, record["ip"], content_type, head.decode("latin-1"), payload, len(payload), digest.hexdigest()


def _batches(rows: Iterator[tuple], names: list[str], types: list) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``BATCH_BYTES``, by the size of each row's payload (its 8th value)."""
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += len(row[7] or b"") + 200
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names=names)
            part, size = [], 0
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names=names)


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    return ((path.as_py(), content.as_py()) for batch in batches for path, content in zip(*batch.columns))


def read_arc_files(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per ARC record under ``path``, with the id, type, date and digest it gets as WARC.

    Without ``payloads`` that column is NULL and the bodies stay in their tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            _as_warc(record, f"{path} {number}") for path, data in _files(batches) for number, record in enumerate(read_arc(data))
        )
        return _batches(rows if payloads else ((*r[:7], None, *r[8:]) for r in rows), _NAMES, _TYPES)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, _RECORDS)


def _header(name: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")


def convert_arc_files(spark: SparkSession, source: str, target: str, rank: Column, min_bytes: int = MIN_SHARED_BYTES) -> None:
    """Write the ARC records under ``source`` as WARC files to the new folder ``target``.

    Of records with the same payload of at least ``min_bytes``, the one with
    the highest ``rank`` (an expression over the record's columns but its
    payload) keeps it; the others become revisits that refer to it.
    """
    light = read_arc_files(spark, source, payloads=False).filter(F.col("payload_bytes") >= min_bytes)
    first = F.max_by(F.struct("record_id", "url", "date"), F.struct(rank, "record_id"))
    shared = light.groupBy("payload_sha1").agg(first.alias("original"), F.count("*").alias("n")).filter("n > 1")
    records = read_arc_files(spark, source).join(shared.drop("n"), "payload_sha1", "left")
    revisit = F.col("original").isNotNull() & (F.col("original.record_id") != F.col("record_id"))
    digest = F.concat(F.lit("sha1:"), F.col("payload_sha1"))
    only = lambda value: F.when(revisit, value)
    # HTTP headers were read byte by byte and go out the same way.
    http_head = F.encode("http_head", "ISO-8859-1").cast("string")
    block = F.concat(http_head, F.when(revisit, "").otherwise(F.col("payload").cast("string")))
    head = F.concat(
        F.lit("WARC/1.0\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise(F.col("type"))),
        _header("WARC-Record-ID", F.concat(F.lit("<"), F.col("record_id"), F.lit(">"))),
        _header("WARC-Date", F.col("date")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-IP-Address", F.col("ip")),
        _header("WARC-Payload-Digest", digest),
        _header("WARC-Profile", only(F.lit(REVISIT_PROFILE))),
        _header("WARC-Refers-To", only(F.concat(F.lit("<"), F.col("original.record_id"), F.lit(">")))),
        _header("WARC-Refers-To-Target-URI", only(F.col("original.url"))),
        _header("WARC-Refers-To-Date", only(F.col("original.date"))),
        _header("Content-Type", F.col("content_type")),
        _header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    # A record ends in two line ends: one here and one from the writer.
    text = records.select(F.concat(head, block, F.lit("\r\n")).alias("value"))
    text.write.option("lineSep", "\r\n").option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).text(target)


def read_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of one WARC file."""
    reader = _Reader(data)
    while (line := reader.line()) is not None:
        if not line:
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:200]!r}")
        fields = {}
        while line := reader.line():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, reader.take(int(fields["content-length"]))


def _sha1_hex(digest: str) -> str:
    """Bare hexadecimal form of a ``sha1:`` digest, which archives write in base 16 or 32."""
    value = digest.removeprefix("sha1:")
    return value.lower() if len(value) == 40 else base64.b32decode(value).hex()


def read_warc_files(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per WARC record under ``path``, with ``refers_to`` for revisits.

    A revisit has its original's digest but no payload and no ``payload_bytes``.
    A payload that does not match its digest raises ``ValueError``.
    """

    def row(fields: dict[str, str], block: bytes) -> tuple:
        http = "application/http" in fields.get("content-type", "")
        head, payload = _split_http(block) if http else (b"", block)
        revisit = fields["warc-type"] == "revisit"
        digest = _sha1_hex(fields["warc-payload-digest"]) if "warc-payload-digest" in fields else None
        if not revisit and digest not in (None, found := hashlib.sha1(payload).hexdigest()):
            raise ValueError(f"payload of {fields['warc-record-id']} has digest {found}, not {digest}")
        return (
            fields["warc-record-id"].strip("<>"), fields["warc-type"], fields["warc-date"], fields.get("warc-target-uri"),
            fields.get("warc-ip-address"), fields.get("content-type"), head.decode("latin-1"),
            payload if payloads and not revisit else None, None if revisit else len(payload), digest,
            fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row(*record) for _, data in _files(batches) for record in read_warc(data))
        return _batches(rows, [*_NAMES, "refers_to"], [*_TYPES, pa.string()])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, f"{_RECORDS}, refers_to string")
