"""Conversion of ARC web archives, versions 1 and 2, to WARC.

An ARC file is a chain of records, each a header line that declares the length of what
follows; where a record starts is known only from the one before. So one task reads one
archive from its start, as Spark's binary file source hands it over (up to 2 GB each).
The fields that WARC asks for and ARC lacks are derived: record ids from the place in the
archive, so that a repeated task gives the same ones, and digests from the payloads.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Fields of a record's header line in each version of the format.
ARC_FIELDS = {
    1: ("url", "ip", "date", "type", "length"),
    2: ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"),
}
RECORD_SCHEMA = """record_id string, warc_type string, target_uri string, warc_date string, ip_address string,
content_type string, head binary, payload binary, payload_sha1 string"""
WARC_SCHEMA = RECORD_SCHEMA + ", refers_to string"
# Payloads of fewer bytes are always stored whole.
REVISIT_BYTES = 1_000
_BATCH_BYTES = 8 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _opened(data: bytes):
    """An archive as a file; compressed ones are unpacked as they are read."""
    raw = io.BytesIO(data)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw)) if data[:2] == b"\x1f\x8b" else raw


def _next_line(file) -> bytes:
    """The next line that is not empty; none at the end of the file."""
    while (line := file.readline()) and not line.strip():
        pass
    return line


def _http_parts(block: bytes) -> tuple[bytes | None, bytes]:
    """Head (with the blank line after it) and body of an HTTP response; other blocks are all body."""
    if not block.startswith(b"HTTP/"):
        return None, block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[: end.end()], block[end.end() :]) if end else (block, b"")


def arc_records(data: bytes, name: str) -> Iterator[dict]:
    """The records of one ARC file with their WARC fields; the first one describes the archive itself.

    ``name`` is the file's name, which becomes part of the record ids."""
    file = _opened(data)
    version = None
    while line := _next_line(file):
        place = file.tell() - len(line)
        try:
            # in the first record only the last field, the length, is at the same place in both versions
            fields = line.rstrip(b"\r\n").rsplit(b" ", len(ARC_FIELDS[version]) - 1 if version else -1)
            length = int(fields[-1])
            block = file.read(length)
            if version is None:
                version = int(block.split(b" ", 1)[0])
                fields = line.rstrip(b"\r\n").rsplit(b" ", len(ARC_FIELDS[version]) - 1)
            record = dict(zip(ARC_FIELDS[version], fields, strict=True))
        except (ValueError, KeyError) as e:
            raise ValueError(f"{name}: no ARC record header at byte {place}: {line[:200]!r}") from e
        if len(block) < length:
            raise ValueError(f"{name}: the record at byte {place} declares {length} bytes, {len(block)} are left")
        described = record["url"].startswith(b"filedesc:")
        head, payload = _http_parts(block)
        yield {
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{place}')}>",
            "warc_type": "warcinfo" if described else "resource" if head is None else "response",
            "target_uri": None if described else quote(record["url"], safe="!#$%&'()*+,/:;=?@[]~"),
            "warc_date": _iso_date(record["date"]),
            "ip_address": record["ip"].decode("ascii", "replace"),
            "content_type": record["type"].decode("ascii", "replace"),
            "head": head,
            "payload": payload,
            "payload_sha1": hashlib.sha1(payload).hexdigest(),
        }


def _iso_date(date: bytes) -> str:
    """``yyyyMMddHHmmss``, of which the oldest archives leave out the seconds, as an ISO time."""
    d = date.decode("ascii", "replace").ljust(14, "0")
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def _archive_rows(spark: SparkSession, path: str, records, schema: str) -> DataFrame:
    """What ``records(data, name)`` finds in each archive under ``path``, in batches of bounded size."""
    arrow = spark.createDataFrame([], schema).schema
    names = arrow.fieldNames()
    kinds = [pa.binary() if f.dataType.simpleString() == "binary" else pa.string() for f in arrow]

    def batch(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], k) for c, k in zip(names, kinds)], names)

    def read(batches):
        for files in batches:
            for location, content in zip(files.column(0), files.column(1)):
                rows, held = [], 0
                for record in records(content.as_py(), location.as_py().rsplit("/", 1)[-1]):
                    rows.append(record)
                    held += len(record["payload"] or b"")
                    if held > _BATCH_BYTES or len(rows) == 10_000:
                        yield batch(rows)
                        rows, held = [], 0
                if rows:
                    yield batch(rows)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the ARC files under ``path``, compressed or not, with the fields of WARC records.

    A header line that does not fit the version of its archive, or a record shorter than it
    declares, fails the read and names the archive and the place."""
    return _archive_rows(spark, path, arc_records, RECORD_SCHEMA)


def mark_revisits(records: DataFrame, newest: Column, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Turn responses that repeat another one's payload into revisits, which point to it in ``refers_to``.

    Of equal payloads of at least ``least_bytes``, the record with the largest ``newest`` stays a
    response (of equal ones, that with the largest id); null comes before all others."""
    repeatable = (F.col("warc_type") == "response") & (F.length("payload") >= least_bytes)
    kept = (
        records.where(repeatable)
        .groupBy(F.col("payload_sha1").alias("sha1"))
        .agg(F.max(F.struct(newest.alias("newest"), "record_id"))["record_id"].alias("kept"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    joined = records.join(kept, (F.col("payload_sha1") == F.col("sha1")) & repeatable, "left")
    repeats = F.col("kept") != F.col("record_id")
    return joined.select(
        *[c if c != "warc_type" else F.when(repeats, "revisit").otherwise(F.col(c)).alias(c) for c in records.columns],
        F.when(repeats, F.col("kept")).alias("refers_to"),
    )


def warc_record(record: dict) -> bytes:
    """One WARC record, from its version line to the two line ends after its block."""
    kind = record["warc_type"]
    payload = b"" if kind == "revisit" else record["payload"] or b""
    block = (record["head"] or b"") + payload
    digest = base64.b32encode(bytes.fromhex(record["payload_sha1"])).decode()
    content_type = record["content_type"] if record["head"] is None else "application/http; msgtype=response"
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": record["warc_date"],
        "WARC-Target-URI": record["target_uri"],
        "WARC-IP-Address": record["ip_address"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": record["refers_to"],
        "WARC-Profile": _PROFILE if kind == "revisit" else None,
        "Content-Type": content_type,
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _packed(record: bytes) -> bytes:
    """A record as a gzip member of its own, without its last byte.

    That is the highest byte of the record's length and thus zero; the text writer adds it as its line end.
    A record of 16 MB or more is followed by an empty member to end on zero too."""
    packed = gzip.compress(record, 6, mtime=0)
    return (packed if packed[-1] == 0 else packed + gzip.compress(b"", mtime=0))[:-1]


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as WARC files, each record compressed by itself, as archive readers expect.

    Each partition of ``records`` becomes one file. Their names end in ``.txt``, as Spark's
    text writer gives them. The folder must not exist."""

    def pack(batches):
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array([_packed(warc_record(row))], pa.binary())], ["value"])

    packed = records.mapInArrow(pack, "value binary").select(F.col("value").cast("string"))
    packed.write.option("lineSep", "\0").text(path)


def warc_records(data: bytes, name: str) -> Iterator[dict]:
    """The records of one WARC file; ``name`` says where a fault lies."""
    file = _opened(data)
    while line := _next_line(file):
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name}: no WARC record at byte {file.tell() - len(line)}: {line[:200]!r}")
        fields = {}
        while (line := file.readline()).strip():
            field, _, value = line.decode("utf-8", "replace").partition(":")
            fields[field.lower()] = value.strip()
        head, payload = _http_parts(file.read(int(fields["content-length"])))
        digest = fields.get("warc-payload-digest", "").partition(":")[2]
        yield {
            "record_id": fields["warc-record-id"],
            "warc_type": fields["warc-type"],
            "target_uri": fields.get("warc-target-uri"),
            "warc_date": fields["warc-date"],
            "ip_address": fields.get("warc-ip-address"),
            "content_type": fields.get("content-type"),
            "head": head,
            "payload": None if fields["warc-type"] == "revisit" else payload,
            "payload_sha1": base64.b32decode(digest).hex() if digest else hashlib.sha1(payload).hexdigest(),
            "refers_to": fields.get("warc-refers-to"),
        }


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files under ``path``, compressed or not; a revisit has no payload."""
    return _archive_rows(spark, path, warc_records, WARC_SCHEMA)


def captures(records: DataFrame) -> DataFrame:
    """Each response and revisit with the size of its full payload, and the HTTP head of the response that a revisit refers to.

    Columns: ``record_id, warc_type, target_uri, head, payload_bytes, payload_sha1, referred_head``."""
    found = records.where(F.col("warc_type").isin("response", "revisit"))
    found = found.withColumn("payload_bytes", F.length("payload").cast("long"))
    referred = found.where("warc_type = 'response'").select(
        F.col("record_id").alias("referred"), F.col("head").alias("referred_head"), F.col("payload_bytes").alias("referred_bytes")
    )
    return found.join(referred, F.col("refers_to") == F.col("referred"), "left").select(
        "record_id", "warc_type", "target_uri", "head",
        F.coalesce("payload_bytes", "referred_bytes").alias("payload_bytes"), "payload_sha1", "referred_head",
    )
