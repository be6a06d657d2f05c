"""Converts legacy ARC web archives to WARC.

An ARC file opens with a version block that declares its header fields; every
record then has one header line and as many bytes as the line declares. The
converter derives what WARC wants on top: record ids, ISO timestamps, record types,
digests, and revisit records for payloads that an earlier record holds already.
"""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm.common import stored

#: Header fields of each ARC version.
FIELDS = {
    1: ("uri", "ip", "date", "content_type", "length"),
    2: ("uri", "ip", "date", "content_type", "result", "checksum", "location", "offset", "filename", "length"),
}
RECORDS = (
    "archive string, position long, uri string, ip string, date string, content_type string, head_bytes long, "
    "payload_bytes long, payload_digest string, block binary"
)
ENTRIES = (
    "record_id string, record_type string, uri string, date string, payload_bytes long, payload_digest string, "
    "refers_to string, refers_to_uri string"
)
END = "\r\n\r\n"


def unpacked(content: bytes) -> bytes:
    """The content, gunzipped if need be; members may follow one another."""
    if content[:2] != b"\x1f\x8b":
        return content
    parts = []
    while content:
        inflater = zlib.decompressobj(31)
        parts.append(inflater.decompress(content))
        content = inflater.unused_data.lstrip(b"\0")
    return b"".join(parts)


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def payload_start(block: bytes) -> int:
    """Length of the block's HTTP head; 0 if it has none."""
    if not block.startswith(b"HTTP/"):
        return 0
    ends = [at + len(gap) for gap in (b"\r\n\r\n", b"\n\n") if (at := block.find(gap)) >= 0]
    return min(ends, default=len(block))


def parse_arc(archive: str, data: bytes) -> Iterator[tuple]:
    """The records of one ARC file, without its version block. A header that does not
    fit the declared version, or a record cut short, raises ValueError."""
    at, fields = 0, FIELDS[1]
    while at < len(data):
        if data[at : at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        end = data.find(b"\n", at)
        line = data[at : end if end >= 0 else len(data)].decode("utf-8", "replace").rstrip("\r")
        if line.startswith("filedesc:"):
            length = int(line.rsplit(" ", 1)[1])
            fields = FIELDS[int(data[end + 1 : end + 1 + length].split(b" ", 1)[0])]
        else:
            values = dict(zip(fields, line.rsplit(" ", len(fields) - 1), strict=False))
            if len(values) < len(fields) or not values["length"].isdigit():
                raise ValueError(f"{archive}: no ARC header at byte {at}: {line[:80]!r}")
            length = int(values["length"])
            block = data[end + 1 : end + 1 + length]
            if len(block) < length:
                raise ValueError(f"{archive}: the record at byte {at} is cut short")
            head = payload_start(block)
            payload = memoryview(block)[head:]
            yield (
                archive, at, values["uri"], values["ip"], values["date"], values["content_type"],
                head, len(payload), sha1(payload), block,
            )
        at = end + 1 + length


def from_files(
    spark: SparkSession, path: str, parse: Callable[[str, bytes], Iterator[tuple]], ddl: str
) -> DataFrame:
    """Rows parsed from every file in a folder. A task holds one file at a time and
    hands its rows on in batches."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in ddl.split(", ")]
        kinds = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[part.split()[1]] for part in ddl.split(", ")]

        def batch(part: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[n] for r in part], k) for n, k in enumerate(kinds)], names)

        for files in batches:
            for n in range(files.num_rows):
                part: list[tuple] = []
                name = os.path.basename(files.column(0)[n].as_py())
                for row in parse(name, unpacked(files.column(1)[n].as_py())):
                    part.append(row)
                    if len(part) == 500:
                        yield batch(part)
                        part = []
                yield batch(part)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(rows, ddl)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC files, versions 1 and 2, plain or gzipped, in a folder."""
    return from_files(spark, path, parse_arc, RECORDS)


def with_revisits(records: DataFrame, rank: Column, least_bytes: int) -> DataFrame:
    """Add ``first``: the record that holds the same payload and has the lowest
    ``rank``, for all others of at least ``least_bytes``; null for the rest."""
    ranked = records.withColumn("rank", F.struct(rank.alias("by"), "archive", "position"))
    known = ranked.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
    known = known.agg(F.min(F.struct("rank", record_id().alias("id"), "uri", "date")).alias("first"), F.count("*").alias("n"))
    # Read back from files, so that a payload with very many records can be split.
    known = stored(known.where("n > 1").select(F.col("payload_digest").alias("digest"), "first"), "known-payloads")
    joined = ranked.join(known, F.col("payload_digest") == F.col("digest"), "left").drop("digest")
    other = (F.col("payload_bytes") >= least_bytes) & (F.col("first.rank") != F.col("rank"))
    return joined.withColumn("first", F.when(other, F.col("first"))).drop("rank")


def record_id() -> Column:
    """A UUID urn that depends on the record's place and content."""
    h = F.md5(F.concat_ws(" ", "archive", "position", "uri", "date", "payload_digest"))
    part = lambda start, size: F.substring(h, start, size)
    return F.concat(
        F.lit("<urn:uuid:"), part(1, 8), F.lit("-"), part(9, 4), F.lit("-3"), part(14, 3),
        F.lit("-8"), part(18, 3), F.lit("-"), part(21, 12), F.lit(">"),
    )


def iso_date(date: Column) -> Column:
    """ARC's 12 or 14 digits as a UTC timestamp."""
    digits = F.rpad(date, 14, "0")
    return F.regexp_replace(digits, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")


def write_warc(records: DataFrame, path: str, max_records: int = 5000) -> None:
    """Write ARC records with their ``first`` as gzipped WARC files of at most
    ``max_records`` records. A revisit keeps the HTTP head and leaves the payload out."""
    revisit, http = F.col("first").isNotNull(), F.col("head_bytes") > 0
    kind = F.when(revisit, "revisit").when(http, "response").otherwise("resource")
    block = F.when(revisit, F.substring("block", F.lit(1), F.col("head_bytes").cast("int"))).otherwise(F.col("block"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        line("WARC-Type", kind),
        line("WARC-Record-ID", record_id()),
        line("WARC-Date", iso_date(F.col("date"))),
        line("WARC-Target-URI", F.col("uri")),
        line("WARC-IP-Address", F.when(~F.col("ip").isin("0.0.0.0", "-"), F.col("ip"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("X-Payload-Length", F.col("payload_bytes").cast("string")),
        F.when(revisit, line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        line("WARC-Refers-To", F.col("first.id")),
        line("WARC-Refers-To-Target-URI", F.col("first.uri")),
        line("WARC-Refers-To-Date", iso_date(F.col("first.date"))),
        line("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    whole = F.concat(head.cast("binary"), block).cast("string").alias("value")
    writer = records.select(whole).write.option("lineSep", END).option("maxRecordsPerFile", max_records)
    writer.option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)


def parse_warc(archive: str, data: bytes) -> Iterator[tuple]:
    """The records of one WARC file. The digest of a stored payload is computed anew
    and must agree with the header."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        head = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
        start, length = end + 4, int(head["content-length"])
        digest = head.get("warc-payload-digest", "").removeprefix("sha1:")
        size = int(head.get("x-payload-length", -1))
        if head["warc-type"] in ("response", "resource"):
            block = data[start : start + length]
            payload = memoryview(block)[payload_start(block) :]
            if digest and sha1(payload) != digest:
                raise ValueError(f"{archive}: payload of {head['warc-record-id']} does not fit its digest")
            digest, size = digest or sha1(payload), len(payload)
        yield (
            head["warc-record-id"], head["warc-type"], head.get("warc-target-uri"), head.get("warc-date"), size,
            digest, head.get("warc-refers-to"), head.get("warc-refers-to-target-uri"),
        )
        at = start + length + 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files in a folder."""
    return from_files(spark, path, parse_warc, ENTRIES)


def convert_archives(spark: SparkSession, source: str, target: str, rank: Column | None = None, least_bytes: int = 0) -> None:
    """Convert all ARC files of a folder to WARC files in another. Of equal payloads of
    at least ``least_bytes``, the record with the lowest ``rank`` (by default the first
    by file and place) keeps the payload. An empty folder of archives gives none."""
    write_warc(with_revisits(read_arc(spark, source), F.lit(0) if rank is None else rank, least_bytes), target)
