"""Converting legacy ARC web archives to WARC, and reading WARC back.

An ARC archive begins with a record that names its version, which settles the
fields of every header line.  Records follow one another by declared length, so
nothing in a page can be mistaken for a border.  Each becomes a WARC record with an
identifier derived from its place in the archive, so that a repeated conversion
gives the same one, a timestamp, a type and payload digests.  Of equal payloads one
is kept, and the others become revisits that refer to it.

Spark's text writer writes the archives: a WARC record ends in two line breaks,
which serve as its line separator.  Its commit protocol covers lost executors.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.session import discard, scratch_path

# Header fields by ARC version; the first, a URL, may itself hold spaces.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "media_type", "length"),
    b"2": ("url", "ip", "date", "media_type", "status", "checksum", "location", "offset", "filename", "length"),
}

CAPTURE = (
    "record_id string, record_type string, url string, ip string, date string, media_type string,"
    " header binary, payload binary, payload_digest string"
)
RECORD = (
    "record_id string, record_type string, url string, date string, refers_to string,"
    " header binary, payload binary, payload_bytes long, payload_digest string"
)

# Records held at once by a worker, and records per written file.
ROWS_PER_BATCH = 500
RECORDS_PER_FILE = 5000


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_date(date: str) -> str:
    """ISO timestamp of an ARC date; missing parts, as in 12-digit dates, take their lowest value."""
    full = date + "00000101000000"[len(date) :]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Header (with its empty line) and payload of an HTTP response; other blocks have no header."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    header, border, payload = block.partition(b"\r\n\r\n")
    return header + border, payload


def arc_records(archive: str, content: bytes) -> Iterator[tuple]:
    """The captures of one ARC archive, as rows of ``CAPTURE``."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at, fields = 0, None
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        line = content[at:end].rstrip(b"\r")
        if not line:
            at = end + 1
            continue
        length = int(line.rsplit(b" ", 1)[1])
        block = content[end + 1 : end + 1 + length]
        if len(block) < length:
            raise ValueError(f"{archive}: the record at byte {at} is cut short")
        if fields is None:
            version = block.split(b" ", 1)[0]
            if not line.startswith(b"filedesc://") or version not in ARC_FIELDS:
                raise ValueError(f"{archive}: no ARC version line")
            fields = ARC_FIELDS[version]
        else:
            own = dict(zip(fields, line.decode("utf-8", "replace").rsplit(" ", len(fields) - 1)))
            header, payload = split_http(block)
            yield (
                f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{at} {own["url"]}')}>",
                "response" if header else "resource",
                own["url"], own["ip"], warc_date(own["date"]), own["media_type"],
                header, payload, "sha1:" + sha1_base32(payload),
            )
        at = end + 1 + length


def warc_records(content: bytes) -> Iterator[tuple]:
    """The records of one WARC file, as rows of ``RECORD``."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8").split("\r\n")
        own = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        start, length = end + 4, int(own["content-length"])
        header, payload = split_http(content[start : start + length])
        revisit = own["warc-type"] == "revisit"
        yield (
            own["warc-record-id"], own["warc-type"], own.get("warc-target-uri"), own["warc-date"], own.get("warc-refers-to"),
            header, None if revisit else payload, None if revisit else len(payload),
            own.get("warc-payload-digest") if revisit else "sha1:" + sha1_base32(payload),
        )
        at = start + length + 4


def _in_batches(rows: Iterator[tuple], schema: str) -> Iterator[pd.DataFrame]:
    names, held = [field.split()[0] for field in schema.split(",")], []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_PER_BATCH:
            yield pd.DataFrame(held, columns=names)
            held = []
    if held:
        yield pd.DataFrame(held, columns=names)


def read_arc(archives: DataFrame) -> DataFrame:
    """The captures in ``archives (archive, content)``; a null content holds none."""

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for a, c in zip(batch["archive"], batch["content"]) if c for row in arc_records(a, c))
        yield from _in_batches(rows, CAPTURE)

    return archives.select("archive", "content").mapInPandas(parsed, CAPTURE)


def write_warc(captures: DataFrame, folder: str, prefer: Column, least_bytes: int = 0) -> None:
    """Write ``captures`` as gzip-compressed WARC files to the new folder ``folder``.

    Of responses with equal payloads of at least ``least_bytes`` bytes, the one with the
    highest ``prefer`` keeps its payload; the others become revisits of it.
    The captures are read twice, so they are first written to the shared work folder,
    which spares a second parse.
    """
    spark, parsed = captures.sparkSession, scratch_path(captures.sparkSession, "captures")
    captures.withColumn("rank", prefer).write.option("compression", "zstd").parquet(parsed)
    captures = spark.read.parquet(parsed)
    long_enough = (F.col("record_type") == "response") & (F.octet_length("payload") >= least_bytes)
    original = F.struct("rank", "record_id", "url", "date")
    repeated = (
        captures.where(long_enough).groupBy("payload_digest")
        .agg(F.max(original).alias("original"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1").select("payload_digest", "original")
    )
    rows = captures.join(repeated, "payload_digest", "left").withColumn(
        "revisit", F.coalesce(long_enough & (F.col("original.record_id") != F.col("record_id")), F.lit(False))
    )
    block = F.when(F.col("revisit"), F.col("header")).otherwise(F.concat("header", "payload"))
    line = lambda name, value: F.concat(F.lit(name + ": "), value)
    only_revisit = lambda value: F.when(F.col("revisit"), value)
    http = F.col("record_type") == "response"
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise(F.col("record_type"))),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.when(F.col("ip") != "0.0.0.0", F.col("ip"))),
        line("WARC-Payload-Digest", F.col("payload_digest")),
        only_revisit(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        only_revisit(line("WARC-Refers-To", F.col("original.record_id"))),
        only_revisit(line("WARC-Refers-To-Target-URI", F.col("original.url"))),
        only_revisit(line("WARC-Refers-To-Date", F.col("original.date"))),
        line("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("media_type"))),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    records = rows.select(F.concat(head.cast("binary"), block).cast("string").alias("value"))
    writer = records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)
    discard(spark, parsed)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the WARC files in ``folder``.

    A revisit has no payload of its own; its size is that of the record it refers to.
    """

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _in_batches((row for batch in batches for c in batch["content"] for row in warc_records(c)), RECORD)

    return spark.read.format("binaryFile").load(folder).select("content").mapInPandas(parsed, RECORD)
