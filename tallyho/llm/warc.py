"""Web captures as WARC archives: written by Spark, read back and assembled.

Each capture is stored as three records: the request, the response and a
metadata record; the first and last name the response in their
``WARC-Concurrent-To`` field.  A page whose payload another capture has already
is stored as a ``revisit`` that refers to that capture.  Reading joins the
records of a transaction into one nested row.

Archives are gzip files in a folder that all executors share.
"""

from __future__ import annotations

import gzip
import io
import hashlib
from base64 import b32encode
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.workers import map_batches, text_or_empty
from tallyho.session import shared_dir

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Captures in one archive at most.
CAPTURES_PER_FILE = 2000
#: Records handed on at once when an archive is read.
RECORDS_PER_BATCH = 500
HEX_DIGITS_32, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC fields give it."""
    digits = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), HEX_DIGITS_32, BASE32)


def _record_id(kind: str, key: Column) -> Column:
    """A UUID that is the same whenever the capture is written."""
    digest = F.md5(F.concat(F.lit(f"{kind} "), key.cast("string")))
    parts = [F.substring(digest, at, size) for at, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(fields: dict[str, Column | str], block: Column) -> Column:
    """One record without the line end that closes it; null fields are left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value) for name, value in fields.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, length), F.lit("\r\n\r\n"), block, F.lit("\r\n"))


def write_captures(
    pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0,
    id_col: str = "page_id", url_col: str = "url", body_col: str = "html", captures_per_file: int = CAPTURES_PER_FILE,
) -> None:
    """Write every page as request, response (or revisit) and metadata record to ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, that
    with the largest id is the response and the others revisit it.  A null
    body is an empty payload, a null URL an empty one; line ends in URLs are dropped.
    """
    body = text_or_empty(body_col)
    rows = pages.select(
        F.col(id_col).alias("id"), F.regexp_replace(text_or_empty(url_col), r"[\r\n]", "").alias("url"), body.alias("body"),
        F.octet_length(body).alias("size"), base32_sha1(body).alias("digest"), F.xxhash64(body).alias("hash"),
    )
    same = ["digest", "size", "hash"]
    kept = rows.where(F.col("size") >= min_revisit_bytes).groupBy(*same).agg(F.max("id").alias("kept"), F.count(F.lit(1)).alias("n"))
    rows = rows.join(kept.where("n > 1").drop("n").hint("rebalance"), same, "left")
    revisit = F.coalesce(F.col("kept") != F.col("id"), F.lit(False))
    response_id = _record_id("response", F.col("id"))
    common = {"WARC-Date": captured_at, "WARC-Target-URI": F.col("url")}
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"),
        F.lit("\r\n\r\n"),
    )
    host = F.regexp_extract("url", r"^\w+://([^/?#]*)", 1)
    path = F.regexp_extract("url", r"^\w+://[^/?#]*([^#]*)", 1)
    records = [
        _record({"WARC-Type": "request", "WARC-Record-ID": _record_id("request", F.col("id")), **common,
                 "WARC-Concurrent-To": response_id, "Content-Type": "application/http; msgtype=request"},
                F.concat(F.lit("GET "), F.when(path == "", "/").otherwise(path), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n"))),
        _record({"WARC-Type": F.when(revisit, "revisit").otherwise("response"), "WARC-Record-ID": response_id, **common,
                 "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
                 "WARC-Refers-To": F.when(revisit, _record_id("response", F.col("kept"))),
                 "WARC-Profile": F.when(revisit, REVISIT_PROFILE), "Content-Type": "application/http; msgtype=response"},
                F.when(revisit, http).otherwise(F.concat(http, F.col("body")))),
        _record({"WARC-Type": "metadata", "WARC-Record-ID": _record_id("metadata", F.col("id")), **common,
                 "WARC-Concurrent-To": response_id, "Content-Type": "application/warc-fields"},
                F.concat(F.lit("page-id: "), F.col("id").cast("string"), F.lit("\r\n"), F.when(
                    revisit, F.concat(F.lit("revisited-page-id: "), F.col("kept").cast("string"), F.lit("\r\n"))
                ).otherwise(""))),
    ]
    # The writer's line end closes the last record of a capture.
    rows.select(F.concat_ws("\r\n", *records)).write.option("lineSep", "\r\n").option("compression", "gzip").option(
        "maxRecordsPerFile", captures_per_file
    ).text(folder)


def read_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields (names in lower case) and block of each record of an open archive."""
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        fields = _fields(archive)
        block = archive.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ValueError("the archive ends within a record")
        yield fields, block


def _fields(lines: io.BufferedIOBase) -> dict[str, str]:
    fields = {}
    while line := lines.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


RECORD_SCHEMA = (
    "record_id string, type string, url string, concurrent_to string, refers_to string, "
    "payload_digest string, payload_bytes long, page_id long, revisited_page_id long, payload binary"
)


def _parse(with_payload: bool):
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, block in read_records(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)))):
                    kind, digest, size, page, revisited, payload = fields["warc-type"], None, None, None, None, None
                    if kind in ("response", "revisit"):
                        stream = io.BytesIO(block)
                        stream.readline()
                        http = _fields(stream)
                        payload = stream.read()
                        if kind == "revisit":  # the payload is elsewhere; its fields are here
                            digest, size, payload = fields["warc-payload-digest"].partition(":")[2], int(http["content-length"]), None
                        else:
                            digest, size = b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
                    elif kind == "metadata":
                        about = _fields(io.BytesIO(block))
                        page, revisited = about.get("page-id"), about.get("revisited-page-id")
                    rows.append((fields["warc-record-id"], kind, fields.get("warc-target-uri"), fields.get("warc-concurrent-to"),
                                 fields.get("warc-refers-to"), digest, size, page and int(page), revisited and int(revisited),
                                 payload if with_payload else None))
                    if len(rows) == RECORDS_PER_BATCH:
                        yield _frame(rows, columns)
                        rows = []
                yield _frame(rows, columns)

    return parse


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=columns, dtype=object)
    return frame.astype({"payload_bytes": "Int64", "page_id": "Int64", "revisited_page_id": "Int64"})


def read_captures(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per capture: ``capture_id, request, response, metadata`` as nested rows.

    A response without request or metadata record has a null there; of several
    such records for one response, that with the smallest id counts.  The
    payload of a revisit is null, its size and digest are those of the full one.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    shared_dir(spark)
    records = map_batches(archives, _parse(with_payload), RECORD_SCHEMA).checkpoint()  # parsed once, read for each kind

    def beside(kind: str, *columns: str) -> DataFrame:
        """Request or metadata records by the response that they name."""
        own = records.where(F.col("type") == kind).select(F.col("concurrent_to").alias("capture_id"), F.struct("record_id", *columns).alias(kind))
        return own.groupBy("capture_id").agg(F.min(kind).alias(kind))

    responses = records.where(F.col("type").isin("response", "revisit")).select(
        F.col("record_id").alias("capture_id"),
        F.struct("type", "url", "refers_to", "payload_digest", "payload_bytes", "payload").alias("response"),
    )
    return responses.join(beside("request", "url"), "capture_id", "left").join(
        beside("metadata", "page_id", "revisited_page_id"), "capture_id", "left"
    ).select("capture_id", "request", "response", "metadata")
