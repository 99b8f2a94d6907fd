"""WARC archives: writing captures, reading records, and assembling transactions.

Each capture becomes a response (or a revisit of an equal payload), a request and
a metadata record. The last two name the first by WARC-Concurrent-To, and
`assemble` joins them back into one nested row per capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.functions.html import let

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
END = "\r\n\r\n"


def base32_sha1(column: Column) -> Column:
    """SHA-1 of a string's UTF-8 bytes in upper-case base32, as payload digests are written."""

    def letters(value: Column) -> Column:
        return F.concat(*[F.substring(F.lit(BASE32), F.shiftright(value, s).bitwiseAND(31) + 1, 1)
                          for s in (15, 10, 5, 0)])

    def written(digest: Column) -> Column:  # five hexadecimal digits are four letters
        values = F.array(*[F.conv(F.substring(digest, 5 * i + 1, 5), 16, 10).cast("int") for i in range(8)])
        return F.array_join(F.transform(values, letters), "")

    return let(F.sha1(column), written)


def _record(kind: str, name: Column, fields: dict[str, Column | str | None], body: Column) -> Column:
    lines = [F.lit(f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <"), name, F.lit(">\r\n")]
    for field, value in fields.items():
        value = F.lit(value) if isinstance(value, str) else value
        lines.append(F.coalesce(F.concat(F.lit(f"{field}: "), value, F.lit("\r\n")), F.lit("")))
    return F.concat(*lines, F.lit("Content-Length: "), F.octet_length(body).cast("string"), F.lit(END), body)


def write_archives(pages: DataFrame, path: str, date: str = "2025-01-01T00:00:00Z", least_bytes: int = 0,
                   captures_per_file: int = 4000, compression: str = "gzip") -> None:
    """Write every row of `pages` (page_id, url, html) to WARC files in the new folder `path`.

    With `compression` "gzip" each file is compressed as a whole; "none" leaves it plain.

    Of captures with equal payloads of at least `least_bytes`, the one with the
    smallest page_id is a response and the others are revisits that refer to it.
    A null html is an empty payload; a null url leaves its field out.
    """
    rows = pages.select(pages["page_id"].cast("bigint").alias("page_id"), pages["url"].cast("string").alias("url"),
                        F.coalesce(pages["html"].cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", base32_sha1(F.col("html")))
    first = rows.groupBy(F.col("digest").alias("same")).agg(F.min("page_id").alias("first"))
    rows = rows.join(first, F.col("digest") == F.col("same"))

    def named(page: Column, part: str) -> Column:
        return F.concat(F.lit(f"urn:capture:{part}:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(":"),
                        F.col("digest"))

    uri = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    name, size = named(F.col("page_id"), "response"), F.octet_length("html")
    common = {"WARC-Target-URI": uri, "WARC-Date": date}
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    size.cast("string"), F.lit(END))
    digest = F.concat(F.lit("sha1:"), F.col("digest"))
    http = {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": digest}
    revisit = _record("revisit", name, {**common, **http, "WARC-Profile": PROFILE, "WARC-Refers-To":
                      F.concat(F.lit("<"), named(F.col("first"), "response"), F.lit(">"))}, head)
    response = _record("response", name, {**common, **http}, F.concat(head, F.col("html")))
    again = ~F.col("page_id").eqNullSafe(F.col("first")) & (size >= least_bytes)
    joined = {**common, "WARC-Concurrent-To": F.concat(F.lit("<"), name, F.lit(">"))}
    request = _record("request", named(F.col("page_id"), "request"),
                      {**joined, "Content-Type": "application/http; msgtype=request"},
                      F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(f" HTTP/1.1{END}")))
    metadata = _record("metadata", named(F.col("page_id"), "metadata"),
                       {**joined, "Content-Type": "application/warc-fields"},
                       F.concat(F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"),
                                                    F.lit("\r\n")), F.lit("")),
                                F.lit("payload-length: "), size.cast("string"), F.lit("\r\n")))
    rows.select(F.concat_ws(END, F.when(again, revisit).otherwise(response), request, metadata)).write.option(
        "lineSep", END).option("maxRecordsPerFile", captures_per_file).text(path, compression=compression)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in head.split(b"\r\n"))
    return {k.strip().decode("utf-8", "replace").lower(): v.strip().decode("utf-8", "replace") for k, _, v in pairs}


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields (names in lower case) and the block of each record of an archive, plain or compressed."""
    if content.startswith(b"\x1f\x8b"):
        content = gzip.decompress(content)
    at = 0
    while (start := content.find(b"WARC/", at)) >= 0:
        body = content.index(b"\r\n\r\n", start) + 4
        fields = _fields(content[start:body - 4])
        at = body + int(fields["content-length"])
        if at > len(content):
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        yield fields, content[body:at]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["record_id", "type", "concurrent_to", "refers_to", "uri", "digest", "fields", "payload", "payload_bytes"]
    kinds = [pa.string()] * 6 + [pa.map_(pa.string(), pa.string()), pa.binary(), pa.int64()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    for files in batches:
        for content in files.column(0):
            rows, held = [], 0
            for fields, block in parse_records(content.as_py()):
                kind, said, payload, length = fields.get("warc-type"), fields.get("warc-payload-digest"), None, None
                extra = {}
                if kind == "response":
                    payload = block.partition(b"\r\n\r\n")[2]
                    length = len(payload)
                    if said != "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode():
                        raise ValueError(f"the payload of {fields.get('warc-record-id')} doesn't have its digest")
                elif kind == "metadata":
                    extra = {k: v for k, v in _fields(block).items() if k}
                ids = [(fields.get(f) or "").strip("<>") or None
                       for f in ("warc-record-id", "warc-concurrent-to", "warc-refers-to")]
                rows.append((ids[0], kind, ids[1], ids[2], fields.get("warc-target-uri"),
                             said and said.removeprefix("sha1:"), list(extra.items()), payload, length))
                held += len(block)
                if held > 8 << 20:
                    yield batch(rows)
                    rows, held = [], 0
            if rows:
                yield batch(rows)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files in `path`. A payload that doesn't have its digest fails the job."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_read, "record_id string, type string, concurrent_to string, refers_to string, uri string, "
                                   "digest string, fields map<string,string>, payload binary, payload_bytes bigint")


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: page_id, uri, capture, request and metadata.

    The request and metadata records are joined to their response or revisit by
    the record id that they name as concurrent. A capture without one of them has a
    null there; captures written twice come back twice.
    """
    captures = records.where(F.col("type").isin("response", "revisit")).select(
        "record_id", "uri", F.struct("record_id", "type", "refers_to", "digest", "payload_bytes", "payload").alias(
            "capture"))
    requests = records.where("type = 'request' and concurrent_to is not null").groupBy(
        F.col("concurrent_to").alias("requested")).agg(F.min(F.struct("record_id", "uri")).alias("request"))
    metadata = records.where("type = 'metadata' and concurrent_to is not null").groupBy(
        F.col("concurrent_to").alias("described")).agg(F.min(F.struct(
            "record_id", F.col("fields")["page-id"].cast("bigint").alias("page_id"),
            F.col("fields")["payload-length"].cast("bigint").alias("payload_bytes"))).alias("metadata"))
    return captures.join(requests, F.col("record_id") == F.col("requested"), "left").join(
        metadata, F.col("record_id") == F.col("described"), "left").select(
        F.col("metadata.page_id").alias("page_id"), "uri", "capture", "request", "metadata")


def captured_pages(captures: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to (a page_id) of assembled captures."""
    return captures.select(
        "page_id", F.coalesce("capture.payload_bytes", "metadata.payload_bytes").alias("payload_bytes"),
        F.col("capture.digest").alias("payload_digest"), F.col("capture.type").alias("record_type"),
        F.split("capture.refers_to", ":")[3].try_cast("bigint").alias("refers_to"))
