"""A content-addressed web archive: payloads stored once, record headers kept as written.

An archive folder holds two tables. `headers` has one row per record with its exact WARC and HTTP
header text; `payloads` has the bytes of each distinct payload under their SHA-256. A record is
rebuilt by joining the two, and its bytes are checked against the digest it was stored under.
`export_warc` writes the records as plain WARC 1.1 files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.session import written

CRLF = "\r\n"
HTTP_HEADER = "HTTP/1.1 200 OK" + CRLF + "Content-Type: text/html; charset=utf-8" + CRLF + CRLF


def base32(hex_digest: Column) -> Column:
    """Upper-case base32 of a SHA-1 in hex: each 5 hex digits make 4 of base 32."""
    groups = [F.lpad(F.conv(F.substr(hex_digest, F.lit(i), F.lit(5)), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(
    archive: str, record_type: Column, number: Column, url: Column, digest: Column, size: Column, first: Column, date: str
) -> Column:
    def urn(of: Column) -> Column:
        h = F.md5(F.concat(F.lit(archive), of.cast("string")))
        parts = [F.substr(h, F.lit(a), F.lit(n)) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
        return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))

    revisit = record_type == "revisit"
    block = F.lit(len(HTTP_HEADER)) + F.when(revisit, 0).otherwise(size)
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), record_type),
        F.concat(F.lit("WARC-Record-ID: "), urn(number)),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(url, r"[\x00-\x20]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), digest),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn(first))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), block.cast("string")),
    ]
    return F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF + CRLF + HTTP_HEADER))


def write_archive(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    min_revisit_bytes: int = 0,
    date: str = "2024-01-01T00:00:00Z",
) -> None:
    """Write one record per row of `pages` to a new folder.

    Of records with equal payloads of at least `min_revisit_bytes`, the one with the smallest key is
    the response and the others revisit it; smaller payloads always make responses. A null payload is
    empty, a null key comes last, and of repeated rows one is the response. Equal payloads are reduced
    before they are shuffled, so one that many pages share crosses the network once per task. Record ids
    are unique among all archives."""
    spark = pages.sparkSession
    body = F.coalesce(pages[payload].cast("binary"), F.lit(b""))
    rows = pages.select(pages[key].alias("page_id"), pages[url].cast("string").alias("url"), body.alias("payload"))
    rows = rows.withColumn("content_id", F.sha2("payload", 256))
    rows.groupBy("content_id").agg(F.first("payload").alias("payload")).write.option("compression", "zstd").parquet(f"{folder}/payloads")
    rows.select(
        "page_id", "url", "content_id", base32(F.sha1("payload")).alias("digest"), F.length("payload").cast("long").alias("size"),
        F.monotonically_increasing_id().alias("number"),
    ).write.parquet(f"{folder}/fetched")
    fetched = spark.read.parquet(f"{folder}/fetched")
    place = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "number")
    first = fetched.groupBy("content_id").agg(F.min(place).alias("first"))
    records = fetched.join(first, "content_id")
    revisit = (F.col("number") != F.col("first.number")) & (F.col("size") >= min_revisit_bytes)
    kind = F.when(revisit, "revisit").otherwise("response")
    url_ = F.coalesce("url", F.lit("urn:unknown"))
    header = _header(uuid.uuid4().hex, kind, F.col("number"), url_, F.col("digest"), F.col("size"), F.col("first.number"), date)
    own = F.when(~revisit, F.col("content_id"))
    records.select("page_id", own.alias("content_id"), header.alias("header")).write.option("compression", "zstd").parquet(f"{folder}/headers")


def _verified(payloads: DataFrame) -> DataFrame:
    sound = F.sha2("payload", 256) == F.col("content_id")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("content_id"))).cast("binary")
    return payloads.withColumn("payload", F.when(sound, F.col("payload")).otherwise(damaged))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every record: `page_id` and `record`, its bytes as WARC defines them. Fails on damage."""
    headers = spark.read.parquet(f"{folder}/headers").withColumn("header", F.col("header").cast("binary"))
    whole = headers.join(_verified(spark.read.parquet(f"{folder}/payloads")), "content_id")
    revisits = headers.where(F.col("content_id").isNull())
    return whole.select("page_id", F.concat("header", "payload").alias("record")).unionByName(revisits.select("page_id", F.col("header").alias("record")))


def export_warc(spark: SparkSession, archive: str, folder: str) -> None:
    """Write the records as WARC files. Two line ends close a record, so they serve as the separator."""
    records = read_records(spark, archive).select(F.col("record").cast("string"))
    records.write.option("lineSep", CRLF + CRLF).text(folder)


def _head(data: Column) -> Column:
    """The text before the first empty line."""
    return F.substring_index(data.cast("string"), CRLF + CRLF, 1)


def _field(head: Column, name: str, value: str = r"\S+") -> Column:
    found = F.regexp_extract(head, rf"(?m)^{name}: ({value})", 1)
    return F.when(found != "", found)


def describe_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per record: `page_id`, `payload_bytes`, `payload_digest` (SHA-1 in base32), `record_type`, `refers_to`.

    All but the key is parsed from the rebuilt records. A revisit has the payload of the response that it
    refers to. Fails if a payload isn't the one that a header names, or a response is missing."""
    parsed = read_records(spark, folder).withColumn("head", _head(F.col("record")))
    block = F.substring("record", F.octet_length("head") + 5, _field(F.col("head"), "Content-Length").cast("int"))
    payload = F.substring(block, F.octet_length(_head(block)) + 5, F.length(block))
    records = written(
        parsed.select(
            "page_id",
            _field(F.col("head"), "WARC-Record-ID").alias("id"),
            _field(F.col("head"), "WARC-Type").alias("record_type"),
            _field(F.col("head"), "WARC-Refers-To").alias("refers_id"),
            _field(F.col("head"), "WARC-Payload-Digest", r"sha1:\w+").alias("told"),
            F.length(payload).cast("long").alias("payload_bytes"),
            base32(F.sha1(payload)).alias("payload_digest"),
        ),
        "records",
    )
    wrong = F.raise_error(F.lit("a header names another payload digest")).cast("string")
    digest = F.when(F.col("told") == F.concat(F.lit("sha1:"), "payload_digest"), F.col("payload_digest")).otherwise(wrong)
    responses = records.where("record_type = 'response'")
    first = responses.select(F.col("id").alias("refers_id"), F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(first, "refers_id", "left")
    both = responses.withColumn("refers_to", F.lit(None).cast(records.schema["page_id"].dataType)).unionByName(revisits)
    return both.select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")
