"""Content-addressed web archive.

A WARC record is a header and a payload, and crawls fetch the same payload
again and again.  The archive keeps every distinct payload once, under its
SHA-256 digest, and the exact header of every record beside it.  Joining the
two gives back the original records, byte for byte.  Every payload is checked
against its digest when it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EPOCH = "1970-01-01T00:00:00Z"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
DIGITS32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"


def sha1_base32(data: Column) -> Column:
    """The SHA-1 digest in upper-case base32, as WARC headers write it."""
    hexadecimal = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(hexadecimal, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), DIGITS32, BASE32)


def _header(date: str) -> Column:
    """The exact header block of a record, down to the HTTP header that stands before the payload."""
    line = F.concat
    revisit = F.col("refers_to").isNotNull()
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    fields = [
        F.lit("WARC/1.1"),
        line(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        line(F.lit("WARC-Record-ID: <urn:page:"), "page_id", F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        line(F.lit("WARC-Target-URI: "), url),
        line(F.lit("WARC-Refers-To: <urn:page:"), "refers_to", F.lit(">")),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        line(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.lit("Content-Type: application/http;msgtype=response"),
        line(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("payload_bytes")) + len(HTTP)),
    ]
    # concat_ws leaves out the lines that are null.
    return F.concat(F.concat_ws("\r\n", *fields), F.lit("\r\n\r\n" + HTTP)).cast("binary")


def write_archive(pages: DataFrame, path: str, date: str = EPOCH, revisit_from: int = 0) -> None:
    """Write a record per page (``page_id``, ``url``, ``html``) to the folder ``path``, which must not exist yet.

    Of the records with equal payloads of ``revisit_from`` bytes or more,
    that of the largest page is the response and the others revisit it.  A
    null page is an empty payload.  A page without an id has no record.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.filter("page_id is not null").select("page_id", "url", payload.alias("payload"))
    records = records.withColumn("digest", F.sha2("payload", 256))
    # Copies shrink to one before the shuffle, so a payload with very many is no hot key.
    stored = records.groupBy("digest").agg(F.first("payload").alias("payload"), F.max("page_id").alias("response"))
    stored.write.parquet(f"{path}/payloads")

    known = pages.sparkSession.read.parquet(f"{path}/payloads").select(
        "digest",
        "response",
        sha1_base32(F.col("payload")).alias("payload_digest"),
        F.octet_length("payload").alias("payload_bytes"),
    )
    first = (F.col("page_id") == F.col("response")) | (F.col("payload_bytes") < revisit_from)
    headers = records.drop("payload").join(known, "digest").withColumn("refers_to", F.when(~first, F.col("response")))
    headers.select("digest", _header(date).alias("header")).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records: ``header``, the ``payload`` behind it, and what the header and the payload say.

    A payload that does not have its digest stops the job.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select(
        F.when(F.sha2("payload", 256) == F.col("digest"), F.col("digest"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest")))
        .alias("digest"),
        "payload",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
    )
    text = F.col("header").cast("string")

    def value(pattern: str) -> Column:
        return F.nullif(F.regexp_extract(text, f"(?m)^{pattern}\r\n", 1), F.lit(""))

    return (
        spark.read.parquet(f"{path}/headers")
        .join(payloads, "digest")
        .select(
            value("WARC-Record-ID: <urn:page:(.*)>").cast("bigint").alias("page_id"),
            value("WARC-Type: (.*)").alias("record_type"),
            value("WARC-Refers-To: <urn:page:(.*)>").cast("bigint").alias("refers_to"),
            value("WARC-Target-URI: (.*)").alias("url"),
            "payload_bytes",
            "payload_digest",
            "header",
            "payload",
        )
    )


def original_records(archive: DataFrame) -> DataFrame:
    """The records as one byte string each, ready to be written one after another to a WARC file."""
    payload = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return archive.select("page_id", F.concat("header", payload, F.lit(b"\r\n\r\n")).alias("record"))
