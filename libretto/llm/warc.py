"""A content-addressed web archive: WARC headers in one table, payloads in another.

Each distinct payload is stored once, under its SHA-256 digest. The exact header of
every record is stored beside that digest, so a join restores the record as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from libretto.llm.joins import join_groups

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"


def base32_sha1(payload: Column) -> Column:
    """The upper-case base32 form of a SHA-1 digest: eight characters for every 40 bits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(captured_at: str) -> Column:
    """The header lines of a record, without the empty line that ends them."""
    first = F.col("record_type") == "response"
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), "record_type"),
        F.concat(F.lit(f"WARC-Record-ID: <{RECORD_ID}"),
                 F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_sha1"),
        F.when(~first, F.lit(f"WARC-Profile: {PROFILE}")),
        F.when(~first, F.concat(F.lit(f"WARC-Refers-To: <{RECORD_ID}"), "response", F.lit(">"))),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(first, F.col("payload_bytes")).otherwise(0)),
    ]
    return F.concat_ws("\r\n", *lines)


def write_archive(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each page (``page_id, url, html``) to a new archive in ``path``.

    The payload is ``html`` in UTF-8; a null one is empty. Of pages with equal
    payloads the one with the largest ``page_id`` is the response, and the others
    are revisits that refer to it. Rows that repeat this ``page_id`` are responses
    too. A page without ``page_id`` is a revisit if a page with one has its payload,
    else a response. Other columns are ignored.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select("page_id", "url", payload.alias("payload"),
                           F.unhex(F.sha2(payload, 256)).alias("digest"))
    (records.groupBy("digest").agg(F.any_value("payload").alias("payload"))
     .write.option("compression", "zstd").parquet(f"{path}/payloads"))
    responses = records.groupBy("digest").agg(F.max("page_id").alias("response"))
    kind = F.when(F.col("page_id").eqNullSafe(F.col("response")), "response").otherwise("revisit")
    described = records.select("page_id", "url", "digest",
                               F.octet_length("payload").alias("payload_bytes"),
                               base32_sha1(F.col("payload")).alias("payload_sha1"))
    (join_groups(described, responses, ["digest"]).withColumn("record_type", kind)
     .select("page_id", "digest", _header(captured_at).alias("header"))
     .write.option("compression", "zstd").parquet(f"{path}/headers"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Restore every record of an archive: ``page_id, header, payload``.

    A revisit gets the payload of the response that it refers to. Reading fails if
    a payload does not have the digest under which it was stored.
    """
    payloads = spark.read.parquet(f"{path}/payloads").withColumn("payload", F.when(
        F.unhex(F.sha2("payload", 256)) == F.col("digest"), F.col("payload")).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), F.hex("digest"))).cast("binary")))
    return (spark.read.parquet(f"{path}/headers").join(payloads, "digest")
            .select("page_id", "header", "payload"))


def header_field(name: str) -> Column:
    """The value of one header line, or null if the record has no such line."""
    return F.nullif(F.regexp_extract("header", rf"\r\n{name}: ?([^\r\n]*)", 1), F.lit(""))


def referred_page() -> Column:
    """The ``page_id`` of the response that a revisit refers to."""
    return F.regexp_extract(header_field("WARC-Refers-To"), f"^<{RECORD_ID}(-?[0-9]+)>$", 1).try_cast("long")


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write restored records as plain WARC files that any WARC reader opens."""
    own = F.when(header_field("WARC-Type") == "response", F.col("payload")).otherwise(
        F.lit(b""))
    record = F.concat(F.encode(F.concat("header", F.lit("\r\n\r\n")), "UTF-8"), own)
    # Two line ends close a WARC record, which is what the text writer puts after each row.
    records.select(record.cast("string")).write.option("lineSep", "\r\n\r\n").text(path)
