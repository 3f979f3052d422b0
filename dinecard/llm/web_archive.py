"""A content-addressed archive of web pages as WARC records.

Every page is a WARC record: a header and a payload, the page's HTML in UTF-8.
Headers are kept exactly, one row per page.  Payload bytes are kept once per
SHA-256 digest, their address, whatever number of pages has them: the record with the
smallest page id is a ``response``, the others are ``revisit`` records that refer to
it.  Original records are put together again by joining the two on the address, which
is computed anew from the stored bytes, so damaged payloads never match.  Headers name
the payload's SHA-1, as web archives do, but nothing relies on it.

Only digests and ids are grouped and joined to find the copies.  A payload that
a third of all pages share is counted within each task first and stored once.

Odd rows: a NULL page is an empty payload, which is one payload like any other.
Rows that repeat a page id and its HTML are separate records of one response.
An empty table makes an empty archive.  Other columns than the id, the URL and the
HTML are not archived.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinecard.llm.frames import read_table
from dinecard.session import run_folder, stored

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
LINE_END = "\r\n"
RECORD_ID = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """The payload's SHA-1 digest in upper-case base32, as WARC headers have it."""
    # Five hexadecimal digits are twenty bits, which are four base32 letters.
    digest = F.sha1(payload)
    groups = F.transform(
        F.sequence(F.lit(0), F.lit(7)),
        lambda i: F.conv(F.substring(digest, i * 5 + 1, F.lit(5)), 16, 10).cast("int"),
    )
    letters = F.transform(
        groups,
        lambda bits: F.concat(
            *[F.substring(F.lit(BASE32), F.shiftright(bits, shift).bitwiseAND(F.lit(31)) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
        ),
    )
    return F.array_join(letters, "")


def _address(payload: str) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _header(url: str, date: str) -> Column:
    """The exact header text of a page's record."""
    revisit = F.col("record_type") == "revisit"
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.col("record_type")),
        F.concat(F.lit(f"WARC-Record-ID: <{RECORD_ID}"), F.col("page_id"), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.col(url), r"[\r\n]", "")),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{RECORD_ID}"), F.col("first_id"), F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.col("payload_bytes")),
    ]
    return F.concat_ws(LINE_END, *lines)


def write_archive(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html", date: datetime | None = None) -> None:
    """Write ``headers`` (one row per page) and ``payloads`` (one row per address) under ``path``.

    ``date`` is when the pages were fetched, the present time if it is not known.
    """
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    pages = pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).alias("url"), payload.alias("payload"))
    digests = stored(
        pages.select(
            "page_id", "url", _address("payload").alias("address"), base32_sha1(F.col("payload")).alias("digest"), F.length("payload").alias("payload_bytes")
        )
    )
    firsts = stored(digests.groupBy("address").agg(F.min("page_id").alias("first_id")))
    records = digests.join(firsts, "address").withColumn(
        "record_type", F.when(F.col("page_id") == F.col("first_id"), F.lit("response")).otherwise(F.lit("revisit"))
    )
    moment = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    headers = records.select("page_id", "address", _header("url", moment).alias("header"))
    headers.write.option("compression", "zstd").parquet(f"{path}/headers")
    kept = pages.join(firsts.select(F.col("first_id").alias("page_id")), "page_id", "left_semi")
    kept.select("page_id", "payload").write.option("compression", "zstd").parquet(f"{path}/payloads")


def _field(name: str) -> Column:
    return F.regexp_extract("header", rf"(?m)^{name}: <?(?:sha1:|{RECORD_ID})?([^>\r\n]*)", 1)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive, its payload found by its address.

    Columns: ``page_id``, ``record_type``, ``refers_to``, ``payload_digest`` and
    ``payload_bytes`` as computed from the stored payload, ``header``, ``payload`` and
    ``damaged``.  A record whose payload is lost or was changed is marked as damaged
    and has none of the payload's columns.  A reader that leaves out the payload
    doesn't move it: digests are computed where the payloads are read.
    """
    headers = spark.read.schema("page_id long, address binary, header string").parquet(f"{path}/headers")
    payloads = spark.read.schema("page_id long, payload binary").parquet(f"{path}/payloads")
    found = payloads.select(
        _address("payload").alias("address"), base32_sha1(F.col("payload")).alias("payload_digest"), F.length("payload").cast("long").alias("payload_bytes"), "payload"
    )
    # Rows that repeat a page id can store one payload twice, but never two payloads for one address.
    found = found.groupBy("address", "payload_digest", "payload_bytes").agg(F.first("payload").alias("payload"))
    records = headers.select(
        "page_id",
        "address",
        _field("WARC-Type").alias("record_type"),
        F.nullif(_field("WARC-Refers-To"), F.lit("")).cast("long").alias("refers_to"),
        "header",
    )
    return records.join(found, "address", "left").drop("address").withColumn("damaged", F.col("payload_digest").isNull())


def warc_records(records: DataFrame) -> DataFrame:
    """The original records as WARC has them (``page_id``, ``record``): header, blank line, payload, two line ends."""
    end = F.encode(F.lit(LINE_END + LINE_END), "UTF-8")
    return records.select("page_id", F.concat(F.encode("header", "UTF-8"), end, F.col("payload"), end).alias("record"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, each distinct payload once, and list the records read back from the archive."""
    path = run_folder(spark, "archive")
    write_archive(read_table(spark, tables_dir, "pages"), path)
    return read_records(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
