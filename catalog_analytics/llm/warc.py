"""Content-addressed web archive.

``write_archive`` keeps two Parquet tables in one folder:

* ``payloads``: every distinct payload once, keyed by its SHA-256 digest.
* ``headers``: the exact WARC header block of every record.

A page whose payload of at least ``MIN_REVISIT_BYTES`` bytes also belongs to a
page with a smaller id is a ``revisit`` of that page, else a ``response``.
``read_archive`` joins both tables back into full records. It computes each
stored payload's digest again and fails on a payload that does not match its
key. Payloads are stored compressed and cross the network once for writing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 100
RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _field(name: str, value: Column) -> Column:
    """One header line, left out where the value is NULL."""
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` into the new folder ``folder``.

    The payload is the page in UTF-8, empty for NULL. ``date`` is the capture
    time written to every record; line breaks in a URL become a space. Rows
    that repeat an id each get a record. A record with a NULL id has no record id and revisits any page with an id.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    records = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                           F.sha2(payload, 256).alias("digest"), payload.alias("payload"))
    (records.select("digest", "payload").dropDuplicates(["digest"])
     .write.option("compression", "zstd").parquet(f"{folder}/payloads"))
    slim = records.select("id", "url", "digest", F.octet_length("payload").cast("long").alias("bytes"))
    first = slim.groupBy("digest").agg(F.min("id").alias("first_id"))
    refers_to = F.when((F.col("bytes") >= MIN_REVISIT_BYTES) & ~F.col("id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(refers_to.isNull(), "response").otherwise("revisit")),
        F.coalesce(_field("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_ID}"), "id", F.lit(">"))), F.lit("")),
        F.coalesce(_field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")), F.lit("")),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.coalesce(_field("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_ID}"), refers_to, F.lit(">"))), F.lit("")),
        F.when(refers_to.isNull(), "").otherwise(_field("WARC-Profile", F.lit(REVISIT_PROFILE))),
        _field("Content-Length", F.col("bytes").cast("string")), F.lit("\r\n"))
    slim.join(first, "digest").select("digest", header.alias("header")).write.parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records: ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to``, ``header`` and ``payload``. Header and
    payload together are the full record; a revisit has the payload of the page
    it refers to. Leaving out ``payload`` keeps the payloads out of the join."""
    stored = spark.read.parquet(f"{folder}/payloads").select(
        "digest", "payload", F.sha2("payload", 256).alias("computed"), F.octet_length("payload").cast("long").alias("payload_bytes"))
    checked = F.when(F.col("digest") == F.col("computed"), F.col("computed")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "digest")))
    stored = stored.select("digest", checked.alias("payload_digest"), "payload_bytes", "payload")

    def value(pattern: str) -> Column:
        return F.nullif(F.regexp_extract("header", rf"\r\n{pattern}\r\n", 1), F.lit(""))

    return (spark.read.parquet(f"{folder}/headers").join(stored, "digest")
            .select(value(rf"WARC-Record-ID: <{RECORD_ID}(-?\d+)>").cast("long").alias("page_id"),
                    value("WARC-Target-URI: ([^\r]*)").alias("url"), "payload_bytes", "payload_digest",
                    value(r"WARC-Type: (\w+)").alias("record_type"),
                    value(rf"WARC-Refers-To: <{RECORD_ID}(-?\d+)>").cast("long").alias("refers_to"),
                    "header", "payload"))
