"""A content-addressed web archive: each payload is stored once, record headers apart.

The archive is two tables.  ``payloads`` holds every distinct payload under its SHA-256;
``headers`` holds the exact header block of each WARC record and the digest it refers to.
Joining the two gives back the original records byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.sinks.files import stored

# Copies of payloads shorter than this stay responses: a revisit record would be as long.
REVISIT_BYTES = 100
END_OF_RECORD = "\r\n\r\n"


def _header_block(fields: dict[str, Column]) -> Column:
    """Header lines of a WARC record; a field that is null is left out."""
    lines = [F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value.cast("string"))) for name, value in fields.items()]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(END_OF_RECORD))


def _one_line(text: Column) -> Column:
    """A header value can't hold line breaks; they are percent-encoded as in addresses."""
    return F.replace(F.replace(text, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                  captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per page to the archive folder ``path``, which must not exist.

    The payload is the body in UTF-8; a null body is empty.  Among records with equal
    payloads of ``REVISIT_BYTES`` or more, the one with the smallest id is a ``response``
    and the others are ``revisit`` records that refer to it; shorter ones are all
    responses.  A row that repeats the id of the response is a response too, and rows
    without an id only ever are responses if no equal payload has one.  ``captured_at``
    becomes the records' date.  Columns besides the three named are ignored.

    Only digests are counted over all pages.  A payload that occurs once is written as it
    is read; those that several pages share are reduced to one copy before any shuffle,
    so one that very many pages hold doesn't end in one task.
    """
    body = F.encode(F.coalesce(body_col, F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.sha2(body, 256).alias("digest"),
                        F.octet_length(body).cast("long").alias("bytes"))
    counted = rows.groupBy("digest").agg(F.count("*").alias("n"), F.min("id").alias("first_id"))
    shared = stored(counted.where("n > 1").select("digest", "first_id"), "shared-payloads")
    revisit = (F.col("bytes") >= REVISIT_BYTES) & ~F.col("id").eqNullSafe(F.col("first_id"))
    rows = rows.join(shared, "digest", "left").withColumn("refers_to", F.when(revisit, F.col("first_id")))
    record = F.concat(F.lit("<urn:page:"), F.col("id").cast("string"), F.lit(">"))
    header = _header_block({
        "WARC-Type": F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"),
        "WARC-Record-ID": record,
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": _one_line(F.col("url")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")),
        "WARC-Refers-To": F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">")),
        "WARC-Profile": F.when(F.col("refers_to").isNotNull(),
                               "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Type": F.lit("text/html; charset=UTF-8"),
        "Content-Length": F.when(F.col("refers_to").isNull(), F.col("bytes")).otherwise(0),
    })
    rows.select("digest", header.alias("header")).write.parquet(f"{path}/headers")
    payloads = pages.select(F.sha2(body, 256).alias("digest"), body.alias("payload"))
    copies = payloads.join(shared, "digest", "left_semi").dropDuplicates(["digest"])
    payloads.join(shared, "digest", "left_anti").union(copies).write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The original records of an archive, one row each.

    Returns ``header`` (the exact header block), ``payload`` (the full payload, also for
    revisits) and ``payload_digest``.  Every payload is hashed again; one that no longer
    matches its digest, or is missing, fails the job.
    """
    headers, payloads = spark.read.parquet(f"{path}/headers"), spark.read.parquet(f"{path}/payloads")
    verified = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("payload missing or damaged: "), F.col("digest"))))
    return headers.join(payloads, "digest", "left").select("header", verified.alias("payload"), F.col("digest").alias("payload_digest"))


def header_field(header: Column, name: str) -> Column:
    """A field's value in a header block, or null if the block lacks it."""
    return F.nullif(F.regexp_extract(header, f"\\r\\n{name}: ([^\\r]*)", 1), F.lit(""))


def record_bytes(records: DataFrame) -> DataFrame:
    """Records as they stand in a WARC file, without the two line breaks that end each.

    Returns one string column, ``record``; write it with ``save_warc``.
    """
    own = F.when(header_field(F.col("header"), "WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.select(F.concat(F.encode("header", "UTF-8"), own).cast("string").alias("record"))


def save_warc(records: DataFrame, path: str) -> None:
    """Write records as standard gzipped WARC files into the folder ``path``."""
    record_bytes(records).write.option("lineSep", END_OF_RECORD).option("compression", "gzip").text(path)
