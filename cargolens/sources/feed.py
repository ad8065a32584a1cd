"""Reading the raw order feed into typed rows.

The feed is read with its declared schema (never inferred): headers are
normalised, each declared column is cast to its declared type, the two time
texts are parsed without failing on bad text, and the delay flag is added.
Every row gets ``source_seq``, a unique number that grows with the feed's
row order (files in name order, then rows in file order), so jobs that
number things "in feed order" do not depend on how Spark splits the files.
For parquet feeds it counts up from 0 without gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolens.functions.dates import parse_feed_time
from cargolens.functions.text import normalized_names
from cargolens.schemas import FEED_SOURCE_SCHEMA, FEED_TYPED_CASTS
from cargolens.sinks.csv_files import read_csv_text
from cargolens.sinks.files import stored

# Rows of one file stay below 2**40, so file rank and row index pack into one bigint.
_ROW_BITS = 40

FEED_TIME_COLUMNS = ("order_date_dateorders", "shipping_date_dateorders")


def delay_flag(actual: Column, scheduled: Column) -> Column:
    """1 when actual days are strictly above scheduled days, else 0 (also for nulls)."""
    return F.when(actual > scheduled, F.lit(1)).otherwise(F.lit(0))


def declared_columns(df: DataFrame, schema: T.StructType = FEED_SOURCE_SCHEMA) -> list[Column]:
    """The declared columns of ``df`` (whose headers are already normalised), cast to their types."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"feed lacks declared columns: {missing}")
    return [df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]


def normalise_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised header; two headers that collide are an error."""
    return df.toDF(*normalized_names(df.columns))


def _file_ranks(located: DataFrame) -> DataFrame:
    """One row per input file with its rank in path order.

    The distinct paths come from a partial aggregate (each task emits one row
    per file it read), so the ranked table has one row per file, however
    many rows the files hold.
    """
    files = located.select("__file").distinct()
    return files.select("__file", (F.row_number().over(Window.orderBy("__file")) - 1).cast("bigint").alias("__file_rank"))


def read_feed_source(spark: SparkSession, path: str) -> DataFrame:
    """The parquet feed at ``path`` with normalised headers, declared types and ``source_seq``.

    A row's number is the rows in earlier files plus its index in its own, so numbering
    takes one count per file (from the parquet footers) and no shuffle of the rows.
    """
    raw = spark.read.parquet(path)
    located = normalise_headers(raw).select(
        "*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row")
    )
    earlier = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    files = located.groupBy("__file").agg(F.count(F.lit(1)).alias("__rows"))
    files = files.select("__file", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"))
    joined = located.join(stored(files, "file-offsets"), "__file")
    return joined.select((F.col("__before") + F.col("__row")).alias("source_seq"), *declared_columns(joined))


def type_feed(source: DataFrame) -> DataFrame:
    """Parse the two times, turn money into decimals and add ``is_delayed``."""
    out = []
    for name in source.columns:
        if name in FEED_TIME_COLUMNS:
            out.append(parse_feed_time(F.col(name)).alias(name))
        elif name in FEED_TYPED_CASTS:
            out.append(F.col(name).cast(FEED_TYPED_CASTS[name]).alias(name))
        else:
            out.append(F.col(name))
    out.append(delay_flag(F.col("days_for_shipping_real"), F.col("days_for_shipment_scheduled")).alias("is_delayed"))
    return source.select(*out)


def typed_feed(spark: SparkSession, path: str) -> DataFrame:
    """One typed row per feed row, redelivered copies included."""
    return type_feed(read_feed_source(spark, path))


# The feed's CSV deliveries are Latin-1 text.
FEED_CSV_ENCODING = "ISO-8859-1"

# Field texts that pandas' CSV reader takes as missing by default; a raw
# delivery read the way the source system reads it maps them to null.
PANDAS_NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _null_tokens(c: Column, tokens: tuple[str, ...]) -> Column:
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def read_feed_csv(
    spark: SparkSession, path: str, encoding: str = FEED_CSV_ENCODING, null_tokens: tuple[str, ...] = ()
) -> DataFrame:
    """A CSV delivery of the feed as rows of the declared columns and types.

    Headers are normalised as for parquet deliveries, so ``Order Item Id``
    and ``order_item_id`` name the same column; fields are read as text and
    cast to their declared types.  Field texts listed in ``null_tokens``
    (for a raw delivery, ``PANDAS_NULL_TOKENS``) become null first; with
    none given, every text comes back as written.
    """
    text = normalise_headers(read_csv_text(spark, path, encoding))
    if null_tokens:
        text = text.select(*[_null_tokens(F.col(c), null_tokens).alias(c) for c in text.columns])
    return text.select(*declared_columns(text))


def read_raw_feed_csv(spark: SparkSession, path: str, encoding: str = FEED_CSV_ENCODING) -> DataFrame:
    """A raw CSV delivery with ``source_seq``; empty fields and the usual missing-value texts are null.

    A field can hold line breaks, so one task reads a whole file and its rows' ids grow
    with their order in it; the file's rank in name order goes in front.
    """
    text = normalise_headers(read_csv_text(spark, path, encoding)).select(
        *[_null_tokens(F.col(c), PANDAS_NULL_TOKENS).alias(c) for c in FEED_SOURCE_SCHEMA.fieldNames()],
        F.col("_metadata.file_path").alias("__file"), F.monotonically_increasing_id().alias("__row"))
    joined = text.join(stored(_file_ranks(text), "file-ranks"), "__file")
    row = F.col("__row").bitwiseAND(F.lit((1 << 33) - 1))
    return joined.select((F.shiftleft("__file_rank", _ROW_BITS) + row).alias("source_seq"), *declared_columns(joined))
