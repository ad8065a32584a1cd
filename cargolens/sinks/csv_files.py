"""CSV files with a header that read back to the values written.

Spark's CSV writer trims edge white space by default and its reader turns an
empty field into null; the options here keep leading, trailing and doubled
spaces and tabs, write a null as an empty field and an empty text as ``""``,
quote by doubling (RFC 4180), and give times their full microseconds.  Part
files are capped in rows so that a multi-line read, which cannot split one
file, still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Rows per written part file; bounds the work of one read task.
ROWS_PER_FILE = 1_000_000

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# What an unquoted empty field reads as before it becomes null.
NULL_MARKER = "\u0000"


def csv_options(encoding: str = "UTF-8") -> dict[str, str]:
    """Options shared by the writer and the reader so a round trip is exact."""
    return {
        "header": "true",
        "encoding": encoding,
        "quote": '"',
        "escape": '"',
        "nullValue": "",
        "emptyValue": '""',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": TIMESTAMP_FORMAT,
        "timestampNTZFormat": TIMESTAMP_FORMAT,
        "dateFormat": "yyyy-MM-dd",
    }


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8", mode: str = "overwrite") -> None:
    """Write ``df`` as CSV files with a header line, replacing what ``path`` held."""
    (
        df.write.mode(mode)
        .options(**csv_options(encoding))
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Every column of the CSV files at ``path`` as text, named by the header line.

    Quoted fields may span lines.  A quoted empty field reads as an empty
    text, an unquoted one as null.
    """
    options = csv_options(encoding)
    # The parser hands back ``nullValue`` for an unquoted empty field and
    # ``emptyValue`` for a quoted one, then maps anything equal to
    # ``nullValue`` to null; a marker no text holds keeps the two apart.
    options["nullValue"] = NULL_MARKER
    options["emptyValue"] = ""
    return spark.read.options(**options).option("multiLine", "true").option("inferSchema", "false").csv(path)
