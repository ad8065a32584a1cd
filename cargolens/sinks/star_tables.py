"""Adding a star to stored star tables, with a key clash check first.

The star lives in the layout ``cargolens.sources.tables`` reads.  A missing table
is created empty with its declared schema; a flag column that a load lacks is 0.

New rows are written to a delivery folder that readers don't see yet, every
primary key is checked against the stored rows (a semi join on the key alone),
and one marker then makes all four tables' rows visible together.  A run stopped
before the marker leaves the star as it was and can simply be started again.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolens.schemas import FLAG_COLUMNS, PRIMARY_KEYS, STAR_SCHEMAS
from cargolens.sinks.files import committed, discard, exists
from cargolens.sources.tables import Star, delivery_dir, published_deliveries, read_star, read_table, table_path

STAR_TABLES = ("dim_customer", "dim_product", "dim_supplier", "fact_orders")

TABLE_COUNT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


class KeyClashError(RuntimeError):
    """Raised when a load carries primary keys already stored."""


def ensure_tables(spark: SparkSession, tables_dir: str) -> Star:
    """The stored star; tables that are absent are created empty with their declared schemas."""
    for name in STAR_TABLES:
        path = table_path(tables_dir, name)
        # A folder without its marker is all a run left that stopped while creating the table.
        if not exists(spark, path) or (exists(spark, f"{path}/_temporary") and not committed(spark, path)):
            spark.createDataFrame([], STAR_SCHEMAS[name]).write.mode("append").parquet(path)
    return read_star(spark, tables_dir)


def with_defaults(df: DataFrame, name: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The rows in declared column order and types, then the ``keep`` columns.

    An absent flag column is 0; a null flag stays null.
    """
    return df.select(*[
        (F.lit(0) if f.name in FLAG_COLUMNS and f.name not in df.columns else F.col(f.name)).cast(f.dataType).alias(f.name)
        for f in STAR_SCHEMAS[name].fields
    ], *keep)


def clashing_keys(stored: DataFrame, incoming: DataFrame, key: str) -> bool:
    """True when some non-null key of ``incoming`` is already in ``stored``."""
    new_keys = incoming.select(key).filter(F.col(key).isNotNull())
    return new_keys.join(stored.select(key), key, "left_semi").limit(1).count() > 0


def new_delivery(tables_dir: str) -> tuple[str, str]:
    """The id and folder of a delivery to be written; ids sort by time."""
    delivery_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return delivery_id, delivery_dir(tables_dir, delivery_id)


class ConcurrentLoadError(RuntimeError):
    """Raised when another delivery was published while a load was being prepared."""


def publish(spark: SparkSession, tables_dir: str, delivery_id: str, seen: list[str], note: str = "") -> None:
    """Make a written delivery's rows part of the star, in one step.

    ``seen`` are the deliveries that were published when the load began.  If there are
    others by now, the load's keys and its choice of new lines are out of date and it is refused.
    """
    if published_deliveries(spark, tables_dir) != seen:
        raise ConcurrentLoadError(f"another delivery was added to {tables_dir} meanwhile; nothing was added, load again")
    marker = spark.createDataFrame([(delivery_id, note)], "delivery_id string, note string")
    marker.coalesce(1).write.json(f"{delivery_dir(tables_dir, delivery_id)}/_published")


@contextmanager
def delivery_in_progress(spark: SparkSession, tables_dir: str, delivery_id: str | None = None) -> Iterator[tuple[str, str]]:
    """The id and folder of a delivery to be written; a failure on the way leaves nothing of it behind."""
    delivery_id, folder = (delivery_id, delivery_dir(tables_dir, delivery_id)) if delivery_id else new_delivery(tables_dir)
    try:
        yield delivery_id, folder
    except BaseException:
        discard(spark, folder)
        raise


def refuse_repeated_load(stored: Star) -> None:
    """Raise ``KeyClashError`` if a table holds key 1, which every star built from a feed has."""
    held = [name for name, rows in stored.tables().items() if not rows.where(F.col(PRIMARY_KEYS[name]) == 1).isEmpty()]
    if held:
        raise KeyClashError(f"keys already stored in {held}; nothing was added")


def refuse_clashes(stored: Star, incoming: Star) -> None:
    """Raise ``KeyClashError`` if any primary key of ``incoming`` is already stored."""
    held, new = stored.tables(), incoming.tables()
    clashes = [n for n in STAR_TABLES if clashing_keys(held[n], new[n], PRIMARY_KEYS[n])]
    if clashes:
        raise KeyClashError(f"keys already stored in {clashes}; nothing was added")


def append_star(spark: SparkSession, star: Star, tables_dir: str) -> DataFrame:
    """Add ``star`` to the stored tables; one row per table with its row count after.

    Raises ``KeyClashError`` before writing anything when a key clashes.
    """
    seen = published_deliveries(spark, tables_dir)
    refuse_clashes(ensure_tables(spark, tables_dir), star)
    with delivery_in_progress(spark, tables_dir) as (delivery_id, folder):
        for name, rows in star.tables().items():
            with_defaults(rows, name).write.parquet(table_path(folder, name))
        publish(spark, tables_dir, delivery_id, seen)
    return table_counts(spark, tables_dir)


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per star table: its name and stored row count (metadata-only counts)."""
    return spark.createDataFrame([(n, read_table(spark, tables_dir, n).count()) for n in STAR_TABLES], TABLE_COUNT_SCHEMA)
