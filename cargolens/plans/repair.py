"""Splitting star tables into the rows their declared keys admit and those they refuse.

A primary key admits the first row of each key value, in the table's row order.  A
foreign key admits a null or a value that a dimension holds.  What breaks a key is found
first, as a small table (repeated keys, unknown keys); the rows themselves are only
compared with it, so they are shuffled by key only if that table is too large to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.schemas import PRIMARY_KEYS
from cargolens.sinks.files import stored
from cargolens.sources.tables import DELIVERIES

REASON = "reason"
# Foreign keys of the fact and the dimension each points to.
FOREIGN_KEYS = {PRIMARY_KEYS[name]: name for name in ("dim_customer", "dim_product", "dim_supplier")}


def row_place() -> Column:
    """Where a row read from files stands: tables before later deliveries, files by name, rows in file order."""
    path = F.col("_metadata.file_path")
    return F.struct(path.contains(f"/{DELIVERIES}/"), path, F.col("_metadata.row_index"))


def judge_primary_key(rows: DataFrame, key: str) -> DataFrame:
    """Add the reason why the primary key ``key`` refuses a row, null where it admits it.

    ``rows`` must come straight from files, as their order decides which row is the first.
    """
    placed = rows.withColumn("__place", row_place())
    first = placed.groupBy(key).agg(F.min("__place").alias("__first"), F.count(F.lit(1)).alias("__rows"))
    repeated = stored(first.where((F.col("__rows") > 1) & F.col(key).isNotNull()).drop("__rows"), "repeated-keys")
    reason = F.when(F.col(key).isNull(), f"null {key}").when(F.col("__place") != F.col("__first"), f"repeated {key}")
    return placed.join(repeated, key, "left").select(*rows.columns, reason.alias(REASON))


def judge_foreign_keys(facts: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Add to each fact line's reason which of its keys no dimension row holds."""
    unknown = []
    for key, name in FOREIGN_KEYS.items():
        used = facts.select(key).where(F.col(key).isNotNull()).distinct()
        missing = stored(used.join(dimensions[name].select(key), key, "left_anti"), "unknown-keys")
        facts = facts.join(missing.withColumn(f"__no_{key}", F.lit(f"unknown {key}")), key, "left")
        unknown.append(f"__no_{key}")
    reason = F.concat_ws(", ", REASON, *unknown)
    return facts.withColumn(REASON, F.when(reason != "", reason)).drop(*unknown)
