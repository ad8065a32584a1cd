"""Reading the star and the feed from a folder of parquet tables.

A table folder holds one parquet dataset per table, named ``<table>.parquet``.
Only the columns a query selects are read (Catalyst prunes the scan), and
filters reach the parquet reader as pushed predicates.

Loads add a delivery's rows in a folder of their own, ``_deliveries/<id>``, laid
out like the table folder.  Readers take the tables and every delivery whose
``_published`` marker is complete, so a delivery appears whole or not at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cargolens.schemas import STAR_SCHEMAS
from cargolens.sinks.files import child_dirs, committed

DELIVERIES = "_deliveries"
# Ends the id of what is left of an undone delivery.
UNDONE = "-undone"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def delivery_dir(tables_dir: str, delivery_id: str) -> str:
    return f"{tables_dir.rstrip('/')}/{DELIVERIES}/{delivery_id}"


def published_deliveries(spark: SparkSession, tables_dir: str) -> list[str]:
    """Deliveries that readers see, oldest first.

    Once a delivery is undone, what the star still needs of it stands in its place.
    """
    found = child_dirs(spark, f"{tables_dir.rstrip('/')}/{DELIVERIES}")
    published = [d for d in found if committed(spark, f"{delivery_dir(tables_dir, d)}/_published")]
    return [d for d in published if f"{d}{UNDONE}" not in published]


def read_stored(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table with the types it is stored in, published deliveries included."""
    added = published_deliveries(spark, tables_dir) if name in STAR_SCHEMAS else []
    return spark.read.parquet(table_path(tables_dir, name), *(table_path(delivery_dir(tables_dir, d), name) for d in added))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; star tables are projected onto their declared schema."""
    df = read_stored(spark, tables_dir, name)
    schema = STAR_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Star:
    """The four star tables."""

    customers: DataFrame
    products: DataFrame
    suppliers: DataFrame
    facts: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customer": self.customers,
            "dim_product": self.products,
            "dim_supplier": self.suppliers,
            "fact_orders": self.facts,
        }


def register_views(spark: SparkSession, tables_dir: str) -> None:
    """Make the star's tables known to SQL under their own names, for this session."""
    for name, df in read_star(spark, tables_dir).tables().items():
        df.createOrReplaceTempView(name)


def read_star(spark: SparkSession, tables_dir: str) -> Star:
    return Star(
        customers=read_table(spark, tables_dir, "dim_customer"),
        products=read_table(spark, tables_dir, "dim_product"),
        suppliers=read_table(spark, tables_dir, "dim_supplier"),
        facts=read_table(spark, tables_dir, "fact_orders"),
    )
