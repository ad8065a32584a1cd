"""Repairing a stored star so that it keeps its declared primary and foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.plans.repair import FOREIGN_KEYS, REASON, judge_foreign_keys, judge_primary_key
from cargolens.schemas import PRIMARY_KEYS
from cargolens.session import fresh_dir
from cargolens.sources.tables import read_stored, table_path

# What a repaired line shows of its dimension rows.
LINE_KEYS = ("order_item_id", "customer_id", "product_id", "supplier_id", "sales_per_order")
LINE_ATTRIBUTES = {
    "dim_customer": ("customer_segment", "customer_city", "customer_state", "customer_country"),
    "dim_product": ("product_category",),
    "dim_supplier": ("market", "order_region", "shipping_mode"),
}


def refused_path(target_dir: str, name: str) -> str:
    return table_path(f"{target_dir.rstrip('/')}/refused", name)


def repair_star(spark: SparkSession, tables_dir: str, target_dir: str) -> None:
    """Write the star in ``tables_dir`` to ``target_dir`` as its keys allow; set the other rows aside.

    Of rows with one primary key the first is kept.  A fact line goes if one of its keys is in
    no dimension; a null key is fine.  Refused rows go to ``refused/<table>.parquet`` with
    the reason.  No value is changed, and a second repair refuses nothing.
    """
    dimensions = {}
    for name, key in PRIMARY_KEYS.items():
        rows = read_stored(spark, tables_dir, name)
        judged = judge_primary_key(rows, key)
        if name == "fact_orders":
            judged = judge_foreign_keys(judged, dimensions)
        judged = judged.select(*rows.columns, REASON)
        judged.where(F.col(REASON).isNull()).drop(REASON).write.parquet(table_path(target_dir, name))
        judged.where(F.col(REASON).isNotNull()).write.parquet(refused_path(target_dir, name))
        dimensions[name] = spark.read.parquet(table_path(target_dir, name))


def repair_star_keys(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Repair the star and return its fact lines with the attributes their keys now lead to.

    Every admitted line is there once, with null attributes where a key is null.  Without
    ``target_dir`` the tables go to a fresh folder under the shared folder.
    """
    target = target_dir or fresh_dir(spark, "repaired_star")
    repair_star(spark, tables_dir, target)
    lines = spark.read.parquet(table_path(target, "fact_orders")).select(*LINE_KEYS)
    for key, name in FOREIGN_KEYS.items():
        lines = lines.join(spark.read.parquet(table_path(target, name)).select(key, *LINE_ATTRIBUTES[name]), key, "left")
    return lines.select(*LINE_KEYS, *(c for names in LINE_ATTRIBUTES.values() for c in names))
