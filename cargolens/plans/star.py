"""Building the star schema from typed feed rows.

Dimensions hold each distinct natural tuple (exact text, nulls equal to
nulls), numbered 1..n in order of the tuple's first appearance in the feed.
The fact has one row per feed row, numbered 1..N in feed order, with its
three keys looked up null-safely by natural tuple.

Numbering never runs a single-task window over the lines: the first
appearance of each tuple comes from a partial aggregate, and numbers come
from ``number_by_sequence``, which shuffles only the numbers to be ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.operators.joins import key_index, lookup_keys
from cargolens.operators.ordering import number_by_sequence
from cargolens.schemas import CUSTOMER_NATURAL_KEY, FACT_COLUMNS, PRODUCT_NATURAL_KEY, ROUTE
from cargolens.session import shared_dir
from cargolens.sources.tables import Star

# Feed columns that hold each product attribute.
PRODUCT_FEED_COLUMNS = {
    "product_name": "product_name",
    "product_category": "category_name",
    "product_price": "product_price",
    "department_name": "department_name",
}

# Feed columns that the star is built from.
LINE_COLUMNS = (
    "order_item_id",
    "order_id",
    "order_date_dateorders",
    "shipping_date_dateorders",
    "days_for_shipment_scheduled",
    "days_for_shipping_real",
    "sales",
    "order_profit_per_order",
    "order_item_discount",
    "order_item_quantity",
    "is_delayed",
    "delivery_status",
    "late_delivery_risk",
    *CUSTOMER_NATURAL_KEY,
    *PRODUCT_FEED_COLUMNS.values(),
    *ROUTE,
)


def number_first_appearance(typed: DataFrame, attrs: list[Column], names: list[str], key: str) -> DataFrame:
    """Distinct tuples of ``attrs`` numbered 1..n by the first ``source_seq`` that holds them.

    The distinct tuples (one row per dimension member, not per line) are
    checkpointed to the shared folder, so sizing the numbering and doing it
    read them instead of aggregating the feed twice.
    """
    shared_dir(typed.sparkSession)
    firsts = (
        typed.groupBy(*[a.alias(n) for a, n in zip(attrs, names)])
        .agg(F.min("source_seq").alias("__first"))
        .checkpoint(eager=True)
    )
    numbered = number_by_sequence(firsts, "__first", key)
    return numbered.select(F.col(key).cast("bigint").alias(key), *names)


def customer_dimension(typed: DataFrame) -> DataFrame:
    names = list(CUSTOMER_NATURAL_KEY)
    return number_first_appearance(typed, [F.col(c) for c in names], names, "customer_id")


def product_dimension(typed: DataFrame) -> DataFrame:
    names = list(PRODUCT_NATURAL_KEY)
    attrs = [F.col(PRODUCT_FEED_COLUMNS[n]) for n in names]
    return number_first_appearance(typed, attrs, names, "product_id")


def supplier_dimension(typed: DataFrame) -> DataFrame:
    names = list(ROUTE)
    return number_first_appearance(typed, [F.col(c) for c in names], names, "supplier_id")


def fact_values(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Map keyed feed rows onto the fact's columns and types, plus the ``keep`` columns."""
    return lines.select(
        F.col("order_item_id").cast("bigint").alias("order_item_id"),
        "order_id",
        "customer_id",
        "product_id",
        "supplier_id",
        F.to_date("order_date_dateorders").alias("order_date"),
        F.to_date("shipping_date_dateorders").alias("shipping_date"),
        F.col("days_for_shipment_scheduled").alias("scheduled_ship_days"),
        F.col("days_for_shipping_real").alias("actual_ship_days"),
        F.col("sales").cast("decimal(12,2)").alias("sales_per_order"),
        F.col("order_profit_per_order").cast("decimal(12,2)").alias("order_profit_per_order"),
        F.col("order_item_discount").cast("decimal(12,2)").alias("order_item_discount"),
        "order_item_quantity",
        "is_delayed",
        "delivery_status",
        "late_delivery_risk",
        *keep,
    ).select(*FACT_COLUMNS, *keep)


def key_indexes(customers: DataFrame, products: DataFrame, suppliers: DataFrame) -> dict[str, DataFrame]:
    """Lookup tables of the three dimensions by natural key (see ``operators.joins.key_index``)."""
    return {
        "customer_id": key_index(customers, list(CUSTOMER_NATURAL_KEY), "customer_id"),
        "product_id": key_index(products, list(PRODUCT_NATURAL_KEY), "product_id"),
        "supplier_id": key_index(suppliers, list(ROUTE), "supplier_id"),
    }


def attach_keys(
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    indexes: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Attach the three dimension keys to feed rows by null-safe natural tuple.

    A tuple held by several dimension rows takes the smallest key; a missing
    tuple gives a null key, and no line is dropped or repeated.  ``indexes``
    are ready lookup tables from ``key_indexes``.
    """
    natural_keys = {
        "product_id": [PRODUCT_FEED_COLUMNS[n] for n in PRODUCT_NATURAL_KEY],
        "supplier_id": ROUTE,
        # Last, as there can be too many customers to be broadcast.
        "customer_id": CUSTOMER_NATURAL_KEY,
    }
    # The fact holds dates only; without the time of day the lines are smaller to shuffle.
    dated = lines.withColumns({c: F.to_date(c) for c in ("order_date_dateorders", "shipping_date_dateorders")})
    return lookup_keys(dated, natural_keys, indexes or key_indexes(customers, products, suppliers))


def build_fact(typed: DataFrame, customers: DataFrame, products: DataFrame, suppliers: DataFrame,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """One fact row per feed row, copies kept, ``order_item_id`` 1..N in feed order, plus the ``keep`` columns.

    A whole parquet feed is numbered without gaps already; only rows of which some were
    set aside, or that come from CSV files, are numbered anew.
    """
    lines = typed.drop("order_item_id")
    rows, last = typed.agg(F.count(F.lit(1)), F.max("source_seq")).first()
    if rows and last == rows - 1:
        numbered = lines.withColumn("order_item_id", F.col("source_seq") + 1)
    else:
        numbered = number_by_sequence(lines, "source_seq", "order_item_id")
    return fact_values(attach_keys(numbered, customers, products, suppliers), keep)


def build_star(typed: DataFrame) -> Star:
    """The four star tables from typed feed rows.

    The fact's lookups read the dimensions as planned here; a load job writes
    the dimensions first and looks keys up in the written tables instead.
    """
    customers = customer_dimension(typed)
    products = product_dimension(typed)
    suppliers = supplier_dimension(typed)
    return Star(customers, products, suppliers, build_fact(typed, customers, products, suppliers))
