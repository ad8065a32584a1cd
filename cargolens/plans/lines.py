"""The joined line tables the reports and analyses start from."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cargolens.functions.bins import revenue_band
from cargolens.functions.dates import month_name, weekday_name
from cargolens.functions.rounding import even
from cargolens.functions.text import tidy_status
from cargolens.schemas import CLEAN_COLUMNS, FACT_COLUMNS, WIDE_COLUMNS
from cargolens.sinks.files import stored
from cargolens.sources.tables import Star


def wide_orders(star: Star, *more: str) -> DataFrame:
    """Fact lines joined inner to their customer, product and route (27 columns, and ``more`` of the customer's).

    A null or unmatched key drops the line; a key held by several dimension
    rows gives one row per such row.  Spark picks the join strategies: the
    route and product dimensions are small enough to be broadcast from their
    file statistics, and adaptive execution splits a skewed customer.
    """
    f = star.facts
    c = star.customers.select(
        "customer_id", "customer_fname", "customer_lname", "customer_segment", "customer_city", "customer_country", *more
    )
    p = star.products.select("product_id", "product_name", "product_category", "department_name")
    s = star.suppliers.select("supplier_id", "market", "order_region", "shipping_mode")
    joined = f.join(c, "customer_id").join(p, "product_id").join(s, "supplier_id")
    return joined.select(*WIDE_COLUMNS, *more)


def joinable_lines(star: Star, *columns: str) -> DataFrame:
    """The given columns of each fact line that has a customer, a product and a route, once per line."""
    kept = star.facts.select(*dict.fromkeys([*columns, "supplier_id", "product_id", "customer_id"]))
    for dim, key in ((star.suppliers, "supplier_id"), (star.products, "product_id"), (star.customers, "customer_id")):
        kept = kept.join(dim.select(key), key, "left_semi")
    return kept.select(*columns)


def first_wide_orders(star: Star, order: dict[str, Column], n: int) -> DataFrame:
    """The first ``n`` wide lines in the ``order`` given by fact columns, of which one is the line id.

    Whether a line survives the joins depends on its keys alone, so the first ``n`` lines are
    picked from the keys and the ordering columns; only those are read in full and joined.
    """
    first = stored(joinable_lines(star, *order).orderBy(*order.values()).limit(n).select("order_item_id").distinct(), "first-lines")
    found = star.facts.join(first, "order_item_id", "left_semi")
    return wide_orders(replace(star, facts=found)).orderBy(*order.values()).limit(n)


def drop_null_dates(wide: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Lines with both an order and a shipping date.

    With ``observation`` given, it records ``lines_in`` and ``dropped_null_dates``
    as the rows stream past, without a separate pass.
    """
    missing = F.col("order_date").isNull() | F.col("shipping_date").isNull()
    if observation is not None:
        wide = wide.observe(
            observation,
            F.count(F.lit(1)).alias("lines_in"),
            F.count_if(missing).alias("dropped_null_dates"),
        )
    return wide.filter(~missing)


def add_features(lines: DataFrame, *more: str) -> DataFrame:
    """Calendar, delay, margin and sales-band features, and the tidied status; ``more`` columns are kept."""
    margin = F.try_divide(
        F.col("order_profit_per_order").cast("double"), F.col("sales_per_order").cast("double")
    ) * F.lit(100.0)
    sales_nonzero = F.col("sales_per_order") != 0
    return lines.select(
        *[c for c in (*WIDE_COLUMNS, *more) if c != "delivery_status"],
        tidy_status(F.col("delivery_status")).alias("delivery_status"),
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
        month_name(F.col("order_date")).alias("order_month_name"),
        F.quarter("order_date").alias("order_quarter"),
        weekday_name(F.col("order_date")).alias("order_dayofweek"),
        (F.col("actual_ship_days") - F.col("scheduled_ship_days")).alias("delay_days"),
        F.when(sales_nonzero, even(margin)).alias("profit_margin_pct"),
        revenue_band(F.col("sales_per_order")).alias("revenue_band"),
    ).select(*CLEAN_COLUMNS, *more)


def clean_orders(star: Star, observation: Observation | None = None) -> DataFrame:
    """The 35-column cleaned line table: wide lines with both dates, plus features."""
    return add_features(drop_null_dates(wide_orders(star), observation))


def fact_with_route(star: Star) -> DataFrame:
    """Fact lines joined inner to their route."""
    s = star.suppliers.select("supplier_id", "market", "order_region", "shipping_mode")
    return star.facts.join(s, "supplier_id")


__all__ = ["FACT_COLUMNS", "wide_orders", "joinable_lines", "first_wide_orders", "drop_null_dates", "add_features", "clean_orders", "fact_with_route"]
