"""How a month's figures changed as its lines kept arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.dates import month_start_text
from cargolens.functions.rounding import even


def kpi_revisions(typed: DataFrame) -> DataFrame:
    """Each order month's figures as known at the end of every month in which lines of it arrived.

    Lines count once however often they are delivered, and only if both their times can be
    read.  ``revenue_known_pct`` is the share of the month's final revenue known by then.
    The lines are summed up per pair of months; everything else runs over those few sums.
    """
    lines = typed.where(F.col("order_date_dateorders").isNotNull() & F.col("shipping_date_dateorders").isNotNull()).select(
        "order_item_id", month_start_text(F.col("order_date_dateorders")).alias("order_month"),
        month_start_text(F.col("received_at")).alias("known_month"), "sales", "order_profit_per_order", "is_delayed",
    ).dropDuplicates(["order_item_id"])
    arrived = lines.groupBy("order_month", "known_month").agg(
        F.count(F.lit(1)).alias("new_lines"), F.coalesce(F.sum("sales"), F.lit(0)).alias("revenue"),
        F.coalesce(F.sum("order_profit_per_order"), F.lit(0)).alias("profit"), F.sum("is_delayed").alias("delayed"))
    month = Window.partitionBy("order_month").orderBy("known_month")
    so_far, final = month.rowsBetween(Window.unboundedPreceding, 0), month.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = arrived.select(
        "order_month", "known_month", "new_lines", F.sum("new_lines").over(so_far).alias("total_orders"),
        F.sum("revenue").over(so_far).cast("double").alias("total_revenue"), F.sum("profit").over(so_far).cast("double").alias("total_profit"),
        F.sum("delayed").over(so_far).alias("delayed"), F.sum("revenue").over(final).cast("double").alias("final_revenue"))
    rate = F.col("delayed").cast("double") / F.col("total_orders").cast("double")
    return known.select(
        "order_month", "known_month", "new_lines", "total_orders", "total_revenue", "total_profit",
        even(rate * F.lit(100.0)).alias("delay_rate_pct"),
        (F.try_divide("total_revenue", "final_revenue") * F.lit(100.0)).alias("revenue_known_pct"))
