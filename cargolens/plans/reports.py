"""The analytical reports over the star: order lines, monthly growth,
customer lifetime value, category performance and route risk.

Money is summed as decimal and rounded once, half away from zero, on the
exact value (``up``).  Aggregates run before any window, so windows over
them are small; windows over all lines use the distributed forms in
``cargolens.operators.ordering``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.bins import risk_tier
from cargolens.functions.dates import month_start_text
from cargolens.functions.rounding import up_div
from cargolens.sinks.files import stored
from cargolens.operators.ordering import (
    dense_rank_desc,
    number_rows,
    quartile_tiers,
    rank_desc,
    running_sum,
)
from cargolens.plans.lines import fact_with_route, first_wide_orders
from cargolens.sources.tables import Star

ROUTE = ["market", "order_region", "shipping_mode"]


def _dbl(c):
    return c.cast("double")


# ---------------------------------------------------------------- order lines


def customer_name(fname, lname):
    """First name, a space, last name; null when either part is null."""
    return F.concat(fname, F.lit(" "), lname)


def delivery_flag(is_delayed):
    """``Late`` for a delayed line, ``On Time`` otherwise (also for a null flag)."""
    return F.when(is_delayed == 1, "Late").otherwise("On Time")


def order_summary(star: Star, limit: int = 100) -> DataFrame:
    """The latest ``limit`` lines by order date, with customer, product and route details."""
    order = {"order_date": F.col("order_date").desc_nulls_last(), "order_item_id": F.col("order_item_id").asc()}
    top = first_wide_orders(star, order, limit)
    return top.select(
        "order_id",
        customer_name(F.col("customer_fname"), F.col("customer_lname")).alias("customer_name"),
        "customer_segment",
        "customer_country",
        "product_name",
        "product_category",
        "department_name",
        *ROUTE,
        "order_date",
        "scheduled_ship_days",
        "actual_ship_days",
        _dbl(F.col("sales_per_order")).alias("sales_per_order"),
        _dbl(F.col("order_profit_per_order")).alias("order_profit_per_order"),
        _dbl(F.col("order_item_discount")).alias("order_item_discount"),
        delivery_flag(F.col("is_delayed")).alias("delivery_flag"),
        "delivery_status",
    )


_RANKED_COLUMNS = [
    "order_item_id",
    "order_id",
    "order_date",
    "market",
    "shipping_mode",
    "sales_per_order",
    "order_profit_per_order",
    "running_revenue_by_market",
    "profit_rank_in_market",
    "avg_profit_by_shipping_mode",
    "profit_vs_mode_avg",
    "global_sales_rank",
]


def _route_lines(star: Star) -> DataFrame:
    return fact_with_route(star).select(
        "order_item_id", "order_id", "order_date", "market", "shipping_mode", "sales_per_order", "order_profit_per_order"
    )


def _mode_profit(lines: DataFrame) -> DataFrame:
    """Profit sum and count per shipping mode (one row per mode)."""
    return lines.groupBy("shipping_mode").agg(
        F.sum("order_profit_per_order").alias("__mode_sum"), F.count("order_profit_per_order").alias("__mode_n")
    )


def _with_mode_gap(lines: DataFrame, modes: DataFrame) -> DataFrame:
    """Mode mean profit and each line's gap from the unrounded mean, both ``up``.

    ``profit - sum/n`` is computed as ``(profit*n - sum)/n`` so it stays exact.
    """
    m = stored(modes.withColumnRenamed("shipping_mode", "__mode"), "mode-means")
    joined = lines.join(m, lines["shipping_mode"].eqNullSafe(m["__mode"]), "left").drop("__mode")
    gap = up_div(F.col("order_profit_per_order") * F.col("__mode_n") - F.col("__mode_sum"), F.col("__mode_n"))
    return joined.withColumn("avg_profit_by_shipping_mode", up_div(F.col("__mode_sum"), F.col("__mode_n"))).withColumn(
        "profit_vs_mode_avg", gap
    ).drop("__mode_sum", "__mode_n")


def _finish_ranked(df: DataFrame, rank_type: str) -> DataFrame:
    return df.select(
        "order_item_id",
        "order_id",
        "order_date",
        "market",
        "shipping_mode",
        _dbl(F.col("sales_per_order")).alias("sales_per_order"),
        _dbl(F.col("order_profit_per_order")).alias("order_profit_per_order"),
        _dbl(F.col("running_revenue_by_market")).alias("running_revenue_by_market"),
        F.col("profit_rank_in_market").cast(rank_type).alias("profit_rank_in_market"),
        "avg_profit_by_shipping_mode",
        "profit_vs_mode_avg",
        F.col("global_sales_rank").cast(rank_type).alias("global_sales_rank"),
    )


def line_rankings(star: Star) -> DataFrame:
    """Every line joined to its route, with running market revenue (by date,
    then line id), profit rank in market, gap from the mode's mean profit and
    dense rank of sales over all lines."""
    lines = _route_lines(star)
    ranked = running_sum(
        lines, ["market"], ["order_date"], "order_item_id", "sales_per_order", "running_revenue_by_market"
    )
    ranked = rank_desc(ranked, ["market"], "order_profit_per_order", "profit_rank_in_market", population=lines)
    ranked = _with_mode_gap(ranked, _mode_profit(lines))
    ranked = dense_rank_desc(ranked, "sales_per_order", "global_sales_rank", population=lines)
    return _finish_ranked(ranked, "int")


def order_rankings(star: Star, limit: int = 200) -> DataFrame:
    """The first ``limit`` lines by market, date and line id, with the
    line-ranking columns computed over all lines.

    Lines are ordered by market first, so every line that precedes a kept
    line in its market is itself kept: the running sum runs over the kept
    rows alone.  Ranks and mode means come from aggregates over all lines.
    """
    lines = _route_lines(star)
    top = lines.orderBy(
        F.col("market").asc_nulls_first(), F.col("order_date").asc_nulls_first(), F.col("order_item_id")
    ).limit(limit)
    run = Window.partitionBy("market").orderBy(
        F.col("order_date").asc_nulls_first(), "order_item_id"
    ).rowsBetween(Window.unboundedPreceding, 0)
    top = top.withColumn("running_revenue_by_market", F.sum("sales_per_order").over(run))

    top = rank_desc(top, ["market"], "order_profit_per_order", "profit_rank_in_market", population=lines)
    top = dense_rank_desc(top, "sales_per_order", "global_sales_rank", population=lines)
    top = _with_mode_gap(top, _mode_profit(lines))
    return _finish_ranked(top, "bigint").orderBy(
        F.col("market").asc_nulls_first(), F.col("order_date").asc_nulls_first(), "order_item_id"
    )


# ------------------------------------------------------------- monthly growth


def monthly_market_revenue(star: Star) -> DataFrame:
    """Revenue, profit and distinct orders per (``yyyy-MM-01`` month, market)."""
    lines = fact_with_route(star).filter(F.col("order_date").isNotNull())
    return (
        lines.groupBy(month_start_text(F.col("order_date")).alias("order_month"), "market")
        .agg(
            F.sum("sales_per_order").alias("__rev"),
            F.sum("order_profit_per_order").alias("__profit"),
            F.countDistinct("order_id").alias("total_orders"),
        )
        .select(
            "order_month",
            "market",
            _dbl(F.col("__rev")).alias("total_revenue"),
            _dbl(F.col("__profit")).alias("total_profit"),
            "total_orders",
        )
    )


def monthly_growth(star: Star) -> DataFrame:
    """Monthly market revenue with the previous and next existing month's
    revenue and month-over-month growth (null when the previous is null or 0)."""
    monthly = (
        fact_with_route(star)
        .filter(F.col("order_date").isNotNull())
        .groupBy(month_start_text(F.col("order_date")).alias("order_month"), "market")
        .agg(
            F.sum("sales_per_order").alias("__rev"),
            F.sum("order_profit_per_order").alias("__profit"),
            F.countDistinct("order_id").alias("total_orders"),
        )
    )
    w = Window.partitionBy("market").orderBy("order_month")
    prev = F.lag("__rev").over(w)
    return (
        monthly.select(
            "order_month",
            "market",
            "__rev",
            "__profit",
            "total_orders",
            prev.alias("__prev"),
            F.lead("__rev").over(w).alias("__next"),
        )
        .select(
            "order_month",
            "market",
            _dbl(F.col("__rev")).alias("total_revenue"),
            _dbl(F.col("__profit")).alias("total_profit"),
            "total_orders",
            _dbl(F.col("__prev")).alias("prev_month_revenue"),
            _dbl(F.col("__next")).alias("next_month_revenue"),
            up_div((F.col("__rev") - F.col("__prev")) * F.lit(100), F.col("__prev")).alias("mom_revenue_growth_pct"),
        )
        .orderBy(F.col("market").asc_nulls_first(), "order_month")
    )


# ---------------------------------------------------------------- customers


def _customer_aggregate(star: Star) -> DataFrame:
    """Per customer id of the fact (null forms a group), before any join."""
    return star.facts.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("sales_per_order").alias("__rev"),
        F.sum("order_profit_per_order").alias("__profit"),
        F.sum("order_item_discount").alias("__disc_sum"),
        F.count("order_item_discount").alias("__disc_n"),
        F.sum("is_delayed").alias("total_delayed_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def _customer_profiles(star: Star) -> DataFrame:
    return star.customers.select("customer_id", "customer_fname", "customer_lname", "customer_segment", "customer_country")


def _customer_measures() -> list[Column]:
    """The lifetime measures from the columns of ``_customer_aggregate``."""
    return [
        F.col("total_orders"),
        _dbl(F.col("__rev")).alias("lifetime_revenue"),
        _dbl(F.col("__profit")).alias("lifetime_profit"),
        up_div(F.col("__disc_sum"), F.col("__disc_n")).alias("avg_discount"),
        F.col("total_delayed_orders").cast("bigint").alias("total_delayed_orders"),
        F.col("first_order_date"),
        F.col("last_order_date"),
        F.datediff("last_order_date", "first_order_date").alias("tenure_days"),
    ]


def customer_metrics(star: Star) -> DataFrame:
    """Lifetime measures per customer, joined to the customer's name, segment
    and country.  Lines are aggregated per customer id before the join, so a
    customer with a tenth of all lines is one row by then."""
    profiles = _customer_profiles(star)
    return _customer_aggregate(star).join(profiles, "customer_id").select(*profiles.columns, *_customer_measures())


_TIER_COLUMNS = [
    "customer_id",
    "customer_name",
    "customer_segment",
    "customer_country",
    "total_orders",
    "lifetime_revenue",
    "lifetime_profit",
    "avg_discount",
    "total_delayed_orders",
    "tenure_days",
    "revenue_tier",
    "rank_in_segment",
]


def _with_tiers(customers: DataFrame) -> DataFrame:
    """Add the full name, the revenue quartile over all ``customers`` and the revenue rank in the segment."""
    named = customers.withColumn("customer_name", customer_name(F.col("customer_fname"), F.col("customer_lname")))
    numbered = number_rows(
        named,
        [
            F.col("lifetime_revenue").desc_nulls_last(),
            F.col("customer_id").asc_nulls_first(),
            *[F.col(c).asc_nulls_first() for c in ("customer_fname", "customer_lname", "customer_segment", "customer_country")],
        ],
        "__row",
    )
    tiered = quartile_tiers(numbered, "__row", "revenue_tier")
    ranked = rank_desc(tiered, ["customer_segment"], "lifetime_revenue", "rank_in_segment")
    return ranked.withColumn("rank_in_segment", F.col("rank_in_segment").cast("int"))


def customer_tiers(star: Star) -> DataFrame:
    """Every customer's lifetime measures with a revenue quartile (1 = top)
    over all customers and a revenue rank within the segment."""
    return _with_tiers(customer_metrics(star)).select(*_TIER_COLUMNS)


def customer_lifetime_value(star: Star, limit: int = 50) -> DataFrame:
    """The top ``limit`` customers by lifetime revenue; tiers and ranks are
    taken over all customers before the cut.

    Revenue alone decides all of these, so the other measures, of which the distinct
    orders shuffle a row per order, are taken from the lines of the customers returned.
    """
    order = [F.col("lifetime_revenue").desc_nulls_last(), F.col("customer_id")]
    revenue = star.facts.groupBy("customer_id").agg(_dbl(F.sum("sales_per_order")).alias("lifetime_revenue"))
    tiers = _with_tiers(revenue.join(_customer_profiles(star), "customer_id"))
    top = stored(tiers.orderBy(*order).limit(limit), "top-customers")
    lines = star.facts.join(top.select("customer_id"), "customer_id", "left_semi")
    measures = _customer_aggregate(replace(star, facts=lines)).select("customer_id", *_customer_measures())
    return top.join(measures.drop("lifetime_revenue"), "customer_id").select(*_TIER_COLUMNS).orderBy(*order)


# ---------------------------------------------------------------- categories


def _category_aggregate(star: Star) -> DataFrame:
    p = star.products.select("product_id", "department_name", "product_category")
    lines = star.facts.join(p, "product_id")
    return lines.groupBy("department_name", "product_category").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("sales_per_order").alias("__rev"),
        F.sum("order_profit_per_order").alias("__profit"),
        F.sum("order_item_discount").alias("__disc_sum"),
        F.count("order_item_discount").alias("__disc_n"),
        F.sum("is_delayed").alias("__delayed"),
        F.count("is_delayed").alias("__flag_n"),
    )


def _category_measures(agg: DataFrame) -> DataFrame:
    return agg.select(
        "department_name",
        "product_category",
        "total_orders",
        _dbl(F.col("__rev")).alias("total_revenue"),
        _dbl(F.col("__profit")).alias("total_profit"),
        up_div(F.col("__disc_sum"), F.col("__disc_n")).alias("avg_discount"),
        up_div(F.col("__delayed") * F.lit(100), F.col("__flag_n")).alias("delay_rate_pct"),
        up_div(F.col("__profit") * F.lit(100), F.col("__rev")).alias("profit_margin_pct"),
        "__rev",
    )


def category_metrics(star: Star) -> DataFrame:
    """Lines, revenue, profit, mean discount, delay rate and margin per
    department and product category."""
    return _category_measures(_category_aggregate(star)).drop("__rev")


def category_performance(star: Star) -> DataFrame:
    """Category measures with revenue rank in the department, share of all
    revenue, running department revenue and margin percentile.  The windows
    run over one row per category."""
    m = _category_measures(_category_aggregate(star))
    dept = Window.partitionBy("department_name")
    by_rev = dept.orderBy(F.col("__rev").desc_nulls_last())
    running = dept.orderBy(F.col("__rev").desc_nulls_last(), F.col("product_category").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    everything = Window.partitionBy(F.lit(0))
    by_margin = everything.orderBy(F.col("profit_margin_pct").asc_nulls_first())
    return (
        m.select(
            "*",
            F.rank().over(by_rev).alias("revenue_rank_in_dept"),
            F.sum("__rev").over(everything).alias("__all_rev"),
            F.sum("__rev").over(running).alias("__dept_running"),
            F.round(F.percent_rank().over(by_margin) * F.lit(100.0), 1).alias("margin_percentile"),
        )
        .select(
            "department_name",
            "product_category",
            "total_orders",
            "total_revenue",
            "total_profit",
            "avg_discount",
            "delay_rate_pct",
            "profit_margin_pct",
            F.col("revenue_rank_in_dept").cast("int").alias("revenue_rank_in_dept"),
            up_div(F.col("__rev") * F.lit(100), F.col("__all_rev")).alias("pct_of_total_revenue"),
            _dbl(F.col("__dept_running")).alias("dept_running_revenue"),
            "margin_percentile",
        )
        .orderBy(F.col("department_name").asc_nulls_first(), "revenue_rank_in_dept")
    )


# ---------------------------------------------------------------- routes


def _route_aggregate(star: Star) -> DataFrame:
    """Per route id and route, over lines joined inner to the route table."""
    return fact_with_route(star).groupBy("supplier_id", *ROUTE).agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.sum("is_delayed").alias("delayed_shipments"),
        F.count("is_delayed").alias("__flag_n"),
        F.sum(F.col("actual_ship_days") - F.col("scheduled_ship_days")).alias("__late_sum"),
        F.count(F.col("actual_ship_days") - F.col("scheduled_ship_days")).alias("__late_n"),
        F.sum("sales_per_order").alias("__rev"),
        F.sum("order_profit_per_order").alias("__profit"),
    )


def route_metrics(star: Star) -> DataFrame:
    """Shipments, delayed shipments, delay rate, mean days late (signed),
    revenue and profit per route, every route kept."""
    return _route_aggregate(star).select(
        "supplier_id",
        *ROUTE,
        "total_shipments",
        F.col("delayed_shipments").cast("bigint").alias("delayed_shipments"),
        up_div(F.col("delayed_shipments") * F.lit(100), F.col("__flag_n")).alias("delay_rate_pct"),
        up_div(F.col("__late_sum"), F.col("__late_n")).alias("avg_days_late"),
        _dbl(F.col("__rev")).alias("total_revenue"),
        _dbl(F.col("__profit")).alias("total_profit"),
    )


def high_volume_routes(star: Star, threshold: int = 100) -> DataFrame:
    """Routes with strictly more than ``threshold`` lines, busiest first."""
    counts = fact_with_route(star).groupBy("supplier_id", *ROUTE).agg(F.count(F.lit(1)).alias("lines"))
    return counts.filter(F.col("lines") > threshold).orderBy(F.col("lines").desc(), "supplier_id")


def route_risk_report(star: Star, threshold: int = 100) -> DataFrame:
    """Route risk: per high-volume route, its delay rate against the market's
    unweighted mean of route rates, revenue at risk, a log-volume risk score,
    its rank by delay rate in the market and a risk category.

    One aggregate over the lines (the route table is broadcast), then the
    volume filter, then small windows over one row per route.
    """
    routes = _route_aggregate(star).filter(F.col("total_shipments") > threshold)
    rate = up_div(F.col("delayed_shipments") * F.lit(100), F.col("__flag_n")).cast("decimal(12,2)")
    routes = routes.select(
        *ROUTE,
        "total_shipments",
        F.col("delayed_shipments").cast("bigint").alias("delayed_shipments"),
        rate.alias("__rate"),
        up_div(F.col("__late_sum"), F.col("__late_n")).alias("avg_days_late"),
        F.col("__rev").cast("decimal(38,2)").alias("__rev"),
    )
    market = Window.partitionBy("market")
    routes = routes.select(
        "*",
        F.sum("__rate").over(market).alias("__rate_sum"),
        F.count("__rate").over(market).alias("__rate_n"),
        F.rank().over(market.orderBy(F.col("__rate").desc_nulls_last())).alias("risk_rank_in_market"),
    )
    market_avg = up_div(F.col("__rate_sum"), F.col("__rate_n"))
    rate_d = F.col("__rate").cast("double")
    return (
        routes.select(
            *ROUTE,
            "total_shipments",
            "delayed_shipments",
            rate_d.alias("delay_rate_pct"),
            market_avg.alias("market_avg_delay_rate"),
            "avg_days_late",
            _dbl(F.col("__rev")).alias("total_revenue"),
            up_div(F.col("__rev") * F.col("__rate"), F.lit(100)).alias("revenue_at_risk"),
            F.round(rate_d * F.log(F.col("total_shipments").cast("double")), 2).alias("risk_score"),
            F.col("risk_rank_in_market").cast("int").alias("risk_rank_in_market"),
            risk_tier(F.col("__rate")).alias("risk_category"),
        )
        .withColumn(
            "vs_market_avg",
            up_div(
                F.col("delay_rate_pct").cast("decimal(12,2)") - F.col("market_avg_delay_rate").cast("decimal(12,2)"),
                F.lit(1),
            ),
        )
        .select(
            *ROUTE,
            "total_shipments",
            "delayed_shipments",
            "delay_rate_pct",
            "market_avg_delay_rate",
            "vs_market_avg",
            "avg_days_late",
            "total_revenue",
            "revenue_at_risk",
            "risk_score",
            "risk_rank_in_market",
            "risk_category",
        )
        .orderBy(F.col("risk_score").desc_nulls_last())
    )


def approx_monthly_orders(star: Star, sketch_size: int = 14) -> DataFrame:
    """Monthly market revenue with a sketch estimate of distinct orders.

    The estimate comes from a mergeable HLL sketch with ``2**sketch_size``
    slots (relative standard error near 0.8%); small groups are counted
    exactly by the sketch's list mode.  Unlike an exact distinct count, the
    sketch needs no shuffle of order ids: each task merges fixed-size sketches.
    """
    lines = fact_with_route(star).filter(F.col("order_date").isNotNull())
    return lines.groupBy(month_start_text(F.col("order_date")).alias("order_month"), "market").agg(
        _dbl(F.sum("sales_per_order")).alias("total_revenue"),
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", sketch_size)).cast("double").alias("approx_orders"),
    )
