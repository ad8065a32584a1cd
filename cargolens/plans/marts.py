"""Analysis marts over the cleaned lines: chart data sets and CSV marts.

These follow the analysis rules: a group whose key is null is dropped,
money is summed exactly and handed out as a double (0 for a group of only
nulls), means ignore nulls, and percentages are rounded the NumPy way
(``even``).  Every mart is one partial-then-final aggregate over the lines;
the few windows run over the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.bins import REVENUE_BAND_LABELS, risk_bin, severity
from cargolens.functions.rounding import even

ROUTE = ["market", "order_region", "shipping_mode"]

# English day names in the order Monday first.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _money_sum(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)")


def _mean(c: Column) -> Column:
    """Mean of an exact column as a double: the exact sum over the count."""
    return (F.sum(c).cast("double") / F.count(c)).alias("__mean")


def _rate(flag: str = "is_delayed") -> Column:
    """``even(mean(flag) * 100)``: the mean first, then times 100, as the marts do."""
    return even(F.avg(F.col(flag).cast("double")) * F.lit(100.0))


def _margin(profit: Column, revenue: Column) -> Column:
    return F.when(revenue != 0, even(profit.cast("double") / revenue.cast("double") * F.lit(100.0)))


def _non_null(df: DataFrame, keys) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def delay_by_mode(clean: DataFrame) -> DataFrame:
    """Delay rate per shipping mode with a severity label, lowest rate first."""
    g = _non_null(clean, ["shipping_mode"]).groupBy("shipping_mode").agg(_rate().alias("delay_rate_pct"))
    return g.select("shipping_mode", "delay_rate_pct", severity(F.col("delay_rate_pct")).alias("severity")).orderBy(
        "delay_rate_pct", "shipping_mode"
    )


def monthly_trend(clean: DataFrame) -> DataFrame:
    """Revenue, profit and delay rate per month, labelled ``yyyy-MM``."""
    g = _non_null(clean, ["order_year", "order_month"]).groupBy("order_year", "order_month").agg(
        _money_sum("sales_per_order").alias("__rev"),
        _money_sum("order_profit_per_order").alias("__profit"),
        _rate().alias("delay_rate_pct"),
    )
    return g.select(
        "order_year",
        "order_month",
        even(F.col("__rev")).alias("total_revenue"),
        F.col("__profit").cast("double").alias("total_profit"),
        "delay_rate_pct",
        F.concat(F.col("order_year").cast("string"), F.lit("-"), F.lpad(F.col("order_month").cast("string"), 2, "0")).alias(
            "month_label"
        ),
    ).orderBy("order_year", "order_month")


def segment_margin(clean: DataFrame) -> DataFrame:
    """Revenue, profit, mean discount, lines and margin per customer segment."""
    g = _non_null(clean, ["customer_segment"]).groupBy("customer_segment").agg(
        _money_sum("sales_per_order").alias("__rev"),
        _money_sum("order_profit_per_order").alias("__profit"),
        (F.sum("order_item_discount").cast("double") / F.count("order_item_discount")).alias("avg_discount"),
        F.count("order_id").alias("order_count"),
    )
    margin = _margin(F.col("__profit"), F.col("__rev"))
    return g.select(
        "customer_segment",
        F.col("__rev").cast("double").alias("total_revenue"),
        F.col("__profit").cast("double").alias("total_profit"),
        "avg_discount",
        "order_count",
        margin.alias("profit_margin_pct"),
        (margin > 0).alias("is_profitable"),
    ).orderBy("customer_segment")


def category_margin(clean: DataFrame, label_length: int = 25) -> DataFrame:
    """Revenue, profit and margin per product category, lowest margin first;
    names are cut to ``label_length`` characters after grouping."""
    g = _non_null(clean, ["product_category"]).groupBy("product_category").agg(
        _money_sum("sales_per_order").alias("__rev"),
        _money_sum("order_profit_per_order").alias("__profit"),
    )
    margin = _margin(F.col("__profit"), F.col("__rev"))
    return (
        g.select(
            "product_category",
            F.col("__rev").cast("double").alias("total_revenue"),
            F.col("__profit").cast("double").alias("total_profit"),
            margin.alias("profit_margin_pct"),
        )
        .orderBy(F.col("profit_margin_pct").asc_nulls_last(), "product_category")
        .select(
            F.substring("product_category", 1, label_length).alias("product_category"),
            "total_revenue",
            "total_profit",
            "profit_margin_pct",
            (F.col("profit_margin_pct") < 0).alias("is_loss"),
        )
    )


def monthly_kpi(clean: DataFrame) -> DataFrame:
    """Monthly KPI mart: revenue, profit, lines, delay rate, mean days late, margin."""
    keys = ["order_year", "order_month", "order_month_name"]
    g = _non_null(clean, keys).groupBy(*keys).agg(
        _money_sum("sales_per_order").alias("__rev"),
        _money_sum("order_profit_per_order").alias("__profit"),
        F.count(F.lit(1)).alias("total_orders"),
        _rate().alias("delay_rate_pct"),
        (F.sum("delay_days").cast("double") / F.count("delay_days")).alias("avg_days_late"),
    )
    return g.select(
        *keys,
        F.col("__rev").cast("double").alias("total_revenue"),
        F.col("__profit").cast("double").alias("total_profit"),
        "total_orders",
        "delay_rate_pct",
        "avg_days_late",
        _margin(F.col("__profit"), F.col("__rev")).alias("profit_margin_pct"),
    ).orderBy("order_year", "order_month")


def _route_scores(clean: DataFrame) -> DataFrame:
    g = _non_null(clean, ROUTE).groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("total_orders"),
        _rate().alias("delay_rate_pct"),
        _money_sum("sales_per_order").alias("__rev"),
        _money_sum("order_profit_per_order").alias("__profit"),
        (F.sum("delay_days").cast("double") / F.count("delay_days")).alias("avg_days_late"),
    )
    rev = F.col("__rev").cast("double")
    return g.select(
        *ROUTE,
        "total_orders",
        "delay_rate_pct",
        rev.alias("total_revenue"),
        F.col("__profit").cast("double").alias("total_profit"),
        "avg_days_late",
        even(rev * F.col("delay_rate_pct") / F.lit(100.0)).alias("revenue_at_risk"),
        even(F.col("delay_rate_pct") * F.log(F.col("total_orders").cast("double"))).alias("risk_score"),
    )


def supplier_scorecard(clean: DataFrame) -> DataFrame:
    """Route scorecard with revenue at risk, log-volume risk score and a
    binned risk category; every route kept, no volume filter."""
    s = _route_scores(clean)
    return s.select(
        *ROUTE,
        "total_orders",
        "delay_rate_pct",
        "total_revenue",
        "total_profit",
        "avg_days_late",
        "revenue_at_risk",
        "risk_score",
        risk_bin(F.col("delay_rate_pct")).alias("risk_category"),
    ).orderBy(*ROUTE)


def top_risk_routes(clean: DataFrame, k: int = 10, threshold: int = 100) -> DataFrame:
    """The ``k`` high-volume routes with the highest risk score, for the risk chart."""
    s = _route_scores(clean).filter(F.col("total_orders") > threshold)
    top = s.orderBy(F.col("risk_score").desc_nulls_last(), *ROUTE).limit(k)
    return top.select(
        *ROUTE,
        "total_orders",
        "delay_rate_pct",
        "total_revenue",
        "avg_days_late",
        "risk_score",
        "revenue_at_risk",
        F.concat(F.col("order_region"), F.lit(" — "), F.col("shipping_mode")).alias("route_label"),
    ).orderBy("risk_score", *ROUTE)


def segment_summary(clean: DataFrame) -> DataFrame:
    """Mart per customer segment and product category."""
    keys = ["customer_segment", "product_category"]
    g = _non_null(clean, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_orders"),
        _money_sum("sales_per_order").alias("__rev"),
        _money_sum("order_profit_per_order").alias("__profit"),
        (F.sum("order_item_discount").cast("double") / F.count("order_item_discount")).alias("avg_discount"),
        _rate().alias("delay_rate_pct"),
    )
    return g.select(
        *keys,
        "total_orders",
        F.col("__rev").cast("double").alias("total_revenue"),
        F.col("__profit").cast("double").alias("total_profit"),
        "avg_discount",
        "delay_rate_pct",
        _margin(F.col("__profit"), F.col("__rev")).alias("profit_margin_pct"),
    ).orderBy(*keys)


def headline_kpis(clean: DataFrame) -> DataFrame:
    """One row: clean lines, revenue, profit, delay rate and the total of the
    route scorecard's revenue at risk (summed exactly).

    The lines are summed up per route once; both the totals and the routes'
    revenue at risk come from those few rows.
    """
    routes = clean.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("lines"),
        _money_sum("sales_per_order").alias("revenue"),
        _money_sum("order_profit_per_order").alias("profit"),
        F.sum("is_delayed").alias("delayed"),
        F.count("is_delayed").alias("flagged"),
    )

    def rate(delayed: Column, flagged: Column) -> Column:
        return even(F.try_divide(delayed.cast("double"), flagged.cast("double")) * F.lit(100.0))

    at_risk = even(F.col("revenue").cast("double") * rate(F.col("delayed"), F.col("flagged")) / F.lit(100.0))
    whole_route = F.concat(*ROUTE).isNotNull()
    return routes.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("total_lines"),
        _money_sum("revenue").cast("double").alias("total_revenue"),
        _money_sum("profit").cast("double").alias("total_profit"),
        rate(F.sum("delayed"), F.sum("flagged")).alias("delay_rate_pct"),
        F.coalesce(F.sum(F.when(whole_route, at_risk.cast("decimal(38,2)"))), F.lit(0)).cast("double").alias("revenue_at_risk"),
    )


def delay_matrix(clean: DataFrame) -> DataFrame:
    """Delay rate with one row per market and one column per shipping mode that
    has lines, in name order; a market without lines in a mode has a null cell.

    The lines are summed up per market and mode first, so finding the modes
    and pivoting both work on those few rows.
    """
    keys = ["market", "shipping_mode"]
    rates = _non_null(clean, keys).groupBy(*keys).agg(_rate().alias("rate"))
    return rates.groupBy("market").pivot("shipping_mode").agg(F.first("rate")).orderBy("market")


def revenue_band_summary(clean: DataFrame) -> DataFrame:
    """Lines, revenue, profit and delay rate per sales band; lines with zero,
    negative or null sales form the null band, listed last."""
    g = clean.groupBy("revenue_band").agg(
        F.count(F.lit(1)).alias("lines"),
        _money_sum("sales_per_order").cast("double").alias("total_revenue"),
        _money_sum("order_profit_per_order").cast("double").alias("total_profit"),
        _rate().alias("delay_rate_pct"),
    )
    order = F.array_position(F.array(*[F.lit(b) for b in REVENUE_BAND_LABELS]), F.col("revenue_band"))
    return g.orderBy(F.when(F.col("revenue_band").isNull(), 1).otherwise(0), order).select(
        "revenue_band", "lines", "total_revenue", "total_profit", "delay_rate_pct"
    )


def weekday_delay_profile(clean: DataFrame) -> DataFrame:
    """Lines, revenue, delay rate and mean days late per weekday, Monday first."""
    g = _non_null(clean, ["order_dayofweek"]).groupBy("order_dayofweek").agg(
        F.count(F.lit(1)).alias("lines"),
        _money_sum("sales_per_order").cast("double").alias("total_revenue"),
        _rate().alias("delay_rate_pct"),
        (F.sum("delay_days").cast("double") / F.count("delay_days")).alias("avg_days_late"),
    )
    order = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("order_dayofweek"))
    return g.orderBy(order)


def quarterly_kpi(clean: DataFrame) -> DataFrame:
    """Quarterly revenue, profit, lines, delay rate and margin."""
    keys = ["order_year", "order_quarter"]
    g = _non_null(clean, keys).groupBy(*keys).agg(
        _money_sum("sales_per_order").alias("__rev"),
        _money_sum("order_profit_per_order").alias("__profit"),
        F.count(F.lit(1)).alias("total_orders"),
        _rate().alias("delay_rate_pct"),
    )
    return g.select(
        *keys,
        F.col("__rev").cast("double").alias("total_revenue"),
        F.col("__profit").cast("double").alias("total_profit"),
        "total_orders",
        "delay_rate_pct",
        _margin(F.col("__profit"), F.col("__rev")).alias("profit_margin_pct"),
    ).orderBy(*keys)


def delivery_status_mix(raw_status_lines: DataFrame, tidy) -> DataFrame:
    """Lines, raw spellings and share per tidied delivery status.

    ``raw_status_lines`` carries the stored ``delivery_status``; ``tidy`` maps
    a status column to its tidied form.
    """
    g = raw_status_lines.groupBy(tidy(F.col("delivery_status")).alias("__tidy")).agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("delivery_status").alias("raw_variants")
    )
    everything = Window.partitionBy(F.lit(0))
    return g.select(
        F.col("__tidy").alias("delivery_status"),
        "lines",
        "raw_variants",
        even(F.col("lines").cast("double") / F.sum("lines").over(everything).cast("double") * F.lit(100.0)).alias(
            "share_pct"
        ),
    ).orderBy(F.col("lines").desc(), F.col("delivery_status").asc_nulls_first())


def monthly_route_delay(clean: DataFrame) -> DataFrame:
    """Lines, delayed lines, delay rate and revenue per route and month."""
    keys = ["order_year", "order_month", *ROUTE]
    g = _non_null(clean, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("is_delayed").alias("delayed_lines"),
        _money_sum("sales_per_order").cast("double").alias("total_revenue"),
    )
    return g.select(
        *keys,
        "lines",
        F.col("delayed_lines").cast("bigint").alias("delayed_lines"),
        even(F.col("delayed_lines").cast("double") / F.col("lines").cast("double") * F.lit(100.0)).alias("delay_rate_pct"),
        "total_revenue",
    ).orderBy(*keys)
