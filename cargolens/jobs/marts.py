"""Stored-mart jobs: build the monthly KPI mart and keep it current as deliveries arrive."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.jobs import loading
from cargolens.plans import lines, marts
from cargolens.sinks import marts as stored_marts
from cargolens.sources.tables import published_deliveries, read_star

MONTHLY_KPI_COLUMNS = [
    "order_year",
    "order_month",
    "order_month_name",
    "total_revenue",
    "total_profit",
    "total_orders",
    "delay_rate_pct",
    "avg_days_late",
    "profit_margin_pct",
]


def _code(year: F.Column, month: F.Column) -> F.Column:
    return year * 100 + month


def build_monthly_kpi_mart(spark: SparkSession, star_dir: str, mart_dir: str) -> None:
    """Write the monthly KPI mart of the star in ``star_dir`` in full, one folder per month."""
    clean = lines.clean_orders(read_star(spark, star_dir))
    stored_marts.write_monthly_mart(marts.monthly_kpi(clean), mart_dir)
    stored_marts.mark_applied(spark, mart_dir, published_deliveries(spark, star_dir))


def months_filter(codes: list[int]) -> F.Column:
    """Lines whose order month is one of ``codes``.

    The date range comes first so the parquet reader skips row groups
    outside it; the exact month test follows.
    """
    lo = datetime.date(codes[0] // 100, codes[0] % 100, 1)
    last = codes[-1]
    y, m = divmod(last, 100)
    hi = datetime.date(y + (m == 12), m % 12 + 1, 1)
    d = F.col("order_date")
    return (d >= F.lit(lo)) & (d < F.lit(hi)) & _code(F.year(d), F.month(d)).isin(codes)


def refresh_monthly_kpi(spark: SparkSession, star_dir: str, mart_dir: str) -> DataFrame:
    """Recompute the months that deliveries not yet in the mart touch; return those rows."""
    todo = stored_marts.unapplied_deliveries(spark, star_dir, mart_dir)
    codes = stored_marts.touched_months(spark, star_dir, todo)
    if codes:
        clean = lines.clean_orders(read_star(spark, star_dir)).filter(months_filter(codes))
        stored_marts.write_monthly_mart(marts.monthly_kpi(clean), mart_dir)
    stored_marts.mark_applied(spark, mart_dir, todo)
    mart = stored_marts.read_monthly_mart(spark, mart_dir, MONTHLY_KPI_COLUMNS)
    return mart.filter(_code(F.col("order_year"), F.col("order_month")).isin(codes or [-1]))


def incremental_mart_refresh(spark: SparkSession, feed: str, star_dir: str, mart_dir: str) -> DataFrame:
    """Load the delivery at ``feed`` into the star, then refresh only the mart months it touched.

    Late lines land in their own (old) order month, which is recomputed;
    every other month's stored rows stay as they were.
    """
    loading.incremental_star_load(spark, feed, star_dir)
    return refresh_monthly_kpi(spark, star_dir, mart_dir)
