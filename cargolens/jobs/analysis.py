"""Analysis jobs over a folder holding the star tables: line tables, marts,
chart data sets, discount statistics and profiling."""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from cargolens.functions.text import tidy_status
from cargolens.plans import baskets, customers, forecast, lines, marts, prices, profiling, revisions, stats
from cargolens.sinks.files import stored
from cargolens.sources.feed import typed_feed
from cargolens.sources.tables import read_star, table_path

log = logging.getLogger(__name__)


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.clean_orders(read_star(spark, tables_dir))


def _wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.wide_orders(read_star(spark, tables_dir))


def wide_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wide(spark, tables_dir)


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned lines, written once to the shared folder; logs how many lines lacked a date and were dropped."""
    dates = Observation("date_filter")
    clean = stored(lines.clean_orders(read_star(spark, tables_dir), dates), "clean-orders")
    log.info("%d of %d lines dropped for a missing date", dates.get["dropped_null_dates"], dates.get["lines_in"])
    return clean


def delay_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.delay_by_mode(_clean(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.monthly_trend(_clean(spark, tables_dir))


def segment_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.segment_margin(_clean(spark, tables_dir))


def category_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.category_margin(_clean(spark, tables_dir))


def monthly_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.monthly_kpi(_clean(spark, tables_dir))


def supplier_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.supplier_scorecard(_clean(spark, tables_dir))


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.segment_summary(_clean(spark, tables_dir))


def headline_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.headline_kpis(_clean(spark, tables_dir))


def top_risk_routes(spark: SparkSession, tables_dir: str, k: int = 10, threshold: int = 100) -> DataFrame:
    return marts.top_risk_routes(_clean(spark, tables_dir), k, threshold)


def delay_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.delay_matrix(_clean(spark, tables_dir))


def revenue_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.revenue_band_summary(_clean(spark, tables_dir))


def weekday_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.weekday_delay_profile(_clean(spark, tables_dir))


def quarterly_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.quarterly_kpi(_clean(spark, tables_dir))


def delivery_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    dated = lines.drop_null_dates(_wide(spark, tables_dir))
    return marts.delivery_status_mix(dated, tidy_status)


def monthly_route_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.monthly_route_delay(_clean(spark, tables_dir))


def sample_orders(spark: SparkSession, tables_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    return stats.sample_orders(read_star(spark, tables_dir), n, seed)


def discount_profit_corr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.discount_profit_corr(_clean(spark, tables_dir))


def discount_profit_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.discount_profit_fit(_clean(spark, tables_dir))


def discount_trend_line(spark: SparkSession, tables_dir: str, points: int = 100) -> DataFrame:
    return stats.discount_trend_line(_clean(spark, tables_dir), points)


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.dataset_overview(spark, _wide(spark, tables_dir))


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.missing_values(_wide(spark, tables_dir))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.numeric_summary(_wide(spark, tables_dir))


def numeric_summary_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.numeric_summary_approx(_wide(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return profiling.preview_rows(read_star(spark, tables_dir), n)


def late_delivery_forecast(spark: SparkSession, tables_dir: str, cutoff: datetime.date = forecast.CUTOFF) -> DataFrame:
    return forecast.late_delivery_forecast(read_star(spark, tables_dir), cutoff)


def outdated_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = read_star(spark, tables_dir)
    return prices.outdated_prices(star.facts, star.products, typed_feed(spark, table_path(tables_dir, "order_feed")))


def products_bought_together(spark: SparkSession, tables_dir: str, min_orders: int = baskets.MIN_ORDERS) -> DataFrame:
    return baskets.products_bought_together(read_star(spark, tables_dir).facts, min_orders)


def demand_forecast(spark: SparkSession, tables_dir: str, cutoff: datetime.date = forecast.DEMAND_CUTOFF, months: int = 6) -> DataFrame:
    star = read_star(spark, tables_dir)
    return forecast.demand_forecast(star.facts, star.products, cutoff, months)


def kpi_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.kpi_revisions(typed_feed(spark, table_path(tables_dir, "order_feed")))


def reorder_after_delay(spark: SparkSession, tables_dir: str, window: int = 90) -> DataFrame:
    return customers.reorder_after_delay(read_star(spark, tables_dir).facts, window)
