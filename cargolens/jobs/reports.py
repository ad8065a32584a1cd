"""Report jobs over a folder holding the star tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargolens.plans import reports
from cargolens.sources.tables import read_star


def order_summary(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    return reports.order_summary(read_star(spark, tables_dir), limit)


def order_rankings(spark: SparkSession, tables_dir: str, limit: int = 200) -> DataFrame:
    return reports.order_rankings(read_star(spark, tables_dir), limit)


def line_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.line_rankings(read_star(spark, tables_dir))


def monthly_market_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_market_revenue(read_star(spark, tables_dir))


def monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_growth(read_star(spark, tables_dir))


def customer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_metrics(read_star(spark, tables_dir))


def customer_lifetime_value(spark: SparkSession, tables_dir: str, limit: int = 50) -> DataFrame:
    return reports.customer_lifetime_value(read_star(spark, tables_dir), limit)


def customer_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_tiers(read_star(spark, tables_dir))


def category_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_metrics(read_star(spark, tables_dir))


def category_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_performance(read_star(spark, tables_dir))


def route_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.route_metrics(read_star(spark, tables_dir))


def high_volume_routes(spark: SparkSession, tables_dir: str, threshold: int = 100) -> DataFrame:
    return reports.high_volume_routes(read_star(spark, tables_dir), threshold)


def route_risk_report(spark: SparkSession, tables_dir: str, threshold: int = 100) -> DataFrame:
    return reports.route_risk_report(read_star(spark, tables_dir), threshold)


def approx_monthly_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_monthly_orders(read_star(spark, tables_dir))
