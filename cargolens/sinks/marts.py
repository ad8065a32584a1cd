"""Stored marts partitioned by month, refreshed one month at a time.

A monthly mart is stored as parquet partitioned by ``order_year`` and
``order_month``.  A refresh writes only the months it recomputed, with
dynamic partition overwrite: those months' folders are replaced and every
other month keeps its files untouched.  Which feed deliveries a mart has
taken in is recorded beside it (``_applied/<delivery>``), so a refresh
stopped before its write is redone by the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.sinks.deliveries import staged_facts
from cargolens.sinks.files import committed
from cargolens.sources.tables import UNDONE, published_deliveries

MONTH_PARTITIONS = ("order_year", "order_month")


def write_monthly_mart(df: DataFrame, mart_dir: str) -> None:
    """Replace the months present in ``df``; leave every other month's files alone."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*MONTH_PARTITIONS)
        .parquet(mart_dir)
    )


def read_monthly_mart(spark: SparkSession, mart_dir: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(mart_dir).select(*columns)


def _applied_dir(mart_dir: str, delivery_id: str) -> str:
    return f"{mart_dir.rstrip('/')}/_applied/{delivery_id}"


def mark_applied(spark: SparkSession, mart_dir: str, delivery_ids: list[str]) -> None:
    for d in delivery_ids:
        spark.createDataFrame([(d,)], "delivery_id string").write.mode("overwrite").json(_applied_dir(mart_dir, d))


def unapplied_deliveries(spark: SparkSession, star_dir: str, mart_dir: str) -> list[str]:
    """Published deliveries the mart has not taken in yet."""
    return [d for d in published_deliveries(spark, star_dir) if not committed(spark, _applied_dir(mart_dir, d))]


def month_codes(facts: DataFrame) -> list[int]:
    """``year * 100 + month`` of each order month the fact rows touch.

    The list is bounded by the calendar (twelve a year), not by the rows.
    """
    code = F.year("order_date") * 100 + F.month("order_date")
    return sorted(r[0] for r in facts.filter(F.col("order_date").isNotNull()).select(code).distinct().collect())


def touched_months(spark: SparkSession, star_dir: str, delivery_ids: list[str]) -> list[int]:
    """Order months of the lines that the deliveries added or, where one was undone, took away."""
    return month_codes(staged_facts(spark, star_dir, [d.removesuffix(UNDONE) for d in delivery_ids]))
