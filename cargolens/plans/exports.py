"""Writing the cleaned lines, the marts and the chart data sets.

The cleaned line table is built once per run and written to the shared
folder; every export and chart reads just the columns it needs from there,
and a lost executor never brings the joins back.  Row counts and revenue
totals of what was written are taken with ``Observation`` while the rows
stream into the files, so checking an export needs no second pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolens.plans import marts, stats
from cargolens.sinks.csv_files import write_csv

# Each CSV export and the column holding its revenue.
EXPORTS: dict[str, tuple[Callable[[DataFrame], DataFrame] | None, str]] = {
    "clean_orders": (None, "sales_per_order"),
    "monthly_kpi": (marts.monthly_kpi, "total_revenue"),
    "supplier_scorecard": (marts.supplier_scorecard, "total_revenue"),
    "segment_summary": (marts.segment_summary, "total_revenue"),
}

# The data behind the analysis charts, in the order the report lists them.
CHARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "delay_by_mode": marts.delay_by_mode,
    "monthly_trend": marts.monthly_trend,
    "segment_margin": marts.segment_margin,
    "delay_matrix": marts.delay_matrix,
    "top_risk_routes": marts.top_risk_routes,
    "sample_orders": stats.sample_clean_orders,
    "discount_trend_line": stats.discount_trend_line,
    "discount_profit_corr": stats.discount_profit_corr,
    "category_margin": marts.category_margin,
}

EXPORT_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("output_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
    ]
)
COUNT_SCHEMA = T.StructType([T.StructField("output_name", T.StringType()), T.StructField("row_count", T.LongType())])
STEP_SCHEMA = T.StructType([T.StructField("step_name", T.StringType()), T.StructField("row_count", T.LongType())])


def write_observed_csv(df: DataFrame, path: str, revenue: str) -> tuple[int, float]:
    """Write ``df`` as CSV at ``path``; return the rows written and their exact revenue total."""
    obs = Observation()
    observed = df.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col(revenue).cast("decimal(38,2)")).alias("revenue"),
    )
    write_csv(observed, path)
    got = obs.get
    total = got["revenue"]
    return int(got["rows"]), float(total) if total is not None else 0.0


def export_marts(spark: SparkSession, clean: DataFrame, target_dir: str) -> DataFrame:
    """Write the cleaned lines and the monthly, route and segment marts as CSV under ``target_dir``.

    Each output replaces what its folder held.  Returns one row per output:
    its name, the rows written and the sum of its revenue column.
    """
    rows = []
    for name, (build, revenue) in EXPORTS.items():
        df = clean if build is None else build(clean)
        count, total = write_observed_csv(df, f"{target_dir.rstrip('/')}/{name}", revenue)
        rows.append((name, count, total))
    return spark.createDataFrame(rows, EXPORT_RESULT_SCHEMA)


def write_observed_table(df: DataFrame, path: str) -> int:
    """Write ``df`` as a parquet table at ``path``, replacing it; return the rows written."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


def write_charts(clean: DataFrame, target_dir: str) -> list[tuple[str, int]]:
    """Write every chart data set as a parquet table under ``target_dir``; (name, rows) per chart."""
    return [
        (name, write_observed_table(build(clean), f"{target_dir.rstrip('/')}/{name}"))
        for name, build in CHARTS.items()
    ]
