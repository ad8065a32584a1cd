"""The warehouse refresh: load a delivery, validate, report and export, resumably.

Steps run in a fixed order and each writes its output under ``out_dir``,
then records itself as finished (``_steps/<delivery>/<step>``, with its row
count).  A restarted run of the same delivery skips finished steps and redoes the one it was stopped in;
the load step is itself restartable and never loads a line twice, and
every other step replaces its own output, so repeating it is harmless.  The
next delivery runs all steps again and replaces the outputs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.jobs import exports, loading
from cargolens.plans import exports as export_plans
from cargolens.plans import quality, reports
from cargolens.sinks.deliveries import staged_facts
from cargolens.sinks.files import committed
from cargolens.sources.tables import published_deliveries, read_star

# Report steps and the plan each writes.
REPORTS: dict[str, Callable] = {
    "order_summary": reports.order_summary,
    "order_rankings": reports.order_rankings,
    "monthly_growth": reports.monthly_growth,
    "customer_lifetime_value": reports.customer_lifetime_value,
    "category_performance": reports.category_performance,
    "route_risk_report": reports.route_risk_report,
}

STEPS = ("incremental_star_load", "orphan_keys", "constraint_violations", *REPORTS, "export_marts")


def _record_dir(spark: SparkSession, feed: str, out_dir: str) -> str:
    """Where the steps of one delivery are recorded.

    Deliveries are told apart by the names, lengths and modification times of their files,
    so one written over another's path is a new one.  The files' contents aren't read.
    """
    listed = spark.read.format("binaryFile").load(feed).select("path", "length", F.unix_micros("modificationTime"))
    files = "\n".join(sorted(f"{path} {length} {modified}" for path, length, modified in listed.collect()))
    return f"{out_dir.rstrip('/')}/_steps/{hashlib.sha256(files.encode()).hexdigest()[:16]}"


def _record(spark: SparkSession, records: str, step: str, rows: int) -> None:
    spark.createDataFrame([(step, rows)], export_plans.STEP_SCHEMA).write.mode("overwrite").json(f"{records}/{step}")


def _recorded(spark: SparkSession, records: str, step: str) -> int | None:
    path = f"{records}/{step}"
    if not committed(spark, path):
        return None
    return int(spark.read.schema(export_plans.STEP_SCHEMA).json(path).first()["row_count"])


def _loaded_before(spark: SparkSession, star_dir: str, records: str) -> list[str]:
    """Deliveries the star held when this refresh first started (kept across restarts)."""
    path = f"{records}/_start"
    if not committed(spark, path):
        ids = published_deliveries(spark, star_dir)
        spark.createDataFrame([(d,) for d in ids], "delivery_id string").write.mode("overwrite").json(path)
    return [r[0] for r in spark.read.schema("delivery_id string").json(path).collect()]


def _write_table(df: DataFrame, path: str) -> int:
    return export_plans.write_observed_table(df, path)


def _run_step(spark: SparkSession, step: str, feed: str, star_dir: str, out_dir: str, before: list[str]) -> int:
    out = out_dir.rstrip("/")
    if step == "incremental_star_load":
        loading.incremental_star_load(spark, feed, star_dir)
        new = [d for d in published_deliveries(spark, star_dir) if d not in set(before)]
        return staged_facts(spark, star_dir, new).count()
    star = read_star(spark, star_dir)
    if step == "orphan_keys":
        return _write_table(quality.orphan_keys(star.facts, star.customers, star.products, star.suppliers), f"{out}/{step}")
    if step == "constraint_violations":
        return _write_table(loading.constraint_violations(spark, star_dir), f"{out}/{step}")
    if step in REPORTS:
        return _write_table(REPORTS[step](star), f"{out}/{step}")
    if step == "export_marts":
        return exports.export_marts(spark, star_dir, f"{out}/exports").count()
    raise ValueError(step)


def warehouse_refresh(spark: SparkSession, feed: str, star_dir: str, out_dir: str) -> DataFrame:
    """Run every step not yet finished; one row per step: ``step_name, row_count``."""
    records = _record_dir(spark, feed, out_dir)
    before = _loaded_before(spark, star_dir, records)
    rows = []
    for step in STEPS:
        count = _recorded(spark, records, step)
        if count is None:
            count = _run_step(spark, step, feed, star_dir, out_dir, before)
            _record(spark, records, step, count)
        rows.append((step, count))
    return spark.createDataFrame(rows, export_plans.STEP_SCHEMA)
