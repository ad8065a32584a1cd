"""Loading feed deliveries into a stored star: each line once, each delivery whole.

A delivery's new rows are written to ``_deliveries/<id>`` under the star folder, one
folder per star table, and one marker then publishes them together (see
``cargolens.sinks.star_tables``).  Its fact rows also carry the source's line number, which
is the record of loaded lines: a line counts as loaded exactly when readers see its fact row.
The feed rows themselves are kept, if at all, only while the load runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolens.plans import incremental, star
from cargolens.schemas import FACT_COLUMNS, FACT_SCHEMA, PRIMARY_KEYS
from cargolens.sinks.files import discard
from cargolens.sinks.star_tables import (
    ConcurrentLoadError,
    delivery_in_progress,
    ensure_tables,
    publish,
    refuse_clashes,
    refuse_repeated_load,
    with_defaults,
)
from cargolens.sources.tables import UNDONE, Star, delivery_dir, published_deliveries, read_star, table_path

# The source's number of the line that a fact row was loaded from.
SOURCE_LINE = "source_order_item_id"


def delivered_facts(spark: SparkSession, star_dir: str, delivery_ids: list[str]) -> DataFrame:
    """The fact rows of the given deliveries with their source line, null if they didn't come from a feed."""
    schema = T.StructType([*FACT_SCHEMA.fields, T.StructField(SOURCE_LINE, T.LongType())])
    if not delivery_ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(table_path(delivery_dir(star_dir, d), "fact_orders") for d in delivery_ids))


def loaded_lines(spark: SparkSession, star_dir: str) -> DataFrame:
    """The source ``order_item_id`` of every line that feed deliveries have loaded."""
    facts = delivered_facts(spark, star_dir, published_deliveries(spark, star_dir))
    return facts.where(F.col(SOURCE_LINE).isNotNull()).select(F.col(SOURCE_LINE).alias("order_item_id"))


def staged_lines(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """What the star takes of the delivery's feed rows, written once for all that is computed from them."""
    lines.select("source_seq", F.col("order_item_id").alias(SOURCE_LINE), *star.LINE_COLUMNS).write.parquet(f"{folder}/_lines")
    return spark.read.parquet(f"{folder}/_lines")


def stage_new_star(spark: SparkSession, typed: DataFrame, folder: str) -> Star:
    """Build the star from all rows of ``typed``, copies kept, into ``folder``.

    The lines are written first and each dimension once; what follows reads the
    written rows, so nothing is computed twice.
    """
    lines = staged_lines(spark, typed, folder)
    builders = {
        "dim_customer": star.customer_dimension,
        "dim_product": star.product_dimension,
        "dim_supplier": star.supplier_dimension,
    }
    staged = {}
    for name, build in builders.items():
        with_defaults(build(lines), name).write.parquet(table_path(folder, name))
        staged[name] = spark.read.parquet(table_path(folder, name))
    fact = star.build_fact(lines, staged["dim_customer"], staged["dim_product"], staged["dim_supplier"], keep=(SOURCE_LINE,))
    with_defaults(fact, "fact_orders", keep=(SOURCE_LINE,)).write.parquet(table_path(folder, "fact_orders"))
    discard(spark, f"{folder}/_lines")
    return read_star(spark, folder)


def load_new_star(spark: SparkSession, typed: DataFrame, star_dir: str, note: str = "") -> Star:
    """First load: build the star from ``typed`` and add it to ``star_dir``.

    Raises ``KeyClashError``, with the star unchanged, when its keys are already held; a
    second run on the same star is refused before anything is written.  Returns the star
    that was built.
    """
    seen = published_deliveries(spark, star_dir)
    stored = ensure_tables(spark, star_dir)
    if not typed.isEmpty():
        refuse_repeated_load(stored)
    with delivery_in_progress(spark, star_dir) as (delivery_id, folder):
        built = stage_new_star(spark, typed, folder)
        refuse_clashes(stored, built)
        publish(spark, star_dir, delivery_id, seen, note)
    return built


def stage_delivery(spark: SparkSession, typed: DataFrame, star_dir: str) -> str | None:
    """Write the unloaded lines of ``typed`` as a delivery not yet published; None when nothing is new.

    The lines are read from ``typed`` each time, with the columns needed, and not copied first.
    """
    stored = ensure_tables(spark, star_dir)
    with delivery_in_progress(spark, star_dir) as (delivery_id, folder):
        lines = incremental.unloaded_lines(typed, loaded_lines(spark, star_dir)).withColumn(SOURCE_LINE, F.col("order_item_id"))
        if lines.isEmpty():
            discard(spark, folder)
            return None
        floors = key_floors(spark, star_dir)
        added = {}
        for name, rows in incremental.plan_dimensions(stored, lines, floors).dimensions().items():
            with_defaults(rows, name).write.parquet(table_path(folder, name))
            added[name] = spark.read.parquet(table_path(folder, name))
        keyed = incremental.keyed_lines(
            lines,
            incremental.max_key(stored.facts, "order_item_id", floors.get("order_item_id")),
            stored.customers.unionByName(added["dim_customer"]),
            stored.products.unionByName(added["dim_product"]),
            stored.suppliers.unionByName(added["dim_supplier"]),
        )
        facts = with_defaults(star.fact_values(keyed, keep=(SOURCE_LINE,)), "fact_orders", keep=(SOURCE_LINE,))
        facts.write.parquet(table_path(folder, "fact_orders"))
    return delivery_id


def staged_facts(spark: SparkSession, star_dir: str, delivery_ids: list[str]) -> DataFrame:
    """The fact rows the given deliveries added."""
    return delivered_facts(spark, star_dir, delivery_ids).select(*FACT_COLUMNS)


def load_delivery(spark: SparkSession, typed: DataFrame, star_dir: str, note: str = "") -> DataFrame:
    """Bring the star in ``star_dir`` up to date with the feed rows ``typed``; return the fact rows it added."""
    seen = published_deliveries(spark, star_dir)
    delivery_id = stage_delivery(spark, typed, star_dir)
    if delivery_id is None:
        return staged_facts(spark, star_dir, [])
    try:
        publish(spark, star_dir, delivery_id, seen, note)
    except ConcurrentLoadError:
        discard(spark, delivery_dir(star_dir, delivery_id))
        raise
    return staged_facts(spark, star_dir, [delivery_id])


def key_floors(spark: SparkSession, star_dir: str) -> dict[str, int | None]:
    """Lower bounds of each table's largest key: the largest keys of the last published delivery.

    Tables only grow and new keys go above the old maximum, so these bound
    the current maxima from below; a key the delivery did not add has none.
    """
    done = published_deliveries(spark, star_dir)
    if not done:
        return {}
    added = read_star(spark, delivery_dir(star_dir, done[-1])).tables()
    return {PRIMARY_KEYS[name]: rows.agg({PRIMARY_KEYS[name]: "max"}).first()[0] for name, rows in added.items()}


def undo_delivery(spark: SparkSession, star_dir: str, delivery_id: str) -> None:
    """Take a delivery back out of the star: its fact rows, and the members that no other line has.

    Members that it brought and later deliveries use keep their keys.  They are written to a
    delivery of their own, whose marker puts it in the place of the undone one in one step,
    so the star is as before or fully undone.  Undoing again changes nothing, and the
    delivery's lines can be loaded again.
    """
    seen = published_deliveries(spark, star_dir)
    if delivery_id not in seen:
        if f"{delivery_id}{UNDONE}" in seen:
            return
        raise ValueError(f"{star_dir} has no delivery {delivery_id}")
    others = [table_path(star_dir, "fact_orders"), *(table_path(delivery_dir(star_dir, d), "fact_orders") for d in seen if d != delivery_id)]
    facts = spark.read.schema(FACT_SCHEMA).parquet(*others)
    brought = read_star(spark, delivery_dir(star_dir, delivery_id)).tables()
    with delivery_in_progress(spark, star_dir, f"{delivery_id}{UNDONE}") as (rest, folder):
        for name, rows in brought.items():
            key = PRIMARY_KEYS[name]
            left = rows.limit(0) if name == "fact_orders" else rows.join(facts.select(key), key, "left_semi").select(rows.columns)
            left.write.parquet(table_path(folder, name))
        publish(spark, star_dir, rest, seen, f"undoes {delivery_id}")
