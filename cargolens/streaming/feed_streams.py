"""The order feed as a stream: to the fact table, and into live KPIs.

Feed deliveries land as parquet files in a folder; the file source reads
them oldest first, a bounded number of files per micro-batch.  Every query but
``star_stream`` drops redelivered copies with stateful deduplication on ``order_item_id``.
The state has no watermark on purpose: a copy may arrive any time later,
and a line that arrives late must still count, so every id is kept (use
the RocksDB state store, which keeps it on disk, for large feeds).
Progress and state live in a checkpoint folder under the shared folder, so
a stopped query restarts where it was, neither losing nor repeating a line.
Each query takes in what is available and stops; given ``every`` (such as
``"1 minute"``) it is returned running and looks for new files that often.

* ``fact_stream`` appends one fact row per new line to a parquet table
  through the file sink, whose commit log makes the append exactly-once.
* ``star_stream`` loads each micro-batch into a stored star as a delivery of its
  own, which adds the customers, products and routes that the star lacks.
* ``monthly_kpi_stream`` and ``route_delay_stream`` keep small aggregates
  (one row per month or route) and replace their output table with the
  full current result after each micro-batch; read it with ``current_version``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cargolens.functions.dates import parse_feed_time
from cargolens.functions.rounding import even
from cargolens.plans.star import attach_keys, fact_values, key_indexes
from cargolens.schemas import FEED_SOURCE_SCHEMA, ROUTE
from cargolens.sinks.deliveries import load_delivery
from cargolens.sinks.files import LiveTable, stored
from cargolens.sources.feed import FEED_TIME_COLUMNS, delay_flag, type_feed
from cargolens.sources.tables import Star

# Delivery files a micro-batch takes at most.
FILES_PER_TRIGGER = 8


def feed_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The feed deliveries under ``source_dir`` as a stream of declared columns."""
    return (
        spark.readStream.schema(FEED_SOURCE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Each ``order_item_id`` once, the first time it arrives."""
    return stream.dropDuplicates(["order_item_id"])


def _run(writer, checkpoint: str, every: str | None) -> StreamingQuery:
    """Start a query; without ``every``, wait until it has taken in all that is available now."""
    writer = writer.option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def fact_stream(spark: SparkSession, source_dir: str, dims: Star, fact_dir: str, checkpoint: str,
                every: str | None = None) -> StreamingQuery:
    """Append each newly arrived line to the fact table at ``fact_dir``.

    Keys resolve against the given dimensions by natural tuple, null-safely
    (smallest key when several rows share a tuple, null when none does);
    the line is loaded either way.  The feed's own ``order_item_id`` is the
    fact's line id.
    """
    # The dimensions' lookup tables are written once and read by every micro-batch.
    indexes = {k: stored(v, "key-index") for k, v in key_indexes(dims.customers, dims.products, dims.suppliers).items()}
    lines = type_feed(first_arrivals(feed_stream(spark, source_dir)))
    keyed = attach_keys(lines, dims.customers, dims.products, dims.suppliers, indexes)
    writer = fact_values(keyed).writeStream.format("parquet").option("path", fact_dir).outputMode("append")
    return _run(writer, checkpoint, every)


def star_stream(spark: SparkSession, source_dir: str, star_dir: str, checkpoint: str, every: str | None = None,
                files_per_trigger: int = FILES_PER_TRIGGER) -> StreamingQuery:
    """Load newly arrived lines into the star in ``star_dir``, new dimension members included.

    A micro-batch becomes one delivery: its new members and fact rows appear together or
    not at all.  The star itself records which source lines it holds, so a batch that is
    repeated after a stop, like a line delivered again, adds nothing, and no state is kept.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        typed = type_feed(batch.withColumn("source_seq", F.monotonically_increasing_id()))
        load_delivery(batch.sparkSession, typed, star_dir, note=f"{source_dir}, batch {batch_id}")

    return _run(feed_stream(spark, source_dir, files_per_trigger).writeStream.foreachBatch(load), checkpoint, every)


def monthly_kpi_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                       every: str | None = None) -> StreamingQuery:
    """Monthly revenue, profit, lines and delay rate of the lines that arrived so far.

    A line counts when both its date texts parse; it lands in its order
    month however late it arrives.
    """
    arrived = first_arrivals(feed_stream(spark, source_dir))
    order_time = parse_feed_time(F.col(FEED_TIME_COLUMNS[0]))
    ship_time = parse_feed_time(F.col(FEED_TIME_COLUMNS[1]))
    dated = arrived.select(
        F.year(order_time).alias("order_year"),
        F.month(order_time).alias("order_month"),
        ship_time.alias("__shipped"),
        F.col("sales").cast("decimal(12,2)").alias("sales"),
        F.col("order_profit_per_order").cast("decimal(12,2)").alias("profit"),
        delay_flag(F.col("days_for_shipping_real"), F.col("days_for_shipment_scheduled")).alias("is_delayed"),
    ).filter(F.col("order_year").isNotNull() & F.col("__shipped").isNotNull())
    agg = dated.groupBy("order_year", "order_month").agg(
        F.coalesce(F.sum("sales"), F.lit(0)).alias("__rev"),
        F.coalesce(F.sum("profit"), F.lit(0)).alias("__profit"),
        F.count(F.lit(1)).alias("total_orders"),
        F.avg(F.col("is_delayed").cast("double")).alias("__rate"),
    )
    result = agg.select(
        "order_year",
        "order_month",
        F.col("__rev").cast("double").alias("total_revenue"),
        F.col("__profit").cast("double").alias("total_profit"),
        "total_orders",
        even(F.col("__rate") * F.lit(100.0)).alias("delay_rate_pct"),
    )
    return _run(result.writeStream.outputMode("complete").foreachBatch(LiveTable(out_dir).replace), checkpoint, every)


def route_delay_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                       every: str | None = None) -> StreamingQuery:
    """Per route: lines arrived so far, delayed lines and delay rate, whatever the lines' dates."""
    arrived = first_arrivals(feed_stream(spark, source_dir))
    routed = arrived.filter(F.col(ROUTE[0]).isNotNull() & F.col(ROUTE[1]).isNotNull() & F.col(ROUTE[2]).isNotNull())
    agg = routed.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(delay_flag(F.col("days_for_shipping_real"), F.col("days_for_shipment_scheduled"))).cast("bigint").alias(
            "delayed_lines"
        ),
    )
    result = agg.select(
        *ROUTE,
        "lines",
        "delayed_lines",
        even(F.col("delayed_lines").cast("double") / F.col("lines").cast("double") * F.lit(100.0)).alias(
            "delay_rate_pct"
        ),
    )
    return _run(result.writeStream.outputMode("complete").foreachBatch(LiveTable(out_dir).replace), checkpoint, every)
