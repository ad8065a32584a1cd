"""Profiling of the joined line table: shape, nulls and numeric summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolens.functions.rounding import even
from cargolens.operators.ordering import prefix_sums
from cargolens.plans.lines import first_wide_orders
from cargolens.sources.tables import Star

_EXACT = "decimal(38,4)"

# The six numeric line measures that are summarised.
NUMERIC_MEASURES = (
    "sales_per_order",
    "order_profit_per_order",
    "order_item_discount",
    "actual_ship_days",
    "scheduled_ship_days",
    "is_delayed",
)


def dataset_overview(spark: SparkSession, wide: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark SQL type, row and column count."""
    fields = wide.schema.fields
    layout = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        T.StructType(
            [
                T.StructField("position", T.IntegerType(), False),
                T.StructField("column_name", T.StringType(), False),
                T.StructField("data_type", T.StringType(), False),
            ]
        ),
    )
    rows = wide.agg(F.count(F.lit(1))).scalar()
    return layout.select(
        "position", "column_name", "data_type", rows.alias("row_count"), F.lit(len(fields)).cast("int").alias("column_count")
    ).orderBy("position")


def missing_values(wide: DataFrame) -> DataFrame:
    """Null count and share per column that has nulls, highest share first."""
    cols = wide.columns
    counts = wide.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__m{i}") for i, c in enumerate(cols)],
    )
    long = counts.select(
        "__rows",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.col(f"__m{i}").alias("missing_count"))
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("m"),
    ).select("__rows", "m.*")
    return (
        long.filter(F.col("missing_count") > 0)
        .select(
            "column_name",
            F.col("missing_count").cast("bigint").alias("missing_count"),
            even(F.col("missing_count").cast("double") / F.col("__rows").cast("double") * F.lit(100.0)).alias("missing_pct"),
            "position",
        )
        .orderBy(F.col("missing_pct").desc(), "position")
        .drop("position")
    )


def _statistics(name: Column, n: Column, s: Column, q: Column, lo: Column, hi: Column, quartiles: list[Column]) -> list[Column]:
    """The summary's columns from a measure's count, sum, sum of squares and extremes."""
    centred = (n.cast(_EXACT) * q - s * s).cast("double")
    var = F.when(n >= 2, centred / (n.cast("double") * (n - 1).cast("double")))
    return [
        name.alias("column_name"),
        n.alias("count"),
        even(F.when(n > 0, s.cast("double") / n.cast("double"))).alias("mean"),
        even(F.sqrt(F.greatest(var, F.lit(0.0)))).alias("std"),
        even(lo.cast("double")).alias("min"),
        *[p.alias(f"p{percent}") for p, percent in zip(quartiles, (25, 50, 75))],
        even(hi.cast("double")).alias("max"),
    ]


def numeric_summary(wide: DataFrame, measures=NUMERIC_MEASURES) -> DataFrame:
    """Count, mean, sample standard deviation, min, interpolated quartiles and
    max of each measure, all rounded half to even at 2 places.

    The lines are counted per measure and value in one pass, and everything comes
    from those counts.  How many lines lie below a value is summed up over range
    partitions, so exact quartiles never bring all values to one task.
    """
    values = F.array(*(F.struct(F.lit(i).alias("measure"), F.col(c).cast("decimal(12,2)").alias("value"))
                       for i, c in enumerate(measures)))
    counts = wide.select(F.explode(values).alias("v")).select("v.*").where("value IS NOT NULL")
    counts = counts.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    placed = prefix_sums(counts, ["measure"], [F.col("value")], {"n": "before"})
    v, n = F.col("value"), F.col("n")
    totals = placed.groupBy("measure").agg(
        F.sum(n).alias("total"), F.sum(v * n).cast(_EXACT).alias("s"), F.sum(v * v * n).cast(_EXACT).alias("q"),
        F.min(v).alias("lo"), F.max(v).alias("hi"))

    def at_rank(rank: Column) -> Column:
        """The value of the line with this rank, counted from 0."""
        return F.max(F.when((F.col("before") <= rank) & (rank < F.col("before") + n), v.cast("double")))

    quartiles = []
    for share in (0.25, 0.5, 0.75):
        place = (F.col("total") - 1) * F.lit(share)
        low, high = at_rank(F.floor(place)), at_rank(F.ceil(place))
        part = F.max(place - F.floor(place))
        quartiles.append(even(low + (high - low) * part))
    ranked = placed.join(totals.select("measure", "total"), "measure").groupBy("measure").agg(
        *(p.alias(f"quartile{i}") for i, p in enumerate(quartiles)))
    # A measure without values still has its row.
    names = wide.sparkSession.range(len(measures)).select(F.col("id").cast("int").alias("measure"))
    found = names.join(totals, "measure", "left").join(ranked, "measure", "left")
    name = F.element_at(F.array(*map(F.lit, measures)), F.col("measure") + 1)
    return found.orderBy("measure").select(*_statistics(
        name, F.coalesce("total", F.lit(0)), F.col("s"), F.col("q"), F.col("lo"), F.col("hi"),
        [F.col(f"quartile{i}") for i in range(3)]))


def numeric_summary_approx(wide: DataFrame, measures=NUMERIC_MEASURES, accuracy: int = 1000) -> DataFrame:
    """As ``numeric_summary`` with quartiles from a mergeable quantile sketch
    (rank error at most ``1/accuracy`` of the count), for a quick look at large inputs."""
    aggs = []
    for i, c in enumerate(measures):
        v = F.col(c).cast("decimal(12,2)")
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.coalesce(F.sum(v), F.lit(0)).cast(_EXACT).alias(f"s{i}"),
            F.coalesce(F.sum(v * v), F.lit(0)).cast(_EXACT).alias(f"q{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
            F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"p{i}"),
        ]
    rows = [F.struct(*_statistics(F.lit(c), *(F.col(f"{part}{i}") for part in ("n", "s", "q", "lo", "hi")),
                                  [F.col(f"p{i}")[j] for j in range(3)])) for i, c in enumerate(measures)]
    return wide.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def preview_rows(star: Star, n: int = 3) -> DataFrame:
    """The ``n`` joined lines with the smallest line id."""
    return first_wide_orders(star, {"order_item_id": F.col("order_item_id")}, n)
