"""Products that customers buy in one order."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.sinks.files import stored

MIN_ORDERS = 10

# Orders whose products one task holds in memory, about, while sets are grown.
ORDERS_PER_TASK = 200_000


def products_bought_together(facts: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Every set of two or more products that at least ``min_orders`` orders contain, and its lift.

    Above 1, the lift says that the set is bought more often than if its products were bought
    independently.  Sets of all sizes are found by growing frequent ones, so a set is only
    looked at if all its parts are frequent.  How often a product occurs in an order doesn't
    matter; orders without any product count among all orders.
    """
    baskets = facts.groupBy("order_id").agg(F.collect_set("product_id").alias("items"))
    baskets = stored(baskets, "baskets")
    total = baskets.count()
    columns = "products string, set_size int, orders bigint, lift double"
    if total < min_orders:
        return facts.sparkSession.createDataFrame([], columns)
    # A task keeps its orders, then those with its share of the products, as trees: more orders take more tasks.
    tasks = max(facts.sparkSession.sparkContext.defaultParallelism, math.ceil(total / ORDERS_PER_TASK))
    # Half an order less, so that rounding can't raise the threshold.
    growth = FPGrowth(itemsCol="items", minSupport=max(min_orders - 0.5, 0) / total, numPartitions=tasks)
    model = growth.fit(baskets.repartition(tasks))
    frequent = stored(model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("orders")), "frequent-sets")
    single = frequent.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), F.col("orders").alias("alone"))
    sets = frequent.where(F.size("items") > 1)
    shares = sets.select("items", "orders", F.explode("items").alias("item")).join(single, "item").groupBy("items", "orders").agg(
        F.array_sort(F.collect_list(F.col("alone") / F.lit(total))).alias("shares"))
    by_chance = F.aggregate("shares", F.lit(1.0), lambda product, share: product * share)
    return shares.select(
        F.array_join(F.col("items").cast("array<string>"), "+").alias("products"), F.size("items").alias("set_size"),
        F.col("orders").cast("bigint").alias("orders"), (F.col("orders") / F.lit(total) / by_chance).alias("lift"))
