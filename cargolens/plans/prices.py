"""Order lines charged at a price that was no longer in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.operators.joins import null_safe_condition
from cargolens.sinks.files import stored

PRODUCT = ("product_name", "product_category", "department_name")


def daily_prices(typed: DataFrame) -> DataFrame:
    """The last price of each product on each day that the feed has one for; at equal times the highest line decides."""
    placed = F.col("order_date_dateorders")
    priced = typed.where(placed.isNotNull() & F.col("product_price").isNotNull())
    return priced.groupBy("product_name", F.col("category_name").alias("product_category"), "department_name",
                          F.to_date(placed).alias("day")).agg(
        F.max_by("product_price", F.struct(placed, F.col("order_item_id"))).alias("price"))


def outdated_prices(facts: DataFrame, products: DataFrame, typed: DataFrame) -> DataFrame:
    """Lines whose product was charged at another price than the one in force on their order date.

    The price in force is the product's latest one in the feed from before that day.  Lines are
    first reduced to products and days, each placed between the product's daily prices in
    order, so no line meets more than its own day and a much-sold product costs no more
    than any other.  Only the days found to be charged wrongly are joined to the lines.
    """
    dated = facts.where(F.col("order_date").isNotNull())
    sold = dated.groupBy("product_id", "order_date").agg(F.count(F.lit(1)).alias("lines"))
    charged = products.where(F.col("product_price").isNotNull()).withColumnRenamed("product_price", "charged_price")
    sold = stored(sold.join(charged, "product_id").drop("lines"), "product-days")

    asked = sold.select(*PRODUCT, F.col("order_date").alias("day"), F.lit(None).cast("decimal(10,2)").alias("price")).distinct()
    # On one day the question comes before the price: only earlier days count.
    both = asked.withColumn("known", F.lit(0)).unionByName(daily_prices(typed).withColumn("known", F.lit(1)))
    earlier = Window.partitionBy(*PRODUCT).orderBy("day", "known").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_force = both.withColumn("price_in_force", F.last("price", ignorenulls=True).over(earlier)).where(
        (F.col("known") == 0) & F.col("price_in_force").isNotNull()).select(*PRODUCT, F.col("day").alias("order_date"), "price_in_force")
    in_force = stored(in_force, "prices-in-force")

    compared = sold.join(in_force, null_safe_condition(sold, in_force, [*PRODUCT, "order_date"]))
    wrong = compared.where(F.col("charged_price") != F.col("price_in_force")).select(
        "product_id", sold["order_date"], "charged_price", "price_in_force")
    gap = (F.col("price_in_force") - F.col("charged_price")) * F.col("order_item_quantity")
    return dated.join(stored(wrong, "outdated-prices"), ["product_id", "order_date"]).select(
        "order_item_id", "product_id", "order_date", "charged_price", "price_in_force", gap.cast("decimal(22,2)").alias("revenue_gap"))
