"""Natural-key lookups: which tuples count as equal, and what is moved to find their keys."""

import itertools
import re

from pyspark.sql import functions as F

from cargolens.operators.joins import tuple_digest
from cargolens.plans import incremental, star
from cargolens.schemas import CUSTOMER_NATURAL_KEY, PRODUCT_NATURAL_KEY, ROUTE


def test_digests_are_equal_for_equal_tuples_only(spark):
    """Texts made up for the test: nulls, empty texts, and neighbours that run into one another."""
    texts = [None, "", "-", "a", "b", "ab", "é", "a ", "1:a", "-1:a", "0:"]
    rows = list(itertools.product(texts, repeat=2))
    twice = spark.createDataFrame(rows * 2, "x string, y string").repartition(3)
    found = twice.groupBy(tuple_digest([F.col("x"), F.col("y")]).alias("digest")).agg(F.collect_set(F.struct("x", "y")).alias("tuples"))
    assert sorted(len(r.tuples) for r in found.collect()) == [1] * len(rows)


def test_lines_are_looked_up_without_shuffling_texts(spark):
    """With every dimension too large to be broadcast, only digests and the fact's values are shuffled."""
    texts = {*CUSTOMER_NATURAL_KEY, *star.PRODUCT_FEED_COLUMNS.values(), *PRODUCT_NATURAL_KEY, *ROUTE}
    numbers = ("order_item_id", "order_id", "days_for_shipment_scheduled", "days_for_shipping_real", "sales", "is_delayed",
               "order_profit_per_order", "order_item_discount", "order_item_quantity", "late_delivery_risk")
    lines = spark.range(20).select(
        F.col("id").alias("source_seq"), *(F.col("id").alias(c) for c in numbers), F.lit("late").alias("delivery_status"),
        *(F.timestamp_seconds("id").alias(c) for c in ("order_date_dateorders", "shipping_date_dateorders")),
        *((F.col("id") % 7).cast("string").alias(c) for c in sorted(texts - {"product_category"})))
    dims = [spark.range(5).select(F.col("id").alias(key), *(F.col("id").cast("string").alias(n) for n in names))
            for key, names in (("customer_id", CUSTOMER_NATURAL_KEY), ("product_id", PRODUCT_NATURAL_KEY), ("supplier_id", ROUTE))]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = star.fact_values(star.attach_keys(lines, *dims))
        plan = facts._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        rows = facts.select("order_id", "customer_id", "product_id", "supplier_id").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    shuffled = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert len(shuffled) >= 4 and not texts & set(re.findall(r"(\w+)#\d+", " ".join(shuffled)))
    known = {r.order_id: r.order_id % 7 if r.order_id % 7 < 5 else None for r in rows}
    assert len(rows) == len(known) == 20 and all({*r[1:]} == {known[r.order_id]} for r in rows)


def test_new_members_are_numbered_by_first_line(spark):
    """Routes made up for the test: known, repeated and partly null ones."""
    routes = [("EU", "North", None), ("EU", "North", "Air"), ("EU", None, "North"), ("EU", "North", None), (None, None, None), ("EU", "North", "Air")]
    lines = spark.createDataFrame([(10 * n, *r) for n, r in enumerate(routes)], ["source_seq", *ROUTE]).repartition(4)
    stored = spark.createDataFrame([(7, "EU", "North", "Air")], ["supplier_id", *ROUTE])
    added = incremental.new_members(stored, lines, [F.col(c) for c in ROUTE], list(ROUTE), "supplier_id").collect()
    assert sorted(map(tuple, added)) == [(8, "EU", "North", None), (9, "EU", None, "North"), (10, None, None, None)]
