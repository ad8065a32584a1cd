"""Customers behind their profiles: how a profile changed over time, and which profiles are one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.operators.components import connected_components
from cargolens.operators.joins import null_safe_condition
from cargolens.operators.ordering import number_runs
from cargolens.schemas import CUSTOMER_NATURAL_KEY
from cargolens.sinks.files import stored


def customer_history(typed: DataFrame) -> DataFrame:
    """One row per period of a customer with an unchanged profile, with its lines and revenue.

    A customer's lines are taken in the order in which they were placed (then by order and
    line number), whenever they were received.  A return to an earlier profile starts a new
    period.  Lines without a customer number or a readable order time are left out, and a
    redelivered line counts once.  A period ends where the next one starts; the last is open.

    One customer may place a large share of all lines: periods are found over range
    partitions and summed up from partial aggregates, and each finds its successor by a join on
    its number, so no task holds a whole customer.
    """
    number, placed = F.col("order_customer_id"), F.col("order_date_dateorders")
    lines = typed.where(number.isNotNull() & placed.isNotNull()).select(
        "order_item_id", "order_id", number.alias("customer_number"), *CUSTOMER_NATURAL_KEY,
        placed.alias("placed_at"), "sales").dropDuplicates(["order_item_id"])
    order = [F.col("placed_at"), F.col("order_id"), F.col("order_item_id")]
    runs = number_runs(lines, ["customer_number"], order, CUSTOMER_NATURAL_KEY, "period_number")
    periods = runs.groupBy("customer_number", "period_number", *CUSTOMER_NATURAL_KEY).agg(
        F.min("placed_at").alias("valid_from"), F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("double").alias("revenue"))
    following = periods.select("customer_number", (F.col("period_number") - 1).alias("period_number"), F.col("valid_from").alias("valid_to"))
    return periods.join(following, ["customer_number", "period_number"], "left").select(
        "customer_number", "period_number", *CUSTOMER_NATURAL_KEY, "valid_from", "valid_to", "lines", "revenue")


def near_labels(labels: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all texts one insertion, deletion or replacement apart.

    ``labels`` has each text once, in its column ``label``.  Taking one character out of a text
    gives the texts it is one deletion away from, and two texts that leave the same rest at
    the same place differ in that character alone.  All texts with one rest at one place are
    therefore linked, and a link to the smallest of them will do: texts are never compared
    in pairs.
    """
    places = F.sequence(F.lit(1), F.length("label"))
    rests = labels.where(F.length("label") > 0).select("label", F.explode(places).alias("place"))
    rest = F.concat(F.substring("label", F.lit(1), F.col("place") - 1), F.substring("label", F.col("place") + 1, F.length("label")))
    rests = stored(rests.select("label", "place", rest.alias("rest")), "shortened-labels")
    shorter = rests.join(labels.withColumnRenamed("label", "whole"), F.col("rest") == F.col("whole")).select("label", "whole")
    smallest = rests.groupBy("place", "rest").agg(F.min("label").alias("smallest"), F.count(F.lit(1)).alias("labels")).where("labels > 1")
    replaced = rests.join(smallest, ["place", "rest"]).select("label", "smallest").where("label != smallest")
    return shorter.union(replaced).toDF("a", "b")


def match_customers(source: DataFrame) -> DataFrame:
    """Each distinct customer profile of the feed with the person it very probably belongs to.

    Profiles match if first name, last name and zip code, in lower case and with spaces
    between, are equal or one character apart; who matches through others is the same person.
    A profile without one of the three matches none.  ``person_id`` is the person's smallest
    ``profile_id``, which is a profile's smallest line number.  Redelivered lines count once.
    """
    names = list(CUSTOMER_NATURAL_KEY)
    lines = source.select("order_item_id", *names, F.col("sales").cast("decimal(12,2)").alias("sales")).dropDuplicates(["order_item_id"])
    label = F.lower(F.concat("customer_fname", F.lit(" "), "customer_lname", F.lit(" "), "customer_zipcode"))
    profiles = lines.groupBy(*names).agg(F.min("order_item_id").alias("profile_id"), F.sum("sales").alias("revenue"))
    profiles = stored(profiles.withColumn("label", label), "customer-profiles")
    labels = stored(profiles.select("label").where(F.col("label").isNotNull()).distinct(), "customer-labels")
    people = connected_components(near_labels(labels))
    named = profiles.join(people, F.col("label") == F.col("node"), "left").withColumn("person", F.coalesce("root", "label"))
    # A profile without a label is a person of its own.
    named = stored(named.withColumn("alone", F.when(F.col("label").isNull(), F.col("profile_id"))), "people")
    persons = named.groupBy("person", "alone").agg(
        F.min("profile_id").alias("person_id"), F.count(F.lit(1)).alias("person_profiles"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("person_revenue"))
    return named.join(persons, null_safe_condition(named, persons, ["person", "alone"])).select(
        "profile_id", *names, "person_id", "person_profiles", "person_revenue")


def reorder_after_delay(facts: DataFrame, window: int = 90) -> DataFrame:
    """How often customers order again within ``window`` days of shipping, by how late the order was.

    An order whose window reaches beyond the latest order date is still open and not judged.
    A customer's orders are first reduced to the days on which there were any, so even the
    largest customer has no more rows to search than there are days.
    """
    orders = facts.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()).groupBy("customer_id", "order_id").agg(
        F.min("order_date").alias("day"), F.max("shipping_date").alias("shipped"),
        F.max(F.col("actual_ship_days") - F.col("scheduled_ship_days")).alias("days_late"))
    orders = stored(orders, "orders")
    latest = facts.agg(F.max("order_date")).first()[0]
    judged = orders.where(F.col("days_late").isNotNull() & (F.date_diff(F.lit(latest).cast("date"), "shipped") >= window))

    by_day = Window.partitionBy("customer_id").orderBy("day")
    days = orders.where(F.col("day").isNotNull()).groupBy("customer_id", "day").agg(
        F.min("order_id").alias("order"), F.max("order_id").alias("other"))
    # An order is no repeat of itself: if a day has no other one, the customer's next day counts.
    day = F.struct("day", "order", "other", F.lead("day").over(by_day).alias("next"))
    days = days.select("customer_id", "day", day.alias("found"))
    asked = judged.select("customer_id", F.col("shipped").alias("day")).distinct().withColumn("found", F.lit(None).cast(days.schema["found"].dataType))
    # On one day the orders come before the question: only later days count.
    both = days.withColumn("asks", F.lit(0)).unionByName(asked.withColumn("asks", F.lit(1)))
    later = Window.partitionBy("customer_id").orderBy("day", "asks").rowsBetween(1, Window.unboundedFollowing)
    following = both.withColumn("following", F.first("found", ignorenulls=True).over(later)).where("asks = 1").select(
        "customer_id", F.col("day").alias("shipped"), "following")
    own = (F.col("following.order") == F.col("order_id")) & (F.col("following.other") == F.col("order_id"))
    repeat = F.date_diff(F.when(own, F.col("following.next")).otherwise(F.col("following.day")), "shipped")
    found = judged.join(following, ["customer_id", "shipped"]).select("days_late", F.when(repeat <= window, repeat).alias("days"))
    return found.groupBy("days_late").agg(
        F.count(F.lit(1)).alias("orders"), F.count("days").alias("reordered"),
        (F.count("days") / F.count(F.lit(1)) * F.lit(100.0)).alias("reorder_pct"), F.avg("days").alias("avg_days_to_repeat"))
