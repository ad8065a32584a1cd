"""Forecasts from past order lines: late deliveries and demand.

How likely a line is to be late starts from the share of late lines overall and refines it step by step: by
shipping mode, then also by region, then also by product category.  At each step a group's own
share counts the more, the more lines it has and the more its groups really differ: how far
they differ beyond chance is estimated from the past lines themselves (the correlation of
lines within a group in a beta-binomial model).  Where a step adds nothing but noise, the
forecast stays with the coarser one.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.sinks.files import stored
from cargolens.sources.tables import Star

CUTOFF = datetime.date(2017, 7, 1)
# What is known of a line when it is ordered, coarse to fine.
KNOWN = ("shipping_mode", "order_region", "product_category")
# Sums of estimates are taken in decimals, so that the order of the lines doesn't matter.
_EXACT = "decimal(38,8)"


def known_when_ordering(star: Star) -> DataFrame:
    """Each fact line once, with its route's and product's attributes; null where a key leads nowhere."""
    lines = star.facts.select("order_item_id", "order_date", "is_delayed", "supplier_id", "product_id")
    for dim, key, names in ((star.suppliers, "supplier_id", KNOWN[:2]), (star.products, "product_id", KNOWN[2:])):
        once = dim.groupBy(key).agg(F.min(F.struct(*names)).alias("found")).select(key, "found.*")
        lines = lines.join(stored(once, "attributes"), key, "left")
    return lines.select("order_item_id", "order_date", "is_delayed", *KNOWN)


def late_shares(past: DataFrame) -> list[DataFrame]:
    """The estimated share of late lines: overall, then per group of each finer step."""
    counts = stored(past.groupBy(*KNOWN).agg(F.count(F.lit(1)).alias("n"), F.sum("is_delayed").alias("late")), "late-lines")
    shares = [counts.agg((F.sum("late") / F.sum("n")).alias("share0"))]
    for step in range(1, len(KNOWN) + 1):
        names, coarser = list(KNOWN[:step]), F.col(f"share{step - 1}")
        groups = counts.dropna(subset=names).groupBy(*names).agg(F.sum("n").alias("n"), F.sum("late").alias("late"))
        groups = groups.join(shares[-1], names[:-1]) if step > 1 else groups.withColumn("share0", F.lit(shares[0].first()[0]))
        n, chance = F.col("n"), coarser * (1 - coarser)
        beyond = F.sum((F.pow(F.col("late") - n * coarser, F.lit(2)) - n * chance).cast(_EXACT))
        within = groups.agg(F.try_divide(beyond, F.sum((n * (n - 1) * chance).cast(_EXACT))).cast("double")).first()[0]
        within = min(max(within or 0.0, 0.0), 1.0)
        weight = n * F.lit(within) / (1 + (n - 1) * F.lit(within))
        share = coarser + weight * (F.col("late") / n - coarser)
        shares.append(stored(groups.select(*names, share.alias(f"share{step}")), "late-shares"))
    return shares


def late_delivery_forecast(star: Star, cutoff: datetime.date = CUTOFF) -> DataFrame:
    """The chance that each line ordered on or after ``cutoff`` is late, learned from earlier lines.

    A line whose attributes are null or were never seen takes the forecast of the coarsest
    group it does belong to; without any past line every chance is one half.  What became
    of the newer lines plays no part.
    """
    lines = known_when_ordering(star)
    past = lines.where((F.col("order_date") < F.lit(cutoff)) & F.col("is_delayed").isNotNull())
    newer = lines.where(F.col("order_date") >= F.lit(cutoff)).drop("is_delayed")
    overall, *finer = late_shares(past)
    for step, shares in enumerate(finer, 1):
        newer = newer.join(shares, list(KNOWN[:step]), "left")
    found = [F.col(f"share{step}") for step in range(len(finer), 0, -1)]
    chance = F.coalesce(*found, F.lit(overall.first()[0]).cast("double"), F.lit(0.5))
    return newer.select("order_item_id", F.least(F.greatest(chance, F.lit(0.0)), F.lit(1.0)).alias("late_probability"))


DEMAND_CUTOFF = datetime.date(2017, 8, 1)
# Months whose demand the forecast rests on.
SEASON = 12


def demand_forecast(facts: DataFrame, products: DataFrame, cutoff: datetime.date = DEMAND_CUTOFF, months: int = 6) -> DataFrame:
    """Units of each product category expected per month from ``cutoff`` on.

    All categories together follow a straight line fitted to their last twelve months; each takes
    the share that it had in them.  Fitting the trend to the total keeps the noise of small
    categories out of it.  Lines ordered on or after ``cutoff`` play no part.  A category
    without lines in the last year is expected to sell nothing.
    """
    day, category = F.col("order_date"), products.where(F.col("product_category").isNotNull())
    past = facts.where(day < F.lit(cutoff)).join(category.select("product_id", "product_category"), "product_id")
    back = F.months_between(F.lit(cutoff), F.trunc(day, "month")).cast("int")
    demand = past.groupBy("product_category", back.alias("back")).agg(F.coalesce(F.sum("order_item_quantity"), F.lit(0)).alias("units"))
    demand = stored(demand, "monthly-demand")
    recent = demand.where(F.col("back") <= SEASON)
    # One row per month, and months without lines count as zero.
    totals = {r["back"]: r["units"] for r in recent.groupBy("back").agg(F.sum("units").alias("units")).collect()}
    units = [totals.get(back, 0) for back in range(SEASON, 0, -1)]
    middle, mean = (SEASON - 1) / 2, sum(units) / SEASON
    slope = sum((i - middle) * u for i, u in enumerate(units)) / sum((i - middle) ** 2 for i in range(SEASON))
    expected = [max(mean + slope * (SEASON + ahead - middle), 0.0) for ahead in range(months)]
    shares = demand.groupBy("product_category").agg(F.sum(F.when(F.col("back") <= SEASON, F.col("units")).otherwise(0)).alias("units"))
    ahead = shares.select("product_category", (F.col("units") / F.lit(max(sum(units), 1))).alias("share"),
                          F.posexplode(F.lit(expected)).alias("ahead", "total"))
    month = F.date_format(F.add_months(F.lit(cutoff), F.col("ahead")), "yyyy-MM-01")
    return ahead.select("product_category", month.alias("order_month"), (F.col("share") * F.col("total")).alias("forecast_quantity"))
