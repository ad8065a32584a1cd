"""Forecasts and frequent product sets against plain Python and held-out lines."""

import dataclasses
import datetime
import os
from collections import Counter
from itertools import combinations
from math import prod

import pytest
from pyspark.sql import functions as F

from cargolens.jobs import analysis
from cargolens.plans import baskets
from cargolens.plans.baskets import products_bought_together
from cargolens.plans.forecast import CUTOFF, DEMAND_CUTOFF, demand_forecast, late_delivery_forecast
from cargolens.sources.tables import read_star


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_forecast_is_as_good_as_the_share_by_mode(spark, data_dir, scale):
    star = read_star(spark, os.path.join(data_dir, scale))
    chances = {r.order_item_id: r.late_probability for r in late_delivery_forecast(star).collect()}
    modes = {r.supplier_id: r.shipping_mode for r in star.suppliers.collect()}
    lines = star.facts.select("order_item_id", "order_date", "is_delayed", "supplier_id").collect()
    newer = [r for r in lines if r.order_date and r.order_date >= CUTOFF]
    assert sorted(chances) == sorted(r.order_item_id for r in newer)
    assert all(0 <= c <= 1 for c in chances.values())
    past, late = Counter(), Counter()
    for r in lines:
        if r.order_date and r.order_date < CUTOFF and r.is_delayed is not None:
            for group in {modes.get(r.supplier_id), None}:
                past[group] += 1
                late[group] += r.is_delayed
    by_mode = lambda r: late[m] / past[m] if past[m := modes.get(r.supplier_id)] else late[None] / past[None]
    known = [r for r in newer if r.is_delayed is not None]
    error = sum((chances[r.order_item_id] - r.is_delayed) ** 2 for r in known)
    assert 0 < error <= 1.05 * sum((by_mode(r) - r.is_delayed) ** 2 for r in known)


def test_forecast_ignores_what_became_of_newer_lines(spark, data_dir):
    star = read_star(spark, os.path.join(data_dir, "odd"))
    newer = F.col("order_date") >= F.lit(CUTOFF)
    changed = star.facts
    for name in ("is_delayed", "late_delivery_risk", "actual_ship_days"):
        changed = changed.withColumn(name, F.when(newer, 1 - F.coalesce(name, F.lit(0))).otherwise(F.col(name)))
    changed = changed.withColumn("shipping_date", F.when(~newer, F.col("shipping_date"))).withColumn("delivery_status", F.lit("?"))
    first = sorted(map(tuple, late_delivery_forecast(star).collect()))
    assert sorted(map(tuple, late_delivery_forecast(dataclasses.replace(star, facts=changed)).collect())) == first
    # Nothing to learn from: every line still has a chance.
    assert {r.late_probability for r in late_delivery_forecast(star, datetime.date(2000, 1, 1)).collect()} == {0.5}


def test_forecast_learns_groups_that_differ(spark, data_dir):
    """Lines made up for the test: one region is always late, another never."""
    star = read_star(spark, os.path.join(data_dir, "sf0.001"))
    region = F.pmod(F.col("supplier_id"), F.lit(2))
    made_up = dataclasses.replace(
        star, facts=star.facts.withColumn("is_delayed", region.cast("int")),
        suppliers=star.suppliers.withColumn("order_region", F.concat(F.lit("R"), region)).withColumn("shipping_mode", F.lit("M")))
    found = late_delivery_forecast(made_up).join(made_up.facts, "order_item_id").where("is_delayed is not null")
    assert found.agg(F.max(F.abs(F.col("late_probability") - F.col("is_delayed")))).first()[0] < 0.01


def test_sets_match_a_plain_count(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    orders = {}
    for r in read_star(spark, folder).facts.select("order_id", "product_id").collect():
        orders.setdefault(r.order_id, set()).update([r.product_id] if r.product_id is not None else [])
    counts = Counter(s for items in orders.values() for size in range(1, len(items) + 1) for s in combinations(sorted(items), size))
    for min_orders in (10, 2):
        expected = {s: n for s, n in counts.items() if len(s) > 1 and n >= min_orders}
        found = analysis.products_bought_together(spark, folder, min_orders).collect()
        assert {r.products: (r.set_size, r.orders) for r in found} == {"+".join(map(str, s)): (len(s), n) for s, n in expected.items()}
        assert len(found) == len(expected) > 0
        for r in found:
            alone = prod(counts[int(p),] / len(orders) for p in r.products.split("+"))
            assert r.lift == pytest.approx(r.orders / len(orders) / alone)


def test_sets_of_one_huge_order_and_of_none(spark):
    rows = [(1, p) for p in range(500)] + [(o, p) for o in range(2, 8) for p in (9, 10, 10, None)] + [(8, None)]
    facts = spark.createDataFrame(rows, "order_id long, product_id long")
    assert [tuple(r)[:3] for r in products_bought_together(facts, 6).collect()] == [("9+10", 2, 7)]
    assert products_bought_together(facts.limit(0)).collect() == []


def test_more_orders_are_mined_by_more_tasks(spark, monkeypatch):
    """Neither the orders a task reads nor the products it grows sets from may grow with the table."""
    used, fit = [], baskets.FPGrowth.fit
    monkeypatch.setattr(baskets.FPGrowth, "fit", lambda self, df: used.append((df.rdd.getNumPartitions(), self.getNumPartitions())) or fit(self, df))
    monkeypatch.setattr(baskets, "ORDERS_PER_TASK", 20, raising=False)
    facts = spark.createDataFrame([(o, p) for o in range(1000) for p in (o % 7, 7 + o % 2)], "order_id long, product_id long")
    assert {r.products: r.orders for r in products_bought_together(facts).collect()} == {
        f"{a}+{b}": sum(o % 7 == a and 7 + o % 2 == b for o in range(1000)) for a in range(7) for b in (7, 8)}
    assert used == [(50, 50)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_demand_is_forecast_as_well_as_by_last_years_mean(spark, data_dir, scale):
    star = read_star(spark, os.path.join(data_dir, scale))
    category = {r.product_id: r.product_category for r in star.products.collect()}
    sold, cutoff = Counter(), DEMAND_CUTOFF
    for r in star.facts.select("product_id", "order_date", "order_item_quantity").collect():
        if r.order_date and category.get(r.product_id) is not None:
            sold[category[r.product_id], r.order_date.year * 12 + r.order_date.month] += r.order_item_quantity or 0
    start = cutoff.year * 12 + cutoff.month
    found = {(r.product_category, r.order_month): r.forecast_quantity for r in demand_forecast(star.facts, star.products).collect()}
    assert found.keys() == {(c, f"{m // 12}-{m % 12 + 1:02}-01") for c in {c for c, m in sold if m < start} for m in range(start - 1, start + 5)}
    actual = lambda key: sold[key[0], int(key[1][:4]) * 12 + int(key[1][5:7])]
    mean = lambda key: sum(sold[key[0], start - back] for back in range(1, 13)) / 12
    assert min(found.values()) >= 0
    assert sum(abs(f - actual(k)) for k, f in found.items()) <= 1.05 * sum(abs(mean(k) - actual(k)) for k in found)
    changed = star.facts.where(F.col("order_date") < F.lit(cutoff))
    assert {(r.product_category, r.order_month): r.forecast_quantity for r in demand_forecast(changed, star.products).collect()} == found
