"""A repaired star keeps its keys and, with the refused rows, holds exactly the given rows."""

import os
from collections import Counter

import pyarrow.parquet as pq

from cargolens.jobs.loading import constraint_violations, orphan_keys
from cargolens.jobs.repair import refused_path, repair_star, repair_star_keys
from cargolens.schemas import STAR_SCHEMAS
from cargolens.sources.tables import table_path


def test_admitted_and_refused_rows_are_the_given_ones(spark, data_dir, tmp_path):
    folder, once, twice = os.path.join(data_dir, "odd"), str(tmp_path / "once"), str(tmp_path / "twice")
    repair_star(spark, folder, once)
    refused = 0
    for name in STAR_SCHEMAS:
        given = spark.read.parquet(table_path(folder, name))
        kept, out = spark.read.parquet(table_path(once, name)), spark.read.parquet(refused_path(once, name))
        assert out.where("reason is null or reason = ''").count() == 0
        refused += out.count()
        rows = Counter(map(tuple, kept.collect())) + Counter(map(tuple, out.drop("reason").collect()))
        assert rows == Counter(map(tuple, given.collect()))
    assert refused > 0
    assert orphan_keys(spark, once).count() == 0
    assert constraint_violations(spark, once).where("check_name = 'duplicate_key' and violations > 0").count() == 0
    repair_star(spark, once, twice)
    assert all(spark.read.parquet(refused_path(twice, name)).isEmpty() for name in STAR_SCHEMAS)


def test_first_row_of_a_key_wins_over_files(spark, tmp_path):
    """Rows made up for the test: files in name order decide, then rows in each file."""
    folder, target = str(tmp_path / "star"), str(tmp_path / "out")
    customer = lambda key, city: (key, "A", "B", "Consumer", city, "S", "C", "1")
    customers = [[customer(1, "first"), customer(1, "second"), customer(2, "x")], [customer(1, "third"), customer(None, "y")]]
    rows = {"dim_product": [(5, "P", "cat", None, "dep")], "dim_supplier": [(7, "M", "R", "Mode")], "fact_orders": [
        (i, 1, c, p, s, *[None] * 11) for i, c, p, s in ((1, 1, 5, 7), (2, None, None, None), (3, 9, 5, 7), (4, 2, 6, 8), (1, 2, 5, 7))]}
    for name, schema in STAR_SCHEMAS.items():
        os.makedirs(table_path(folder, name))
        for i, part in enumerate(customers if name == "dim_customer" else [rows[name]]):
            pq.write_table(spark.createDataFrame(part, schema).toArrow(), f"{table_path(folder, name)}/part-{i}.parquet")
    lines = {r.order_item_id: r for r in repair_star_keys(spark, folder, target).collect()}
    assert set(lines) == {1, 2}
    assert lines[1].customer_city == "first" and lines[1].market == "M" and lines[2].customer_city is None
    reasons = Counter(r.reason for r in spark.read.parquet(refused_path(target, "fact_orders")).collect())
    assert reasons == {"unknown customer_id": 1, "unknown product_id, unknown supplier_id": 1, "repeated order_item_id": 1}
    refused = {(r.customer_city, r.reason) for r in spark.read.parquet(refused_path(target, "dim_customer")).collect()}
    assert refused == {("second", "repeated customer_id"), ("third", "repeated customer_id"), ("y", "null customer_id")}
