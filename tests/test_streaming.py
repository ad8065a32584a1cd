"""Streaming jobs: restarts neither lose nor repeat a line, and the final
results equal the same computation over the feed at rest."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cargolens.operators.joins import null_safe_condition
from cargolens.schemas import CUSTOMER_NATURAL_KEY, ROUTE
from cargolens.sinks.deliveries import SOURCE_LINE, delivered_facts
from cargolens.sinks.files import LiveTable, current_version
from cargolens.sources.tables import published_deliveries, read_star, table_path
from cargolens.streaming import feed_streams
from cargolens.streaming.sql import reference_sql
from tests.compare import assert_same_rows


def _feed(spark, folder):
    return spark.read.parquet(os.path.join(folder, "order_feed.parquet"))


def _deliveries(spark, folder):
    """The feed as three deliveries: the early half by arrival time, the late
    half, and redelivered copies of some early lines."""
    feed = _feed(spark, folder)
    arrival = F.unix_micros(F.col("received_at").cast("timestamp"))
    median = feed.select(F.percentile_approx(arrival, 0.5)).first()[0]
    early = feed.filter(arrival <= median)
    late = feed.filter(arrival > median)
    copies = early.filter(F.col("order_item_id") % 7 == 0)
    return [early, late, copies]


def _run_in_two_goes(spark, data_dir, tmp_path, start, read):
    folder = os.path.join(data_dir, "odd")
    root = str(tmp_path)
    live = f"{root}/live"
    early, late, copies = _deliveries(spark, folder)
    # The first run sees only the early half; the restart sees the rest.
    early.write.parquet(f"{live}/000")
    start(f"{live}/*", f"{root}/out", f"{root}/checkpoint")
    first = read(f"{root}/out").count()
    late.write.parquet(f"{live}/001")
    copies.write.parquet(f"{live}/002")
    start(f"{live}/*", f"{root}/out", f"{root}/checkpoint")
    return folder, first, read(f"{root}/out")


def test_monthly_kpi_stream_restarts_exactly(spark, data_dir, tmp_path):
    folder, first, result = _run_in_two_goes(
        spark, data_dir, tmp_path, lambda src, out, ck: feed_streams.monthly_kpi_stream(spark, src, out, ck),
        lambda out: current_version(spark, out),
    )
    assert first > 0
    assert_same_rows(result, reference_sql("streaming_monthly_kpi"), folder)


def test_route_delay_stream_restarts_exactly(spark, data_dir, tmp_path):
    folder, _, result = _run_in_two_goes(
        spark, data_dir, tmp_path, lambda src, out, ck: feed_streams.route_delay_stream(spark, src, out, ck),
        lambda out: current_version(spark, out),
    )
    assert_same_rows(result, reference_sql("streaming_route_delay"), folder)


def test_fact_stream_loads_each_line_once(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "odd")
    dims = read_star(spark, folder)
    folder, first, facts = _run_in_two_goes(
        spark,
        data_dir,
        tmp_path,
        lambda src, out, ck: feed_streams.fact_stream(spark, src, dims, out, ck),
        spark.read.parquet,
    )
    feed = _feed(spark, folder)
    distinct_ids = feed.select("order_item_id").distinct().count()
    assert 0 < first < distinct_ids
    assert facts.count() == distinct_ids
    assert facts.select("order_item_id").distinct().count() == distinct_ids
    want = feed.dropDuplicates(["order_item_id"]).agg(F.sum(F.col("sales").cast("decimal(38,2)"))).first()[0]
    got = facts.agg(F.sum("sales_per_order")).first()[0]
    assert got == want
    # A tuple the dimensions lack leaves a null key and the line is still loaded.
    profile = list(CUSTOMER_NATURAL_KEY)
    lines, known = feed.dropDuplicates(["order_item_id"]), dims.customers.select(*profile).distinct()
    unknown = lines.join(known, null_safe_condition(lines, known, profile), "left_anti").count()
    assert facts.filter(F.col("customer_id").isNull()).count() == unknown > 0


def test_star_stream_stopped_in_a_batch_loses_and_repeats_nothing(spark, data_dir, tmp_path, monkeypatch):
    """The stream stops once before a batch is published and once after, and is started again."""
    folder, star_dir = os.path.join(data_dir, "odd"), str(tmp_path / "star")
    given = read_star(spark, folder).tables()
    for name, df in given.items():
        df.write.parquet(table_path(star_dir, name))
    for i, part in enumerate(_deliveries(spark, folder)):
        part.coalesce(1).write.parquet(f"{tmp_path}/live/{i:03d}")
    real_load, calls = feed_streams.load_delivery, []

    def failing_load(*args, **kwargs):
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("stopped before loading")
        real_load(*args, **kwargs)
        if len(calls) == 3:
            raise RuntimeError("stopped after publishing")

    run = lambda: feed_streams.star_stream(spark, f"{tmp_path}/live/*", star_dir, f"{tmp_path}/checkpoint", files_per_trigger=1)
    monkeypatch.setattr(feed_streams, "load_delivery", failing_load)
    for _ in range(2):
        with pytest.raises(StreamingQueryException):
            run()
    run()

    added = delivered_facts(spark, star_dir, published_deliveries(spark, star_dir)).toPandas()
    feed = _feed(spark, folder).dropDuplicates(["order_item_id"])
    assert sorted(added[SOURCE_LINE]) == sorted(r[0] for r in feed.select("order_item_id").collect())
    assert added["order_item_id"].is_unique
    star, keys = read_star(spark, star_dir), {"customer_id": CUSTOMER_NATURAL_KEY, "supplier_id": ROUTE}
    rows = {r["order_item_id"]: r for r in feed.collect()}
    for table, (key, names) in zip(("dim_customer", "dim_supplier"), keys.items()):
        # The smallest key of each tuple; every new tuple is there once, above the given keys.
        smallest, members = {}, [r.asDict() for r in star.tables()[table].collect()]
        for row in members:
            found = tuple(row[n] for n in names)
            smallest[found] = min(row[key], smallest.get(found, row[key]))
        assert all(smallest[tuple(rows[line][n] for n in names)] == k for line, k in zip(added[SOURCE_LINE], added[key]))
        top = given[table].agg(F.max(key)).first()[0]
        new = [r for r in members if r[key] > top]
        assert len(members) == given[table].count() + len(new)
        assert len({r[key] for r in new}) == len({tuple(r[n] for n in names) for r in new}) == len(new)


def test_readers_of_a_live_table_always_find_a_complete_one(spark, tmp_path):
    live, path = LiveTable(str(tmp_path / "live")), str(tmp_path / "live")
    with pytest.raises(FileNotFoundError):
        current_version(spark, path)
    live.replace(spark.range(3), 0)
    earlier = current_version(spark, path)
    live.replace(spark.range(5), 1)
    assert earlier.count() == 3 and current_version(spark, path).count() == 5
    # A version still being written is not read, and a restarted query may repeat a number.
    os.makedirs(f"{path}/000000000009-0")
    LiveTable(path).replace(spark.range(7), 1)
    assert current_version(spark, path).count() == 7
    live.replace(spark.range(8), 2)
    assert current_version(spark, path).count() == 8 and len(os.listdir(path)) == 4
