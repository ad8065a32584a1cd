"""Incremental star loads, month-scoped mart refreshes and the resumable
warehouse refresh, including runs stopped part way and started again."""

import dataclasses
import datetime
import decimal
import glob
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cargolens.jobs import analysis, loading, marts, reports, warehouse
from cargolens.plans import incremental
from cargolens.plans import star as star_plans
from cargolens.schemas import CUSTOMER_NATURAL_KEY, ROUTE
from cargolens.sinks import deliveries
from cargolens.sinks.csv_files import write_csv
from cargolens.sinks.star_tables import ConcurrentLoadError, KeyClashError, append_star, table_counts
from cargolens.sources.feed import FEED_CSV_ENCODING, typed_feed
from cargolens.sources.tables import delivery_dir, read_star, register_views, table_path


def _writable_star(spark, folder, target):
    for name, df in read_star(spark, folder).tables().items():
        df.write.parquet(table_path(target, name))
    return target


def _small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _odd(data_dir):
    return os.path.join(data_dir, "odd")


def _distinct_ids(spark, folder):
    return spark.read.parquet(loading.feed_path(folder)).select("order_item_id").distinct().count()


def test_incremental_load_adds_each_line_once(spark, data_dir, tmp_path):
    folder = _odd(data_dir)
    star_dir = _writable_star(spark, folder, str(tmp_path / "star"))
    before = read_star(spark, star_dir)
    old_max = before.facts.agg(F.max("order_item_id")).first()[0]
    old_counts = {n: df.count() for n, df in before.tables().items()}
    old_max_keys = {
        "dim_customer": before.customers.agg(F.max("customer_id")).first()[0],
        "dim_product": before.products.agg(F.max("product_id")).first()[0],
        "dim_supplier": before.suppliers.agg(F.max("supplier_id")).first()[0],
    }
    old_facts = before.facts.collect()

    added = loading.incremental_star_load(spark, loading.feed_path(folder), star_dir)
    n = _distinct_ids(spark, folder)
    assert added.count() == n
    assert added.select("order_item_id").distinct().count() == n
    assert added.agg(F.min("order_item_id")).first()[0] > old_max
    assert added.filter(F.col("customer_id").isNull() | F.col("product_id").isNull()).count() == 0

    after = read_star(spark, star_dir)
    assert after.facts.count() == old_counts["fact_orders"] + n
    # Stored rows are never changed or removed.
    assert spark.createDataFrame(old_facts, after.facts.schema).exceptAll(after.facts).count() == 0
    # New members get distinct keys above the old maximum, one per new tuple.
    for name, key in (("dim_customer", "customer_id"), ("dim_product", "product_id"), ("dim_supplier", "supplier_id")):
        t = after.tables()[name]
        new = t.filter(F.col(key) > old_max_keys[name])
        assert new.count() == t.count() - old_counts[name]
        assert new.select(key).distinct().count() == new.count()
        names = [c for c in t.columns if c != key]
        assert new.select(*names).distinct().count() == new.count()

    assert loading.incremental_star_load(spark, loading.feed_path(folder), star_dir).count() == 0
    assert read_star(spark, star_dir).facts.count() == old_counts["fact_orders"] + n


def test_known_tuples_keep_their_keys(spark, data_dir, tmp_path):
    folder = _small(data_dir)
    star_dir = _writable_star(spark, folder, str(tmp_path / "star"))
    routes_before = read_star(spark, star_dir).suppliers.collect()
    loading.incremental_star_load(spark, loading.feed_path(folder), star_dir)
    after = read_star(spark, star_dir).suppliers
    kept = spark.createDataFrame(routes_before, after.schema)
    assert kept.exceptAll(after).count() == 0


def test_load_stopped_before_publishing_leaves_no_trace(spark, data_dir, tmp_path):
    folder = _small(data_dir)
    star_dir = _writable_star(spark, folder, str(tmp_path / "star"))
    old = {name: df.count() for name, df in read_star(spark, star_dir).tables().items()}
    # One run stopped after writing all its rows, another with half of its fact rows written.
    feed = typed_feed(spark, loading.feed_path(folder))
    deliveries.stage_delivery(spark, feed, star_dir)
    half = delivery_dir(star_dir, deliveries.stage_delivery(spark, feed, star_dir))
    os.remove(glob.glob(f"{table_path(half, 'fact_orders')}/part-*.parquet")[0])
    assert {name: df.count() for name, df in read_star(spark, star_dir).tables().items()} == old
    assert loading.incremental_star_load(spark, loading.feed_path(folder), star_dir).count() == _distinct_ids(spark, folder)
    facts = read_star(spark, star_dir).facts
    assert facts.count() == facts.select("order_item_id").distinct().count() == old["fact_orders"] + _distinct_ids(spark, folder)


def test_load_overtaken_by_another_is_refused(spark, data_dir, tmp_path, monkeypatch):
    """Another delivery is published between the start of a load and its end."""
    folder, star_dir = _small(data_dir), str(tmp_path / "star")
    _writable_star(spark, folder, star_dir)
    feed = typed_feed(spark, loading.feed_path(folder))
    real_stage = deliveries.stage_delivery

    def overtaken(*args):
        staged = real_stage(*args)
        monkeypatch.setattr(deliveries, "stage_delivery", real_stage)
        deliveries.load_delivery(spark, feed.where("order_item_id % 2 = 0"), star_dir)
        return staged

    monkeypatch.setattr(deliveries, "stage_delivery", overtaken)
    with pytest.raises(ConcurrentLoadError):
        deliveries.load_delivery(spark, feed, star_dir)
    assert len(os.listdir(f"{star_dir}/_deliveries")) == 1
    deliveries.load_delivery(spark, feed, star_dir)
    assert deliveries.loaded_lines(spark, star_dir).count() == _distinct_ids(spark, folder)
    assert not glob.glob(f"{star_dir}/_deliveries/*/_lines")


def test_load_writes_no_copy_of_the_feed(spark, data_dir, tmp_path, monkeypatch):
    """Also while it runs: whatever it would discard is kept here."""
    folder = _small(data_dir)
    star_dir = _writable_star(spark, folder, str(tmp_path / "star"))
    monkeypatch.setattr(deliveries, "discard", lambda *args: None)
    loading.incremental_star_load(spark, loading.feed_path(folder), star_dir)
    written = {os.path.basename(d) for d in glob.glob(f"{star_dir}/_deliveries/*/*")}
    assert written == {"_published", *(f"{name}.parquet" for name in read_star(spark, star_dir).tables())}


def test_feed_of_the_first_load_is_not_loaded_again(spark, data_dir, tmp_path):
    folder, target = _odd(data_dir), str(tmp_path / "star")
    first = {r.table_name: r.row_count for r in loading.load_feed_into_new_star(spark, loading.feed_path(folder), target).collect()}
    assert loading.incremental_star_load(spark, loading.feed_path(folder), target).count() == 0
    assert {r.table_name: r.row_count for r in table_counts(spark, target).collect()} == first


def test_null_flags_stay_null_and_absent_ones_are_zero(spark, data_dir, tmp_path):
    star = read_star(spark, _odd(data_dir))
    nulls = star.facts.where("late_delivery_risk is null").count()
    append_star(spark, star, str(tmp_path / "a"))
    assert nulls and read_star(spark, str(tmp_path / "a")).facts.where("late_delivery_risk is null").count() == nulls
    append_star(spark, dataclasses.replace(star, facts=star.facts.drop("is_delayed")), str(tmp_path / "b"))
    assert read_star(spark, str(tmp_path / "b")).facts.where("is_delayed = 0").count() == star.facts.count()


def test_star_numbers_members_by_first_appearance(spark, data_dir, tmp_path):
    """Keys and values of the written star against a plain walk through the feed."""
    folder, target = _odd(data_dir), str(tmp_path / "star")
    facts = sorted(loading.build_star(spark, folder, target).collect(), key=lambda r: r.order_item_id)
    feed = pq.read_table(loading.feed_path(folder)).to_pylist()
    assert [r.order_item_id for r in facts] == list(range(1, len(feed) + 1))
    attributes = {
        "customer_id": ["customer_fname", "customer_lname", "customer_segment", "customer_city", "customer_state", "customer_country", "customer_zipcode"],
        "product_id": ["product_name", "category_name", "product_price", "department_name"],
        "supplier_id": ["market", "order_region", "shipping_mode"],
    }
    stored = read_star(spark, target).tables()
    for (key, names), table in zip(attributes.items(), ("dim_customer", "dim_product", "dim_supplier")):
        numbers = {}
        expected = [numbers.setdefault(tuple(row[n] for n in names), len(numbers) + 1) for row in feed]
        assert [r[key] for r in facts] == expected
        assert stored[table].count() == len(numbers)
    assert [tuple(r)[1:2] + tuple(r)[5:] for r in facts] == [plain_values(row) for row in feed]


def plain_day(text):
    try:
        return datetime.datetime.strptime(text or "", "%m/%d/%Y %H:%M").date()
    except ValueError:
        return None


def plain_values(row):
    """What a fact row holds besides its keys, from the feed row."""
    money = lambda value: None if value is None else decimal.Decimal(f"{value:.2f}")
    actual, scheduled = row["days_for_shipping_real"], row["days_for_shipment_scheduled"]
    return (
        row["order_id"], plain_day(row["order_date_dateorders"]), plain_day(row["shipping_date_dateorders"]), scheduled, actual,
        money(row["sales"]), money(row["order_profit_per_order"]), money(row["order_item_discount"]), row["order_item_quantity"],
        int(None not in (actual, scheduled) and actual > scheduled), row["delivery_status"], row["late_delivery_risk"])


def test_feed_of_many_files_is_numbered_without_gaps(spark, data_dir, tmp_path):
    feed = spark.read.parquet(loading.feed_path(_small(data_dir)))
    path = str(tmp_path / "feed")
    feed.repartition(3).write.parquet(path)
    ids = [i for part in sorted(glob.glob(f"{path}/*.parquet")) for i in pq.read_table(part)["order_item_id"].to_pylist()]
    numbered = typed_feed(spark, path).select("source_seq", "order_item_id").collect()
    assert sorted(map(tuple, numbered)) == list(enumerate(ids))


def test_reports_take_their_parameters(spark, data_dir):
    assert len(reports.order_summary(spark, _small(data_dir), limit=7).collect()) == 7
    assert analysis.sample_orders(spark, _small(data_dir), n=11).count() == 11
    assert reports.high_volume_routes(spark, _small(data_dir), threshold=0).count() > 0


def test_csv_delivery_gives_the_same_star(spark, data_dir, tmp_path):
    folder = _small(data_dir)
    from_csv = loading.load_csv_delivery(spark, folder, target_dir=str(tmp_path / "csv"))
    from_table = loading.build_star(spark, folder, str(tmp_path / "table"))
    assert from_csv.count() == from_table.count()
    # Date texts such as N/A are null in the CSV; both forms read as no date.
    assert from_csv.exceptAll(from_table).count() == 0


def test_csv_delivery_of_many_files_is_numbered_in_its_order(spark, data_dir, tmp_path):
    """Line numbers and customer keys follow file names, then rows, although the files are read by several tasks."""
    rows = spark.read.parquet(loading.feed_path(_small(data_dir))).orderBy("order_item_id").limit(1200)
    delivery = str(tmp_path / "delivery")
    write_csv(rows.repartitionByRange(2, "order_item_id").sortWithinPartitions("order_item_id", "received_at"), delivery, FEED_CSV_ENCODING)
    parts = [spark.read.option("header", True).csv(path).select("order_id", "customer_lname").collect() for path in sorted(glob.glob(f"{delivery}/*.csv"))]
    assert [len(part) > 300 for part in parts] == [True, True]
    facts = loading.load_csv_delivery(spark, _small(data_dir), delivery, str(tmp_path / "star")).orderBy("order_item_id").collect()
    assert [(r.order_item_id, r.order_id) for r in facts] == [(n, int(r.order_id)) for n, r in enumerate((r for part in parts for r in part), 1)]
    first_seen = list(dict.fromkeys(r.customer_id for r in facts))
    assert first_seen == sorted(first_seen)


def test_quarantined_lines_stay_out_of_the_star(spark, data_dir, tmp_path):
    folder, target = _odd(data_dir), str(tmp_path / "out")
    bad = loading.quarantine_bad_lines(spark, folder, target)
    facts = read_star(spark, target).facts
    assert bad.count() > 0 and facts.where("order_date is null or shipping_date is null").count() == 0
    assert facts.count() + bad.count() == spark.read.parquet(loading.feed_path(folder)).count()
    assert spark.read.parquet(table_path(target, "quarantined_lines")).exceptAll(bad).count() == 0


def test_sql_reads_the_star_by_table_name(spark, data_dir):
    register_views(spark, _small(data_dir))
    total = spark.sql("select count(*) n from fact_orders f join dim_supplier s on f.supplier_id = s.supplier_id").first().n
    assert total == read_star(spark, _small(data_dir)).facts.where("supplier_id is not null").count()


def _month_files(mart_dir):
    out = {}
    for path in glob.glob(f"{mart_dir}/order_year=*/order_month=*/*.parquet"):
        with open(path, "rb") as fh:
            out[path] = fh.read()
    return out


def test_mart_refresh_replaces_only_touched_months(spark, data_dir, tmp_path):
    folder = _small(data_dir)
    star_dir = _writable_star(spark, folder, str(tmp_path / "star"))
    mart_dir = str(tmp_path / "mart")
    marts.build_monthly_kpi_mart(spark, star_dir, mart_dir)
    before = _month_files(mart_dir)

    # A delivery holding the feed lines of two order months only.
    feed = spark.read.parquet(loading.feed_path(folder))
    two_months = feed.filter(F.col("order_date_dateorders").rlike(r"^(3|4)/\d+/2016 "))
    delivery = str(tmp_path / "delivery.parquet")
    two_months.write.parquet(delivery)

    refreshed = marts.incremental_mart_refresh(spark, delivery, star_dir, mart_dir)
    got = sorted((r["order_year"], r["order_month"]) for r in refreshed.collect())
    assert got == [(2016, 3), (2016, 4)]

    after = _month_files(mart_dir)
    untouched = [p for p in before if "order_year=2016/order_month=3/" not in p and "order_year=2016/order_month=4/" not in p]
    assert untouched
    assert all(after.get(p) == before[p] for p in untouched)

    stored = spark.read.parquet(mart_dir).select(*marts.MONTHLY_KPI_COLUMNS)
    full = analysis.monthly_kpi(spark, star_dir)
    assert stored.exceptAll(full).count() == 0
    assert full.exceptAll(stored).count() == 0
    # Run again: nothing new, nothing replaced.
    assert marts.incremental_mart_refresh(spark, delivery, star_dir, mart_dir).count() == 0
    # With the delivery undone, its months go back to what they were.
    deliveries.undo_delivery(spark, star_dir, deliveries.published_deliveries(spark, star_dir)[-1])
    assert marts.refresh_monthly_kpi(spark, star_dir, mart_dir).count() == 2
    assert spark.read.parquet(mart_dir).select(*marts.MONTHLY_KPI_COLUMNS).exceptAll(analysis.monthly_kpi(spark, star_dir)).count() == 0


def test_warehouse_refresh_resumes_without_reloading(spark, data_dir, tmp_path):
    folder = _small(data_dir)
    star_dir = _writable_star(spark, folder, str(tmp_path / "star"))
    out_dir = str(tmp_path / "out")
    first = [tuple(r) for r in warehouse.warehouse_refresh(spark, loading.feed_path(folder), star_dir, out_dir).collect()]
    assert [s for s, _ in first] == list(warehouse.STEPS)
    assert dict(first)["incremental_star_load"] == _distinct_ids(spark, folder)
    facts = read_star(spark, star_dir).facts.count()
    again = [tuple(r) for r in warehouse.warehouse_refresh(spark, loading.feed_path(folder), star_dir, out_dir).collect()]
    assert again == first
    assert read_star(spark, star_dir).facts.count() == facts
    report = spark.read.parquet(f"{out_dir}/route_risk_report")
    assert report.count() == dict(first)["route_risk_report"]


def test_initial_load_writes_the_built_star_once(spark, data_dir, tmp_path):
    folder = _odd(data_dir)
    target = str(tmp_path / "new_star")
    counts = {r["table_name"]: r["row_count"] for r in loading.load_feed_into_new_star(
        spark, loading.feed_path(folder), target).collect()}
    built = star_plans.build_star(typed_feed(spark, loading.feed_path(folder)))
    stored = read_star(spark, target)
    for name, expected in built.tables().items():
        assert counts[name] == expected.count()
        assert stored.tables()[name].exceptAll(expected).count() == 0
        assert expected.exceptAll(stored.tables()[name]).count() == 0
    files = sorted(glob.glob(f"{target}/**", recursive=True))
    with pytest.raises(KeyClashError):
        loading.load_feed_into_new_star(spark, loading.feed_path(folder), target)
    assert sorted(glob.glob(f"{target}/**", recursive=True)) == files
    assert {r["table_name"]: r["row_count"] for r in table_counts(spark, target).collect()} == counts


def test_second_delivery_numbers_above_the_first(spark, data_dir, tmp_path):
    folder = _odd(data_dir)
    star_dir = _writable_star(spark, folder, str(tmp_path / "star"))
    old = {n: df.count() for n, df in read_star(spark, star_dir).tables().items()}
    feed = spark.read.parquet(loading.feed_path(folder))
    # Two deliveries: lines with even ids, then the rest (copies of the first included).
    first, second = str(tmp_path / "d1.parquet"), str(tmp_path / "d2.parquet")
    feed.filter(F.col("order_item_id") % 2 == 0).write.parquet(first)
    feed.write.parquet(second)
    a = loading.incremental_star_load(spark, first, star_dir)
    b = loading.incremental_star_load(spark, second, star_dir)
    n = _distinct_ids(spark, folder)
    assert a.count() + b.count() == n
    assert b.agg(F.min("order_item_id")).first()[0] > a.agg(F.max("order_item_id")).first()[0]
    after = read_star(spark, star_dir)
    assert after.facts.count() == old["fact_orders"] + n
    assert after.facts.select("order_item_id").distinct().count() == after.facts.count()
    for name, key in (("dim_customer", "customer_id"), ("dim_product", "product_id"), ("dim_supplier", "supplier_id")):
        t = after.tables()[name]
        added = t.count() - old[name]
        assert t.select(key).distinct().count() >= added
        names = [c for c in t.columns if c != key]
        top = t.orderBy(F.col(key).desc()).limit(added) if added else None
        if top is not None:
            assert top.select(key).distinct().count() == added
            assert top.select(*names).distinct().count() == added
    # Every newly loaded line finds its customer, product and route.
    new_lines = a.unionByName(b)
    for dim, key in ((after.customers, "customer_id"), (after.products, "product_id"), (after.suppliers, "supplier_id")):
        assert new_lines.join(dim, key, "left_anti").count() == 0


def test_second_delivery_into_the_same_outputs_is_loaded(spark, data_dir, tmp_path):
    folder = _small(data_dir)
    star_dir, out_dir = _writable_star(spark, folder, str(tmp_path / "star")), str(tmp_path / "out")
    old = read_star(spark, star_dir).facts.count()
    feed = spark.read.parquet(loading.feed_path(folder))
    loaded = []
    for rest in (0, 1):
        path = str(tmp_path / f"d{rest}.parquet")
        feed.where(F.col("order_item_id") % 2 == rest).write.parquet(path)
        steps = {r.step_name: r.row_count for r in warehouse.warehouse_refresh(spark, path, star_dir, out_dir).collect()}
        loaded.append(steps["incremental_star_load"])
    assert all(loaded) and sum(loaded) == _distinct_ids(spark, folder)
    assert read_star(spark, star_dir).facts.count() == old + sum(loaded)


def test_delivery_written_over_the_last_one_is_loaded(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "STEPS", ("incremental_star_load",))
    folder = _small(data_dir)
    star_dir, out_dir = _writable_star(spark, folder, str(tmp_path / "star")), str(tmp_path / "out")
    feed, path = pq.read_table(loading.feed_path(folder)), str(tmp_path / "order_feed.parquet")
    ids = feed["order_item_id"].to_pylist()
    # A third of the lines, then the others: the deliveries differ in size.
    for third in (True, False):
        pq.write_table(feed.filter([(i % 3 == 0) == third for i in ids]), path)
        counts = [warehouse.warehouse_refresh(spark, path, star_dir, out_dir).first().row_count for _ in range(2)]
        assert counts == [len({i for i in ids if (i % 3 == 0) == third})] * 2


def test_warehouse_refresh_stopped_mid_run_ends_like_one_run(spark, data_dir, tmp_path, monkeypatch):
    folder = _small(data_dir)
    whole_star = _writable_star(spark, folder, str(tmp_path / "whole"))
    whole = [tuple(r) for r in warehouse.warehouse_refresh(
        spark, loading.feed_path(folder), whole_star, str(tmp_path / "whole_out")).collect()]

    star_dir = _writable_star(spark, folder, str(tmp_path / "star"))
    out_dir = str(tmp_path / "out")
    real_step = warehouse._run_step

    def stop_at_growth(spark_, step, *args):
        if step == "monthly_growth":
            raise RuntimeError("stopped")
        return real_step(spark_, step, *args)

    monkeypatch.setattr(warehouse, "_run_step", stop_at_growth)
    with pytest.raises(RuntimeError):
        warehouse.warehouse_refresh(spark, loading.feed_path(folder), star_dir, out_dir)
    monkeypatch.setattr(warehouse, "_run_step", real_step)
    resumed = [tuple(r) for r in warehouse.warehouse_refresh(spark, loading.feed_path(folder), star_dir, out_dir).collect()]

    assert resumed == whole
    assert read_star(spark, star_dir).facts.count() == read_star(spark, whole_star).facts.count()
    a = spark.read.parquet(f"{out_dir}/route_risk_report")
    b = spark.read.parquet(f"{tmp_path}/whole_out/route_risk_report")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_undone_delivery_leaves_no_trace_but_shared_members(spark, data_dir, tmp_path):
    folder, star_dir = _odd(data_dir), str(tmp_path / "star")
    feed, ids = typed_feed(spark, loading.feed_path(folder)), []
    parts = [feed.where(F.col("order_item_id") % 3 == rest) for rest in range(3)]
    for part in parts:
        deliveries.load_delivery(spark, part, star_dir)
        ids.append(deliveries.published_deliveries(spark, star_dir)[-1])
    content = lambda: Counter(map(tuple, loading.lines_with_members(spark, star_dir).collect()))
    full, keys = content(), {r.customer_id: r for r in read_star(spark, star_dir).customers.collect()}
    deliveries.undo_delivery(spark, star_dir, ids[1])
    undone = content()
    assert undone == Counter({row: n for row, n in full.items() if row[0] % 3 != 1}) and len(undone) < len(full)
    left = feed.where("order_item_id % 3 != 1")
    star = read_star(spark, star_dir)
    for dim, names in ((star.customers, CUSTOMER_NATURAL_KEY), (star.suppliers, ROUTE)):
        assert Counter(map(tuple, dim.select(*names).collect())) == Counter(map(tuple, left.select(*names).distinct().collect()))
    assert all(keys[r.customer_id] == r for r in star.customers.collect())
    deliveries.undo_delivery(spark, star_dir, ids[1])
    assert content() == undone
    with pytest.raises(ValueError):
        deliveries.undo_delivery(spark, star_dir, "unknown")
    deliveries.load_delivery(spark, feed, star_dir)
    assert content() == full


def test_new_lines_are_chosen_without_shuffling_them(spark, data_dir):
    typed = typed_feed(spark, loading.feed_path(_odd(data_dir)))
    lines = incremental.unloaded_lines(typed, typed.where("order_item_id % 3 = 0").select("order_item_id"))
    assert "hashpartitioning" not in lines._jdf.queryExecution().executedPlan().toString()
    first = {}
    for seq, line in sorted(map(tuple, typed.select("source_seq", "order_item_id").collect())):
        if line % 3:
            first.setdefault(line, seq)
    assert sorted((r.line_number, r.source_seq, r.order_item_id) for r in lines.collect()) == [
        (n, seq, line) for n, (line, seq) in enumerate(first.items(), 1)]
