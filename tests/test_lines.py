"""The cleaned lines and the summaries without reference SQL against plain Python."""

import bisect
import logging
import os
import re
import statistics
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from cargolens.jobs import analysis, reports
from cargolens.schemas import CLEAN_COLUMNS, WIDE_COLUMNS


def rows_of(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module")
def wide(data_dir):
    """Every fact line with each of its customer, product and route rows, as plain dictionaries."""
    folder, dims = os.path.join(data_dir, "odd"), {}
    for name, key in (("dim_customer", "customer_id"), ("dim_product", "product_id"), ("dim_supplier", "supplier_id")):
        dims[key] = defaultdict(list)
        for row in rows_of(folder, name):
            dims[key][row[key]].append(row)
    return [f | c | p | s for f in rows_of(folder, "fact_orders") for c in dims["customer_id"].get(f["customer_id"], [])
            for p in dims["product_id"].get(f["product_id"], []) for s in dims["supplier_id"].get(f["supplier_id"], [])]


def tidy(status):
    return None if status is None else status.strip().title()


def cleaned(row):
    """One wide row with its features, each computed anew from its definition."""
    day, sales, profit = row["order_date"], row["sales_per_order"], row["order_profit_per_order"]
    days = (row["actual_ship_days"], row["scheduled_ship_days"])
    band = None
    if sales is not None and sales > 0:
        band = ["<$50", "$50-150", "$150-300", "$300-500", "$500+"][bisect.bisect_left([50, 150, 300, 500], sales)]
    margin = None if not sales or profit is None else round(float(profit) / float(sales) * 100.0 * 100.0) / 100.0
    return row | {
        "delivery_status": tidy(row["delivery_status"]), "order_year": day.year, "order_month": day.month,
        "order_month_name": "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()[day.month - 1], "order_quarter": (day.month + 2) // 3,
        "order_dayofweek": "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()[day.weekday()],
        "delay_days": None if None in days else days[0] - days[1], "profit_margin_pct": margin, "revenue_band": band}


def test_clean_orders_match_their_definition(spark, data_dir, wide, caplog):
    with caplog.at_level(logging.INFO, logger="cargolens"):
        found = analysis.clean_orders(spark, os.path.join(data_dir, "odd"))
    dated = [cleaned(row) for row in wide if row["order_date"] and row["shipping_date"]]
    assert found.columns == list(CLEAN_COLUMNS)
    assert Counter(map(tuple, found.collect())) == Counter(tuple(row[c] for c in CLEAN_COLUMNS) for row in dated)
    dropped = len(wide) - len(dated)
    assert dropped > 0 and f"{dropped} of {len(wide)} lines dropped" in caplog.text


def test_overview_names_every_column(spark, data_dir, wide):
    found = [tuple(r) for r in analysis.dataset_overview(spark, os.path.join(data_dir, "odd")).collect()]
    types = dict(analysis.wide_orders(spark, os.path.join(data_dir, "odd")).dtypes)
    assert found == [(i, name, types[name], len(wide), 27) for i, name in enumerate(WIDE_COLUMNS, 1)]


def test_status_mix_counts_spellings(spark, data_dir, wide):
    lines, spellings = Counter(), defaultdict(set)
    for row in wide:
        if row["order_date"] and row["shipping_date"]:
            lines[tidy(row["delivery_status"])] += 1
            spellings[tidy(row["delivery_status"])].update({row["delivery_status"]} - {None})
    found = analysis.delivery_status_mix(spark, os.path.join(data_dir, "odd")).collect()
    assert {r.delivery_status: (r.lines, r.raw_variants) for r in found} == {s: (n, len(spellings[s])) for s, n in lines.items()}
    assert all(r.share_pct == pytest.approx(100 * r.lines / sum(lines.values()), abs=0.006) for r in found)


def test_approximate_summary_is_close(spark, data_dir, wide):
    for row in analysis.numeric_summary_approx(spark, os.path.join(data_dir, "odd")).collect():
        values = sorted(float(r[row.column_name]) for r in wide if r[row.column_name] is not None)
        assert row["count"] == len(values) and (row["min"], row["max"]) == (pytest.approx(values[0]), pytest.approx(values[-1]))
        assert row["mean"] == pytest.approx(statistics.fmean(values), abs=0.006)
        assert row["std"] == pytest.approx(statistics.stdev(values), abs=0.006)
        for name, share in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            low, high = (values[min(max(int((share + off) * len(values)), 0), len(values) - 1)] for off in (-0.01, 0.01))
            assert low - 0.01 <= row[name] <= high + 0.01


def test_approximate_orders_are_close(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    exact = {(r.order_month, r.market): r for r in reports.monthly_market_revenue(spark, folder).collect()}
    found = {(r.order_month, r.market): r for r in reports.approx_monthly_orders(spark, folder).collect()}
    assert found.keys() == exact.keys()
    for key, row in found.items():
        assert row.total_revenue == exact[key].total_revenue and re.fullmatch(r"\d{4}-\d\d-01", key[0])
        assert row.approx_orders == pytest.approx(exact[key].total_orders, rel=0.05)
