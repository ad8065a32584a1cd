"""Compare a Spark result with DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

STAR_AND_FEED = ["order_feed", "dim_customer", "dim_product", "dim_supplier", "fact_orders"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duckdb_rows(sql: str, folder: str, tables=STAR_AND_FEED) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, sql: str, folder: str, ordered: bool = False, order_keys=None):
    """Same columns and rows as DuckDB running ``sql``.

    With ``ordered``, the row order must match too; with ``order_keys`` as
    well, only the order of those columns must match, since rows tied on
    every sort key may come in any order.
    """
    cols, expected = duckdb_rows(sql, folder)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    actual = [tuple(r) for r in spark_df.collect()]
    if ordered and order_keys:
        idx = [cols.index(k) for k in order_keys]
        a_keys = [tuple(_norm(r[i]) for i in idx) for r in actual]
        e_keys = [tuple(_norm(r[i]) for i in idx) for r in expected]
        assert a_keys == e_keys, [(x, y) for x, y in zip(a_keys, e_keys) if x != y][:5]
        ordered = False
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in actual]
        e = [tuple(_norm(v) for v in r) for r in expected]
    else:
        a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), (len(a), len(e))
    mismatches = [(x, y) for x, y in zip(a, e) if x != y]
    assert not mismatches, mismatches[:5]
