"""SQL scripts: where statements end, what is kept of their results, and the standard reports."""

import os

import pytest

from cargolens.jobs.sql_script import run_star_script, split_statements

REPORTS = ["order_summary", "order_rankings", "monthly_growth", "customer_lifetime_value", "category_performance", "route_risk_report"]
ORDER_KEYS = {"customer_lifetime_value": ["lifetime_revenue", "customer_id"], "route_risk_report": ["risk_score"],
              "category_performance": ["department_name", "revenue_rank_in_dept"]}


def test_statements_end_at_semicolons_outside_text_and_comments():
    script = r"""
    -- only; a comment
    ;; SELECT 'a;b', "c;d", `e;f`, 'it\'s;', r'\', 'x''y;' -- tail; of a line
    /* outer; /* inner; ' */ still; */ FROM t;
    /* nothing ' here */ ;
    select 1 /*+ hint; */ """
    first, second = split_statements(script)
    assert first.startswith("SELECT 'a;b'") and first.endswith("FROM t") and "inner" in first
    assert second.startswith("select 1")
    assert split_statements("") == split_statements(" ;\n; -- x") == []


def test_every_kind_of_result_is_kept(spark, data_dir, tmp_path):
    script = """create or replace temp view routes as select * from DIM_SUPPLIER; SELECT a.supplier_id, b.supplier_id, null AS none
    from routes a join Routes b on a.supplier_id = b.supplier_id; select 1 as one where false"""
    found = run_star_script(spark, os.path.join(data_dir, "sf0.001"), script, str(tmp_path)).collect()
    assert [tuple(r) for r in found] == [(1, [], 0), (2, ["supplier_id", "supplier_id", "none"], 96), (3, ["one"], 0)]
    kept = spark.read.parquet(f"{tmp_path}/statement_2.parquet")
    assert kept.columns == ["supplier_id", "supplier_id_2", "none"] and kept.where("supplier_id = supplier_id_2").count() == 96
