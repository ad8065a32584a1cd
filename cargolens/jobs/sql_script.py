"""Running an analyst's SQL script on the star's tables and keeping every result."""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolens.plans.exports import write_observed_table
from cargolens.session import fresh_dir
from cargolens.sources.tables import register_views

RESULT_SCHEMA = "statement_number int, column_names array<string>, row_count bigint"

# Quoted text (with backslash escapes, unless marked raw), quoted names, comments and separators.
_TOKEN = re.compile(
    r"""(?P<quoted>\b[rR](?:'[^']*'|"[^"]*")|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`)"""
    r"""|(?P<comment>--[^\r\n]*|/\*)|(?P<end>;)""", re.DOTALL)
_BRACKET = re.compile(r"/\*|\*/")


def standard_reports() -> str:
    """The script of the six standard reports."""
    return resources.files("cargolens.jobs.scripts").joinpath("star_reports.sql").read_text(encoding="utf-8")


def _comment_end(script: str, start: int) -> int:
    """Where the bracketed comment that opens at ``start`` ends; comments may be nested."""
    depth = 0
    for bracket in _BRACKET.finditer(script, start):
        depth += 1 if bracket[0] == "/*" else -1
        if not depth:
            return bracket.end()
    return len(script)


def split_statements(script: str) -> list[str]:
    """The statements of a script, in order.

    A semicolon ends a statement unless it is in quoted text or a comment.  Statements that
    are empty or hold only comments are left out; comments inside the others stay, as they
    may be hints.
    """
    statements, start, at, code = [], 0, 0, ""
    while token := _TOKEN.search(script, at):
        code += script[at : token.start()]
        at = token.end()
        if token["quoted"]:
            code += token["quoted"]
        elif token["comment"] == "/*":
            at = _comment_end(script, token.start())
        elif token["end"]:
            if code.strip():
                statements.append(script[start : token.start()].strip())
            start, code = at, ""
    if (code + script[at:]).strip():
        statements.append(script[start:].strip())
    return statements


def storable(result: DataFrame) -> DataFrame:
    """The result with column names that a table can hold: a repeated name gets a number, an untyped null is text."""
    seen: dict[str, int] = {}
    names = []
    for name in result.columns:
        seen[name.lower()] = seen.get(name.lower(), 0) + 1
        names.append(name if seen[name.lower()] == 1 else f"{name}_{seen[name.lower()]}")
    named = result.toDF(*names)
    untyped = {f.name: F.lit(None).cast("string") for f in named.schema if isinstance(f.dataType, T.NullType)}
    return named.withColumns(untyped) if untyped else named


def run_star_script(spark: SparkSession, tables_dir: str, script: str | None = None, target_dir: str | None = None) -> DataFrame:
    """Run a script of Spark SQL statements on the star in ``tables_dir``.

    The statements read dim_customer, dim_product, dim_supplier and fact_orders by name, which
    stay known to the session.  Each query's whole result is written to a table of its own,
    ``statement_<number>.parquet`` under ``target_dir`` (a fresh shared folder if none is
    given).  Returns one row per statement with its columns and the rows written; a statement
    without a result, such as one that makes a view, has neither.  Without ``script`` the six
    standard reports are run.
    """
    target = (target_dir or fresh_dir(spark, "sql_script")).rstrip("/")
    register_views(spark, tables_dir)
    rows = []
    for number, statement in enumerate(split_statements(standard_reports() if script is None else script), 1):
        result = spark.sql(statement)
        written = write_observed_table(storable(result), f"{target}/statement_{number}.parquet") if result.columns else 0
        rows.append((number, result.columns, written))
    return spark.createDataFrame(rows, RESULT_SCHEMA)
