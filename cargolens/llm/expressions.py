"""Small helpers for computing on whole texts with Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to a value that is computed once, however often ``body`` uses it.

    The optimiser may copy an expression into every place that names it, filters
    included; a lambda's argument it leaves alone.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def located(text: Column, pattern: str, group: int = 0) -> Column:
    """Matches of a regular expression, leftmost first and never overlapping.

    Returns an array of ``(start, end, found)``: the match's place in code points, the
    end exclusive, and the text of ``group``.  What lies between matches comes from
    splitting at them, so places are running sums of lengths.
    """
    spans = "array<struct<start: int, end: int, found: string>>"
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("found"),
    )

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["found"].alias("found"))
        spans_ = F.when(part["match"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span)))
        return F.struct(end.alias("at"), spans_.alias("spans"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, first, step, lambda s: s["spans"])).otherwise(F.array().cast(spans))
