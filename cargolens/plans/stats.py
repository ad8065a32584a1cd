"""Discount and profit statistics over the cleaned lines.

Correlation and the least-squares line come from one aggregate of exact
decimal sums (n, Σx, Σy, Σxy, Σx², Σy²).  The centred numerators are formed
in exact arithmetic and only the final ratios use doubles, so the result
does not depend on partitioning and suffers no cancellation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.plans.lines import drop_null_dates, joinable_lines
from cargolens.sources.tables import Star

_EXACT = "decimal(38,4)"


def _moments(df: DataFrame, x: str, y: str) -> DataFrame:
    """Exact sums over the rows where both ``x`` and ``y`` are present."""
    pairs = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    xd, yd = F.col(x).cast("decimal(12,2)"), F.col(y).cast("decimal(12,2)")
    return pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.coalesce(F.sum(xd), F.lit(0)).cast(_EXACT).alias("sx"),
        F.coalesce(F.sum(yd), F.lit(0)).cast(_EXACT).alias("sy"),
        F.coalesce(F.sum(xd * xd), F.lit(0)).cast(_EXACT).alias("sxx"),
        F.coalesce(F.sum(yd * yd), F.lit(0)).cast(_EXACT).alias("syy"),
        F.coalesce(F.sum(xd * yd), F.lit(0)).cast(_EXACT).alias("sxy"),
        F.min(F.col(x).cast("double")).alias("lo"),
        F.max(F.col(x).cast("double")).alias("hi"),
    )


def _centred(n: Column, a: Column, b: Column, ab: Column) -> Column:
    """``n*Σab - Σa*Σb`` exactly, as a double."""
    return (n.cast(_EXACT) * ab - a * b).cast("double")


def _fit_columns() -> tuple[Column, Column, Column]:
    n = F.col("pairs")
    cxx = _centred(n, F.col("sx"), F.col("sx"), F.col("sxx"))
    cxy = _centred(n, F.col("sx"), F.col("sy"), F.col("sxy"))
    cross = (F.col("sy") * F.col("sxx") - F.col("sx") * F.col("sxy")).cast("double")
    ok = (n >= 2) & (cxx > 0)
    slope = F.when(ok, cxy / cxx)
    intercept = F.when(ok, cross / cxx)
    return slope, intercept, ok


def discount_profit_corr(clean: DataFrame, x: str = "order_item_discount", y: str = "order_profit_per_order") -> DataFrame:
    """Sample Pearson correlation of discount and profit; null for fewer than
    two pairs or a constant column, never an error."""
    m = _moments(clean, x, y)
    n = F.col("pairs")
    cxx = _centred(n, F.col("sx"), F.col("sx"), F.col("sxx"))
    cyy = _centred(n, F.col("sy"), F.col("sy"), F.col("syy"))
    cxy = _centred(n, F.col("sx"), F.col("sy"), F.col("sxy"))
    r = F.when((n >= 2) & (cxx > 0) & (cyy > 0), cxy / F.sqrt(cxx * cyy))
    clipped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return m.select("pairs", F.when(r.isNotNull(), clipped).alias("correlation"))


def discount_profit_fit(clean: DataFrame, x: str = "order_item_discount", y: str = "order_profit_per_order") -> DataFrame:
    """Least-squares line ``profit = intercept + slope * discount``; both null
    when the discount is constant or there are fewer than two pairs."""
    slope, intercept, _ = _fit_columns()
    return _moments(clean, x, y).select("pairs", slope.alias("slope"), intercept.alias("intercept"))


def discount_trend_line(clean: DataFrame, points: int = 100, x: str = "order_item_discount", y: str = "order_profit_per_order") -> DataFrame:
    """The fitted line at ``points`` evenly spaced discounts from the smallest
    to the largest; no rows when there are no pairs."""
    slope, intercept, _ = _fit_columns()
    fit = _moments(clean, x, y).filter(F.col("pairs") > 0).select(
        "lo", "hi", slope.alias("slope"), intercept.alias("intercept")
    )
    grid = fit.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index"))
    step = (F.col("hi") - F.col("lo")) / F.lit(float(points - 1)) if points > 1 else F.lit(0.0)
    discount = F.col("lo") + F.col("point_index").cast("double") * step
    return grid.select(
        F.col("point_index").cast("int").alias("point_index"),
        discount.alias("discount"),
        (F.col("intercept") + F.col("slope") * discount).alias("fitted_profit"),
    )


SAMPLED_COLUMNS = ("order_item_id", "order_item_discount", "order_profit_per_order", "is_delayed")


def sample_lines(lines: DataFrame, n: int, seed: int) -> DataFrame:
    """A repeatable sample of ``min(n, lines)`` rows of a table with one row per line.

    Each line is ranked by ``md5(seed:order_item_id)``, which does not depend
    on its values, the file order or the partitioning, and the ``n`` smallest
    are kept.  Spark runs this as a per-partition top-``n`` merged at the end.
    """
    draw = F.md5(F.concat(F.lit(f"{seed}:"), F.col("order_item_id").cast("string")))
    money = [F.col(c).cast("double").alias(c) for c in SAMPLED_COLUMNS[1:3]]
    return lines.select("order_item_id", *money, "is_delayed").orderBy(draw, "order_item_id").limit(n)


def sample_clean_orders(clean: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """The sample taken from a cleaned table, which repeats a line whose dimension key is repeated."""
    return sample_lines(clean.select(*SAMPLED_COLUMNS).dropDuplicates(["order_item_id"]), n, seed)


def sample_orders(star: Star, n: int = 5000, seed: int = 42) -> DataFrame:
    """The same sample taken from the star, where each line is there once."""
    lines = joinable_lines(star, *SAMPLED_COLUMNS, "order_date", "shipping_date")
    return sample_lines(drop_null_dates(lines), n, seed)
