"""The two rounding rules used by the reports.

* ``up``: half away from zero on the exact decimal value (the SQL reports).
* ``even``: NumPy's ``round(x, 2)`` on a double: ``rint(x * 100) / 100``,
  ties to even on the scaled value (the analysis marts).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _units(c: Column) -> Column:
    """An exact number with at most 4 decimals, as a whole count of 0.0001 units."""
    return (c.cast("decimal(38,4)") * F.lit(10000)).cast(_WHOLE)


def up_div(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to 2 places, as double.

    Both inputs must be exact (integers or decimals with at most 4 places).
    The quotient is rounded once, in integer arithmetic, so no intermediate
    decimal precision can shift a tie.  A zero or null denominator gives null.
    """
    n = _units(numerator)
    d = _units(denominator)
    scaled = n * F.lit(100)
    magnitude = F.call_function("div", F.abs(scaled) * F.lit(2) + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when((scaled < 0) != (d < 0), -magnitude).otherwise(magnitude)
    return F.when(d != 0, signed / F.lit(100.0)).cast("double")


def up(c: Column) -> Column:
    """An exact decimal rounded half away from zero to 2 places, as double."""
    return F.round(c.cast("decimal(38,6)"), 2).cast("double")


def up_to(c: Column, places: int) -> Column:
    """A double rounded half away from zero to ``places`` (Spark's ``round``)."""
    return F.round(c.cast("double"), places)


def even(c: Column) -> Column:
    """A double rounded the NumPy way to 2 places: ``rint(x * 100) / 100``."""
    return F.rint(c.cast("double") * F.lit(100.0)) / F.lit(100.0)


def exact_sum(c: Column) -> Column:
    """Sum of a money column kept in decimal so it does not depend on partitioning."""
    return F.sum(c.cast("decimal(12,2)"))


def money(c: Column) -> Column:
    """Money aggregate handed out as a double."""
    return c.cast("double")
