"""Right-closed binning and threshold tiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sales bands of one line, right-closed: (0,50], (50,150], (150,300], (300,500], above 500.
REVENUE_BAND_EDGES = (0, 50, 150, 300, 500)
REVENUE_BAND_LABELS = ("<$50", "$50-150", "$150-300", "$300-500", "$500+")

# Route risk by delay rate, right-closed bins: (0,30] Low, (30,50] Medium, (50,70] High, (70,100] Critical.
RISK_BIN_EDGES = (0, 30, 50, 70, 100)
RISK_BIN_LABELS = ("Low", "Medium", "High", "Critical")

# Route risk by delay rate, lower thresholds: >=70 Critical, >=50 High, >=30 Medium, else Low.
RISK_THRESHOLDS = ((70, "Critical"), (50, "High"), (30, "Medium"))
RISK_FLOOR_LABEL = "Low"

# Severity of a shipping mode's delay rate: below 40 low, below 60 medium, else high.
SEVERITY_THRESHOLDS = ((40, "low"), (60, "medium"))
SEVERITY_TOP_LABEL = "high"


def right_closed_bins(c: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label ``c`` by right-closed bins ``(edges[i], edges[i+1]]``.

    With one label more than there are bins, the last label takes everything
    above the last edge.  Values at or below the first edge, and nulls, give null.
    """
    expr = None
    bounded = len(edges) - 1
    for i in range(bounded):
        cond = (c > edges[i]) & (c <= edges[i + 1])
        expr = F.when(cond, labels[i]) if expr is None else expr.when(cond, labels[i])
    if len(labels) > bounded:
        expr = expr.when(c > edges[-1], labels[bounded])
    return expr


def revenue_band(sales: Column) -> Column:
    return right_closed_bins(sales, REVENUE_BAND_EDGES, REVENUE_BAND_LABELS)


def risk_bin(rate: Column) -> Column:
    return right_closed_bins(rate, RISK_BIN_EDGES, RISK_BIN_LABELS)


def risk_tier(rate: Column) -> Column:
    expr = None
    for floor, label in RISK_THRESHOLDS:
        expr = F.when(rate >= floor, label) if expr is None else expr.when(rate >= floor, label)
    return expr.otherwise(RISK_FLOOR_LABEL)


def severity(rate: Column) -> Column:
    expr = None
    for ceiling, label in SEVERITY_THRESHOLDS:
        expr = F.when(rate < ceiling, label) if expr is None else expr.when(rate < ceiling, label)
    return expr.otherwise(SEVERITY_TOP_LABEL)
