"""Data-quality audits of the raw feed and the star.

Each audit is one or two aggregates over the whole input: the counts come
out of partial (map-side) aggregates, so no check moves the lines
themselves, except the ones that must compare keys across rows (repeated
line ids, duplicate primary keys, orphan keys), which shuffle only the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.functions.dates import parse_feed_time
from cargolens.functions.text import tidy_status
from cargolens.sinks.files import stored
from cargolens.schemas import CUSTOMER_NATURAL_KEY, DECIMAL_RANGES, PRIMARY_KEYS, STRING_WIDTHS
from cargolens.sources.feed import delay_flag

# Longest product name and city the star accepts, in characters.
PRODUCT_NAME_WIDTH = STRING_WIDTHS["dim_product"]["product_name"]
CITY_WIDTH = STRING_WIDTHS["dim_customer"]["customer_city"]

# The feed checks, in report order.
FEED_CHECKS = (
    "repeated_line",
    "bad_order_date",
    "bad_shipping_date",
    "null_actual_days",
    "null_last_name",
    "null_zipcode",
    "untidy_status",
    "too_long_product_name",
    "too_long_city",
)


def _rows_of(one_row: DataFrame, names, label: str = "check_name", value: str = "rows") -> DataFrame:
    """Turn a one-row frame of counts into one row per count."""
    return one_row.select(*names).unpivot([], list(names), label, value)


def bad_time(text: Column) -> Column:
    """True when a feed time text is null, empty or not a valid ``M/d/yyyy H:mm`` time."""
    return parse_feed_time(text).isNull()


def feed_quality_report(source: DataFrame) -> DataFrame:
    """Rows of the raw feed failing each check, every check present.

    ``source`` is the feed with its declared source types (time texts not yet parsed).
    """
    counts = source.agg(
        (F.count(F.lit(1)) - F.count_distinct("order_item_id")).alias("repeated_line"),
        F.count_if(bad_time(F.col("order_date_dateorders"))).alias("bad_order_date"),
        F.count_if(bad_time(F.col("shipping_date_dateorders"))).alias("bad_shipping_date"),
        F.count_if(F.col("days_for_shipping_real").isNull()).alias("null_actual_days"),
        F.count_if(F.col("customer_lname").isNull()).alias("null_last_name"),
        F.count_if(F.col("customer_zipcode").isNull()).alias("null_zipcode"),
        F.count_if(F.col("delivery_status") != tidy_status(F.col("delivery_status"))).alias("untidy_status"),
        F.count_if(F.char_length("product_name") > PRODUCT_NAME_WIDTH).alias("too_long_product_name"),
        F.count_if(F.char_length("customer_city") > CITY_WIDTH).alias("too_long_city"),
    )
    return _rows_of(counts.select([F.col(c).cast("bigint").alias(c) for c in FEED_CHECKS]), FEED_CHECKS)


def date_fault(order_text: Column, shipping_text: Column) -> Column:
    """The quarantine reason of a line, or null when both times read."""
    bad_order, bad_ship = bad_time(order_text), bad_time(shipping_text)
    return (
        F.when(bad_order & bad_ship, "bad_both_dates")
        .when(bad_order, "bad_order_date")
        .when(bad_ship, "bad_shipping_date")
    )


def split_bad_dates(source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into loadable rows and quarantined rows with their reason.

    Both sides come from one tagging projection; persist or write the tagged
    feed once when both sides are consumed, so the feed is read once.
    """
    tagged = source.withColumn(
        "__reason", date_fault(F.col("order_date_dateorders"), F.col("shipping_date_dateorders"))
    )
    loadable = tagged.filter(F.col("__reason").isNull()).drop("__reason")
    quarantined = tagged.filter(F.col("__reason").isNotNull()).select(
        "order_item_id",
        "order_id",
        F.col("order_date_dateorders").alias("order_date_text"),
        F.col("shipping_date_dateorders").alias("shipping_date_text"),
        F.col("__reason").alias("reason"),
    )
    return loadable, quarantined


def quarantine_bad_lines(source: DataFrame) -> DataFrame:
    """The quarantined feed rows, one per row, copies included."""
    return split_bad_dates(source)[1]


def delay_flag_audit(facts: DataFrame) -> DataFrame:
    """Lines per stored (is_delayed, late_delivery_risk) pair, whether the pair
    agrees, and how many stored flags differ from the one recomputed from days."""
    recomputed = delay_flag(F.col("actual_ship_days"), F.col("scheduled_ship_days"))
    g = facts.groupBy("is_delayed", "late_delivery_risk").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("is_delayed").eqNullSafe(recomputed)).alias("recomputed_mismatch"),
    )
    agrees = F.coalesce(F.col("is_delayed") == F.col("late_delivery_risk"), F.lit(False))
    return g.select(
        "is_delayed", "late_delivery_risk", "lines", agrees.alias("agrees"),
        F.col("recomputed_mismatch").cast("bigint").alias("recomputed_mismatch"),
    )


def orphan_keys(facts: DataFrame, customers: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Fact lines whose non-null customer, product or supplier key has no dimension row.

    Each check is an anti join against the dimension's distinct keys; the
    keys are written once, so Spark broadcasts them if their real size allows,
    and otherwise adaptive execution splits the skewed customer key.
    """
    parts = []
    for key, dim in (("customer_id", customers), ("product_id", products), ("supplier_id", suppliers)):
        keys = dim.select(key).filter(F.col(key).isNotNull()).distinct()
        lines = facts.select("order_item_id", key).filter(F.col(key).isNotNull())
        missing = lines.join(stored(keys, "dimension-keys"), key, "left_anti")
        parts.append(missing.select("order_item_id", F.lit(key).alias("key_name"), F.col(key).alias("key_value")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _out_of_range(c: Column, precision: int, scale: int) -> Column:
    """True for a value that does not fit ``decimal(precision, scale)`` exactly."""
    fitted = c.try_cast(f"decimal({precision},{scale})")
    return c.isNotNull() & (fitted.isNull() | (fitted.cast("decimal(38,10)") != c.cast("decimal(38,10)")))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each declared constraint, per star table and check.

    ``tables`` maps the four star table names to their rows as stored (not
    cast to the declared types, so an out-of-range value is seen, not lost).
    """
    parts = []
    for name in ("dim_customer", "dim_product", "dim_supplier", "fact_orders"):
        df = tables[name]
        key = PRIMARY_KEYS[name]
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
        keyed = per_key.agg(
            F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("__n") > 1), F.col("__n"))), F.lit(0))
            .cast("bigint").alias("duplicate_key"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("null_key"),
        )
        parts.append(_rows_of(keyed, ["duplicate_key", "null_key"], value="violations"))

        row_checks = {}
        if name == "fact_orders":
            row_checks["null_order_id"] = F.count_if(F.col("order_id").isNull())
        for col, width in STRING_WIDTHS[name].items():
            row_checks[f"too_long:{col}"] = F.count_if(F.char_length(col) > width)
        for col, (p, s) in DECIMAL_RANGES.get(name, {}).items():
            row_checks[f"out_of_range:{col}"] = F.count_if(_out_of_range(F.col(col), p, s))
        counted = df.agg(*[v.cast("bigint").alias(k) for k, v in row_checks.items()])
        parts.append(_rows_of(counted, list(row_checks), value="violations"))
        parts[-2] = parts[-2].select(F.lit(name).alias("table_name"), "*")
        parts[-1] = parts[-1].select(F.lit(name).alias("table_name"), "*")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def customer_profile_conflicts(source: DataFrame) -> DataFrame:
    """Source customer numbers carrying two or more distinct profiles.

    Redelivered copies are dropped first (a shuffle on the line id).  The
    profile count is then a two-level aggregate, whose first level combines
    map-side, so a customer with a tenth of all lines costs one row per
    profile by the time it is shuffled.
    """
    lines = source.select("order_item_id", "order_customer_id", *CUSTOMER_NATURAL_KEY).dropDuplicates(
        ["order_item_id"]
    )
    per_profile = lines.groupBy("order_customer_id", *CUSTOMER_NATURAL_KEY).agg(F.count(F.lit(1)).alias("__lines"))
    per_customer = per_profile.groupBy("order_customer_id").agg(
        F.count(F.lit(1)).alias("profiles"), F.sum("__lines").alias("lines")
    )
    return (
        per_customer.filter(F.col("profiles") >= 2)
        .select(F.col("order_customer_id").alias("customer_number"), "profiles", F.col("lines").cast("bigint").alias("lines"))
        .orderBy(F.col("profiles").desc(), F.col("customer_number").asc_nulls_first())
    )
