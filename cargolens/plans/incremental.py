"""Planning a feed delivery against a stored star.

A delivery's lines are the feed's first copy of each ``order_item_id`` that
the ledger of loaded source lines does not hold yet.  A natural tuple the
dimension already holds takes its smallest stored key; each new tuple gets
a key above the dimension's maximum, numbered by first appearance in the
feed.  New fact lines get ids above the fact's maximum, in feed order.
Every step is an aggregate, an anti or semi join, or a numbering without a
single-task window, so the work spreads with the delivery and the star.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.operators.joins import tuple_digest
from cargolens.operators.ordering import number_listed
from cargolens.plans.star import PRODUCT_FEED_COLUMNS, attach_keys
from cargolens.schemas import CUSTOMER_NATURAL_KEY, PRODUCT_NATURAL_KEY, ROUTE
from cargolens.sources.tables import Star

# A new line's place among those of its delivery.
LINE_NUMBER = "line_number"


def unloaded_lines(typed: DataFrame, ledger: DataFrame) -> DataFrame:
    """First copies of the feed lines whose ``order_item_id`` the ledger does not hold.

    They are chosen and numbered (``LINE_NUMBER``, from 1 in feed order) by their ids and places
    in the feed alone, so whole lines aren't shuffled.  ``typed`` must give a line the same
    ``source_seq`` each time it is read.

    The ledger holds every line ever loaded; only its ids inside the
    delivery's id range can match, so it is filtered to that range (one
    aggregate over the delivery's id column) and parquet statistics skip
    the row groups of deliveries outside it.
    """
    lo, hi = typed.agg(F.min("order_item_id"), F.max("order_item_id")).first()
    loaded = ledger.select("order_item_id")
    if lo is not None:
        loaded = loaded.filter(F.col("order_item_id").between(F.lit(lo), F.lit(hi)))
    first_copies = typed.groupBy("order_item_id").agg(F.min("source_seq").alias("source_seq"))
    return number_listed(typed, first_copies.join(loaded, "order_item_id", "left_anti"), "source_seq", LINE_NUMBER)


def max_key(df: DataFrame, key: str, floor: int | None = None) -> int:
    """The largest stored key (0 for an empty table); one number comes back to the driver.

    Keys only grow, so a known lower bound ``floor`` (the largest key of an
    earlier delivery) limits the scan to rows at or above it, which parquet
    row-group statistics skip to.
    """
    if floor is not None:
        df = df.filter(F.col(key) >= F.lit(floor))
    value = df.agg(F.max(key)).first()[0]
    found = int(value) if value is not None else 0
    return max(found, floor or 0)


def new_members(
    stored: DataFrame, lines: DataFrame, attrs: list[Column], names: list[str], key: str, floor: int | None = None
) -> DataFrame:
    """Tuples of ``attrs`` in ``lines`` that ``stored`` lacks, keyed above its maximum key.

    Keys follow first appearance (smallest ``source_seq``) in the delivery.  Only digests of the
    tuples are shuffled; a new member's values are read from the line it first appears in.
    """
    tuples = lines.groupBy(tuple_digest(attrs).alias("__tuple")).agg(F.min("source_seq").alias("source_seq"))
    known = stored.select(tuple_digest([F.col(n) for n in names]).alias("__tuple"))
    missing = tuples.join(known, "__tuple", "left_anti").select("source_seq")
    first_lines = number_listed(lines, missing, "source_seq", "__n")
    base = max_key(stored, key, floor)
    return first_lines.select((F.lit(base) + F.col("__n")).cast("bigint").alias(key), *[a.alias(n) for a, n in zip(attrs, names)])


@dataclass(frozen=True)
class DeliveryPlan:
    """What one delivery adds: new dimension members, new fact rows and ledger rows."""

    customers: DataFrame
    products: DataFrame
    suppliers: DataFrame
    lines: DataFrame

    def dimensions(self) -> dict[str, DataFrame]:
        return {"dim_customer": self.customers, "dim_product": self.products, "dim_supplier": self.suppliers}


def plan_dimensions(stored: Star, lines: DataFrame, floors: dict[str, int | None] | None = None) -> DeliveryPlan:
    """New members of each dimension for the delivery's ``lines``.

    ``floors`` gives a known lower bound of each dimension's largest key.
    """
    floors = floors or {}
    customer_names = list(CUSTOMER_NATURAL_KEY)
    product_names = list(PRODUCT_NATURAL_KEY)
    route_names = list(ROUTE)
    return DeliveryPlan(
        customers=new_members(
            stored.customers,
            lines,
            [F.col(c) for c in customer_names],
            customer_names,
            "customer_id",
            floors.get("customer_id"),
        ),
        products=new_members(
            stored.products,
            lines,
            [F.col(PRODUCT_FEED_COLUMNS[n]) for n in product_names],
            product_names,
            "product_id",
            floors.get("product_id"),
        ),
        suppliers=new_members(
            stored.suppliers,
            lines,
            [F.col(c) for c in route_names],
            route_names,
            "supplier_id",
            floors.get("supplier_id"),
        ),
        lines=lines,
    )


def keyed_lines(lines: DataFrame, fact_max: int, customers: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """The delivery's lines with fact ids above ``fact_max`` (feed order) and dimension keys."""
    numbered = lines.withColumn("order_item_id", (F.lit(fact_max) + F.col(LINE_NUMBER)).cast("bigint"))
    return attach_keys(numbered, customers, products, suppliers)
