"""The star in a relational database: batched appends and a parallel read of the line join.

The four star tables are appended to tables of the same names and columns,
dimensions before the fact, in insert batches of ``BATCH_ROWS`` rows; each
Spark task holds one connection, and ``max_connections`` caps how many
tasks write at once.  The joined line table is read back as one database
query split into ``partitions`` key ranges of ``order_item_id``, each read
by its own task over its own connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargolens.schemas import WIDE_COLUMNS
from cargolens.sources.tables import Star

BATCH_ROWS = 10_000

STAR_ORDER = ("dim_customer", "dim_product", "dim_supplier", "fact_orders")

# The database-side join of each fact line to its customer, product and route.
WIDE_ORDERS_QUERY = (
    "SELECT f.order_item_id, f.order_id, f.customer_id, f.product_id, f.supplier_id, f.order_date, "
    "f.shipping_date, f.scheduled_ship_days, f.actual_ship_days, f.sales_per_order, f.order_profit_per_order, "
    "f.order_item_discount, f.order_item_quantity, f.is_delayed, f.delivery_status, f.late_delivery_risk, "
    "c.customer_fname, c.customer_lname, c.customer_segment, c.customer_city, c.customer_country, "
    "p.product_name, p.product_category, p.department_name, s.market, s.order_region, s.shipping_mode "
    "FROM fact_orders f "
    "JOIN dim_customer c ON f.customer_id = c.customer_id "
    "JOIN dim_product p ON f.product_id = p.product_id "
    "JOIN dim_supplier s ON f.supplier_id = s.supplier_id"
)


def write_star(star: Star, url: str, properties: dict[str, str], max_connections: int = 16) -> None:
    """Append the star's tables to the database at ``url``, dimensions first."""
    tables = star.tables()
    for name in STAR_ORDER:
        (
            tables[name]
            .write.mode("append")
            .option("batchsize", BATCH_ROWS)
            .option("numPartitions", max_connections)
            .jdbc(url, name, properties=properties)
        )


def read_wide_orders(spark: SparkSession, url: str, properties: dict[str, str], partitions: int = 16) -> DataFrame:
    """The database's join of the fact to its dimensions, read in ``partitions`` key ranges."""
    bounds = spark.read.jdbc(
        url, "(SELECT MIN(order_item_id) AS lo, MAX(order_item_id) AS hi FROM fact_orders) b", properties=properties
    ).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return spark.read.jdbc(url, f"({WIDE_ORDERS_QUERY}) w", properties=properties).select(*WIDE_COLUMNS)
    joined = spark.read.jdbc(
        url,
        f"({WIDE_ORDERS_QUERY}) w",
        column="order_item_id",
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=partitions,
        properties=properties,
    )
    return joined.select(*WIDE_COLUMNS)


def database_round_trip(spark: SparkSession, star: Star, url: str, properties: dict[str, str]) -> DataFrame:
    """Write the star to the database, then read the joined lines back in parallel."""
    write_star(star, url, properties)
    return read_wide_orders(spark, url, properties)
