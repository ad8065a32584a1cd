"""Declared schemas of the raw feed and the star tables, with string widths."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw feed as delivered, after header normalisation (source types).
FEED_SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_customer_id", T.LongType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("order_date_dateorders", T.StringType()),
        T.StructField("shipping_date_dateorders", T.StringType()),
        T.StructField("days_for_shipping_real", T.IntegerType()),
        T.StructField("days_for_shipment_scheduled", T.IntegerType()),
        T.StructField("customer_fname", T.StringType()),
        T.StructField("customer_lname", T.StringType()),
        T.StructField("customer_segment", T.StringType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType()),
        T.StructField("customer_country", T.StringType()),
        T.StructField("customer_zipcode", T.StringType()),
        T.StructField("product_card_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("department_name", T.StringType()),
        T.StructField("product_price", T.DoubleType()),
        T.StructField("market", T.StringType()),
        T.StructField("order_region", T.StringType()),
        T.StructField("shipping_mode", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("order_item_discount", T.DoubleType()),
        T.StructField("order_item_discount_rate", T.DoubleType()),
        T.StructField("order_profit_per_order", T.DoubleType()),
        T.StructField("order_item_quantity", T.IntegerType()),
        T.StructField("delivery_status", T.StringType()),
        T.StructField("late_delivery_risk", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# Typed feed columns that change type after parsing: the two times and the money.
FEED_TYPED_CASTS = {
    "product_price": "decimal(10,2)",
    "sales": "decimal(12,2)",
    "order_item_discount": "decimal(12,2)",
    "order_profit_per_order": "decimal(12,2)",
}

CUSTOMER_NATURAL_KEY = (
    "customer_fname",
    "customer_lname",
    "customer_segment",
    "customer_city",
    "customer_state",
    "customer_country",
    "customer_zipcode",
)
PRODUCT_NATURAL_KEY = ("product_name", "product_category", "product_price", "department_name")
ROUTE = ("market", "order_region", "shipping_mode")

DIM_CUSTOMER_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in CUSTOMER_NATURAL_KEY]
)
DIM_PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_price", T.DecimalType(10, 2)),
        T.StructField("department_name", T.StringType()),
    ]
)
DIM_SUPPLIER_SCHEMA = T.StructType(
    [T.StructField("supplier_id", T.LongType())] + [T.StructField(c, T.StringType()) for c in ROUTE]
)
FACT_SCHEMA = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("supplier_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("shipping_date", T.DateType()),
        T.StructField("scheduled_ship_days", T.IntegerType()),
        T.StructField("actual_ship_days", T.IntegerType()),
        T.StructField("sales_per_order", T.DecimalType(12, 2)),
        T.StructField("order_profit_per_order", T.DecimalType(12, 2)),
        T.StructField("order_item_discount", T.DecimalType(12, 2)),
        T.StructField("order_item_quantity", T.IntegerType()),
        T.StructField("is_delayed", T.IntegerType()),
        T.StructField("delivery_status", T.StringType()),
        T.StructField("late_delivery_risk", T.IntegerType()),
    ]
)
FACT_COLUMNS = tuple(FACT_SCHEMA.fieldNames())

STAR_SCHEMAS = {
    "dim_customer": DIM_CUSTOMER_SCHEMA,
    "dim_product": DIM_PRODUCT_SCHEMA,
    "dim_supplier": DIM_SUPPLIER_SCHEMA,
    "fact_orders": FACT_SCHEMA,
}
PRIMARY_KEYS = {
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "dim_supplier": "supplier_id",
    "fact_orders": "order_item_id",
}
# Columns with a database default of 0.
FLAG_COLUMNS = ("is_delayed", "late_delivery_risk")

# Declared maximum lengths (in characters) of the star's string columns.
STRING_WIDTHS = {
    "dim_customer": {
        "customer_fname": 100,
        "customer_lname": 100,
        "customer_segment": 50,
        "customer_city": 100,
        "customer_state": 100,
        "customer_country": 100,
        "customer_zipcode": 20,
    },
    "dim_product": {"product_name": 200, "product_category": 100, "department_name": 100},
    "dim_supplier": {"market": 50, "order_region": 100, "shipping_mode": 50},
    "fact_orders": {"delivery_status": 50},
}
# Declared decimal precision and scale of the star's money columns.
DECIMAL_RANGES = {
    "dim_product": {"product_price": (10, 2)},
    "fact_orders": {
        "sales_per_order": (12, 2),
        "order_profit_per_order": (12, 2),
        "order_item_discount": (12, 2),
    },
}

# The 11 dimension attributes the line table carries next to the fact columns.
WIDE_ATTRIBUTES = (
    "customer_fname",
    "customer_lname",
    "customer_segment",
    "customer_city",
    "customer_country",
    "product_name",
    "product_category",
    "department_name",
    "market",
    "order_region",
    "shipping_mode",
)
WIDE_COLUMNS = FACT_COLUMNS + WIDE_ATTRIBUTES

# Features the cleaned line table adds.
CLEAN_FEATURES = (
    "order_year",
    "order_month",
    "order_month_name",
    "order_quarter",
    "order_dayofweek",
    "delay_days",
    "profit_margin_pct",
    "revenue_band",
)
CLEAN_COLUMNS = WIDE_COLUMNS + CLEAN_FEATURES
