"""Declared schemas of the raw and silver tables.

Raw extracts are read with these schemas rather than inferred ones, so a
column's type never depends on the values that happen to be in a file.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_CUSTOMERS = _schema(
    ("customer_id", T.LongType()),
    ("email", T.StringType()),
    ("city", T.StringType()),
    ("registered_at", T.StringType()),
    ("is_guest", T.BooleanType()),
)

RAW_PRODUCTS = _schema(
    ("product_id", T.LongType()),
    ("name", T.StringType()),
    ("category", T.StringType()),
    ("price_listed", MONEY),
    ("stock", T.LongType()),
    ("is_active", T.BooleanType()),
)

RAW_ORDERS = _schema(
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("status", T.StringType()),
    ("payment_method", T.StringType()),
    ("ordered_at", T.StringType()),
    ("tz_label", T.StringType()),
    ("shipped_at", T.StringType()),
    ("delivered_at", T.StringType()),
    ("total_uzs", MONEY),
)

RAW_ORDER_ITEMS = _schema(
    ("order_id", T.LongType()),
    ("line_no", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.LongType()),
    ("unit_price_uzs", MONEY),
    ("line_total_uzs", MONEY),
)

# The payment drop folder as a table: one row per landed file.
PAYMENT_FILES = _schema(
    ("file_id", T.LongType()),
    ("file_name", T.StringType()),
    ("landed_at", T.TimestampType()),
    ("body", T.StringType()),
)

# One payment object of a provider file. Both feeds are read with this one
# schema so that the union never mixes a numeric and a text column.
PAYMENT_OBJECT = _schema(
    ("payment_id", T.StringType()),
    ("order_id", T.LongType()),
    ("amount", MONEY),
    ("currency", T.StringType()),
    ("status", T.StringType()),
    ("source", T.StringType()),
    ("paid_at", T.StringType()),
)

PAYMENT_DOCUMENT = T.ArrayType(PAYMENT_OBJECT)

# The ad performance report as exported: every column is text.
AD_REPORT = _schema(
    ("report_day", T.StringType()),
    ("campaign", T.StringType()),
    ("ad_group", T.StringType()),
    ("device", T.StringType()),
    ("impressions", T.StringType()),
    ("clicks", T.StringType()),
    ("cost", T.StringType()),
    ("conversions", T.StringType()),
    ("currency", T.StringType()),
)

PAYMENT_REFUNDS = _schema(
    ("refund_id", T.LongType()),
    ("payment_id", T.StringType()),
    ("source", T.StringType()),
    ("amount", MONEY),
    ("status", T.StringType()),
    ("refunded_at", T.StringType()),
)

RAW_TABLES: dict[str, T.StructType] = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_products": RAW_PRODUCTS,
    "raw_orders": RAW_ORDERS,
    "raw_order_items": RAW_ORDER_ITEMS,
    "payment_files": PAYMENT_FILES,
    "payment_refunds": PAYMENT_REFUNDS,
    "ad_stats": AD_REPORT,
}

# Key columns of each raw extract (never enforced by the source).
RAW_KEYS: dict[str, tuple[str, ...]] = {
    "raw_customers": ("customer_id",),
    "raw_products": ("product_id",),
    "raw_orders": ("order_id",),
    "raw_order_items": ("order_id", "line_no"),
}
