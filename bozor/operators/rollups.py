"""Keyed rollups shared by the reports.

The extracts can hold several versions of one order or customer. These
rollups reduce each key to one row with explicit rules (largest total,
earliest time, ...) so that reports count every order once. They aggregate
on the uniformly spread order, product or customer keys first; a hot key (a
reseller account, a best-selling product) is then pre-aggregated map-side
before any shuffle on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bozor.functions.expressions import hours_between

SUM_MONEY = T.DecimalType(38, 2)


def money_sum(column: str) -> F.Column:
    return F.sum(column).cast(SUM_MONEY)


def ratio(numerator: F.Column | str, denominator: F.Column | str) -> F.Column:
    """numerator / denominator as a double; null when the denominator is 0 or null."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(den != 0, num.cast(T.DoubleType()) / den.cast(T.DoubleType()))


def order_facts(silver_orders: DataFrame, with_customers: bool = False) -> DataFrame:
    """One row per order_id from silver orders.

    total_uzs: largest total among its rows; ordered_at_utc: earliest non-null
    UTC time; customer_id: smallest non-null customer; cancelled: any row has
    status `cancelled`. With `with_customers`, also ``customers``: every
    distinct non-null customer of the order (a small set per order).
    """
    metrics = [
        F.max("total_uzs").alias("total_uzs"),
        F.min("ordered_at_utc").alias("ordered_at_utc"),
        F.min("customer_id").alias("customer_id"),
        F.max(F.coalesce(F.col("status") == "cancelled", F.lit(False))).alias("cancelled"),
    ]
    if with_customers:
        metrics.append(F.collect_set("customer_id").alias("customers"))
    return silver_orders.groupBy("order_id").agg(*metrics)


def order_clock_facts(silver_orders: DataFrame) -> DataFrame:
    """One row per order_id: earliest non-null ordered_at, shipped_at and delivered_at (order's own clock)."""
    facts = silver_orders.groupBy("order_id").agg(
        F.min("ordered_at").alias("ordered_at"),
        F.min("shipped_at").alias("shipped_at"),
        F.min("delivered_at").alias("delivered_at"),
    )
    return facts.withColumns(
        {
            "hours_to_ship": hours_between("ordered_at", "shipped_at"),
            "hours_to_deliver": hours_between("ordered_at", "delivered_at"),
        }
    )


def customer_cities(silver_customers: DataFrame) -> DataFrame:
    """One row per customer_id with its smallest non-null canonical city (null when none)."""
    return silver_customers.groupBy("customer_id").agg(F.min("city_canonical").alias("city"))


def product_sales(order_lines: DataFrame) -> DataFrame:
    """Per product_id: lines, units (nulls ignored) and revenue from deduplicated order lines."""
    return order_lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("line_total_uzs").alias("revenue_uzs"),
    )


def paid_once(payments: DataFrame) -> DataFrame:
    """Silver payments with status `paid`, each payment_id once per order with its largest amount."""
    paid = payments.filter((F.col("status") == "paid") & F.col("order_id").isNotNull())
    return paid.groupBy("order_id", "payment_id").agg(F.max("amount_uzs").alias("amount_uzs"))


def paid_per_order(payments: DataFrame) -> DataFrame:
    """Per order_id with a paid payment: the sum of its paid payments, ``paid_uzs``."""
    return paid_once(payments).groupBy("order_id").agg(money_sum("amount_uzs").alias("paid_uzs"))
