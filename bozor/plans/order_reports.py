"""Order facts, refunds still owed, stock cover and products bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bozor.operators.cleaning import dedup_exact, scale_minor_units
from bozor.operators.rollups import SUM_MONEY, customer_cities, money_sum, order_facts, paid_once, paid_per_order
from bozor.plans.silver import clean_payments, type_customers, type_orders
from bozor.sources.tables import read_raw


def _shared_value(column: str) -> Column:
    """The value that all rows of a group have, null if they disagree."""
    agrees = (F.min(column) == F.max(column)) & (F.count(column) == F.count(F.lit(1)))
    return F.when(agrees, F.min(column)).alias(column)


def build_order_facts(orders: DataFrame, customers: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order from order and customer rows, distinct order lines and silver payments.

    Each table is first reduced to one row per order (or customer), so no join
    can repeat or lose an order. A reseller's orders meet in one key of the
    city join; adaptive execution splits such a partition.
    """
    per_order = orders.groupBy("order_id").agg(
        _shared_value("status"),
        _shared_value("payment_method"),
        F.min("customer_id").alias("customer_id"),
        F.min("ordered_at_utc").alias("ordered_at_utc"),
        F.max("total_uzs").alias("total_uzs"),
    )
    contents = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_id").alias("products"),
        F.sum("quantity").alias("units"),
    )
    paid = paid_per_order(payments).withColumn("has_paid", F.lit(True))
    joined = (
        per_order.join(contents, "order_id", "left")
        .join(paid, "order_id", "left")
        .join(customer_cities(customers), "customer_id", "left")
    )
    count = lambda name: F.coalesce(name, F.lit(0)).cast(T.LongType()).alias(name)
    return joined.select(
        "order_id", "status", "payment_method", "customer_id", "city", "ordered_at_utc", "total_uzs",
        count("lines"), count("products"), count("units"),
        F.when(F.col("has_paid"), F.col("paid_uzs")).otherwise(F.lit(0)).cast(SUM_MONEY).alias("paid_uzs"),
    )


def order_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per order for dashboards: buyer, city, status, time, total, contents and money received."""
    return build_order_facts(
        type_orders(read_raw(spark, root, "raw_orders")),
        type_customers(read_raw(spark, root, "raw_customers")),
        dedup_exact(read_raw(spark, root, "raw_order_items"), cluster_by=["order_id"]),
        clean_payments(read_raw(spark, root, "payment_files")),
    )


def refunds_owed(orders: DataFrame, payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Paid payments of refunded or cancelled orders that were not, or not fully, paid back.

    Only refunds that are done return money. A notice that arrives again counts once.
    """
    affected = orders.filter(F.col("status").isin("refunded", "cancelled")).select("order_id").distinct()
    paid = (
        paid_once(payments.filter(F.col("payment_id").isNotNull()))
        .join(affected, "order_id", "left_semi")
        .withColumnRenamed("amount_uzs", "paid_uzs")
    )
    returned = (
        scale_minor_units(refunds.filter(F.col("status") == "done"))
        .groupBy("payment_id", "refund_id")
        .agg(F.max("amount_uzs").alias("amount_uzs"))
        .groupBy("payment_id")
        .agg(money_sum("amount_uzs").alias("returned_uzs"))
    )
    refunded = F.coalesce("returned_uzs", F.lit(0)).cast(SUM_MONEY)
    return (
        paid.join(returned, "payment_id", "left")
        .select("order_id", "payment_id", "paid_uzs", refunded.alias("refunded_uzs"))
        .filter(F.col("refunded_uzs") < F.col("paid_uzs"))
        .withColumn("unreversed_uzs", (F.col("paid_uzs") - F.col("refunded_uzs")).cast(SUM_MONEY))
    )


def refund_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Payments of refunded or cancelled orders whose money is still, or partly, with the shop."""
    return refunds_owed(
        read_raw(spark, root, "raw_orders"),
        clean_payments(read_raw(spark, root, "payment_files")),
        read_raw(spark, root, "payment_refunds"),
    )


def stock_cover(spark: SparkSession, root: str, days: int = 28) -> DataFrame:
    """How many days the stock of each active product lasts at its rate of sale in the last `days` days.

    The window ends on the latest order day of the extract, not on the day of
    the run. Cancelled orders sell nothing.
    """
    orders = (
        order_facts(type_orders(read_raw(spark, root, "raw_orders")))
        .filter(F.col("ordered_at_utc").isNotNull())
        .select("order_id", "cancelled", F.to_date("ordered_at_utc").alias("day"))
    )
    latest = orders.agg(F.max("day")).scalar()
    selling = orders.filter((F.col("day") > F.date_sub(latest, days)) & ~F.col("cancelled"))
    lines = read_raw(spark, root, "raw_order_items").join(selling, "order_id", "left_semi")
    sold = dedup_exact(lines).groupBy("product_id").agg(F.sum("quantity").alias("units_sold"))
    products = (
        read_raw(spark, root, "raw_products")
        .groupBy("product_id")
        .agg(F.min("stock").alias("stock"), F.max("is_active").alias("is_active"))
        .filter("is_active")
    )
    units = F.coalesce("units_sold", F.lit(0)).cast(T.LongType())
    cover = F.greatest(F.col("stock"), F.lit(0)).cast(T.DoubleType()) * days / F.col("units_sold")
    return (
        products.join(sold, "product_id", "left")
        .select("product_id", "stock", units.alias("units_sold"))
        .withColumn("days_cover", F.when(F.col("stock").isNotNull() & (F.col("units_sold") > 0), cover))
    )


def products_bought_together(spark: SparkSession, root: str, min_orders: int = 5) -> DataFrame:
    """Pairs of products that at least `min_orders` orders hold together, and how far above chance (lift).

    A pair can't be in more orders than either product, so products in fewer
    than `min_orders` orders leave before pairs are formed; no result is lost.
    Pairs are counted per task before they are shuffled.
    """
    baskets = read_raw(spark, root, "raw_order_items").select("order_id", "product_id").distinct()
    all_orders = baskets.agg(F.count_distinct("order_id")).scalar()
    held = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).filter(F.col("orders") >= min_orders)
    frequent = baskets.join(held, "product_id", "left_semi")
    pairs = (
        frequent.withColumnRenamed("product_id", "product_a")
        .join(frequent.withColumnRenamed("product_id", "product_b"), "order_id")
        .filter("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .filter(F.col("orders_together") >= min_orders)
    )
    side = lambda end: held.select(F.col("product_id").alias(f"product_{end}"), F.col("orders").alias(f"orders_{end}"))
    number = lambda name: F.col(name).cast(T.DoubleType())
    lift = number("orders_together") * all_orders / (number("orders_a") * number("orders_b"))
    return (
        pairs.join(side("a"), "product_a")
        .join(side("b"), "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
    )
