"""Sales, customer, fulfilment and advertising reports over the cleaned tables.

Jobs take ``(spark, root)`` with `root` the folder of raw tables. They clean
the inputs exactly as the silver jobs do (in the same plan, without writing).
Reports that are also built from stored silver have a function of the cleaned
tables beside the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bozor.functions import rules
from bozor.operators.cleaning import dedup_exact
from bozor.operators.rollups import (
    SUM_MONEY,
    customer_cities,
    money_sum,
    order_clock_facts,
    order_facts,
    product_sales,
    ratio,
)
from bozor.plans.silver import type_ad_report, type_customers, type_orders
from bozor.sources.tables import read_raw


def _order_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed order rows for rollups that repeated rows can't change; nothing is shuffled yet."""
    return type_orders(read_raw(spark, root, "raw_orders"))


def _month(ts: F.Column | str) -> F.Column:
    return F.trunc(F.to_date(ts), "month")


# ---------------------------------------------------------------------------
# Orders
# ---------------------------------------------------------------------------


def daily_order_value(orders: DataFrame) -> DataFrame:
    """Per UTC order date: orders, gross value and cancelled orders, each order counted once."""
    facts = order_facts(orders).filter(F.col("ordered_at_utc").isNotNull())
    return facts.groupBy(F.to_date("ordered_at_utc").alias("order_date_utc")).agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("total_uzs").alias("gross_uzs"),
        F.count_if("cancelled").alias("cancelled"),
    )


def daily_order_value_utc(spark: SparkSession, root: str) -> DataFrame:
    """Orders, gross value and cancelled orders per UTC order date."""
    return daily_order_value(_order_rows(spark, root))


def city_month_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and gross value per canonical customer city and UTC month.

    Orders are rolled up to (customer, month) before the join with customer
    cities, so a customer holding a large share of orders reaches the join as
    one row per month.
    """
    facts = order_facts(orders).filter(F.col("ordered_at_utc").isNotNull())
    per_customer = facts.groupBy("customer_id", _month("ordered_at_utc").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_uzs").alias("gross_uzs")
    )
    cities = customer_cities(customers)
    joined = per_customer.join(cities, "customer_id", "left")
    return joined.groupBy("city", "month").agg(
        F.sum("orders").cast(T.LongType()).alias("orders"), money_sum("gross_uzs").alias("gross_uzs")
    )


def revenue_by_city_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders and gross value per canonical customer city and UTC month."""
    return city_month_revenue(_order_rows(spark, root), type_customers(read_raw(spark, root, "raw_customers")))


def order_fulfillment_times(spark: SparkSession, root: str) -> DataFrame:
    """Hours to ship and to deliver for every shipped order, on the order's own clock."""
    facts = order_clock_facts(_order_rows(spark, root)).filter(F.col("shipped_at").isNotNull())
    return facts.select("order_id", "hours_to_ship", "hours_to_deliver")


def monthly_fulfillment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per month of order: orders, shipped, delivered and average hours to ship and deliver."""
    facts = order_clock_facts(_order_rows(spark, root)).filter(F.col("ordered_at").isNotNull())
    return facts.groupBy(_month("ordered_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("shipped_at").alias("shipped"),
        F.count("delivered_at").alias("delivered"),
        F.avg(F.when(F.col("shipped_at").isNotNull(), F.col("hours_to_ship"))).alias("avg_hours_to_ship"),
        F.avg(F.when(F.col("delivered_at").isNotNull(), F.col("hours_to_deliver"))).alias("avg_hours_to_deliver"),
    )


def conflicting_order_versions(spark: SparkSession, root: str) -> DataFrame:
    """Orders with two or more distinct rows after exact deduplication, with their statuses."""
    distinct_rows = dedup_exact(read_raw(spark, root, "raw_orders"), cluster_by=["order_id"])
    versions = distinct_rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
    )
    return versions.filter(F.col("versions") >= 2)


def order_total_vs_items(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose stored total differs from the sum of their distinct order lines."""
    totals = read_raw(spark, root, "raw_orders").groupBy("order_id").agg(F.max("total_uzs").alias("order_total_uzs"))
    lines = dedup_exact(read_raw(spark, root, "raw_order_items"), cluster_by=["order_id"])
    line_totals = lines.groupBy("order_id").agg(money_sum("line_total_uzs").alias("items_total_uzs"))
    joined = totals.join(line_totals, "order_id", "left")
    differs = F.col("items_total_uzs").isNull() | (F.col("items_total_uzs") != F.col("order_total_uzs"))
    return joined.filter(differs).select(
        "order_id",
        "order_total_uzs",
        "items_total_uzs",
        (F.col("order_total_uzs") - F.col("items_total_uzs")).cast(SUM_MONEY).alias("difference"),
    )


def customer_summaries(orders: DataFrame) -> DataFrame:
    """Per customer: orders, first and last UTC order time and gross value.

    An order with rows under several customers counts for each of them; the
    per-order rollup carries its distinct customers, so no join is needed.
    """
    facts = order_facts(orders, with_customers=True)
    pairs = facts.select(F.explode("customers").alias("customer_id"), "order_id", "total_uzs", "ordered_at_utc")
    return pairs.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("ordered_at_utc").alias("first_order_utc"),
        F.max("ordered_at_utc").alias("last_order_utc"),
        money_sum("total_uzs").alias("gross_uzs"),
    )


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: orders, first and last UTC order time and gross value."""
    return customer_summaries(_order_rows(spark, root))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-order month cohort that orders again in each later month."""
    orders = orders.filter(
        F.col("customer_id").isNotNull() & F.col("ordered_at_utc").isNotNull()
    )
    # A customer's set of active months is bounded by the calendar span, and
    # partial aggregation merges it per map task, so a customer with a large
    # share of all orders still reaches the shuffle as one small row per task.
    per_customer = (
        orders.groupBy("customer_id")
        .agg(F.collect_set(_month("ordered_at_utc")).alias("months"))
        .withColumn("cohort", F.array_min("months"))
    )
    activity = per_customer.select("customer_id", "cohort", F.explode("months").alias("month")).withColumn(
        "month_offset", F.months_between("month", "cohort").cast(T.IntegerType())
    )
    cells = activity.groupBy("cohort", "month_offset").agg(F.count(F.lit(1)).alias("active"))
    # Every customer orders in its own cohort month, so offset 0 counts the whole cohort.
    sizes = cells.filter(F.col("month_offset") == 0).select("cohort", F.col("active").alias("cohort_size"))
    return cells.join(sizes, "cohort").select(
        "cohort", "month_offset", "cohort_size", "active", ratio("active", "cohort_size").alias("retention")
    )


def monthly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-order month cohort that orders again in each later month."""
    return cohort_retention(_order_rows(spark, root))


# ---------------------------------------------------------------------------
# Customers and products
# ---------------------------------------------------------------------------


def monthly_new_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer accounts per month of first registration, and how many are guests."""
    customers = type_customers(read_raw(spark, root, "raw_customers"))
    per_customer = customers.groupBy("customer_id").agg(
        F.min("registered_at").alias("registered_at"),
        F.max(F.coalesce(F.col("is_guest"), F.lit(False))).alias("is_guest"),
    )
    return (
        per_customer.filter(F.col("registered_at").isNotNull())
        .groupBy(_month("registered_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_customers"), F.count_if("is_guest").alias("guests"))
    )


def top_products_by_revenue(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The `n` products with the highest line revenue (ties: smaller product_id first).

    Per-product sums come from a partial aggregation, so the best-selling
    product never lands whole on one task; the top `n` are then taken per
    partition and merged, and only those `n` rows are ranked.
    """
    lines = dedup_exact(read_raw(spark, root, "raw_order_items"))
    sales = product_sales(lines)
    top = sales.orderBy(F.col("revenue_uzs").desc(), F.col("product_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("revenue_uzs").desc(), F.col("product_id").asc()))
    return top.select(
        rank.cast(T.IntegerType()).alias("rank"),
        "product_id",
        F.col("revenue_uzs").cast(SUM_MONEY).alias("revenue_uzs"),
        F.col("units").cast(T.LongType()).alias("units"),
        F.col("lines").cast(T.LongType()).alias("lines"),
    )


def sales_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units and revenue per product category label.

    Lines are summed per product first; only then are they matched with the
    product's labels, so the join sees one row per product whatever its sales.
    """
    sales = product_sales(lines)
    labels = products.select("product_id", "category").distinct()
    joined = sales.join(labels, "product_id", "left")
    return joined.groupBy("category").agg(
        F.sum("lines").cast(T.LongType()).alias("lines"),
        F.sum("units").cast(T.LongType()).alias("units"),
        money_sum("revenue_uzs").alias("revenue_uzs"),
    )


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Lines, units and revenue per product category label."""
    return sales_by_category(dedup_exact(read_raw(spark, root, "raw_order_items")), read_raw(spark, root, "raw_products"))


# ---------------------------------------------------------------------------
# Advertising
# ---------------------------------------------------------------------------


def _silver_ads(spark: SparkSession, root: str) -> DataFrame:
    return type_ad_report(read_raw(spark, root, "ad_stats"))


def daily_ad_spend(ads: DataFrame) -> DataFrame:
    return ads.filter(F.col("report_day").isNotNull()).groupBy("report_day").agg(
        F.sum("impressions").cast(T.LongType()).alias("impressions"),
        F.sum("clicks").cast(T.LongType()).alias("clicks"),
        money_sum("cost_uzs").alias("cost_uzs"),
        F.sum("conversions").cast(T.DoubleType()).alias("conversions"),
    )


def ad_spend_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily impressions, clicks, spend and conversions from the typed ad report."""
    return daily_ad_spend(_silver_ads(spark, root))


def ad_campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    """Totals, click-through rate and cost per click per campaign."""
    per_campaign = _silver_ads(spark, root).groupBy("campaign").agg(
        F.sum("impressions").cast(T.LongType()).alias("impressions"),
        F.sum("clicks").cast(T.LongType()).alias("clicks"),
        money_sum("cost_uzs").alias("cost_uzs"),
    )
    return per_campaign.withColumns(
        {"ctr": ratio("clicks", "impressions"), "cost_per_click": ratio("cost_uzs", "clicks")}
    )


def spend_and_orders(ads: DataFrame, order_rows: DataFrame) -> DataFrame:
    """Daily ad spend next to orders and gross value per Tashkent calendar day, with ROAS."""
    spend = daily_ad_spend(ads).select(F.col("report_day").alias("day"), "cost_uzs")
    facts = order_facts(order_rows).filter(F.col("ordered_at_utc").isNotNull())
    local_day = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(rules.HOME_ZONE), F.col("ordered_at_utc")))
    orders = facts.groupBy(local_day.alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), money_sum("total_uzs").alias("gross_uzs")
    )
    joined = spend.join(orders, "day", "full_outer")
    return joined.select(
        "day",
        "cost_uzs",
        F.coalesce("orders", F.lit(0)).cast(T.LongType()).alias("orders"),
        F.coalesce("gross_uzs", F.lit(0).cast(SUM_MONEY)).alias("gross_uzs"),
        ratio(F.coalesce("gross_uzs", F.lit(0).cast(SUM_MONEY)), "cost_uzs").alias("roas"),
    )



def ads_vs_orders_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily ad spend next to orders and gross value per Tashkent calendar day, with ROAS."""
    return spend_and_orders(_silver_ads(spark, root), _order_rows(spark, root))
