"""How buyers come back: the wait for their second order, and the buyers that months share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bozor.plans.silver import type_orders
from bozor.session import lake_root
from bozor.sources.store import read_table, write_table
from bozor.sources.tables import read_raw

# Entries that a month's sketch keeps: buyer counts are exact up to 65,536 and within about 1 % beyond.
LG_BUYERS = 16


def _orders_of_buyers(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("customer_id").isNotNull() & F.col("ordered_at_utc").isNotNull())


def reorder_curve(orders: DataFrame) -> DataFrame:
    """Per number of days after which anyone ordered again: customers still waiting by then, those who reordered, and the share that waits on.

    Customers with one order so far count as waiting up to the latest order day
    of all (a Kaplan-Meier curve), so recent customers don't make the wait look shorter.
    """
    per_order = _orders_of_buyers(orders).groupBy("customer_id", "order_id").agg(F.to_date(F.min("ordered_at_utc")).alias("day"))
    per_day = per_order.groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("orders"))
    # A customer has one entry for each day at most, whatever its number of orders.
    days = F.array_sort(F.collect_list(F.struct("day", "orders")))
    firsts = per_day.groupBy("customer_id").agg(F.slice(days, 1, 2).alias("first"))
    started = F.col("first")[0]
    second = F.when(started["orders"] > 1, started["day"]).otherwise(F.get("first", F.lit(1))["day"])
    counts = firsts.groupBy(started["day"].alias("started"), second.alias("second")).agg(F.count(F.lit(1)).alias("customers"))
    # The latest day is the largest one in any customer's list, which a customer's first two days need not hold.
    latest = per_day.agg(F.max("day").alias("latest"))
    waits = counts.join(F.broadcast(latest)).select(
        F.datediff(F.coalesce("second", "latest"), "started").alias("days"), "customers",
        F.when(F.col("second").isNotNull(), F.col("customers")).otherwise(F.lit(0)).alias("again"),
    )
    per_wait = waits.groupBy("days").agg(F.sum("customers").alias("customers"), F.sum("again").alias("reordered"))
    at_least = Window.orderBy(F.desc("days"))  # one row for each number of days
    curve = per_wait.withColumn("at_risk", F.sum("customers").over(at_least)).filter("reordered > 0")
    stay = 1 - F.col("reordered") / F.col("at_risk")
    share = F.product(stay).over(Window.orderBy("days"))
    return curve.select("days", "at_risk", "reordered", share.alias("waiting_share"))


def time_to_second_order(spark: SparkSession, root: str) -> DataFrame:
    """How long customers take to order again, counting those who haven't yet."""
    return reorder_curve(type_orders(read_raw(spark, root, "raw_orders")))


def monthly_buyers(orders: DataFrame) -> DataFrame:
    """(month, buyers): a sketch of the distinct customers of each UTC month, which can be joined, intersected and subtracted."""
    month = F.to_date(F.trunc("ordered_at_utc", "month")).alias("month")
    return _orders_of_buyers(orders).groupBy(month).agg(F.theta_sketch_agg("customer_id", LG_BUYERS).alias("buyers"))


def overlap_of_months(summaries: DataFrame) -> DataFrame:
    """Every two months with the buyers of each, those of both and those of one alone, from their stored sketches.

    The table of sketches has one row for each month of the calendar, so pairing
    its rows stays small however many orders there are.
    """
    side = lambda end: summaries.select(F.col("month").alias(f"month_{end}"), F.col("buyers").alias(end))
    count = lambda sketch, name: F.theta_sketch_estimate(sketch).alias(name)
    return side("a").join(side("b"), F.col("month_a") < F.col("month_b")).select(
        "month_a", "month_b", count("a", "buyers_a"), count("b", "buyers_b"),
        count(F.theta_intersection("a", "b"), "kept"), count(F.theta_difference("a", "b"), "lost"),
        count(F.theta_difference("b", "a"), "gained"),
    )


def buyer_overlap_by_month(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store one summary of buyers for each month, then compare all months from these alone."""
    path = path or f"{lake_root(spark)}/summaries/monthly_buyers"
    write_table(monthly_buyers(type_orders(read_raw(spark, root, "raw_orders"))), path)
    return overlap_of_months(read_table(spark, path))
