"""Payments that need a closer look: without an order, refunded before they were known, or missing for days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bozor.functions import rules
from bozor.functions.expressions import MICROS_PER_MINUTE, epoch_micros_of_wall_clock, micros_between, wall_clock
from bozor.operators.matching import best_partners, latest_before
from bozor.plans.silver import clean_payments, type_orders
from bozor.sources.payments import payment_objects, provider_landings
from bozor.sources.tables import read_raw

HOUR = 3_600_000_000  # microseconds
DAY = 24 * HOUR


def likely_orders(payments: DataFrame, orders: DataFrame, hours: int = 24) -> DataFrame:
    """Each paid payment that names no known order, with the open order that it most likely paid.

    An order fits if its payment method is the payment's source, its total
    differs by less than 1 UZS and the payment came within `hours` after it. The
    closest in time are matched first, and no order is used twice. A payment
    looks for orders by source, whole amount and stretch of time, so only orders
    of its own amount and time meet it.
    """
    paid = payments.filter((F.col("status") == "paid") & F.col("payment_id").isNotNull())
    known = orders.select("order_id").distinct()
    named = paid.select("payment_id", "order_id").join(known, "order_id", "left_semi")
    unlinked = (
        paid.join(named.select("payment_id").distinct(), "payment_id", "left_anti")
        .groupBy("payment_id")
        .agg(F.max("amount_uzs").alias("amount_uzs"), F.min("paid_at").alias("paid_at"), F.collect_set(F.lower("source")).alias("sources"))
    )
    waiting = (
        orders.join(named.select("order_id").distinct(), "order_id", "left_anti")
        .groupBy("order_id")
        .agg(F.max("total_uzs").alias("total_uzs"), F.min("ordered_at").alias("ordered_at"), F.collect_set(F.lower("payment_method")).alias("methods"))
    )
    stretch = F.lit(hours * HOUR)
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    block = lambda column: F.floor(micros_between(epoch, column) / stretch)
    # The order may lie in the stretch before the payment's, and its total in the next whole amount above or below.
    nearby = F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda i: F.floor("amount_uzs").cast("long") + i)
    sought = (
        unlinked.withColumn("method", F.explode("sources"))
        .withColumn("block", F.explode(F.array(block("paid_at") - 1, block("paid_at"))))
        .withColumn("whole", F.explode(nearby))
    )
    offered = waiting.select(
        "order_id", "total_uzs", "ordered_at", F.explode("methods").alias("method"), block("ordered_at").alias("block"),
        F.floor("total_uzs").cast("long").alias("whole"),
    )
    gap = micros_between("ordered_at", "paid_at")
    pairs = (
        sought.join(offered, ["method", "block", "whole"])
        .withColumn("gap", gap)
        .filter((F.abs(F.col("amount_uzs") - F.col("total_uzs")) < 1) & F.col("gap").between(0, hours * HOUR))
        .select("payment_id", "order_id", "gap")
        .distinct()
    )
    matched = best_partners(pairs, "payment_id", "order_id", ["gap", "order_id", "payment_id"])
    minutes = (F.col("gap").cast("double") / F.lit(MICROS_PER_MINUTE)).alias("gap_minutes")
    return unlinked.select("payment_id", "amount_uzs").join(matched, "payment_id", "left").select("payment_id", "amount_uzs", "order_id", minutes)


def match_unlinked_payments(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """Paid payments without a known order and the order that each most likely paid, for follow-up."""
    return likely_orders(clean_payments(read_raw(spark, root, "payment_files")), type_orders(read_raw(spark, root, "raw_orders")), hours)


def known_at_refund(refunds: DataFrame, files: DataFrame) -> DataFrame:
    """Each finished refund with what had landed about its payment by then.

    Every landing of a file counts, as a file that came again later can't have
    been known before. Of states that landed together the smallest status counts.
    """
    at = wall_clock("refunded_at")
    done = refunds.filter((F.col("status") == "done") & at.isNotNull())
    done = done.select("refund_id", "payment_id", at.alias("refunded_at")).distinct()
    done = done.withColumn("moment", epoch_micros_of_wall_clock("refunded_at", rules.HOME_ZONE))
    landed = payment_objects(provider_landings(files), keep=["landed_at"]).filter(F.col("payment_id").isNotNull())
    states = landed.groupBy("payment_id", "landed_at").agg(F.min("status").alias("status"))
    states = states.withColumn("moment", F.unix_micros("landed_at"))
    found = latest_before(done, states, "payment_id", "moment", 30 * DAY)
    status = F.col("latest.status")
    return found.select(
        "refund_id", "payment_id", "refunded_at", status.alias("payment_status"), F.col("latest.landed_at").alias("landed_at"),
        (~status.eqNullSafe("paid")).alias("before_payment"),
    )


def refunds_before_payment(spark: SparkSession, root: str) -> DataFrame:
    """What was known of each payment when its refund went out."""
    return known_at_refund(read_raw(spark, root, "payment_refunds"), read_raw(spark, root, "payment_files"))


def outage_days(payments: DataFrame, weeks: int = 13, least_shortage: float = 1.0, alarm: float = 4.0) -> DataFrame:
    """Payments per source and day against the usual number of that weekday, with runs of far too few days marked.

    The usual number is the median of the same weekday up to `weeks` before and
    after, so weekends and a slow rise raise no alarm. A day's shortage is
    measured in square roots of the usual number, which is how far counts stray
    by chance. An unbroken run of short days is an outage once its shortages
    beyond `least_shortage` add up to `alarm`.
    """
    paid = payments.filter(
        (F.col("status") == "paid") & F.col("payment_id").isNotNull() & F.col("paid_at").isNotNull() & F.col("source").isNotNull()
    )
    daily = (
        paid.select(F.lower("source").alias("source"), F.to_date("paid_at").alias("paid_date"), "payment_id")
        .distinct()
        .groupBy("source", "paid_date")
        .agg(F.count(F.lit(1)).alias("payments"))
    )
    # One map for each source: as many entries as the calendar has days.
    sources = daily.groupBy("source").agg(
        F.map_from_entries(F.collect_list(F.struct("paid_date", "payments"))).alias("counts"),
        F.min("paid_date").alias("first"), F.max("paid_date").alias("last"),
    )
    before_latest = F.date_sub(F.max("last").over(Window.partitionBy()), 1)
    spans = sources.withColumn("until", before_latest).filter(F.col("first") <= F.col("until"))
    days = spans.select("source", "counts", F.explode(F.sequence("first", "until")).alias("paid_date"))
    full = days.select("source", "paid_date", F.coalesce(F.try_element_at("counts", "paid_date"), F.lit(0)).alias("payments"))
    weekday = Window.partitionBy("source", F.weekday("paid_date")).orderBy("paid_date").rowsBetween(-weeks, weeks)
    near = F.array_sort(F.collect_list("payments").over(weekday))
    middle = lambda offset: F.element_at(near, F.floor((F.size(near) + offset) / 2).cast("int"))
    by_day = Window.partitionBy("source").orderBy("paid_date")
    usual = full.withColumn("expected", (middle(1) + middle(2)) / F.lit(2.0))
    shortage = F.when(F.col("expected") > 0, (F.col("expected") - F.col("payments")) / F.sqrt("expected")).otherwise(F.lit(0.0))
    judged = usual.withColumn("shortage", shortage).withColumn("short", F.col("shortage") > least_shortage)
    # Days that aren't short number the runs between them.
    runs = judged.withColumn("run", F.sum((~F.col("short")).cast("int")).over(by_day))
    excess = F.sum(F.when(F.col("short"), F.col("shortage") - least_shortage)).over(Window.partitionBy("source", "run"))
    outage = F.col("short") & (F.coalesce(excess, F.lit(0.0)) >= alarm)
    return runs.select("source", "paid_date", "payments", "expected", "shortage", outage.alias("outage"))


def payment_outage_days(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a payment provider took far fewer payments than usual."""
    return outage_days(clean_payments(read_raw(spark, root, "payment_files")))
