"""The money ledger: what each online order was charged, paid and refunded, entry by entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bozor.functions import rules
from bozor.functions.expressions import wall_clock, wall_clock_to_utc
from bozor.operators.cleaning import scale_minor_units
from bozor.operators.rollups import SUM_MONEY
from bozor.plans.silver import clean_payments, type_orders
from bozor.session import lake_root
from bozor.sources.store import read_table, write_table
from bozor.sources.tables import read_raw

ENTRY_COLUMNS = ["order_id", "kind", "payment_id", "refund_id", "at_utc", "amount_uzs"]


def _entries(rows: DataFrame, kind: str, amount: F.Column) -> DataFrame:
    """The rows as ledger entries; ids that a kind lacks are null, and so is the order of money without one."""
    missing = {"order_id": "bigint", "payment_id": "string", "refund_id": "bigint"}
    ids = [F.col(name) if name in rows.columns else F.lit(None).cast(type_).alias(name) for name, type_ in missing.items()]
    money = F.coalesce(amount, F.lit(0)).cast(SUM_MONEY).alias("amount_uzs")
    return rows.select(*ids, F.lit(kind).alias("kind"), "at_utc", money).select(*ENTRY_COLUMNS)


def order_charges(orders: DataFrame) -> DataFrame:
    """One charge for each order paid online: its largest total, or nothing once it was cancelled or refunded."""
    any_row = lambda test: F.max(F.coalesce(test, F.lit(False)))
    per_order = orders.groupBy("order_id").agg(
        F.max("total_uzs").alias("total_uzs"),
        F.min("ordered_at_utc").alias("at_utc"),
        any_row(F.col("payment_method").isin(*rules.PAYMENT_SOURCES)).alias("online"),
        any_row(F.col("status").isin("cancelled", "refunded")).alias("void"),
    )
    return _entries(per_order.filter("online"), "charge", F.when(~F.col("void"), F.col("total_uzs")))


def money_received(payments: DataFrame) -> DataFrame:
    """Each paid payment once per order that it names, at its earliest time; what comes in is negative."""
    paid = payments.filter((F.col("status") == "paid") & F.col("payment_id").isNotNull())
    once = paid.groupBy("order_id", "payment_id").agg(F.max("amount_uzs").alias("paid_uzs"), F.min("paid_at").alias("paid_at"))
    return _entries(once.withColumn("at_utc", wall_clock_to_utc("paid_at", rules.HOME_ZONE)), "payment", -F.col("paid_uzs"))


def money_returned(refunds: DataFrame) -> DataFrame:
    """Each finished refund once, however often its notice came; it has no order of its own."""
    done = scale_minor_units(refunds.filter(F.col("status") == "done")).withColumn("refunded_at", wall_clock("refunded_at"))
    once = done.groupBy("payment_id", "refund_id").agg(F.max("amount_uzs").alias("returned"), F.min("refunded_at").alias("refunded_at"))
    return _entries(once.withColumn("at_utc", wall_clock_to_utc("refunded_at", rules.HOME_ZONE)), "refund", F.col("returned"))


def build_ledger(charges: DataFrame, received: DataFrame, returned: DataFrame) -> DataFrame:
    """The entries of every charged order, numbered in time, with the balance after each.

    A refund belongs to the orders of its payment. A positive balance means that
    less came in than was charged. Repeated rows are gone before, so the only
    rows that meet in one place are an order's own charge, payments and refunds.
    """
    placed = received.join(charges.select("order_id"), "order_id", "left_semi")
    refunded = returned.drop("order_id").join(placed.select("order_id", "payment_id"), "payment_id")
    entries = charges.unionByName(placed).unionByName(refunded)
    in_time = Window.partitionBy("order_id").orderBy(
        (F.col("kind") != "charge"), F.col("at_utc").asc_nulls_first(), "payment_id", F.col("refund_id").asc_nulls_first()
    )
    up_to_here = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return entries.select(
        "order_id", F.row_number().over(in_time).alias("entry_no"), "kind", "payment_id", "refund_id", "at_utc", "amount_uzs",
        F.sum("amount_uzs").over(up_to_here).cast(SUM_MONEY).alias("balance_uzs"),
    )


def money_without_order(charges: DataFrame, received: DataFrame, returned: DataFrame) -> DataFrame:
    """Paid payments and finished refunds that belong to no charged order, as entries for follow-up."""
    placed = received.join(charges.select("order_id"), "order_id", "left_semi").select("payment_id")
    return received.unionByName(returned).join(placed, "payment_id", "left_anti").select(*ENTRY_COLUMNS)


def order_money_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored ledger and the list of money without an order beside it; the ledger's entries.

    Provider files are parsed once: the payments read from them are stored first
    and serve both tables.
    """
    home = f"{lake_root(spark)}/ledger"
    write_table(money_received(clean_payments(read_raw(spark, root, "payment_files"))), f"{home}/payments")
    charges = order_charges(type_orders(read_raw(spark, root, "raw_orders")))
    parts = charges, read_table(spark, f"{home}/payments"), money_returned(read_raw(spark, root, "payment_refunds"))
    write_table(build_ledger(*parts), f"{home}/entries")
    write_table(money_without_order(*parts), f"{home}/without_order")
    return read_table(spark, f"{home}/entries")


def stored_money_without_order(spark: SparkSession) -> DataFrame:
    """The payments and refunds that the last ledger run could give to no order."""
    return read_table(spark, f"{lake_root(spark)}/ledger/without_order")
