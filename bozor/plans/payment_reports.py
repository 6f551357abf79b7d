"""Payment health, reconciliation and drop-folder reports.

Functions take ``(spark, root)`` with `root` the folder of raw tables. Silver
payments are rebuilt in the same plan exactly as the silver job builds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bozor.functions import rules
from bozor.functions.expressions import (
    MICROS_PER_HOUR,
    epoch_micros_of_wall_clock,
    wall_clock,
)
from bozor.operators.rollups import SUM_MONEY, money_sum, paid_per_order, ratio
from bozor.plans.silver import clean_payments
from bozor.session import fresh_folder, lake_root
from bozor.operators.cleaning import scale_minor_units
from bozor.sources.payments import (
    latest_landing,
    payment_documents,
    provider_landings,
    provider_payments,
    quarantined_landings,
)
from bozor.sources.store import read_table, write_table
from bozor.sources.tables import read_raw


def _silver_payments(spark: SparkSession, root: str) -> DataFrame:
    return clean_payments(read_raw(spark, root, "payment_files"))


def _order_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order_ids of the order extract (any row, any status)."""
    return read_raw(spark, root, "raw_orders").select("order_id").distinct()


def scan_payment_documents(spark: SparkSession, root: str, provider: str = "payme") -> DataFrame:
    """One provider's whole-file JSON documents, one row per payment object, corrupt bodies marked."""
    return payment_documents(read_raw(spark, root, "payment_files"), provider)


def orphan_payments(spark: SparkSession, root: str) -> DataFrame:
    """Silver payment rows whose non-null order_id matches no order."""
    payments = _silver_payments(spark, root).filter(F.col("order_id").isNotNull())
    orphans = payments.join(_order_ids(spark, root), "order_id", "left_anti")
    return orphans.select("payment_id", "order_id", "source", "status", "amount_uzs")


def pending_payments(spark: SparkSession, root: str) -> DataFrame:
    """Silver payment rows whose status is exactly `pending`."""
    payments = _silver_payments(spark, root).filter(F.col("status") == "pending")
    return payments.select("payment_id", "order_id", "source", "amount_uzs", "paid_at")


def payment_health(payments: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Per source: payments, UZS total, pending and orphan counts and rates.

    Payments are summed per source and order before they meet the orders, so
    payments without an order_id reach the join as one row per source.
    """
    per_order = payments.groupBy("source", "order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount_uzs").alias("total_uzs"),
        F.count_if(F.col("status") == "pending").alias("pending"),
    )
    known = order_ids.select("order_id", F.lit(True).alias("known"))
    orphans = F.when(F.col("order_id").isNotNull() & F.col("known").isNull(), F.col("payments")).otherwise(F.lit(0))
    per_source = per_order.join(known, "order_id", "left").groupBy("source").agg(
        F.sum("payments").alias("payments"),
        money_sum("total_uzs").alias("total_uzs"),
        F.sum("pending").alias("pending"),
        F.sum(orphans).alias("orphans"),
    )
    return per_source.withColumns(
        {"pending_rate": ratio("pending", "payments"), "orphan_rate": ratio("orphans", "payments")}
    )


def payment_health_mart(spark: SparkSession, root: str) -> DataFrame:
    """Replace the payment health mart and return the stored rows."""
    mart = payment_health(_silver_payments(spark, root), _order_ids(spark, root))
    path = f"{lake_root(spark)}/marts/payment_health"
    write_table(mart, path)
    return read_table(spark, path)


def reconcile_orders(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order with a paid payment: paid amount against the order's largest total, and the outcome."""
    totals = orders.groupBy("order_id").agg(F.max("total_uzs").alias("order_total_uzs"), F.lit(True).alias("_exists"))
    joined = paid_per_order(payments).join(totals, "order_id", "left")
    difference = (F.col("paid_uzs") - F.col("order_total_uzs")).cast(SUM_MONEY)
    outcome = (
        F.when(F.col("_exists").isNull(), "orphan")
        .when(F.abs(F.col("difference")) < F.lit(1).cast(SUM_MONEY), "match")
        .when(F.col("difference") < 0, "underpaid")
        .otherwise("overpaid")
    )
    return (
        joined.withColumn("difference", difference)
        .withColumn("outcome", outcome)
        .select("order_id", "order_total_uzs", "paid_uzs", "difference", "outcome")
    )


def payment_order_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per order with a paid payment: paid amount against the order total, and the outcome."""
    return reconcile_orders(_silver_payments(spark, root), read_raw(spark, root, "raw_orders"))


def duplicate_payment_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """payment_ids delivered in more than one payment row, with files and distinct versions."""
    objects = provider_payments(read_raw(spark, root, "payment_files"))
    rows = objects.filter(F.col("payment_id").isNotNull()).withColumn("paid_at", wall_clock("paid_at"))
    version = F.struct("order_id", "amount", "status", "source", "paid_at")
    per_payment = rows.groupBy("payment_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("file_name").alias("files"),
        F.count_distinct(version).alias("distinct_versions"),
    )
    return per_payment.filter(F.col("deliveries") > 1)


def _deliveries(files: DataFrame) -> DataFrame:
    """Payment objects with a payment_id, with their landing time, file and UZS amount."""
    objects = provider_payments(files, keep=["file_name", "landed_at"]).transform(scale_minor_units)
    return objects.filter(F.col("payment_id").isNotNull())


# A delivery in landing order: ties in landing time go by file name, then status.
_DELIVERY = ["landed_at", "file_name", "status", "source", "order_id", "amount_uzs"]


def payment_histories(files: DataFrame) -> DataFrame:
    """Per payment_id: deliveries, first and last landing, and its ``latest`` delivery.

    Every column is a plain aggregate (the latest delivery is the largest
    delivery struct), so partial aggregation leaves one row per payment and map
    task however many times a payment was delivered.
    """
    return _deliveries(files).groupBy("payment_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.max(F.struct(*_DELIVERY)).alias("latest"),
    )


def payment_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Per payment_id: its deliveries, each status it carried in the order it first landed, and the latest.

    Deliveries are first folded per (payment_id, status), so the history of a
    payment holds at most one entry per status value whatever its number of
    deliveries. A payment is settled when its latest delivered status is paid,
    failed or cancelled.
    """
    per_status = _deliveries(read_raw(spark, root, "payment_files")).groupBy("payment_id", "status").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.max(F.struct(*_DELIVERY)).alias("latest"),
        F.min(F.struct("landed_at", "file_name")).alias("first_seen"),
    )
    seen = F.struct(F.col("first_seen.landed_at"), F.col("first_seen.file_name"), F.col("status"))
    histories = per_status.groupBy("payment_id").agg(
        F.sum("deliveries").alias("deliveries"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
        F.max("latest").alias("latest"),
        F.array_sort(F.collect_list(seen)).alias("seen"),
    )
    latest = F.col("latest")
    return histories.select(
        "payment_id",
        latest["source"].alias("source"),
        "deliveries",
        "first_landed_at",
        "last_landed_at",
        F.transform("seen", lambda d: d["status"]).alias("status_history"),
        latest["status"].alias("latest_status"),
        F.coalesce(latest["status"].isin("paid", "failed", "cancelled"), F.lit(False)).alias("settled"),
    )


def stale_pending_payments(spark: SparkSession, root: str, min_days: float = 7.0) -> DataFrame:
    """Payments whose latest delivered status is still `pending` at least `min_days` after they first landed.

    Age is measured up to the latest landing of any provider file, so the
    report describes the drop folder as it stands, not the clock of the run.
    """
    files = read_raw(spark, root, "payment_files")
    as_of = provider_landings(files).agg(F.max("landed_at")).first()[0]
    if as_of is None:
        return spark.createDataFrame(
            [], "payment_id string, source string, order_id bigint, amount_uzs decimal(18,2), "
            "first_landed_at timestamp, pending_days double"
        )
    histories = payment_histories(files)
    latest = F.col("latest")
    age_days = (F.unix_micros(F.lit(as_of).cast(T.TimestampType())) - F.unix_micros("first_landed_at")).cast(
        T.DoubleType()
    ) / F.lit(MICROS_PER_HOUR * 24)
    pending = histories.filter(latest["status"] == "pending").withColumn("pending_days", age_days)
    return pending.filter(F.col("pending_days") >= min_days).select(
        "payment_id",
        latest["source"].alias("source"),
        latest["order_id"].alias("order_id"),
        latest["amount_uzs"].alias("amount_uzs"),
        "first_landed_at",
        "pending_days",
    )


def late_payment_records(spark: SparkSession, root: str, max_lag_hours: float = 24.0) -> DataFrame:
    """Payment objects that landed more than `max_lag_hours` after they were paid (Tashkent clock)."""
    objects = provider_payments(read_raw(spark, root, "payment_files"), keep=["file_name", "landed_at"])
    parsed = objects.withColumn("paid_at", wall_clock("paid_at")).filter(F.col("paid_at").isNotNull())
    lag = (F.unix_micros("landed_at") - epoch_micros_of_wall_clock("paid_at", rules.HOME_ZONE)).cast(
        T.DoubleType()
    ) / F.lit(MICROS_PER_HOUR)
    return (
        parsed.withColumn("lag_hours", lag)
        .filter(F.col("lag_hours") > max_lag_hours)
        .select("payment_id", "file_name", "paid_at", "landed_at", "lag_hours")
    )


def daily_payment_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per paid date and source: distinct paid payments and their UZS sum."""
    paid = _silver_payments(spark, root).filter((F.col("status") == "paid") & F.col("paid_at").isNotNull() & F.col("payment_id").isNotNull())
    once = paid.groupBy(F.to_date("paid_at").alias("paid_date"), "source", "payment_id").agg(
        F.max("amount_uzs").alias("amount_uzs")
    )
    return once.groupBy("paid_date", "source").agg(
        F.count("payment_id").alias("payments"), money_sum("amount_uzs").alias("amount_uzs")
    )


def unpaid_online_orders(spark: SparkSession, root: str) -> DataFrame:
    """Per online payment method: orders, and those with no payment record at all."""
    methods = list(rules.PAYMENT_SOURCES)
    orders = (
        read_raw(spark, root, "raw_orders")
        .filter(F.col("payment_method").isin(methods))
        .select("order_id", "payment_method")
        .distinct()
    )
    paid_orders = _silver_payments(spark, root).filter(F.col("order_id").isNotNull()).select("order_id").distinct()
    flagged = orders.join(paid_orders.withColumn("_paid", F.lit(True)), "order_id", "left")
    per_method = flagged.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("_paid").isNull()).alias("without_payment")
    )
    all_methods = spark.createDataFrame([(m,) for m in methods], "payment_method string")
    return all_methods.join(per_method, "payment_method", "left").select(
        "payment_method",
        F.coalesce("orders", F.lit(0)).cast(T.LongType()).alias("orders"),
        F.coalesce("without_payment", F.lit(0)).cast(T.LongType()).alias("without_payment"),
    )


def quarantine_corrupt_payment_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the unreadable provider-file landings, bodies kept, and list them."""
    quarantined = quarantined_landings(read_raw(spark, root, "payment_files"))
    path = fresh_folder(spark, "bronze/payments/quarantine")
    write_table(quarantined, path)
    return read_table(spark, path).select("file_id", "file_name", "landed_at")


def landing_report(spark: SparkSession, root: str) -> DataFrame:
    """Per drop route: distinct files, total bytes and the largest file, latest landing of each name."""
    landings = read_raw(spark, root, "payment_files").withColumn("bytes", F.octet_length("body").cast(T.LongType()))
    files = latest_landing(landings.drop("body"))
    route = F.lit("unrouted")
    for prefix, target in reversed(list(rules.PAYMENT_ROUTES.items())):
        route = F.when(F.col("file_name").startswith(prefix), F.lit(target.split("/")[-1])).otherwise(route)
    sized = files.select(route.alias("route"), "file_name", "bytes")
    return sized.groupBy("route").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("bytes").cast(T.LongType()).alias("bytes"),
        F.max("bytes").alias("largest_bytes"),
    )

