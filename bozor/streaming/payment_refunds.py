"""Paid payments joined with their refunds while both arrive.

Support asks whether money has gone back before the daily run has seen it. Both
sides are streams, and either may be late: a file can land months after the
payment, a notice before it. Nothing may be dropped for that, so the join has
no watermark. Its state keeps each distinct paid payment and finished refund
once, in a few columns, in the session's state store (RocksDB on the executors'
disks, checkpointed), and grows with their number, not with deliveries.

One query writes both the payments seen and the pairs found, so a micro-batch
commits them together and a restart neither loses nor repeats a pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bozor.functions.expressions import wall_clock
from bozor.functions.schemas import PAYMENT_REFUNDS
from bozor.operators.cleaning import scale_minor_units
from bozor.session import fresh_folder
from bozor.sources.payments import payment_objects, provider_landings
from bozor.sources.tables import table_path
from bozor.streaming.payment_drops import landed_files_stream

PAYMENT_KEY = ["payment_id", "paid_at", "amount_uzs"]
REFUND_KEY = ["refund_id", "payment_id", "refunded_at", "refunded_uzs"]
REFUND_COLUMNS = ["refund_id", "refunded_at", "refunded_uzs"]


def refund_notices_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream refund notices: Parquet files of notices as they come from the providers."""
    reader = spark.readStream.schema(PAYMENT_REFUNDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def paid_payments(files: DataFrame) -> DataFrame:
    """(payment_id, paid_at, amount_uzs) of every paid payment in landed provider files, repeats included."""
    objects = scale_minor_units(payment_objects(provider_landings(files)).filter(F.col("status") == "paid"))
    paid = objects.select("payment_id", wall_clock("paid_at").alias("paid_at"), "amount_uzs")
    return paid.filter(F.col("payment_id").isNotNull() & F.col("paid_at").isNotNull())


def finished_refunds(notices: DataFrame) -> DataFrame:
    """(refund_id, payment_id, refunded_at, refunded_uzs) of every finished refund with a valid time, repeats included."""
    done = scale_minor_units(notices.filter(F.col("status") == "done"), output="refunded_uzs")
    return done.withColumn("refunded_at", wall_clock("refunded_at")).filter(F.col("refunded_at").isNotNull()).select(*REFUND_KEY)


def payments_and_pairs(files: DataFrame, notices: DataFrame, days: int = 60) -> DataFrame:
    """Rows of the payments seen (no refund columns) and of each payment joined with a refund.

    A refund belongs to a payment with its payment_id if it went out at most
    `days` days after it, to the microsecond. Repeats leave before the join.
    """
    paid = paid_payments(files)
    refunds = finished_refunds(notices).dropDuplicates(REFUND_KEY).withColumnRenamed("payment_id", "refunded_payment")
    last = F.col("paid_at") + F.make_dt_interval(F.lit(days))
    meets = (F.col("payment_id") == F.col("refunded_payment")) & F.col("refunded_at").between(F.col("paid_at"), last)
    pairs = paid.dropDuplicates(PAYMENT_KEY).join(refunds, meets).select(*PAYMENT_KEY, *REFUND_COLUMNS)
    return paid.unionByName(pairs, allowMissingColumns=True)


def start_payment_refunds(
    files: DataFrame, notices: DataFrame, output: str, checkpoint: str, days: int = 60, processing_time: str | None = None
) -> StreamingQuery:
    """Start the stream; it takes what has landed and stops, or runs every `processing_time`."""
    writer = payments_and_pairs(files, notices, days).writeStream.format("parquet").outputMode("append")
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start(output)


def read_payment_refunds(spark: SparkSession, output: str) -> DataFrame:
    """Each payment seen so far with each of its refunds; null refund columns where none has arrived."""
    rows = spark.read.parquet(output)
    payments = rows.filter(F.col("refund_id").isNull()).select(*PAYMENT_KEY).distinct().alias("p")
    pairs = rows.filter(F.col("refund_id").isNotNull()).alias("r")
    same = F.lit(True)
    for column in PAYMENT_KEY:
        same = same & F.col(f"p.{column}").eqNullSafe(F.col(f"r.{column}"))
    return payments.join(pairs, same, "left").select("p.*", *[f"r.{column}" for column in REFUND_COLUMNS])


def payment_refund_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream provider files and refund notices until both are taken in full; each paid payment with its refunds."""
    run = fresh_folder(spark, "payment-refunds")
    stored = lambda name: table_path(root, name) + "*"  # a stream takes a table kept in a single file only by a pattern
    start_payment_refunds(
        landed_files_stream(spark, stored("payment_files")),
        refund_notices_stream(spark, stored("payment_refunds")),
        f"{run}/rows",
        f"{run}/checkpoint",
    ).awaitTermination()
    return read_payment_refunds(spark, f"{run}/rows")
