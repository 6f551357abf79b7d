"""Incremental silver payments: provider files become payment rows as they land.

The landed-file stream goes through the same name filter, parsing, amount
scaling and quarantine as the batch silver job. A file name is taken once:
``dropDuplicates("file_name")`` keeps one key per name in the checkpointed
state store, so a name that lands again later is skipped.

Each file turns into either its payment rows or one quarantine row, in a
single pass, and both go to Spark's Parquet file sink partitioned by ``kind``.
The file sink commits each micro-batch in its metadata log, so a restart from
the checkpoint neither loses nor repeats any file's rows, and no output is
ever deleted.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bozor.functions.expressions import wall_clock
from bozor.functions.schemas import PAYMENT_FILES, PAYMENT_OBJECT
from bozor.operators.cleaning import scale_minor_units, stamp_ingested
from bozor.plans.silver import PAYMENT_COLUMNS
from bozor.sources.payments import parse_documents, provider_landings

KIND = "kind"
PAYMENT = "payment"
QUARANTINE = "quarantine"
QUARANTINE_COLUMNS = ["file_id", "file_name", "landed_at", "body"]


def landed_files_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landing log: Parquet files of (file_id, file_name, landed_at, body) rows, oldest file first."""
    reader = spark.readStream.schema(PAYMENT_FILES).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def drop_folder_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the drop folder itself: each new file read whole, landed_at its modification time."""
    reader = spark.readStream.option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.text(path, wholetext=True)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def _payment_entry(obj) -> F.Column:
    return F.struct(
        F.lit(PAYMENT).alias(KIND),
        *[obj[name].alias(name) for name in PAYMENT_OBJECT.fieldNames()],
        *[F.lit(None).cast(PAYMENT_FILES[name].dataType).alias(name) for name in QUARANTINE_COLUMNS],
    )


def _quarantine_entry() -> F.Column:
    return F.struct(
        F.lit(QUARANTINE).alias(KIND),
        *[F.lit(None).cast(field.dataType).alias(field.name) for field in PAYMENT_OBJECT.fields],
        *[F.col(name) for name in QUARANTINE_COLUMNS],
    )


def incremental_rows(files: DataFrame, at: datetime | None = None) -> DataFrame:
    """Payment and quarantine rows of newly landed provider files (streaming or batch input).

    Output columns: ``kind`` plus the silver payment columns plus the
    quarantine columns (null on the rows of the other kind).
    """
    first_landing = provider_landings(files).dropDuplicates(["file_name"])
    parsed = parse_documents(first_landing)
    entries = F.when(F.col("readable"), F.transform("document", _payment_entry)).otherwise(
        F.array(_quarantine_entry())
    )
    rows = parsed.select(F.explode(entries).alias("e")).select("e.*")
    cleaned = scale_minor_units(rows).withColumn("paid_at", wall_clock("paid_at")).transform(stamp_ingested, at)
    return cleaned.select(KIND, *PAYMENT_COLUMNS, *QUARANTINE_COLUMNS)


def start_incremental_payments(
    files: DataFrame,
    output: str,
    checkpoint: str,
    at: datetime | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream; rows are appended under `output`, partitioned by kind.

    `available_now` processes everything landed so far in micro-batches and
    stops; otherwise the query runs every `processing_time`.
    """
    writer = (
        incremental_rows(files, at)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(KIND)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(output)


def read_incremental_payments(spark: SparkSession, output: str) -> DataFrame:
    """The silver payment rows written so far (committed micro-batches only)."""
    return spark.read.parquet(output).filter(F.col(KIND) == PAYMENT).select(*PAYMENT_COLUMNS)


def read_incremental_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """The quarantined provider files taken so far, bodies unchanged."""
    return spark.read.parquet(output).filter(F.col(KIND) == QUARANTINE).select(*QUARANTINE_COLUMNS)

