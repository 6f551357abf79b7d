"""A dated history of product rows across daily full extracts.

Each extract replaces the last one, so what a product looked like earlier is
lost unless it is kept. The history is stored in one folder per extract day:
the rows that the extract holds (with the day since which they are valid) and
the rows that it no longer holds, which that day closed. A day's folder is
written in one job and never changed by later days, so applying the newest
extract again gives the same folder, and a run that stops half-way leaves the
history as it was on the day before.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bozor.functions.schemas import RAW_PRODUCTS
from bozor.session import finished_folders
from bozor.sources.store import write_table

STORED = "valid_from date, is_open boolean, extract_day date"


def extract_days(spark: SparkSession, path: str) -> list[date]:
    """The days whose extracts the history at `path` has taken in, oldest first."""
    names = finished_folders(spark, f"{path}/extract_day=*")
    return sorted(date.fromisoformat(name.partition("=")[2]) for name in names)


def _stored(spark: SparkSession, path: str, days: list[date]) -> DataFrame:
    """Stored rows of the given days; other days' folders are not read."""
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in RAW_PRODUCTS)}, {STORED}"
    if not days:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/extract_day={day}" for day in days]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def apply_extract(spark: SparkSession, path: str, extract: DataFrame, day: date) -> None:
    """Bring the history at `path` up to `day`, whose full extract is `extract`.

    Rows are compared over all columns, nulls equal; repeats count once. Only
    the rows valid on the day before are read, so the cost of a day doesn't
    grow with the length of the history.
    """
    days = extract_days(spark, path)
    if days and day < days[-1]:
        raise ValueError(f"the history already holds {days[-1]}; an extract of {day} comes too late")
    columns = RAW_PRODUCTS.names
    before = [d for d in days if d < day][-1:]
    known = _stored(spark, path, before).filter("is_open").select(*columns, "valid_from", F.lit(False).alias("held"))
    now = extract.select(*columns, F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("held"))
    rows = known.union(now).groupBy(*columns).agg(
        F.coalesce(F.max("valid_from"), F.lit(day)).alias("valid_from"), F.max("held").alias("is_open")
    )
    write_table(rows, f"{path}/extract_day={day}", partition_by=["is_open"])


def product_history(spark: SparkSession, path: str) -> DataFrame:
    """Every product row with the days from which (and before which) it was valid; valid_to is null while it still is."""
    days = extract_days(spark, path)
    rows = _stored(spark, path, days).filter(~F.col("is_open") | (F.col("extract_day") == F.lit(days[-1] if days else None)))
    return rows.select(
        *RAW_PRODUCTS.names, "valid_from", F.when(~F.col("is_open"), F.col("extract_day")).alias("valid_to")
    )
