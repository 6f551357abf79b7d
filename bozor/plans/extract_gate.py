"""Acceptance of daily shop extracts: silver is replaced only from an extract that holds what the last good one held.

An extract that was cut short looks like any other, only smaller. So each new
one is stored first and its keys are compared with those of the last accepted
extract of its table. If too many are gone it stays where it was stored, for
follow-up, and silver keeps what it has.

Under the home folder lie ``extracts/<table>/<day>``, ``silver/<table>`` and
``verdicts/<day>``. A day's verdicts are written last. A run that stopped
before that has decided nothing, and running the day again starts it over.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bozor.plans import silver
from bozor.session import finished_folders
from bozor.sources.store import read_table, write_table

#: For each table the key that an extract may not lose, and the job that builds its silver.
GUARDED: dict[str, tuple[str, Callable[[DataFrame, str], silver.JobReport]]] = {
    "customers": ("customer_id", silver.write_silver_customers),
    "products": ("product_id", silver.write_silver_products),
    "orders": ("order_id", silver.write_silver_orders),
    "order_items": ("order_id", silver.write_silver_order_items),
}
VERDICT = (
    "day date, table_name string, rows bigint, keys bigint, lost_keys bigint, accepted boolean, silver_rows bigint, path string"
)


def extract_verdicts(spark: SparkSession, home: str) -> DataFrame:
    """What was decided on each day for each table, with the place of the extract."""
    days = finished_folders(spark, f"{home}/verdicts/*")
    if not days:
        return spark.createDataFrame([], VERDICT)
    return spark.read.schema(VERDICT).parquet(*[f"{home}/verdicts/{day}" for day in days])


def rejected_extracts(spark: SparkSession, home: str) -> DataFrame:
    """The extracts set aside: day, table, keys lost and where the rows are."""
    return extract_verdicts(spark, home).filter(~F.col("accepted")).select("day", "table_name", "keys", "lost_keys", "path")


def compare_keys(extract: DataFrame, accepted: DataFrame, key: str) -> tuple[int, int, int, int]:
    """(rows, keys, keys of the accepted extract, those of them that are lost), from one pass over both.

    Rows are counted per key before the shuffle, so a key that holds many rows is no burden.
    """
    count = lambda df, new, old: df.select(F.col(key).alias("key"), F.lit(new).alias("new"), F.lit(old).alias("old"))
    per_key = count(extract, 1, 0).unionAll(count(accepted, 0, 1)).groupBy("key").agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    known = F.col("key").isNotNull()
    found = per_key.agg(
        F.coalesce(F.sum("new"), F.lit(0)),
        F.count_if(known & (F.col("new") > 0)),
        F.count_if(known & (F.col("old") > 0)),
        F.count_if(known & (F.col("old") > 0) & (F.col("new") == 0)),
    )
    return tuple(found.first())


def take_extracts(
    spark: SparkSession, home: str, day: date, extracts: Mapping[str, DataFrame], lost_percent: int = 5
) -> DataFrame:
    """Store the extracts of one day, replace the silver of those accepted, and return the day's verdicts.

    An extract is accepted if at most `lost_percent` of the keys in the last
    accepted one are missing. The first of a table is always accepted. Tables
    are judged on their own; new keys and repeated rows count for nothing.
    """
    before = extract_verdicts(spark, home).filter(F.col("day") < F.lit(day))
    good = before.filter("accepted").groupBy("table_name").agg(F.max_by(F.struct("path", "silver_rows"), "day").alias("last"))
    last = {row.table_name: row.last for row in good.collect()}  # a row for each table

    def take(table: str) -> tuple:
        key, build = GUARDED[table]
        path = f"{home}/extracts/{table}/{day.isoformat()}"
        write_table(extracts[table], path)
        stored, held = read_table(spark, path), last.get(table)
        rows, keys, held_keys, lost = compare_keys(stored, read_table(spark, held.path) if held else stored.limit(0), key)
        accepted = lost * 100 <= held_keys * lost_percent
        silver_rows = build(stored, f"{home}/silver/{table}").stages["written"] if accepted else held.silver_rows
        return day, table, rows, keys, lost, accepted, silver_rows, path

    with ThreadPoolExecutor(max_workers=len(GUARDED)) as pool:
        verdicts = spark.createDataFrame(list(pool.map(take, extracts)), VERDICT)
    write_table(verdicts.coalesce(1), f"{home}/verdicts/{day.isoformat()}")
    return verdicts
