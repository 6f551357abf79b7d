"""Running totals over groups of any size.

A plain window would sort a whole group in one task. Here each group is cut into
chunks by a hash of the order columns; rows are summed within a chunk, and only
the chunk totals, one row for each, are summed over the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bozor.llm.scratch import Scratch

CHUNK_ROWS = 2_000


def running_total(
    df: DataFrame, keys: list[str], order: list[str], value, name: str, rows: int | None = None
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows that come before this one in its group.

    Rows follow each other by chunk, then by the ``order`` columns. Rows that
    agree in all of these are alike, so a rerun gives the same table. ``rows``
    is the row count, counted here when the caller does not know it.
    """
    rows = df.count() if rows is None else rows
    chunks = max(1, -(-rows // CHUNK_ROWS))
    held = df.withColumns({"_chunk": F.pmod(F.xxhash64(F.lit(7), *order), F.lit(chunks)), "_value": value.cast("long")})
    within = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    totals = held.groupBy(*keys, "_chunk").agg(F.sum("_value").alias("_total"))
    over = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_chunk").alias("_at"),
                           F.coalesce(F.sum("_total").over(over), F.lit(0)).alias("_start"))
    same = F.col("_chunk") == F.col("_at")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    return (
        held.withColumn("_sum", F.coalesce(F.sum("_value").over(before), F.lit(0)))
        .join(starts, same)
        .withColumn(name, F.col("_start") + F.col("_sum"))
        .drop("_chunk", "_value", "_sum", "_at", "_start", *[f"_k{i}" for i in range(len(keys))])
    )


def numbered_in_order(df: DataFrame, group: str, order: list[str], scratch: Scratch, name: str, total: str) -> DataFrame:
    """Add ``name``, a row's place from 0 in its group by the ``order`` columns (nulls first), and ``total``, the group's rows.

    Rows are sorted by ranges that split groups of any size. Each range counts
    its rows once; only these counts, one for each range and group, are summed
    over a group. Of rows alike in all these columns, any may come first.
    """
    ties = df.withColumn("_tie", F.monotonically_increasing_id())
    keys = [group, *order, "_tie"]
    placed = ties.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_tie")
    stored = scratch.keep(placed.withColumn("_at", F.monotonically_increasing_id()), "sorted")
    # The number that Spark gives each row holds the row's partition in its upper bits.
    ranged = stored.withColumn("_range", F.shiftright("_at", 33))
    counts = ranged.groupBy(group, "_range").agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col(group).alias("_group"), F.col("_range").alias("_of"), "_first",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
        F.sum("_rows").over(Window.partitionBy(group)).alias(total),
    )
    same = ranged[group].eqNullSafe(starts["_group"]) & (ranged["_range"] == starts["_of"])
    placed = ranged.join(starts, same).withColumn(name, F.col("_at") - F.col("_first") + F.col("_start"))
    return placed.drop("_at", "_range", "_group", "_of", "_first", "_start")
