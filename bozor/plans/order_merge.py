"""Upsert of a new order extract into silver orders, by order_id.

Silver orders for upserts are partitioned by order block: order_id divided by
a block size. The block depends on the key alone, so every version of an
order lives in the same partition, and every block a merge touches receives
the extract's rows for its orders and is therefore replaced whole by Spark's
dynamic partition overwrite. Blocks the extract does not touch are neither
read nor written. Extracts of recent or recently changed orders touch few
blocks, since order ids grow over time.

Inside a touched block, every row of a re-extracted order_id is replaced by
the extract's (deduplicated) rows; other orders stay as they are. The merged
blocks are computed from the table being rewritten, so they are checkpointed
(Spark's reliable checkpoint in the cluster's checkpoint folder) before the
overwrite. The extract is cleaned once and checkpointed too.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bozor.plans.silver import ORDER_COLUMNS, clean_orders
from bozor.session import checkpoint_root, path_exists
from bozor.sources.store import read_table, write_table

BLOCK = "order_block"
DEFAULT_BLOCK_SIZE = 1_000_000


def with_order_block(silver_orders: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    return silver_orders.withColumn(BLOCK, F.floor(F.col("order_id") / F.lit(block_size)))


def write_partitioned_orders(
    raw: DataFrame, path: str, at: datetime | None = None, block_size: int = DEFAULT_BLOCK_SIZE
) -> None:
    """Write silver orders partitioned by order block, replacing the table."""
    write_table(with_order_block(clean_orders(raw, at), block_size), path, partition_by=[BLOCK])


def merge_orders(
    spark: SparkSession,
    path: str,
    raw_extract: DataFrame,
    at: datetime | None = None,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> list:
    """Upsert `raw_extract` into the block-partitioned silver orders at `path`; returns the rewritten blocks."""
    checkpoint_root(spark)
    incoming = with_order_block(clean_orders(raw_extract, at), block_size).select(*ORDER_COLUMNS, BLOCK).checkpoint()
    # No more than the table's partitions, which Spark lists on the driver in any case.
    blocks = [row[BLOCK] for row in incoming.select(BLOCK).distinct().collect()]
    if not path_exists(spark, path):
        write_table(incoming, path, partition_by=[BLOCK])
        return blocks
    in_blocks = F.col(BLOCK).isin([b for b in blocks if b is not None])
    if None in blocks:
        in_blocks = in_blocks | F.col(BLOCK).isNull()
    existing = read_table(spark, path).filter(in_blocks)
    kept = existing.join(incoming.select("order_id").distinct(), "order_id", "left_anti")
    merged = kept.select(*ORDER_COLUMNS, BLOCK).unionByName(incoming).checkpoint()
    write_table(merged, path, partition_by=[BLOCK], options={"partitionOverwriteMode": "dynamic"})
    return blocks


def read_orders(spark: SparkSession, path: str) -> DataFrame:
    """The silver orders columns of a block-partitioned table."""
    return read_table(spark, path).select(*ORDER_COLUMNS)
