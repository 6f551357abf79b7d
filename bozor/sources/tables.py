"""Raw tables kept as Parquet files, one per table, under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bozor.functions.schemas import RAW_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema, never an inferred one."""
    reader = spark.read
    schema = RAW_TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with the schema its files carry."""
    return spark.read.parquet(path)
