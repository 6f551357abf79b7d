"""The operational database over JDBC: bulk loads and parallel extracts.

Loads insert in batches through each partition's own connection; extracts
split a table into key ranges (bounds from one min/max query) so that
executors read it in parallel rather than row by row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_load(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
    max_connections: int | None = None,
) -> None:
    """Replace a database table with the DataFrame's rows, inserting in batches; no index column."""
    if max_connections:
        df = df.coalesce(max_connections)
    writer = df.write.mode("overwrite").option("batchsize", batch_size).option("truncate", "false")
    writer.jdbc(url, table, properties=dict(properties or {}))


def jdbc_extract(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a whole table; with `partition_column`, in `num_partitions` parallel key ranges."""
    props = dict(properties or {})
    if not partition_column:
        return spark.read.jdbc(url, table, properties=props)
    bounds_query = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) bounds"
    bounds = spark.read.jdbc(url, bounds_query, properties=props).first()
    if bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions,
        properties=props,
    )


def jdbc_tables(
    spark: SparkSession,
    url: str,
    keys: Mapping[str, str],
    schema_name: str = "public",
    properties: Mapping[str, str] | None = None,
    num_partitions: int = 8,
):
    """A table reader for ``bozor.sources.extracts.extract_tables`` over a JDBC database.

    `keys` gives each table's numeric key used to split its extract into ranges.
    """

    def read(table: str) -> DataFrame:
        return jdbc_extract(spark, url, f"{schema_name}.{table}", keys.get(table), num_partitions, properties)

    return read
