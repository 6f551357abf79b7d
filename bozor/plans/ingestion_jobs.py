"""Runnable ingestion jobs: extracts, landings and bronze checks.

Every function takes ``(spark, root)``, where `root` holds the raw tables as
``<name>.parquet`` and stands for the shop's operational database and drop
folders. Outputs go to a fresh folder under the lake root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bozor.functions import rules
from bozor.functions.schemas import RAW_ORDERS, RAW_TABLES
from bozor.session import fresh_folder, lake_root
from bozor.sources.extracts import (
    TableReader,
    extract_file_name,
    extract_tables,
    land_by_manifest,
    parquet_tables,
)
from bozor.sources.jsonl import CORRUPT_COLUMN, scan_json_inferred, scan_jsonl, schema_table, write_jsonl
from bozor.sources.landing import land_by_prefix, land_csv, read_csv_text, read_landed_drops
from bozor.sources.tables import read_raw

# Operational tables of the shop database and the raw files that hold them.
SHOP_TABLES: dict[str, str] = {
    "customers": "raw_customers",
    "products": "raw_products",
    "orders": "raw_orders",
    "order_items": "raw_order_items",
}


def shop_database(spark: SparkSession, root: str) -> TableReader:
    """The operational tables, read from their Parquet seed files."""
    return parquet_tables(spark, root, SHOP_TABLES)


def extract_source_tables(spark: SparkSession, root: str, mode: str = "overwrite") -> DataFrame:
    """Extract the allow-listed shop tables in full, one JSON-lines dataset each; rows per table."""
    destination = fresh_folder(spark, "extracts")
    results = extract_tables(shop_database(spark, root), SHOP_TABLES, destination, rules.EXTRACT_ALLOW_LIST, mode)
    return spark.createDataFrame([(r.table, r.rows) for r in results], "table_name string, rows bigint")


def write_jsonl_extract(spark: SparkSession, root: str, mode: str = "overwrite") -> DataFrame:
    """Write the order extract as JSON lines and read it back with the declared schema."""
    path = fresh_folder(spark, "extracts") + "/" + extract_file_name("orders")
    write_jsonl(read_raw(spark, root, "raw_orders"), path, mode)
    return scan_jsonl(spark, path, RAW_ORDERS)


def scan_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read an order extract with the declared schema, keeping broken lines' text."""
    return scan_jsonl(spark, path, RAW_ORDERS, corrupt_column=CORRUPT_COLUMN)


def infer_extract_schema(spark: SparkSession, root: str) -> DataFrame:
    """Write the order extract as JSON lines, infer its schema from every line and list it."""
    path = fresh_folder(spark, "extracts") + "/" + extract_file_name("orders")
    write_jsonl(read_raw(spark, root, "raw_orders"), path)
    return schema_table(spark, scan_json_inferred(spark, path).schema)


def land_extracts_by_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Extract the shop tables, then land each listed extract in its bronze folder; lines per route."""
    run = fresh_folder(spark, "landing")
    extract_tables(shop_database(spark, root), SHOP_TABLES, f"{run}/extracts")
    results = land_by_manifest(spark, f"{run}/extracts", f"{run}/bronze", rules.EXTRACT_MANIFEST)
    return spark.createDataFrame(
        [(r.source_name, r.destination, r.lines) for r in results], "source_name string, destination string, lines bigint"
    )


def land_payment_drops_by_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Route the drop folder's files by name prefix into bronze; one row per stored file."""
    folders = land_by_prefix(read_raw(spark, root, "payment_files"), f"{lake_root(spark)}/bronze")
    landed = read_landed_drops(spark, folders)
    return landed.select(
        "route", "file_name", "landed_at", F.octet_length("body").cast(T.LongType()).alias("bytes")
    )


def land_ad_report_csv(spark: SparkSession, root: str) -> DataFrame:
    """Land the ad report as CSV with a header under bronze ``ads/`` and read it back as text."""
    path = land_csv(read_raw(spark, root, "ad_stats"), fresh_folder(spark, "bronze"))
    return read_csv_text(spark, path)


def extract_row_report(spark: SparkSession, read: TableReader, tables: dict[str, str], destination: str) -> DataFrame:
    """Per table: rows in the source and rows in its bronze extract, counted by Spark."""
    frames = []
    for table in tables:
        source = read(table).agg(F.count(F.lit(1)).alias("source_rows"))
        bronze_path = f"{destination.rstrip('/')}/{extract_file_name(table)}"
        schema = RAW_TABLES[tables[table]]
        bronze = scan_jsonl(spark, bronze_path, schema).agg(F.count(F.lit(1)).alias("bronze_rows"))
        frames.append(
            source.select(F.lit(table).alias("table_name"), "source_rows").join(
                bronze.select(F.lit(table).alias("table_name"), "bronze_rows"), "table_name"
            )
        )
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    return union
