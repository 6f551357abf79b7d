"""Staging views: a fixed column list over each stored silver table, for SQL users.

A view is SQL over the table's path, so it reads the stored files at query
time and a later rewrite of silver shows through without republishing.
Nothing is cast or filtered; Spark prunes the scan to the selected columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STAGING_MODELS: dict[str, tuple[str, list[str]]] = {
    "stg_customers": (
        "customers",
        ["customer_id", "email", "city", "city_canonical", "registered_at", "is_guest", "silver_ingested_at"],
    ),
    "stg_orders": (
        "orders",
        [
            "order_id", "customer_id", "status", "payment_method", "ordered_at", "ordered_at_utc", "tz_label",
            "shipped_at", "delivered_at", "total_uzs", "silver_ingested_at",
        ],
    ),
    "stg_payments": (
        "payments",
        ["payment_id", "order_id", "amount", "amount_uzs", "currency", "status", "source", "paid_at", "silver_ingested_at"],
    ),
    "stg_products": (
        "products",
        [
            "product_id", "name", "category", "price_listed", "price_uzs_clean", "is_usd_error_detected", "stock",
            "is_active", "silver_ingested_at",
        ],
    ),
}


def staging_select(silver: DataFrame, model: str) -> DataFrame:
    """The staging model's columns, in order, from a silver DataFrame."""
    _, columns = STAGING_MODELS[model]
    return silver.select(*columns)


def stg_customers(silver: DataFrame) -> DataFrame:
    return staging_select(silver, "stg_customers")


def stg_orders(silver: DataFrame) -> DataFrame:
    return staging_select(silver, "stg_orders")


def stg_payments(silver: DataFrame) -> DataFrame:
    return staging_select(silver, "stg_payments")


def stg_products(silver: DataFrame) -> DataFrame:
    return staging_select(silver, "stg_products")


def view_sql(model: str, path: str, format: str = "parquet") -> str:
    if "`" in path:
        raise ValueError("a table path may not contain a backtick")
    _, columns = STAGING_MODELS[model]
    return f"CREATE OR REPLACE TEMP VIEW {model} AS SELECT {', '.join(columns)} FROM {format}.`{path}`"


def publish_views(
    spark: SparkSession,
    silver_paths: Mapping[str, str],
    select: Iterable[str] | None = None,
    format: str = "parquet",
) -> list[str]:
    """Create or replace the staging views (all, or those named in `select`).

    `silver_paths` maps a silver table name (customers, orders, payments,
    products) to its stored path. Returns the published view names.
    """
    chosen = list(STAGING_MODELS) if select is None else list(select)
    unknown = [name for name in chosen if name not in STAGING_MODELS]
    if unknown:
        raise ValueError(f"unknown staging models: {unknown}")
    for model in chosen:
        table, _ = STAGING_MODELS[model]
        spark.sql(view_sql(model, silver_paths[table], format))
    return chosen


def view_row_counts(spark: SparkSession, views: Iterable[str]) -> DataFrame:
    """One row per view with the number of rows it returns (an empty view gives 0)."""
    frames = [
        spark.table(view).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(view).alias("view_name"), "rows")
        for view in views
    ]
    if not frames:
        return spark.createDataFrame([], "view_name string, rows bigint")
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    return union
