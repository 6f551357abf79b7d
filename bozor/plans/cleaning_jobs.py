"""Runnable cleaning jobs over a folder of raw tables.

Every function here takes ``(spark, root)``, where `root` is the folder that
holds the raw tables as ``<name>.parquet``, and returns a DataFrame. A silver job
replaces its table under ``silver`` in the lake root (see ``bozor.session``) and
returns what it stored, read back from storage.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bozor.functions import rules
from bozor.operators.cleaning import (
    canonicalize,
    dedup_exact,
    flag_below_floor,
    flagged_rows,
    lookup_table,
    matches_city,
    normalize_to_utc,
    repair_flagged_price,
    scale_minor_units,
    stamp_ingested,
    union_feeds,
)
from bozor.plans import silver
from bozor.plans.staging import STAGING_MODELS, publish_views, view_row_counts
from bozor.session import fresh_folder, lake_root, run_started_at
from bozor.sources.payments import feed_frames, provider_payments
from bozor.sources.landing import land_csv, read_csv_text
from bozor.sources.store import read_table, scan_table_path, write_table
from bozor.sources.tables import read_raw


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_raw(spark, root, name)


# ---------------------------------------------------------------------------
# Silver tables
# ---------------------------------------------------------------------------


def _silver_job(spark: SparkSession, root: str, table: str, at: datetime | None) -> DataFrame:
    """Replace one silver table in its lasting place, store the row counts of the run beside it and return the stored rows."""
    base = f"{lake_root(spark)}/silver"
    report = build_silver(spark, root, base, [table], at)[table]
    write_table(silver.stage_counts_frame(spark, [report]).coalesce(1), f"{base}/row_counts/{table}")
    return read_table(spark, report.path)


def stored_row_counts(spark: SparkSession, table: str) -> DataFrame:
    """(job, stage, rows) of the run that last wrote this silver table: rows read, after each step and written."""
    return read_table(spark, f"{lake_root(spark)}/silver/row_counts/{table}")


def silver_orders(spark: SparkSession, root: str, at: datetime | None = None) -> DataFrame:
    """Replace silver orders and return the stored rows."""
    return _silver_job(spark, root, "orders", at)


def silver_customers(spark: SparkSession, root: str, at: datetime | None = None) -> DataFrame:
    """Replace silver customers and return the stored rows."""
    return _silver_job(spark, root, "customers", at)


def silver_products(spark: SparkSession, root: str, at: datetime | None = None) -> DataFrame:
    """Replace silver products and return the stored rows."""
    return _silver_job(spark, root, "products", at)


def silver_payments(spark: SparkSession, root: str, at: datetime | None = None) -> DataFrame:
    """Replace silver payments and the list of unreadable files, and return the stored payment rows."""
    return _silver_job(spark, root, "payments", at)


def silver_order_items(spark: SparkSession, root: str, at: datetime | None = None) -> DataFrame:
    """Replace silver order lines and return the stored rows."""
    return _silver_job(spark, root, "order_items", at)


def landed_ad_report(spark: SparkSession, root: str) -> DataFrame:
    """Land the exported ad report as CSV in bronze and read it back as text with its header."""
    return read_csv_text(spark, land_csv(_raw(spark, root, "ad_stats"), f"{lake_root(spark)}/bronze"))


def silver_ad_stats(spark: SparkSession, root: str, at: datetime | None = None) -> DataFrame:
    """Land the ad report as CSV, type it into silver ad stats, replacing these, and return the stored rows."""
    return _silver_job(spark, root, "ad_stats", at)


def silver_stage_row_counts(spark: SparkSession, root: str, at: datetime | None = None) -> DataFrame:
    """Stage row counts of the customers, orders, products and payments jobs, from the writing run."""
    reports = build_silver(spark, root, fresh_folder(spark, "silver"), ["customers", "orders", "products", "payments"], at)
    return silver.stage_counts_frame(spark, reports.values())


def payment_feed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Payment objects per provider feed, plus a total row with a null feed."""
    objects = provider_payments(_raw(spark, root, "payment_files"))
    feeds = spark.createDataFrame([(feed,) for feed in rules.PAYMENT_FEEDS], "feed string")
    per_feed = objects.groupBy("feed").agg(F.count(F.lit(1)).alias("rows"))
    complete = feeds.join(per_feed, "feed", "left").select("feed", F.coalesce("rows", F.lit(0)).alias("rows"))
    total = complete.agg(F.sum("rows").alias("rows")).select(F.lit(None).cast(T.StringType()).alias("feed"), "rows")
    return complete.unionByName(total).select("feed", F.col("rows").cast(T.LongType()).alias("rows"))


# ---------------------------------------------------------------------------
# Single operators over the raw tables
# ---------------------------------------------------------------------------


def dedup_exact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rows of the order extract over all nine columns."""
    return dedup_exact(_raw(spark, root, "raw_orders"))


def canonicalize_city(spark: SparkSession, root: str) -> DataFrame:
    """Every customer row (duplicates included) with its matched spelling and canonical city."""
    return canonicalize(_raw(spark, root, "raw_customers"), lookup_table(spark))


def unmatched_city_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customer rows whose city is none of the lookup spellings."""
    customers = dedup_exact(_raw(spark, root, "raw_customers"))
    return customers.filter(~matches_city("city"))


def unmatched_city_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct customer rows the city lookup misses, and all distinct rows."""
    customers = dedup_exact(_raw(spark, root, "raw_customers"))
    return customers.agg(
        F.count_if(~matches_city("city")).alias("unmatched_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def normalize_order_time_utc(spark: SparkSession, root: str) -> DataFrame:
    """Every order row with its UTC order time."""
    orders = _raw(spark, root, "raw_orders").select("order_id", "ordered_at", "tz_label")
    return normalize_to_utc(orders)


def stamp_ingested_at(spark: SparkSession, root: str, at: datetime | None = None) -> DataFrame:
    """Every product row with one load time stamp."""
    return stamp_ingested(_raw(spark, root, "raw_products"), at or run_started_at())


def flag_price_below_floor(spark: SparkSession, root: str) -> DataFrame:
    """Every product row with the USD-price flag."""
    products = _raw(spark, root, "raw_products").select("product_id", "category", "price_listed")
    return flag_below_floor(products)


def repair_flagged_price_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every product row with the flag and the repaired UZS price."""
    products = _raw(spark, root, "raw_products").select("product_id", "category", "price_listed")
    flagged = flag_below_floor(products).transform(repair_flagged_price)
    return flagged.select("product_id", "price_listed", "is_usd_error_detected", "price_uzs_clean")


def flagged_price_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct product rows flagged as USD price errors, with the repaired price."""
    products = dedup_exact(_raw(spark, root, "raw_products"))
    flagged = flagged_rows(flag_below_floor(products)).transform(repair_flagged_price)
    return flagged.drop("is_usd_error_detected")


def usd_price_error_count(spark: SparkSession, root: str) -> DataFrame:
    """Flagged distinct product rows, all distinct rows and the flagged share."""
    products = flag_below_floor(dedup_exact(_raw(spark, root, "raw_products")))
    counts = products.agg(
        F.count_if("is_usd_error_detected").alias("flagged_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )
    share = F.try_divide(F.col("flagged_rows").cast(T.DoubleType()), F.col("total_rows").cast(T.DoubleType()))
    return counts.withColumn("flagged_share", F.when(F.col("total_rows") > 0, share))


def scale_minor_units_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every provider payment object with its amount in UZS."""
    objects = provider_payments(_raw(spark, root, "payment_files"))
    return scale_minor_units(objects).select("payment_id", "source", "amount", "amount_uzs")


def union_payment_feeds(spark: SparkSession, root: str) -> DataFrame:
    """The payme and click feeds combined by column name, repeats kept."""
    objects = provider_payments(_raw(spark, root, "payment_files"))
    return union_feeds(*feed_frames(objects))


# ---------------------------------------------------------------------------
# Staging views, the silver store and the full refresh
# ---------------------------------------------------------------------------


def _raw_input(name: str):
    return lambda spark, root: _raw(spark, root, name)


_SILVER_WRITERS = {
    "customers": (_raw_input("raw_customers"), silver.write_silver_customers),
    "orders": (_raw_input("raw_orders"), silver.write_silver_orders),
    "products": (_raw_input("raw_products"), silver.write_silver_products),
    "payments": (_raw_input("payment_files"), silver.write_silver_payments),
    "order_items": (_raw_input("raw_order_items"), silver.write_silver_order_items),
    "ad_stats": (landed_ad_report, silver.write_silver_ad_stats),
}


def build_silver(
    spark: SparkSession,
    root: str,
    base: str,
    tables: list[str] | None = None,
    at: datetime | None = None,
    format: str = "parquet",
    parallel: bool = True,
    landed: Mapping[str, DataFrame] | None = None,
) -> dict[str, silver.JobReport]:
    """Write the chosen silver tables under `base`, all stamped with the same `at`.

    `landed` gives the inputs by silver table name; without it, the raw tables under `root` are read.

    The tables do not depend on each other, so their jobs are submitted
    together from a thread pool and Spark runs them side by side; a small
    table's job no longer leaves the cluster idle while it finishes.
    """
    at = at or run_started_at()
    chosen = tables or list(_SILVER_WRITERS)

    def build(table: str) -> silver.JobReport:
        read_input, writer = _SILVER_WRITERS[table]
        beside = {"quarantine_path": f"{base}/payments-quarantine"} if table == "payments" else {}
        source = landed[table] if landed else read_input(spark, root)
        return writer(source, f"{base}/{table}", at, format, **beside)

    if not parallel or len(chosen) == 1:
        return {table: build(table) for table in chosen}
    with ThreadPoolExecutor(max_workers=len(chosen)) as pool:
        futures = {table: pool.submit(build, table) for table in chosen}
        return {table: future.result() for table, future in futures.items()}


def _staging_view(spark: SparkSession, root: str, model: str, at: datetime | None) -> DataFrame:
    table, _ = STAGING_MODELS[model]
    base = fresh_folder(spark, "silver")
    reports = build_silver(spark, root, base, [table], at)
    publish_views(spark, {table: reports[table].path}, [model])
    return spark.table(model)


def stg_customers(spark: SparkSession, root: str, at: datetime | None = None) -> DataFrame:
    return _staging_view(spark, root, "stg_customers", at)


def stg_orders(spark: SparkSession, root: str, at: datetime | None = None) -> DataFrame:
    return _staging_view(spark, root, "stg_orders", at)


def stg_payments(spark: SparkSession, root: str, at: datetime | None = None) -> DataFrame:
    return _staging_view(spark, root, "stg_payments", at)


def stg_products(spark: SparkSession, root: str, at: datetime | None = None) -> DataFrame:
    return _staging_view(spark, root, "stg_products", at)


def publish_staging_views(
    spark: SparkSession, root: str, select: list[str] | None = None, at: datetime | None = None
) -> DataFrame:
    """Write the silver tables behind the selected views (default all), publish them and count each view's rows."""
    models = list(STAGING_MODELS) if select is None else list(select)
    tables = [STAGING_MODELS[model][0] for model in models]
    base = fresh_folder(spark, "silver")
    reports = build_silver(spark, root, base, tables, at)
    views = publish_views(spark, {name: report.path for name, report in reports.items()}, models)
    return view_row_counts(spark, views)


def write_silver_table(
    spark: SparkSession, root: str, format: str = "parquet", at: datetime | None = None, path: str | None = None
) -> DataFrame:
    """Write silver orders twice to one path and return what the path then holds."""
    at = at or run_started_at()
    path = path or fresh_folder(spark, "silver/orders")
    cleaned = silver.clean_orders(_raw(spark, root, "raw_orders"), at)
    write_table(cleaned, path, format)
    write_table(cleaned, path, format)
    return read_table(spark, path, format)


def scan_silver_by_path(
    spark: SparkSession, root: str, format: str = "parquet", at: datetime | None = None, path: str | None = None
) -> DataFrame:
    """Store silver products, then query them in SQL by format and path alone."""
    path = path or fresh_folder(spark, "silver/products")
    silver.write_silver_products(_raw(spark, root, "raw_products"), path, at or run_started_at(), format)
    return scan_table_path(spark, path, format, "product_id, is_usd_error_detected, price_uzs_clean")
