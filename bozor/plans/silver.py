"""The silver jobs: raw extracts in, cleaned tables out.

Each job has a pure ``clean_*`` function (raw DataFrame -> silver DataFrame)
and a ``write_*`` function that stores it and reports its stage row counts.
Counts are taken with ``DataFrame.observe`` and filled by the single write
action, so the input is scanned once per job rather than once per count.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bozor.functions import rules
from bozor.functions.expressions import double_text, integer_text, iso_date, money_text, wall_clock
from bozor.operators.cleaning import (
    canonicalize,
    dedup_exact,
    flag_below_floor,
    lookup_table,
    normalize_to_utc,
    parse_wall_clocks,
    repair_flagged_price,
    scale_minor_units,
    stamp_ingested,
)
from bozor.sources.payments import OBJECT_COLUMNS, provider_payments, quarantined_landings
from bozor.sources.store import write_table

ORDER_COLUMNS = [
    "order_id", "customer_id", "status", "payment_method", "ordered_at", "tz_label",
    "shipped_at", "delivered_at", "total_uzs", "ordered_at_utc", "silver_ingested_at",
]
CUSTOMER_COLUMNS = [
    "customer_id", "email", "city", "registered_at", "is_guest", "city_variant", "city_canonical",
    "silver_ingested_at",
]
PRODUCT_COLUMNS = [
    "product_id", "name", "category", "price_listed", "stock", "is_active", "is_usd_error_detected",
    "price_uzs_clean", "silver_ingested_at",
]
PAYMENT_COLUMNS = [
    "payment_id", "order_id", "amount", "amount_uzs", "currency", "status", "source", "paid_at",
    "silver_ingested_at",
]
ORDER_ITEM_COLUMNS = [
    "order_id", "line_no", "product_id", "quantity", "unit_price_uzs", "line_total_uzs", "silver_ingested_at",
]
AD_STAT_COLUMNS = [
    "report_day", "campaign", "ad_group", "device", "impressions", "clicks", "cost_uzs", "conversions",
    "currency", "silver_ingested_at",
]


# ---------------------------------------------------------------------------
# Pure transformations
# ---------------------------------------------------------------------------


def clean_orders(
    raw: DataFrame,
    at: datetime | None = None,
    zones: Iterable[str] = rules.CONVERTED_ZONES,
    cluster_by: list[str] | None = None,
) -> DataFrame:
    """Drop exact duplicates, type the three times, add the UTC order time and the load stamp.

    `cluster_by` (for example ``["order_id"]``) partitions the result by
    those columns for per-order steps that follow (see ``dedup_exact``).
    """
    return type_orders(dedup_exact(raw, cluster_by), at, zones)


def type_orders(
    rows: DataFrame, at: datetime | None = None, zones: Iterable[str] = rules.CONVERTED_ZONES
) -> DataFrame:
    """Silver order columns of every row given, repeated rows included.

    Enough for reports that take a maximum, a minimum or a set per order, which
    repeats can't change: they then aggregate before their first shuffle.
    """
    return (
        rows.transform(parse_wall_clocks, ["ordered_at", "shipped_at", "delivered_at"])
        .transform(normalize_to_utc, "ordered_at", "tz_label", zones)
        .transform(stamp_ingested, at)
        .select(*ORDER_COLUMNS)
    )


def clean_customers(
    raw: DataFrame,
    at: datetime | None = None,
    spellings: Mapping[str, Iterable[str]] | None = None,
    cluster_by: list[str] | None = None,
) -> DataFrame:
    """Drop exact duplicates, type the registration time, map the city spelling, stamp the load."""
    return type_customers(dedup_exact(raw, cluster_by), at, spellings)


def type_customers(
    rows: DataFrame, at: datetime | None = None, spellings: Mapping[str, Iterable[str]] | None = None
) -> DataFrame:
    """Silver customer columns of every row given, repeated rows included (see ``type_orders``)."""
    lookup = lookup_table(rows.sparkSession, spellings)
    return (
        rows.transform(parse_wall_clocks, ["registered_at"])
        .transform(canonicalize, lookup, "city")
        .transform(stamp_ingested, at)
        .select(*CUSTOMER_COLUMNS)
    )


def clean_products(
    raw: DataFrame,
    at: datetime | None = None,
    floors: Mapping[str, Decimal | int | float] | None = None,
    rate: Decimal | int = rules.USD_TO_UZS_RATE,
) -> DataFrame:
    """Drop exact duplicates, flag prices below their category floor, repair them, stamp the load."""
    return (
        raw.transform(dedup_exact)
        .transform(flag_below_floor, "category", "price_listed", floors)
        .transform(repair_flagged_price, "price_listed", "is_usd_error_detected", rate)
        .transform(stamp_ingested, at)
        .select(*PRODUCT_COLUMNS)
    )


def clean_payment_objects(objects: DataFrame, at: datetime | None = None) -> DataFrame:
    """Scale minor units, type the provider time (no shift), stamp the load. No deduplication."""
    return (
        objects.transform(scale_minor_units)
        .withColumn("paid_at", wall_clock("paid_at"))
        .transform(stamp_ingested, at)
        .select(*PAYMENT_COLUMNS)
    )


def clean_payments(files: DataFrame, at: datetime | None = None) -> DataFrame:
    """Silver payments from the drop-folder table: both feeds, every object, amounts in UZS."""
    return clean_payment_objects(provider_payments(files), at)


def clean_order_items(raw: DataFrame, at: datetime | None = None) -> DataFrame:
    """Drop exact duplicate order lines and stamp the load; nothing else is repaired."""
    return raw.transform(dedup_exact).transform(stamp_ingested, at).select(*ORDER_ITEM_COLUMNS)


def type_ad_report(raw: DataFrame, at: datetime | None = None) -> DataFrame:
    """Drop the report's summary lines and type its text columns; bad values give null."""
    body = raw.filter(~F.coalesce(F.col("report_day").startswith("Total:"), F.lit(False)))
    typed = body.select(
        iso_date("report_day").alias("report_day"),
        "campaign",
        "ad_group",
        "device",
        integer_text("impressions").alias("impressions"),
        integer_text("clicks").alias("clicks"),
        money_text("cost").alias("cost_uzs"),
        double_text("conversions").alias("conversions"),
        "currency",
    )
    return typed.transform(stamp_ingested, at).select(*AD_STAT_COLUMNS)


# ---------------------------------------------------------------------------
# Writes with stage counts
# ---------------------------------------------------------------------------


@dataclass
class JobReport:
    """Row counts of one silver job, taken in the run that wrote the table."""

    job: str
    path: str
    stages: dict[str, int] = field(default_factory=dict)
    extra: dict[str, int] = field(default_factory=dict)

    def rows(self) -> list[tuple[str, str, int]]:
        return [(self.job, stage, count) for stage, count in self.stages.items()]


def _count(df: DataFrame, name: str, **extra) -> tuple[DataFrame, Observation]:
    observation = Observation(name)
    metrics = [F.count(F.lit(1)).alias("rows")] + [expr.alias(key) for key, expr in extra.items()]
    return df.observe(observation, *metrics), observation


def _metric(observation: Observation, key: str = "rows") -> int:
    value = observation.get.get(key)
    return int(value) if value is not None else 0


def write_silver_orders(raw: DataFrame, path: str, at: datetime | None = None, format: str = "parquet") -> JobReport:
    read, read_obs = _count(raw, "orders_read")
    deduped, dedup_obs = _count(dedup_exact(read), "orders_deduplicated")
    cleaned = (
        deduped.transform(parse_wall_clocks, ["ordered_at", "shipped_at", "delivered_at"])
        .transform(normalize_to_utc)
        .transform(stamp_ingested, at)
        .select(*ORDER_COLUMNS)
    )
    written, written_obs = _count(cleaned, "orders_written")
    write_table(written, path, format)
    return JobReport(
        "orders", path,
        {"read": _metric(read_obs), "deduplicated": _metric(dedup_obs), "written": _metric(written_obs)},
    )


def write_silver_customers(raw: DataFrame, path: str, at: datetime | None = None, format: str = "parquet") -> JobReport:
    read, read_obs = _count(raw, "customers_read")
    deduped, dedup_obs = _count(dedup_exact(read), "customers_deduplicated")
    cleaned = (
        deduped.transform(parse_wall_clocks, ["registered_at"])
        .transform(canonicalize, lookup_table(raw.sparkSession))
        .transform(stamp_ingested, at)
        .select(*CUSTOMER_COLUMNS)
    )
    written, written_obs = _count(
        cleaned, "customers_written", unmatched=F.count_if(F.col("city_canonical").isNull())
    )
    write_table(written, path, format)
    return JobReport(
        "customers", path,
        {"read": _metric(read_obs), "deduplicated": _metric(dedup_obs), "written": _metric(written_obs)},
        {"unmatched_city": _metric(written_obs, "unmatched")},
    )


def write_silver_products(raw: DataFrame, path: str, at: datetime | None = None, format: str = "parquet") -> JobReport:
    read, read_obs = _count(raw, "products_read")
    deduped, dedup_obs = _count(dedup_exact(read), "products_deduplicated")
    cleaned = (
        deduped.transform(flag_below_floor)
        .transform(repair_flagged_price)
        .transform(stamp_ingested, at)
        .select(*PRODUCT_COLUMNS)
    )
    written, written_obs = _count(cleaned, "products_written", flagged=F.count_if(F.col("is_usd_error_detected")))
    write_table(written, path, format)
    return JobReport(
        "products", path,
        {"read": _metric(read_obs), "deduplicated": _metric(dedup_obs), "written": _metric(written_obs)},
        {"flagged": _metric(written_obs, "flagged")},
    )


def write_silver_payments(
    files: DataFrame,
    path: str,
    at: datetime | None = None,
    format: str = "parquet",
    quarantine_path: str | None = None,
) -> JobReport:
    """Write silver payments; unreadable provider files are listed at `quarantine_path`.

    Both feeds are read in one scan of the drop table with one declared schema;
    rows are counted per feed (from the file name) and in total.
    """
    objects = provider_payments(files)
    read, read_obs = _count(
        objects, "payments_read",
        payme=F.count_if(F.col("feed") == "payme"),
        click=F.count_if(F.col("feed") == "click"),
    )
    merged, merged_obs = _count(read.select(*OBJECT_COLUMNS), "payments_merged")
    scaled, scaled_obs = _count(scale_minor_units(merged), "payments_scaled")
    cleaned = scaled.withColumn("paid_at", wall_clock("paid_at")).transform(stamp_ingested, at).select(*PAYMENT_COLUMNS)
    written, written_obs = _count(cleaned, "payments_written")
    if quarantine_path:
        with ThreadPoolExecutor(max_workers=1) as pool:
            quarantine = pool.submit(write_table, quarantined_landings(files), quarantine_path, format)
            write_table(written, path, format)
            quarantine.result()
    else:
        write_table(written, path, format)
    return JobReport(
        "payments", path,
        {
            "read": _metric(read_obs), "merged": _metric(merged_obs),
            "scaled": _metric(scaled_obs), "written": _metric(written_obs),
        },
        {"payme": _metric(read_obs, "payme"), "click": _metric(read_obs, "click")},
    )


def write_silver_order_items(raw: DataFrame, path: str, at: datetime | None = None, format: str = "parquet") -> JobReport:
    read, read_obs = _count(raw, "order_items_read")
    cleaned = clean_order_items(read, at)
    written, written_obs = _count(cleaned, "order_items_written")
    write_table(written, path, format)
    return JobReport("order_items", path, {"read": _metric(read_obs), "written": _metric(written_obs)})


def write_silver_ad_stats(raw: DataFrame, path: str, at: datetime | None = None, format: str = "parquet") -> JobReport:
    read, read_obs = _count(raw, "ad_stats_read")
    written, written_obs = _count(type_ad_report(read, at), "ad_stats_written")
    write_table(written, path, format)
    return JobReport("ad_stats", path, {"read": _metric(read_obs), "written": _metric(written_obs)})


def stage_counts_frame(spark: SparkSession, reports: Iterable[JobReport]) -> DataFrame:
    """The stage counts of finished jobs as a small DataFrame (job, stage, rows)."""
    rows = [row for report in reports for row in report.rows()]
    return spark.createDataFrame(rows, "job string, stage string, rows bigint")
