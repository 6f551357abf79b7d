"""The daily run: land the sources in bronze, rebuild silver from bronze, publish views and report tables.

Everything lies under one home folder. Silver has two places there, used in
turn: a run writes the one that readers don't use, and its last write, the
table of row counts, makes it current. Until then, and after a run that
stopped half-way, readers keep the complete silver of the run before.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bozor.functions.schemas import RAW_TABLES
from bozor.plans import payment_reports, sales_reports
from bozor.plans.cleaning_jobs import build_silver
from bozor.plans.ingestion_jobs import SHOP_TABLES, shop_database
from bozor.plans.staging import publish_views
from bozor.session import finished_folders, lake_root, qualified_path
from bozor.sources.extracts import extract_file_name, extract_tables
from bozor.sources.jsonl import scan_jsonl
from bozor.sources.landing import land_by_prefix, land_csv, read_csv_text, read_landed_drops
from bozor.sources.store import read_table, write_table
from bozor.sources.tables import read_raw

PLACES = ("a", "b")
SILVER_TABLES = ("customers", "orders", "products", "payments", "order_items", "ad_stats")


@dataclass(frozen=True)
class StoredSilver:
    """A complete silver state: its folder, its run number and the folder of raw tables that it was built from."""

    path: str
    run: int
    source: str

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return read_table(spark, f"{self.path}/{name}")


def default_home(spark: SparkSession) -> str:
    return f"{lake_root(spark)}/daily"


def current_silver(spark: SparkSession, home: str) -> StoredSilver | None:
    """The newest complete silver under `home`, or None before the first run."""
    found = []
    for place in PLACES:
        path = f"{home}/silver/{place}"
        if finished_folders(spark, f"{path}/row_counts"):
            row = read_table(spark, f"{path}/row_counts").first()
            found.append(StoredSilver(path, row.run, row.source))
    return max(found, key=lambda state: state.run, default=None)


def open_staging_views(spark: SparkSession, home: str | None = None) -> list[str]:
    """Publish the staging views over the stored silver in this session; nothing is rebuilt."""
    state = current_silver(spark, home or default_home(spark))
    if state is None:
        raise FileNotFoundError("no silver is stored yet; run the refresh first")
    return publish_views(spark, {name: f"{state.path}/{name}" for name in SILVER_TABLES})


def replace_silver(
    spark: SparkSession,
    root: str,
    home: str,
    at: datetime | None = None,
    landed: Mapping[str, DataFrame] | None = None,
) -> StoredSilver:
    """Build all six silver tables in the place that readers don't use, then make it current."""
    before = current_silver(spark, home)
    place = PLACES[0] if before is None or before.path.endswith(f"/{PLACES[1]}") else PLACES[1]
    state = StoredSilver(f"{home}/silver/{place}", before.run + 1 if before else 1, qualified_path(spark, root))
    reports = build_silver(spark, root, state.path, at=at, landed=landed)
    counts = [
        (name, r.stages["read"], r.stages.get("deduplicated"), r.stages["written"], state.run, state.source)
        for name, r in reports.items()
    ]
    schema = "table_name string, landed_rows bigint, distinct_rows bigint, silver_rows bigint, run bigint, source string"
    write_table(spark.createDataFrame(counts, schema).coalesce(1), f"{state.path}/row_counts")
    return state


def refresh_all_silver(
    spark: SparkSession, root: str, at: datetime | None = None, home: str | None = None
) -> DataFrame:
    """Rebuild every silver table from the raw tables and publish the staging views; rows stored per table.

    The new tables replace the old ones at once, when all are complete. A run
    that stopped part way changes nothing for readers, and the next one starts over.
    """
    home = home or default_home(spark)
    state = replace_silver(spark, root, home, at)
    open_staging_views(spark, home)
    counts = state.table(spark, "row_counts").select("table_name", F.col("silver_rows").alias("rows"))
    return spark.createDataFrame(counts.collect(), counts.schema)  # six rows, which the next runs won't overwrite


def land_sources(spark: SparkSession, root: str, bronze: str) -> dict[str, DataFrame]:
    """Land every source under `bronze`, replacing what was there, and return what landed by silver table name."""
    extract_tables(shop_database(spark, root), SHOP_TABLES, f"{bronze}/extracts")
    landed = {
        table: scan_jsonl(spark, f"{bronze}/extracts/{extract_file_name(table)}", RAW_TABLES[raw])
        for table, raw in SHOP_TABLES.items()
    }
    drops = read_landed_drops(spark, land_by_prefix(read_raw(spark, root, "payment_files"), bronze))
    # Each name landed once, so the id that told its landings apart is no longer needed.
    landed["payments"] = drops.select(F.lit(None).cast("bigint").alias("file_id"), "file_name", "landed_at", "body")
    landed["ad_stats"] = read_csv_text(spark, land_csv(read_raw(spark, root, "ad_stats"), bronze))
    return landed


def refresh_from_sources(
    spark: SparkSession, root: str, at: datetime | None = None, home: str | None = None
) -> DataFrame:
    """Land all sources, rebuild silver from what landed and publish the staging views; rows landed and stored per table.

    Unreadable provider files are set aside in ``payments-quarantine`` beside the silver tables.
    """
    home = home or default_home(spark)
    state = replace_silver(spark, root, home, at, land_sources(spark, root, f"{home}/bronze"))
    open_staging_views(spark, home)
    counts = state.table(spark, "row_counts").select("table_name", "landed_rows", "silver_rows")
    return spark.createDataFrame(counts.collect(), counts.schema)  # six rows, which the next runs won't overwrite


Report = Callable[[Callable[[str], DataFrame]], DataFrame]

#: Each dashboard table as a function of the stored silver tables.
REPORT_TABLES: dict[str, Report] = {
    "payment_health_mart": lambda t: payment_reports.payment_health(
        t("payments"), t("orders").select("order_id").distinct()
    ),
    "payment_order_reconciliation": lambda t: payment_reports.reconcile_orders(t("payments"), t("orders")),
    "daily_order_value_utc": lambda t: sales_reports.daily_order_value(t("orders")),
    "revenue_by_city_month": lambda t: sales_reports.city_month_revenue(t("orders"), t("customers")),
    "customer_order_summary": lambda t: sales_reports.customer_summaries(t("orders")),
    "monthly_cohort_retention": lambda t: sales_reports.cohort_retention(t("orders")),
    "category_sales": lambda t: sales_reports.sales_by_category(t("order_items"), t("products")),
    "ads_vs_orders_daily": lambda t: sales_reports.spend_and_orders(t("ad_stats"), t("orders")),
}


def refresh_report_tables(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Build and store every dashboard table from one state of stored silver; rows stored per table.

    Silver is built first if none is stored for the raw tables under `root`.
    The tables don't depend on each other, so Spark builds them side by side.
    """
    home = home or default_home(spark)
    state = current_silver(spark, home)
    if state is None or state.source != qualified_path(spark, root):
        state = replace_silver(spark, root, home)

    def build(name: str) -> tuple[str, int]:
        path = f"{home}/reports/{name}"
        write_table(REPORT_TABLES[name](lambda table: state.table(spark, table)), path)
        return name, read_table(spark, path).count()

    with ThreadPoolExecutor(max_workers=len(REPORT_TABLES)) as pool:
        stored = list(pool.map(build, REPORT_TABLES))
    return spark.createDataFrame(stored, "table_name string, rows bigint")
