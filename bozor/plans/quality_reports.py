"""Data tests, duplicate inflation and sketch-based reports.

Functions take ``(spark, root)`` with `root` the folder of raw tables. The
approximate reports use mergeable sketches (HyperLogLog for distinct counts,
Greenwald-Khanna for quantiles) that Spark aggregates partially on each map
task, so no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bozor.functions import rules
from bozor.functions.expressions import minutes_between
from bozor.functions.schemas import MONEY, RAW_KEYS
from bozor.operators.cleaning import dedup_exact
from bozor.operators.quality import Check, inflation, run_checks
from bozor.plans.cleaning_jobs import build_silver
from bozor.plans.silver import clean_payments, type_orders
from bozor.plans.staging import STAGING_MODELS, staging_select
from bozor.session import lake_root
from bozor.sources.store import read_table
from bozor.sources.tables import read_raw

# Generic tests on the staging views.
STAGING_CHECKS: tuple[Check, ...] = (
    Check("stg_customers", "customer_id", "unique"),
    Check("stg_customers", "customer_id", "not_null"),
    Check("stg_products", "product_id", "unique"),
    Check("stg_products", "product_id", "not_null"),
    Check("stg_orders", "order_id", "unique"),
    Check("stg_orders", "order_id", "not_null"),
    Check("stg_payments", "payment_id", "unique"),
    Check("stg_payments", "payment_id", "not_null"),
    Check("stg_orders", "customer_id", "relationships", parent_model="stg_customers", parent_column="customer_id"),
    Check("stg_payments", "order_id", "relationships", parent_model="stg_orders", parent_column="order_id"),
    Check("stg_orders", "status", "accepted_values", values=rules.ORDER_STATUSES),
    Check("stg_payments", "status", "accepted_values", values=rules.PAYMENT_STATUSES),
    Check("stg_payments", "source", "accepted_values", values=rules.PAYMENT_SOURCES),
)

# Sketch sizes. HLL with 2^14 registers has a relative standard error near
# 0.8%, and exact counts while a day has only a few hundred buyers; the
# quantile sketch keeps the rank error below 1/QUANTILE_ACCURACY of a group.
HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def staging_models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four staging models over silver tables that are cleaned and stored first, each extract in one pass."""
    tables = {model: table for model, (table, _) in STAGING_MODELS.items()}
    reports = build_silver(spark, root, f"{lake_root(spark)}/tested", list(tables.values()))
    return {model: staging_select(read_table(spark, reports[table].path), model) for model, table in tables.items()}


def data_quality_tests(spark: SparkSession, root: str) -> DataFrame:
    """One failure count per generic test on the staging models; no row is dropped."""
    return run_checks(staging_models(spark, root), STAGING_CHECKS)


def check_published_views(spark: SparkSession) -> DataFrame:
    """The same tests run on the staging views published in this session (after a refresh),
    reading the stored silver tables instead of rebuilding them."""
    models = {name: spark.table(name) for name in STAGING_MODELS}
    return run_checks(models, STAGING_CHECKS)


def bronze_inflation_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows, distinct keys and inflation of each raw extract."""
    frames = [inflation(read_raw(spark, root, name), name, key) for name, key in RAW_KEYS.items()]
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    return union


def approx_daily_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buying customers per UTC order date (HyperLogLog sketch per day)."""
    orders = type_orders(read_raw(spark, root, "raw_orders")).filter(
        F.col("customer_id").isNotNull() & F.col("ordered_at_utc").isNotNull()
    )
    return orders.groupBy(F.to_date("ordered_at_utc").alias("order_date_utc")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_LG_K)).cast(T.LongType()).alias("buyers")
    )


def category_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact product counts and approximate 5th, 50th and 95th price percentiles per category label."""
    products = dedup_exact(read_raw(spark, root, "raw_products")).filter(F.col("price_listed").isNotNull())
    per_category = products.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.percentile_approx("price_listed", [0.05, 0.5, 0.95], QUANTILE_ACCURACY).alias("q"),
    )
    return per_category.select(
        "category",
        "products",
        *[F.col("q")[i].cast(MONEY).alias(name) for i, name in enumerate(["p05", "p50", "p95"])],
    )


def payment_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per payment source: paid payments matched to an order, and approximate delay quantiles in minutes."""
    paid = clean_payments(read_raw(spark, root, "payment_files")).filter(
        (F.col("status") == "paid") & F.col("paid_at").isNotNull()
    )
    orders = type_orders(read_raw(spark, root, "raw_orders")).groupBy("order_id").agg(
        F.min("ordered_at").alias("ordered_at")
    )
    delays = paid.join(orders, "order_id").withColumn("delay", minutes_between("ordered_at", "paid_at"))
    per_source = delays.filter(F.col("delay").isNotNull()).groupBy("source").agg(
        F.count(F.lit(1)).alias("payments"),
        F.percentile_approx("delay", [0.5, 0.95], QUANTILE_ACCURACY).alias("q"),
    )
    return per_source.select(
        "source",
        "payments",
        F.col("q")[0].cast(T.DoubleType()).alias("p50_minutes"),
        F.col("q")[1].cast(T.DoubleType()).alias("p95_minutes"),
    )


def heavy_hitters(df: DataFrame, column: str, threshold: float = 0.01, candidate_support: float = 0.005) -> DataFrame:
    """Values holding at least `threshold` of all rows, with their row counts and shares.

    A frequent-items sketch (Karp, Schenker and Papadimitriou; one pass,
    at most 1/`candidate_support` counters per task) proposes candidates; it
    never misses a value above its support, so every value above `threshold`
    is among them. A second pass counts the candidates exactly, with every
    other row in one remaining group that supplies the total; that result has
    at most 1/`candidate_support` + 1 rows, so the reported counts carry no
    sketch error and nothing large is gathered anywhere.
    """
    if not 0 < candidate_support < threshold:
        raise ValueError("candidate_support must lie between 0 and threshold")
    candidates = [value for value in df.stat.freqItems([column], candidate_support).first()[0] if value is not None]
    key = F.when(F.col(column).isin(candidates), F.col(column))
    counted = df.groupBy(key.alias(column)).agg(F.count(F.lit(1)).alias("lines"))
    with_total = counted.withColumn("total", F.sum("lines").over(Window.partitionBy()))
    hot = with_total.filter(F.col(column).isNotNull() & (F.col("lines") >= F.lit(threshold) * F.col("total")))
    return hot.select(column, "lines", (F.col("lines").cast(T.DoubleType()) / F.col("total")).alias("share"))


def approx_hot_products(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Products on at least `threshold` of all order lines, to plan for key skew."""
    return heavy_hitters(read_raw(spark, root, "raw_order_items"), "product_id", threshold)
