"""Sketch-based reports against brute-force answers."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from bozor.operators.cleaning import dedup_exact
from bozor.plans import quality_reports
from bozor.sources.tables import read_raw


def test_heavy_hitters_match_the_threshold_rules(spark):
    # Made-up product ids: a product on 30% of rows, some near the threshold, a long tail.
    shares = {1: 3000, 2: 200, 3: 100, 4: 95, 5: 85, 6: 50}
    ids = [pid for pid, n in shares.items() for _ in range(n)]
    ids += list(range(1000, 1000 + (10_000 - len(ids))))
    df = spark.createDataFrame([(i,) for i in ids], "product_id bigint").repartition(7)
    got = {r.product_id: (r.lines, r.share) for r in quality_reports.heavy_hitters(df, "product_id").collect()}
    exact = Counter(ids)
    total = len(ids)
    for pid, count in exact.items():
        if count >= 0.01 * total:
            assert pid in got
        if count < 0.009 * total:
            assert pid not in got
    for pid, (lines, share) in got.items():
        assert abs(lines - exact[pid]) <= 0.001 * total
        assert share == lines / total


def _rank_ok(values: list, reported, q: float) -> bool:
    ordered = sorted(values)
    n = len(ordered)
    positions = [i for i, v in enumerate(ordered) if v == reported]
    target = q * n
    return any(abs(pos - target) <= 0.01 * n + 1 for pos in positions)


def test_price_quantiles_have_small_rank_error(spark, medium_dir):
    products = dedup_exact(read_raw(spark, medium_dir, "raw_products")).filter(F.col("price_listed").isNotNull())
    prices: dict = {}
    for row in products.select("category", "price_listed").collect():
        prices.setdefault(row.category, []).append(row.price_listed)
    for row in quality_reports.category_price_quantiles(spark, medium_dir).collect():
        values = prices[row.category]
        assert row.products == len(values)
        for q, reported in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert reported in values
            assert _rank_ok(values, reported, q)


def test_distinct_buyer_estimates(spark):
    # Made-up buyers: a small day (exact below 100) and a large day (within 5%).
    rows = [("2024-01-01", c) for c in range(97)] + [("2024-01-02", c % 50_000) for c in range(120_000)]
    df = spark.createDataFrame(rows, "day string, customer_id bigint")
    got = {
        r.day: r.buyers
        for r in df.groupBy("day").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", quality_reports.HLL_LG_K)).alias("buyers")
        ).collect()
    }
    assert got["2024-01-01"] == 97
    assert abs(got["2024-01-02"] - 50_000) <= 0.05 * 50_000


def test_payment_delay_quantiles_have_small_rank_error(spark, medium_dir):
    from bozor.functions.expressions import minutes_between
    from bozor.plans.silver import clean_orders, clean_payments

    paid = clean_payments(read_raw(spark, medium_dir, "payment_files")).filter(
        (F.col("status") == "paid") & F.col("paid_at").isNotNull()
    )
    first_order = clean_orders(read_raw(spark, medium_dir, "raw_orders")).groupBy("order_id").agg(
        F.min("ordered_at").alias("ordered_at")
    )
    delays: dict = {}
    rows = paid.join(first_order, "order_id").select("source", minutes_between("ordered_at", "paid_at").alias("d"))
    for row in rows.collect():
        if row.d is not None:
            delays.setdefault(row.source, []).append(row.d)
    for row in quality_reports.payment_delay_quantiles(spark, medium_dir).collect():
        values = delays[row.source]
        assert row.payments == len(values)
        assert _rank_ok(values, row.p50_minutes, 0.5) and _rank_ok(values, row.p95_minutes, 0.95)
