"""Spelling and floor suggestions, the USD-price model and the order upsert."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from decimal import Decimal

from bozor.functions.schemas import RAW_CUSTOMERS, RAW_ORDERS, RAW_PRODUCTS
from bozor.plans import price_model
from bozor.plans.order_merge import merge_orders, read_orders, write_partitioned_orders
from bozor.plans.review_reports import floor_suggestions, spelling_suggestions
from bozor.plans.silver import clean_orders
from bozor.session import fresh_folder

AT = datetime(2026, 1, 1, tzinfo=timezone.utc)


def test_spelling_suggestions(spark):
    # City spellings made up for the test.
    cities = {
        "Тошкент": ("Tashkent", "script"),
        "Tashkent ": ("Tashkent", "case_space"),
        "  SAMARKAND ": ("Samarkand", "case_space"),
        "Farg‘ona": ("Fergana", "apostrophe"),
        "Фарғона": ("Fergana", "script"),
        "Бухоро": ("Bukhara", "script"),
        "Nukus": (None, None),
        "": (None, None),
    }
    rows = [(i, None, city, None, None) for i, city in enumerate(cities)] + [(99, None, "Toshkent", None, None)]
    got = {r.city: (r.suggested_city, r.method, r.rows) for r in spelling_suggestions(
        spark.createDataFrame(rows + rows, RAW_CUSTOMERS)).collect()}
    assert set(got) == set(cities)
    for city, (suggested, method) in cities.items():
        assert got[city] == (suggested, method, 1)


def brute_force_split(prices: list[float]) -> tuple[float, float] | None:
    """Widest gap between consecutive 0.1-decade bins, computed in plain Python."""
    bins: dict[int, list[float]] = {}
    for p in prices:
        bins.setdefault(math.floor(math.log10(p) * 10), []).append(p)
    ordered = [(min(v), max(v)) for _, v in sorted(bins.items())]
    gaps = [(math.log10(lo) - math.log10(prev_hi), prev_hi, lo) for (_, prev_hi), (lo, _) in zip(ordered, ordered[1:])]
    gap, below, above = max(gaps)
    return (below, above) if gap >= 1.0 else None


def test_floor_suggestion_splits_usd_prices(spark):
    # Prices made up for the test: UZS prices and the same kind of goods typed in USD.
    uzs = [20000 * 1.37 ** k for k in range(20)]
    usd = [p / 12500 for p in (30000, 250000, 900000)]
    prices = [round(p, 2) for p in uzs + usd]
    rows = [(i, "p", "Moda", Decimal(str(p)), 1, True) for i, p in enumerate(prices)]
    rows.append((999, "p", "Moda", Decimal("-5"), 1, True))
    got = floor_suggestions(spark.createDataFrame(rows, RAW_PRODUCTS)).collect()
    assert len(got) == 1
    row = got[0]
    below, above = brute_force_split(prices)
    assert float(row.usd_max_price) == below and float(row.uzs_min_price) == above
    assert below < float(row.suggested_floor) < above
    assert row.usd_like_products == 3 and row.products == len(prices)
    assert row.current_floor == Decimal("3000")


def test_floor_suggestion_without_usd_prices(spark):
    rows = [(i, "p", "Kitoblar", Decimal(str(20000 + 1000 * i)), 1, True) for i in range(10)]
    row = floor_suggestions(spark.createDataFrame(rows, RAW_PRODUCTS)).first()
    assert row.usd_like_products == 0 and row.usd_max_price is None
    assert float(row.suggested_floor) <= 20000 / math.sqrt(12500)


def test_model_is_about_as_accurate_as_the_floor_rule_or_better(spark, medium_dir):
    scored = price_model.usd_price_error_model(spark, medium_dir)
    metrics = price_model.evaluation(scored).first()
    assert metrics.test_rows > 0
    assert metrics.model_accuracy >= 0.95
    assert metrics.model_accuracy >= metrics.floor_rule_accuracy - 0.02
    assert scored.count() == scored.select("product_id", "category", "price_listed").count()


def test_upsert_equals_rebuild(spark):
    # Order rows made up for the test: a status change, an order moving month, a new order, and
    # an untouched order sharing a block with a changed one (blocks of two ids: {0, 1}, {2, 3}, {4, 5}).
    old = [
        (1, 10, "shipped", "payme", "2024-01-05 10:00:00", "UTC", None, None, Decimal("5.00")),
        (2, 11, "pending", "click", "2024-02-05 10:00:00", "UTC", None, None, Decimal("6.00")),
        (3, 12, "delivered", "cash", "2024-03-05 10:00:00", "UTC", None, None, Decimal("7.00")),
    ]
    new = [
        (1, 10, "delivered", "payme", "2024-01-05 10:00:00", "UTC", None, None, Decimal("5.00")),
        (2, 11, "pending", "click", "2024-04-01 09:00:00", "UTC", None, None, Decimal("6.00")),
        (4, 13, "pending", "payme", "2024-04-02 09:00:00", "Asia/Tashkent", None, None, Decimal("8.00")),
        (4, 13, "pending", "payme", "2024-04-02 09:00:00", "Asia/Tashkent", None, None, Decimal("8.00")),
    ]
    path = fresh_folder(spark, "silver/orders_by_block")
    write_partitioned_orders(spark.createDataFrame(old, RAW_ORDERS), path, AT, block_size=2)
    blocks = merge_orders(spark, path, spark.createDataFrame(new, RAW_ORDERS), AT, block_size=2)
    assert sorted(blocks) == [0, 1, 2]
    expected = clean_orders(spark.createDataFrame(new + [old[2]], RAW_ORDERS), AT)
    merged = read_orders(spark, path)
    assert merged.exceptAll(expected).count() == 0 and expected.exceptAll(merged).count() == 0


def test_upsert_leaves_the_files_of_other_blocks_alone(spark, tmp_path):
    order = lambda i, status: (i, 10, status, "cash", "2024-01-05 10:00:00", "UTC", None, None, Decimal("5.00"))
    path = str(tmp_path / "orders")
    write_partitioned_orders(spark.createDataFrame([order(i, "pending") for i in range(9)], RAW_ORDERS), path, AT, 3)
    files = lambda block: {(f.name, f.stat().st_mtime_ns) for f in (tmp_path / "orders" / f"order_block={block}").iterdir()}
    before = {block: files(block) for block in range(3)}
    assert merge_orders(spark, path, spark.createDataFrame([order(4, "shipped")], RAW_ORDERS), AT, 3) == [1]
    assert files(0) == before[0] and files(2) == before[2] and files(1) != before[1]
    assert {r.order_id for r in read_orders(spark, path).filter("status = 'shipped'").collect()} == {4}
