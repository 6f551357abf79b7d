"""Edge cases of the row-level cleaning operators, on small rows built here."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bozor.functions import rules
from bozor.functions.schemas import RAW_CUSTOMERS, RAW_ORDERS, RAW_PRODUCTS
from bozor.operators.cleaning import (
    canonicalize,
    dedup_exact,
    flag_below_floor,
    lookup_table,
    normalize_to_utc,
    repair_flagged_price,
    scale_minor_units,
    stamp_ingested,
    union_feeds,
)


def orders(spark, rows):
    return spark.createDataFrame(rows, RAW_ORDERS)


def test_dedup_collapses_identical_rows_with_nulls(spark):
    row = (1, None, "paid", "payme", "2024-01-01T03:00:00", None, None, None, Decimal("10.00"))
    assert dedup_exact(orders(spark, [row, row])).count() == 1


def test_dedup_keeps_versions_that_differ(spark):
    a = (1, 5, "shipped", "payme", "2024-01-01T03:00:00", "UTC", None, None, Decimal("10.00"))
    b = (1, 5, "delivered", "payme", "2024-01-01T03:00:00", "UTC", None, None, Decimal("10.00"))
    assert dedup_exact(orders(spark, [a, b, a])).count() == 2


def test_dedup_is_idempotent_and_ignores_doubling(spark, odd_dir):
    from bozor.sources.tables import read_raw

    raw = read_raw(spark, odd_dir, "raw_orders")
    once = dedup_exact(raw)
    assert dedup_exact(once).exceptAll(once).count() == 0
    assert dedup_exact(raw.unionAll(raw)).exceptAll(once).count() == 0
    assert once.count() == dedup_exact(raw.unionAll(raw)).count()


def test_lookup_spellings_are_exact():
    tashkent = rules.CITY_SPELLINGS["Tashkent"]
    assert ord(tashkent[1][0]) == 0x54 and all(ord(ch) > 0x400 for ch in tashkent[1][1:])
    assert sum(len(v) for v in rules.CITY_SPELLINGS.values()) == 17


def test_canonicalize_matches_exact_spellings_and_keeps_misses(spark):
    cities = ["Toshkent", "Tошкент", "Тошкент", " tashkent ", "Farg‘ona", "Farg'ona", "BUXORO", "Nukus", "", None]
    rows = [(i, None, city, None, None) for i, city in enumerate(cities)]
    result = canonicalize(spark.createDataFrame(rows, RAW_CUSTOMERS), lookup_table(spark))
    got = {r.customer_id: (r.city_variant, r.city_canonical) for r in result.collect()}
    assert len(got) == len(cities)
    assert got[0] == ("Toshkent", "Tashkent")
    assert got[1] == ("Tошкент", "Tashkent")
    assert got[5] == ("Farg'ona", "Fergana")
    for miss in (2, 3, 4, 6, 7, 8, 9):
        assert got[miss] == (None, None)


def test_lookup_rejects_a_spelling_mapped_twice(spark):
    with pytest.raises(ValueError):
        lookup_table(spark, {"A": ["x"], "B": ["x"]})


def test_canonicalize_plans_a_broadcast_join(spark, small_dir):
    from bozor.sources.tables import read_raw

    plan = canonicalize(read_raw(spark, small_dir, "raw_customers"), lookup_table(spark))._jdf.queryExecution()
    assert "BroadcastHashJoin" in plan.executedPlan().toString()


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "asia/tashkent", "+05:00", "", None])
def test_only_the_exact_label_is_converted(spark, zone):
    df = spark.createDataFrame([(1, "2024-01-01 03:00:00", zone)], "order_id bigint, ordered_at string, tz_label string")
    got = normalize_to_utc(df).first().ordered_at_utc
    assert got == datetime(2024, 1, 1, 3, 0)


def test_tashkent_wall_clock_becomes_utc(spark):
    rows = [(1, "2024-01-01 03:00:00", "Asia/Tashkent"), (2, "2024-06-30T23:59:59.123456", "Asia/Tashkent")]
    df = spark.createDataFrame(rows, "order_id bigint, ordered_at string, tz_label string")
    got = {r.order_id: r.ordered_at_utc for r in normalize_to_utc(df).collect()}
    assert got[1] == datetime(2023, 12, 31, 22, 0)
    assert got[2] == datetime(2024, 6, 30, 18, 59, 59, 123456)


@pytest.mark.parametrize("text", [None, "not a time", "2024-02-30 03:00:00", "2024-01-01T03:00:00+05:00", "2024-01-01"])
def test_unparsable_time_gives_null(spark, text):
    df = spark.createDataFrame([(1, text, "Asia/Tashkent")], "order_id bigint, ordered_at string, tz_label string")
    assert normalize_to_utc(df).first().ordered_at_utc is None


def test_utc_time_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(1, "2024-01-01 03:00:00", "Asia/Tashkent")], "order_id bigint, ordered_at string, tz_label string")
    before = normalize_to_utc(df).first().ordered_at_utc
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = normalize_to_utc(df).first().ordered_at_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == datetime(2023, 12, 31, 22, 0)


PRICE_CASES = [
    ("Elektronika", Decimal("4999"), True, Decimal("62487500.00")),
    ("Elektronika", Decimal("5000"), False, Decimal("5000.00")),
    ("Elektronika", Decimal("49999"), False, Decimal("49999.00")),
    ("Fashion", Decimal("19.99"), True, Decimal("249875.00")),
    ("Продукты", Decimal("0"), True, Decimal("0.00")),
    ("Продукты", Decimal("-1"), True, Decimal("-12500.00")),
    ("Kitoblar", Decimal("10"), False, Decimal("10.00")),
    ("elektronika", Decimal("10"), False, Decimal("10.00")),
    (" Moda", Decimal("10"), False, Decimal("10.00")),
    (None, Decimal("10"), False, Decimal("10.00")),
    ("Moda", None, False, None),
]


def test_price_floor_flag_and_repair(spark):
    rows = [(i, "p", cat, price, 1, True) for i, (cat, price, _, _) in enumerate(PRICE_CASES)]
    df = spark.createDataFrame(rows, RAW_PRODUCTS)
    got = {r.product_id: r for r in repair_flagged_price(flag_below_floor(df)).collect()}
    for i, (_, _, flag, clean) in enumerate(PRICE_CASES):
        assert got[i].is_usd_error_detected is flag
        assert got[i].price_uzs_clean == clean


def test_scale_minor_units(spark):
    rows = [("a", "payme", Decimal("12345")), ("b", "click", Decimal("12345")), ("c", "Payme", Decimal("12345")),
            ("d", None, Decimal("12345")), ("e", "payme", None)]
    df = spark.createDataFrame(rows, "payment_id string, source string, amount decimal(18,2)")
    got = {r.payment_id: r.amount_uzs for r in scale_minor_units(df).collect()}
    assert got == {"a": Decimal("123.45"), "b": Decimal("12345.00"), "c": Decimal("12345.00"),
                   "d": Decimal("12345.00"), "e": None}


def test_stamp_is_one_value_for_every_row(spark, small_dir):
    from bozor.sources.tables import read_raw

    at = datetime(2026, 1, 2, 3, 4, 5, 678901, tzinfo=timezone.utc)
    stamped = stamp_ingested(read_raw(spark, small_dir, "raw_products"), at)
    values = stamped.select(F.unix_micros("silver_ingested_at").alias("m")).distinct().collect()
    assert [v.m for v in values] == [int(at.timestamp() * 1_000_000)]


def test_union_aligns_by_name_and_rejects_other_columns(spark):
    a = spark.createDataFrame([(1, "x")], "id bigint, s string")
    b = spark.createDataFrame([("y", 2)], "s string, id bigint")
    assert sorted(tuple(r) for r in union_feeds(a, b).collect()) == [(1, "x"), (2, "y")]
    with pytest.raises(ValueError):
        union_feeds(a, spark.createDataFrame([(1,)], "id bigint"))
