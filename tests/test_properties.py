"""Operators against plain-Python versions of the same rules, on generated rows."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bozor.functions import rules
from bozor.functions.schemas import RAW_PRODUCTS
from bozor.operators.cleaning import dedup_exact, flag_below_floor, normalize_to_utc

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

labels = st.sampled_from(list(rules.CATEGORY_FLOORS) + ["elektronika", " Moda", "Kitoblar", "", None])
prices = st.one_of(st.none(), st.decimals(min_value=-100, max_value=100_000, places=2, allow_nan=False))
zones = st.sampled_from(["Asia/Tashkent", "asia/tashkent", "UTC", "+05:00", "Asia/Samarkand", "", None])
times = st.one_of(
    st.none(),
    st.just("not a time"),
    st.datetimes(min_value=datetime(2024, 1, 1), max_value=datetime(2025, 12, 31)).map(
        lambda t: t.strftime("%Y-%m-%dT%H:%M:%S.%f" if t.microsecond else "%Y-%m-%d %H:%M:%S")
    ),
)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.sampled_from(["a", "b"]))), max_size=25))
def test_dedup_equals_the_set_of_rows(spark, rows):
    df = spark.createDataFrame(rows, "k int, v string")
    assert sorted(map(tuple, dedup_exact(df).collect()), key=repr) == sorted(set(rows), key=repr)


def floor_rule(category, price) -> bool:
    floor = rules.CATEGORY_FLOORS.get(category) if category is not None else None
    return price is not None and floor is not None and price < floor


@SETTINGS
@given(st.lists(st.tuples(labels, prices), min_size=1, max_size=25))
def test_floor_flag_matches_the_rule(spark, rows):
    data = [(i, "p", category, price, 1, True) for i, (category, price) in enumerate(rows)]
    flagged = {r.product_id: r.is_usd_error_detected for r in flag_below_floor(spark.createDataFrame(data, RAW_PRODUCTS)).collect()}
    assert flagged == {i: floor_rule(category, price) for i, (category, price) in enumerate(rows)}


WALL_CLOCK = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")


def utc_rule(text, zone):
    if text is None or not WALL_CLOCK.match(text):
        return None
    parsed = datetime.fromisoformat(text.replace(" ", "T"))
    return parsed - timedelta(hours=5) if zone == "Asia/Tashkent" else parsed


@SETTINGS
@given(st.lists(st.tuples(times, zones), min_size=1, max_size=25))
def test_utc_time_matches_the_rule(spark, rows):
    data = [(i, text, zone) for i, (text, zone) in enumerate(rows)]
    df = spark.createDataFrame(data, "order_id bigint, ordered_at string, tz_label string")
    got = {r.order_id: r.ordered_at_utc for r in normalize_to_utc(df).collect()}
    assert got == {i: utc_rule(text, zone) for i, (text, zone) in enumerate(rows)}
