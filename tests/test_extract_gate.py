"""Daily extracts: a short one never reaches silver, and a run that stopped is started over."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from bozor.functions.schemas import RAW_ORDER_ITEMS, RAW_PRODUCTS
from bozor.plans import extract_gate
from bozor.plans.extract_gate import extract_verdicts, rejected_extracts, take_extracts
from bozor.session import fresh_folder
from bozor.sources.store import read_table


def products(spark, ids):
    return spark.createDataFrame([(i, "cup", "Moda", Decimal(9000), 1, True) for i in ids], RAW_PRODUCTS)


def lines(spark, ids):
    return spark.createDataFrame([(i, 1, 7, 1, Decimal(5), Decimal(5)) for i in ids], RAW_ORDER_ITEMS)


def decided(df):
    return sorted((r.table_name, r.rows, r["keys"], r.lost_keys, r.accepted, r.silver_rows) for r in df.collect())


def test_each_extract_is_held_against_the_last_accepted_one(spark):
    home = fresh_folder(spark, "guarded")
    take = lambda day, p, i: decided(
        take_extracts(spark, home, date(2026, 1, day), {"products": products(spark, p), "order_items": lines(spark, i)})
    )
    stored = lambda table: sorted(r[0] for r in read_table(spark, f"{home}/silver/{table}").collect())
    full = list(range(40))
    assert take(1, full + full, full) == [("order_items", 40, 40, 0, True, 40), ("products", 80, 40, 0, True, 40)]
    # Two of 40 keys may go, three may not; new keys don't make up for them.
    assert take(2, full[2:], full[3:] + [50, 51, 52]) == [("order_items", 40, 40, 3, False, 40), ("products", 38, 38, 2, True, 38)]
    assert stored("order_items") == full and stored("products") == full[2:]
    # An empty extract is refused, and products are now held against day two.
    assert take(3, [], full[1:]) == [("order_items", 39, 39, 1, True, 39), ("products", 0, 0, 38, False, 38)]
    aside = {(r.table_name, r.day.day): r.path for r in rejected_extracts(spark, home).collect()}
    assert sorted(aside) == [("order_items", 2), ("products", 3)]
    assert read_table(spark, aside["order_items", 2]).count() == 40


def test_a_stopped_day_decides_nothing_and_can_run_again(spark, monkeypatch):
    home = fresh_folder(spark, "guarded")
    day = lambda number, ids: take_extracts(spark, home, date(2026, 1, number), {"products": products(spark, ids)})
    day(1, range(40))
    with monkeypatch.context() as broken:
        broken.setattr(extract_gate, "compare_keys", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            day(2, range(39))
    assert extract_verdicts(spark, home).count() == 1
    expected = [("products", 39, 39, 1, True, 39)]
    assert decided(day(2, range(39))) == expected and decided(day(2, range(39))) == expected
    assert extract_verdicts(spark, home).count() == 2
