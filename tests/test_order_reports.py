"""Order facts, refunds, stock cover, product pairs and buyers on hand-made rows."""

from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal

from bozor.functions.schemas import PAYMENT_REFUNDS, RAW_CUSTOMERS, RAW_ORDER_ITEMS, RAW_ORDERS, RAW_PRODUCTS
from bozor.operators.components import smallest_reachable
from bozor.plans.buyer_accounts import buyers_of
from bozor.plans.order_reports import build_order_facts, products_bought_together, refunds_owed, stock_cover
from bozor.plans.silver import type_customers, type_orders

PAYMENTS = "payment_id string, order_id bigint, amount_uzs decimal(18,2), status string"


def order(order_id, status="delivered", customer=1, at="2025-01-31T10:00:00", total="10"):
    return (order_id, customer, status, "click", at, "UTC", None, None, Decimal(total))


def line(order_id, line_no, product, quantity=1):
    return (order_id, line_no, product, quantity, Decimal(5), Decimal(5))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_order_facts_keep_every_order_once(spark):
    orders = spark.createDataFrame(
        [order(1), order(1, "refunded", customer=None, total="12"), order(2, customer=None), order(2, customer=None)],
        RAW_ORDERS,
    )
    customers = spark.createDataFrame(
        [(1, None, "Самарканд", None, None), (1, None, "Andijon", None, None)], RAW_CUSTOMERS
    )
    lines = spark.createDataFrame([line(1, 1, 7, 2), line(1, 2, 7, None), line(9, 1, 7)], RAW_ORDER_ITEMS)
    payments = spark.createDataFrame(
        [("a", 1, Decimal(4), "paid"), ("a", 1, Decimal(6), "paid"), ("b", 1, Decimal(1), "paid"),
         ("c", 2, Decimal(3), "pending"), ("d", 8, Decimal(3), "paid")],
        PAYMENTS,
    )
    found = build_order_facts(type_orders(orders), type_customers(customers), lines, payments)
    at = datetime(2025, 1, 31, 10)
    assert rows(found) == [
        (1, None, "click", 1, "Andijan", at, Decimal(12), 2, 1, 2, Decimal(7)),
        (2, "delivered", "click", None, None, at, Decimal(10), 0, 0, 0, Decimal(0)),
    ]


def test_refunds_owed_counts_only_finished_refunds_once(spark):
    orders = spark.createDataFrame([order(1, "refunded"), order(1), order(2, "cancelled"), order(3)], RAW_ORDERS)
    payments = spark.createDataFrame(
        [("a", 1, Decimal(10), "paid"), ("b", 2, Decimal(10), "paid"), ("c", 3, Decimal(10), "paid"),
         ("d", 2, Decimal(10), "paid"), (None, 2, Decimal(10), "paid")],
        PAYMENTS,
    )
    refund = lambda i, payment, source, amount, status: (i, payment, source, Decimal(amount), status, None)
    refunds = spark.createDataFrame(
        [refund(1, "a", "payme", 400, "done"), refund(1, "a", "payme", 400, "done"), refund(2, "a", "click", 1, "done"),
         refund(3, "a", "click", 5, "pending"), refund(4, "b", "click", 10, "done"), refund(5, "x", "click", 9, "done")],
        PAYMENT_REFUNDS,
    )
    assert rows(refunds_owed(orders, payments, refunds)) == [
        (1, "a", Decimal(10), Decimal(5), Decimal(5)),
        (2, "d", Decimal(10), Decimal(0), Decimal(10)),
    ]


def store(spark, folder, **tables):
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_stock_cover_uses_the_window_that_ends_on_the_last_order_day(spark, tmp_path):
    product = lambda i, stock, active=True: (i, None, None, None, stock, active)
    root = store(
        spark, tmp_path,
        raw_orders=([order(1), order(2, at="2025-01-04T00:00:00"), order(3, at="2025-01-03T23:59:59"),
                     order(4, "cancelled"), order(5, at="not a time")], RAW_ORDERS),
        raw_order_items=([line(1, 1, 7, 3), line(1, 1, 7, 3), line(2, 1, 7, 1), line(3, 1, 7, 50), line(4, 1, 7, 50),
                          line(5, 1, 7, 50), line(1, 2, 8, 2), line(1, 3, 9, 2), line(1, 4, 10, None)], RAW_ORDER_ITEMS),
        raw_products=([product(7, 2), product(7, 9, False), product(8, -3), product(9, None), product(10, 5),
                       product(11, 5, False), product(12, 5, None)], RAW_PRODUCTS),
    )
    assert {r.product_id: (r.stock, r.units_sold, r.days_cover) for r in stock_cover(spark, root).collect()} == {
        7: (2, 4, 14.0), 8: (-3, 2, 0.0), 9: (None, 2, None), 10: (5, 0, None),
    }


def test_pairs_count_orders_not_lines(spark, tmp_path):
    lines = [line(o, n, p) for o in (1, 2) for n, p in enumerate([3, 3, 5])] + [line(3, 1, 5), line(4, 1, 9)]
    root = store(spark, tmp_path, raw_order_items=(lines, RAW_ORDER_ITEMS))
    assert rows(products_bought_together(spark, root, min_orders=2)) == [(3, 5, 2, 2, 3, 2 * 4 / 6)]


def test_buyers_are_linked_through_chains_of_addresses(spark):
    account = lambda i, email: (i, email, None, None, None)
    customers = spark.createDataFrame(
        [account(5, "A@x.example"), account(4, " a@X.example\n"), account(4, "b@x.example"),
         account(9, "B@x.example "), account(2, " "), account(3, ""), account(1, None), account(1, None)],
        RAW_CUSTOMERS,
    )
    assert rows(buyers_of(customers)) == [(1, 1, 1), (2, 2, 1), (3, 3, 1), (4, 4, 3), (5, 4, 3), (9, 4, 3)]


def test_components_match_a_plain_search(spark):
    draw = random.Random(3)
    chain = [(1000, 1100)] + [(i, i - 1) for i in range(1100, 1001, -1)]  # the smallest node lies at the far end
    pairs = chain + [(draw.randrange(150), draw.randrange(150)) for _ in range(90)]
    near: dict[int, set[int]] = {}
    for a, b in pairs:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    wanted = {}
    for start in sorted(near):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in wanted:
                wanted[node] = start
                waiting += near[node]
    found = smallest_reachable(spark.createDataFrame(pairs, "a bigint, b bigint"))
    assert {r.node: r.root for r in found.collect()} == wanted
    assert smallest_reachable(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
