"""The money ledger on hand-made orders, payments and refunds."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from bozor.functions.schemas import PAYMENT_REFUNDS, RAW_ORDERS
from bozor.plans.money_ledger import build_ledger, money_received, money_returned, money_without_order, order_charges
from bozor.plans.silver import type_orders

PAYMENTS = "payment_id string, order_id bigint, amount_uzs decimal(18,2), status string, paid_at timestamp_ntz"


def order(order_id, status="delivered", method="click", total=10):
    return (order_id, 1, status, method, "2025-01-31T10:00:00", "Asia/Tashkent", None, None, Decimal(total))


def parts(spark):
    orders = [order(1), order(1), order(1, total=12), order(2, "refunded"), order(2), order(3, method="cash"), order(4, method="payme")]
    noon, later = datetime(2025, 1, 31, 12), datetime(2025, 2, 1, 12)
    payments = [
        ("a", 1, Decimal(5), "paid", later), ("a", 1, Decimal(5), "paid", noon), ("b", 1, None, "paid", None),
        ("c", 2, Decimal(10), "paid", noon), ("d", 3, Decimal(7), "paid", noon), ("e", None, Decimal(8), "paid", noon),
        ("f", 4, Decimal(9), "pending", noon),
    ]
    refunds = [
        (1, "c", "click", Decimal(4), "done", "2025-01-31 12:00:00"), (1, "c", "click", Decimal(4), "done", "2025-02-03 09:00:00"),
        (2, "c", "payme", Decimal(600), "done", "no time"), (3, "c", "click", Decimal(6), "rejected", None),
        (4, "e", "click", Decimal(8), "done", "2025-02-01 12:00:00"), (5, "unknown", "click", Decimal(1), "done", None),
    ]
    return (
        order_charges(type_orders(spark.createDataFrame(orders, RAW_ORDERS))),
        money_received(spark.createDataFrame(payments, PAYMENTS)),
        money_returned(spark.createDataFrame(refunds, PAYMENT_REFUNDS)),
    )


def test_entries_in_time_with_running_balance(spark):
    found = build_ledger(*parts(spark)).orderBy("order_id", "entry_no").collect()
    five, seven = datetime(2025, 1, 31, 5), datetime(2025, 1, 31, 7)
    assert [tuple(row) for row in found] == [
        (1, 1, "charge", None, None, five, Decimal(12), Decimal(12)),
        (1, 2, "payment", "b", None, None, Decimal(0), Decimal(12)),
        (1, 3, "payment", "a", None, seven, Decimal(-5), Decimal(7)),
        (2, 1, "charge", None, None, five, Decimal(0), Decimal(0)),
        (2, 2, "refund", "c", 2, None, Decimal(6), Decimal(6)),
        (2, 3, "payment", "c", None, seven, Decimal(-10), Decimal(-4)),
        (2, 4, "refund", "c", 1, seven, Decimal(4), Decimal(0)),
        (4, 1, "charge", None, None, five, Decimal(10), Decimal(10)),
    ]


def test_money_that_no_online_order_accounts_for(spark):
    found = money_without_order(*parts(spark)).collect()
    assert sorted((row.kind, row.payment_id, row.refund_id) for row in found) == [
        ("payment", "d", None), ("payment", "e", None), ("refund", "e", 4), ("refund", "unknown", 5),
    ]
