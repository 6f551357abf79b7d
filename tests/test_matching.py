"""Follow-up of payments and double listings against plain loops over small random tables."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from bozor.functions.schemas import PAYMENT_FILES, PAYMENT_REFUNDS, RAW_PRODUCTS
from bozor.operators.matching import latest_before, nearly_equal
from bozor.plans.payment_follow_up import known_at_refund, likely_orders, outage_days
from bozor.plans.product_listings import same_listings

PAYMENTS = "payment_id string, order_id long, amount_uzs decimal(18,2), status string, source string, paid_at timestamp_ntz"
ORDERS = "order_id long, payment_method string, total_uzs decimal(18,2), ordered_at timestamp_ntz"
START = datetime(2025, 3, 1)


def test_payments_find_the_order_they_most_likely_paid(spark):
    draw = random.Random(8)
    amount = lambda: Decimal(draw.choice([1000, 1001, 2000])) + Decimal(draw.randrange(0, 200, 25)) / 100
    at = lambda: draw.choice([None, *[START + timedelta(minutes=draw.randrange(0, 4000, 20)) for _ in range(30)]])
    orders = [(i % 70, draw.choice(["payme", "click", "cash"]), amount(), at()) for i in range(90)]
    payments = [
        (f"p{i % 60:02d}", draw.choice([None, None, 900, i % 70]), amount(), draw.choice(["paid", "paid", "paid", "failed"]),
         draw.choice(["payme", "Payme", "click"]), at())
        for i in range(80)
    ]
    known = {o[0] for o in orders}
    paid = [p for p in payments if p[3] == "paid"]
    linked, used = {p[0] for p in paid if p[1] in known}, {p[1] for p in paid}
    wanted, pairs = {}, []
    for payment in {p[0] for p in paid} - linked:
        own = [p for p in paid if p[0] == payment]
        value, times = max(p[2] for p in own), [p[5] for p in own if p[5]]
        wanted[payment] = (value, None, None)
        for order in known - used:
            rows = [o for o in orders if o[0] == order]
            starts = [o[3] for o in rows if o[3]]
            if times and starts and {o[1] for o in rows} & {p[4].lower() for p in own} and abs(max(o[2] for o in rows) - value) < 1:
                gap = min(times) - min(starts)
                if timedelta(0) <= gap <= timedelta(hours=24):
                    pairs.append((gap, order, payment))
    taken = set()
    for gap, order, payment in sorted(pairs):
        if order not in taken and wanted[payment][1] is None:
            taken.add(order)
            wanted[payment] = (wanted[payment][0], order, gap.total_seconds() / 60)
    found = likely_orders(spark.createDataFrame(payments, PAYMENTS), spark.createDataFrame(orders, ORDERS))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == wanted
    assert len(taken) > 3 and len(pairs) > len(taken)


def test_latest_earlier_row_across_spans(spark):
    draw = random.Random(2)
    left = [(draw.randrange(4), draw.randrange(300), i) for i in range(80)] + [(9, 5, 99)]
    right = list({(draw.randrange(3), draw.randrange(300)): str(i) for i in range(40)}.items())
    found = latest_before(
        spark.createDataFrame(left, "k long, at long, n long"),
        spark.createDataFrame([(k, at, v) for (k, at), v in right], "k long, at long, v string"), "k", "at", 20,
    )
    plain = {n: max(((t, v) for (kk, t), v in right if kk == k and t <= at), default=(None, None))[1] for k, at, n in left}
    assert {r.n: r.latest.v if r.latest else None for r in found.collect()} == plain


def test_refunds_show_only_what_had_landed(spark):
    body = lambda *states: str([{"payment_id": p, "status": s} for p, s in states]).replace("'", '"').replace("None", "null")
    files = [
        (1, "payme_a.json", datetime(2025, 1, 1, 5), body(("x", "pending"), ("y", None))),
        (2, "payme_a.json", datetime(2025, 1, 2, 5), body(("x", "paid"), ("x", "failed"))),
        (3, "click_b.json", datetime(2025, 3, 9, 5), body(("x", "paid"))),
        (4, "other_c.json", datetime(2025, 1, 1, 1), body(("x", "paid"))),
    ]
    notice = lambda i, payment, at, status="done": (i, payment, "payme", Decimal(1), status, at)
    refunds = [
        notice(1, "x", "2025-01-01 09:59:59"), notice(2, "x", "2025-01-01 10:00:00"), notice(3, "x", "2025-01-02 10:00:00"),
        notice(3, "x", "2025-01-02 10:00:00"), notice(4, "x", "2025-06-01 00:00:00"), notice(5, "y", "2025-06-01 00:00:00"),
        notice(6, "x", "2025-06-01 00:00:00", "pending"), notice(7, "x", None),
    ]
    found = known_at_refund(spark.createDataFrame(refunds, PAYMENT_REFUNDS), spark.createDataFrame(files, PAYMENT_FILES))
    assert {r.refund_id: (r.payment_status, r.landed_at, r.before_payment) for r in found.collect()} == {
        1: (None, None, True), 2: ("pending", files[0][2], True), 3: ("failed", files[1][2], True),
        4: ("paid", files[2][2], False), 5: (None, files[0][2], True),
    }
    assert found.count() == 5


def test_outages_are_found_and_quiet_weekends_are_not(spark):
    rows = []
    for day in range(120):
        at = START + timedelta(days=day)
        usual = 4 if at.weekday() >= 5 else 25
        for i in range(2 if 60 <= day < 64 else usual):
            rows.append((f"{day}-{i}", None, None, "paid", "Click" if i % 2 else "click", at))
    found = outage_days(spark.createDataFrame(rows * 2, PAYMENTS)).collect()
    assert len(found) == 119 and {r.source for r in found} == {"click"}
    lost = {date(2025, 3, 1) + timedelta(days=d) for d in range(60, 64) if (START + timedelta(days=d)).weekday() < 5}
    assert {r.paid_date for r in found if r.outage} >= lost and sum(r.outage for r in found) <= 4
    assert outage_days(spark.createDataFrame([], PAYMENTS)).count() == 0


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearly_equal_texts_are_all_found(spark):
    draw = random.Random(6)
    texts = {"".join(draw.choice("ab") for _ in range(draw.randrange(1, 12))) for _ in range(150)}
    found = nearly_equal(spark.createDataFrame([(t,) for t in texts], "t string"), "t", 2, F.substring("t", 1, 0))
    wanted = {frozenset((a, b)) for a in texts for b in texts if a < b and distance(a, b) <= 2}
    assert {frozenset(r) for r in found.collect()} == wanted


def test_listings_join_across_scripts_and_spelling(spark):
    names = {
        1: "Golo Choynak 871", 2: "голо чойнак-871", 3: "Golo Chaynik 871", 4: "Golo Choynak 872", 5: "Non 1", 6: "Nan 1", 7: "NON  1!",
        8: None, 9: "—", 10: "gola choynik 871", 11: "…",
    }
    rows = [(i, n, None, None, None, None) for i, n in names.items()] + [(4, "Non 1", None, None, None, None)]
    found = same_listings(spark.createDataFrame(rows, RAW_PRODUCTS))
    assert {r.product_id: (r.listing_id, r.products) for r in found.collect()} == {
        1: (1, 4), 2: (1, 4), 3: (1, 4), 10: (1, 4), 4: (4, 3), 5: (4, 3), 7: (4, 3), 6: (6, 1), 8: (8, 1), 9: (9, 1), 11: (11, 1),
    }
