"""Reorder curve, shared buyers, the sales cube and price drift against exact counts."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import pytest

from bozor.functions.schemas import RAW_ORDERS
from bozor.plans.buyer_reports import buyer_overlap_by_month, reorder_curve
from bozor.plans.sales_summaries import price_drift_by_month, sales_cube
from bozor.plans.silver import type_orders
from tests.conftest import duck

# Orders as the reports date them: typed, with the UTC order time.
ORDERS_SQL = """
WITH o AS (
  SELECT DISTINCT order_id, customer_id, total_uzs, TRY_CAST(ordered_at AS TIMESTAMP)
    - CASE WHEN tz_label = 'Asia/Tashkent' THEN INTERVAL 5 HOUR ELSE INTERVAL 0 HOUR END AS ts
  FROM raw_orders),
l AS (SELECT DISTINCT * FROM raw_order_items),
p AS (SELECT product_id, min(category) AS category FROM raw_products GROUP BY product_id)
"""


def test_reorder_curve_counts_those_who_still_wait(spark):
    order = lambda i, customer, at: (i, customer, "delivered", "cash", at, "UTC", None, None, None)
    rows = [
        order(1, 1, "2025-01-01T10:00:00"), order(2, 1, "2025-01-01T23:00:00"),  # the same day
        order(3, 2, "2025-01-01T10:00:00"), order(4, 2, "2025-01-06T01:00:00"), order(5, 2, "2025-01-11T01:00:00"),
        order(6, 3, "2025-01-08T10:00:00"), order(6, 3, "2025-01-09T10:00:00"),  # one order, still waiting for 3 days
        order(7, 4, "2025-01-02T10:00:00"), order(8, 4, "2025-01-07T10:00:00"),
        order(9, 5, "2025-01-01T10:00:00"), order(10, None, "2025-02-01T10:00:00"), order(11, 1, "bad"),
    ]
    found = reorder_curve(type_orders(spark.createDataFrame(rows + rows, RAW_ORDERS)))
    assert [(r.days, r.at_risk, r.reordered, round(r.waiting_share, 9)) for r in found.orderBy("days").collect()] == [
        (0, 5, 1, 0.8), (5, 3, 2, round(0.8 / 3, 9)),
    ]


@pytest.mark.parametrize("sample", ["medium_dir", "odd_dir"])
def test_shared_buyers_equal_exact_sets(spark, request, sample):
    folder = request.getfixturevalue(sample)
    buyers = defaultdict(set)
    sql = ORDERS_SQL + "SELECT DISTINCT date_trunc('month', ts), customer_id FROM o WHERE ts IS NOT NULL AND customer_id IS NOT NULL"
    for month, customer in duck(folder, sql)[1]:
        buyers[month.date() if isinstance(month, datetime) else month].add(customer)
    found = buyer_overlap_by_month(spark, folder).collect()
    assert len(found) == len(buyers) * (len(buyers) - 1) // 2
    for r in found:
        a, b = buyers[r.month_a], buyers[r.month_b]
        assert tuple(r)[2:] == (len(a), len(b), len(a & b), len(a - b), len(b - a))


@pytest.mark.parametrize("sample", ["medium_dir", "odd_dir"])
def test_cube_rows_equal_their_own_queries(spark, request, sample):
    folder = request.getfixturevalue(sample)
    from bozor.functions.rules import CITY_SPELLINGS

    pairs = ", ".join("('" + s.replace("'", "''") + f"', '{city}')" for city, found in CITY_SPELLINGS.items() for s in found)
    sql = ORDERS_SQL + f""",
    c AS (SELECT customer_id, min(v.name) AS city FROM raw_customers r LEFT JOIN (VALUES {pairs}) v(spelling, name) ON r.city = v.spelling
          GROUP BY customer_id),
    f AS (SELECT order_id, min(customer_id) AS customer_id, CAST(date_trunc('month', min(ts)) AS DATE) AS month FROM o GROUP BY order_id),
    d AS (SELECT city, category, month, line_total_uzs, quantity, f.customer_id FROM l JOIN f USING (order_id)
          LEFT JOIN c ON c.customer_id = f.customer_id LEFT JOIN p USING (product_id))
    SELECT city, category, month, grouping(city) = 1, grouping(category) = 1, grouping(month) = 1, sum(line_total_uzs),
           coalesce(sum(quantity), 0), count(DISTINCT customer_id) FROM d GROUP BY CUBE (city, category, month)"""
    wanted = {row[:6]: row[6:] for row in duck(folder, sql)[1]}
    found = {tuple(r)[:6]: tuple(r)[6:] for r in sales_cube(spark, folder).collect()}
    assert found.keys() == wanted.keys()
    for key, (revenue, units, buyers) in wanted.items():
        assert found[key][:2] == (revenue, units)
        assert abs(found[key][2] - buyers) <= (0 if buyers < 100 else 0.05 * buyers)


@pytest.mark.parametrize("sample", ["medium_dir", "odd_dir"])
def test_price_drift_is_near_the_exact_distance(spark, request, sample):
    folder = request.getfixturevalue(sample)
    sql = ORDERS_SQL + """, f AS (SELECT order_id, min(ts) AS ts FROM o GROUP BY order_id HAVING min(ts) IS NOT NULL)
    SELECT category, g, CAST(date_trunc(g, ts) AS DATE), list(CAST(unit_price_uzs AS DOUBLE) ORDER BY unit_price_uzs)
    FROM l JOIN f USING (order_id) LEFT JOIN p USING (product_id), (VALUES ('month'), ('quarter')) t(g) GROUP BY ALL"""
    exact = {row[:3]: row[3] for row in duck(folder, sql)[1]}
    found = {(r.category, r.grain, r.period_start): r for r in price_drift_by_month(spark, folder).collect()}
    assert found.keys() == exact.keys()
    share = lambda prices, at: sum(price <= at for price in prices) / len(prices)
    for key in sorted(exact, key=str)[::5]:
        prices, row = exact[key], found[key]
        before = max((k for k in exact if k[:2] == key[:2] and k[2] < key[2]), default=None, key=lambda k: k[2])
        assert row.lines == len(prices)
        median = float(row.median_uzs)
        low, high = sum(p < median for p in prices), sum(p <= median for p in prices)
        off = max(1, 0.01 * len(prices))
        assert low - off <= len(prices) / 2 <= high + off
        if before is None:
            assert row.drift is None
        else:
            drift = max(abs(share(prices, at) - share(exact[before], at)) for at in {*prices, *exact[before]})
            assert abs(row.drift - drift) <= 0.03
