"""Plan shape: built-in expressions only, and the shuffles the reports are designed to need."""

from __future__ import annotations

import pytest

from bozor.__main__ import jobs
from bozor.plans import payment_reports, quality_reports, sales_reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_job_evaluates_python_per_row(spark, small_dir):
    for name, job in sorted(jobs().items()):
        plan = _plan(job(spark, small_dir))
        assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize(
    "report, shuffles",
    [
        (sales_reports.daily_order_value_utc, 2),
        (sales_reports.conflicting_order_versions, 1),
        (sales_reports.order_fulfillment_times, 1),
        (sales_reports.customer_order_summary, 2),
    ],
)
def test_order_reports_shuffle_once_per_key(spark, small_dir, report, shuffles):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(report(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == shuffles


def test_order_totals_meet_order_lines_co_partitioned(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(sales_reports.order_total_vs_items(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize(
    "report, unused",
    [
        (sales_reports.daily_order_value_utc, "payment_method"),
        (sales_reports.order_fulfillment_times, "total_uzs"),
        (sales_reports.monthly_fulfillment_summary, "customer_id"),
        (sales_reports.revenue_by_city_month, "payment_method"),
    ],
)
def test_order_rollups_aggregate_before_their_first_shuffle(spark, small_dir, report, unused):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(report(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert unused not in plan
    lines = plan.splitlines()
    for at, line in enumerate(lines):
        if "Exchange hashpartitioning(order_id" in line:
            assert "partial_" in lines[at + 1]


def test_inflation_counts_copies_without_repeating_rows(spark, small_dir):
    assert "Expand" not in _plan(quality_reports.bronze_inflation_report(spark, small_dir))


def test_payments_are_summed_before_they_meet_orders(spark):
    payments = spark.createDataFrame([], "source string, order_id bigint, amount_uzs decimal(18,2), status string")
    orders = spark.range(10).withColumnRenamed("id", "order_id")
    plan = payment_reports.payment_health(payments, orders)._jdf.queryExecution().analyzed().toString()
    below_join = plan[plan.index("Join LeftOuter"):]
    assert "Aggregate [source#" in below_join
