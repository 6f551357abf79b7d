"""The daily refresh builds silver from landed data, switches readers only when complete, and stores the reports."""

from __future__ import annotations

import pytest

from bozor.plans import cleaning_jobs, daily_refresh, payment_reports, sales_reports
from bozor.plans.silver import clean_customers, clean_order_items, clean_orders, clean_payments, clean_products, type_ad_report
from bozor.sources.store import read_table
from bozor.sources.tables import read_raw
from tests.conftest import normalise_rows

CLEANED = {
    "customers": ("raw_customers", clean_customers),
    "orders": ("raw_orders", clean_orders),
    "products": ("raw_products", clean_products),
    "payments": ("payment_files", clean_payments),
    "order_items": ("raw_order_items", clean_order_items),
    "ad_stats": ("ad_stats", type_ad_report),
}
JOBS = {
    "payment_health_mart": payment_reports.payment_health_mart,
    "payment_order_reconciliation": payment_reports.payment_order_reconciliation,
    "daily_order_value_utc": sales_reports.daily_order_value_utc,
    "revenue_by_city_month": sales_reports.revenue_by_city_month,
    "customer_order_summary": sales_reports.customer_order_summary,
    "monthly_cohort_retention": sales_reports.monthly_cohort_retention,
    "category_sales": sales_reports.category_sales,
    "ads_vs_orders_daily": sales_reports.ads_vs_orders_daily,
}


def rows(df):
    return normalise_rows(df.drop("silver_ingested_at").collect())


def test_silver_from_landed_data_equals_silver_from_raw_tables(spark, odd_dir, tmp_path):
    home = str(tmp_path / "daily")
    first = rows(daily_refresh.refresh_from_sources(spark, odd_dir, home=home))
    state = daily_refresh.current_silver(spark, home)
    for table, (raw, clean) in CLEANED.items():
        assert rows(state.table(spark, table)) == rows(clean(read_raw(spark, odd_dir, raw))), table
    assert rows(daily_refresh.refresh_from_sources(spark, odd_dir, home=home)) == first
    assert daily_refresh.current_silver(spark, home).path != state.path


def test_a_stopped_refresh_leaves_the_earlier_silver_in_use(spark, small_dir, odd_dir, tmp_path, monkeypatch):
    home = str(tmp_path / "daily")
    with pytest.raises(FileNotFoundError):
        daily_refresh.open_staging_views(spark, home)
    for _ in range(2):  # both places hold a complete silver
        before = daily_refresh.replace_silver(spark, small_dir, home)
    held = rows(before.table(spark, "orders"))

    def fail(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setitem(cleaning_jobs._SILVER_WRITERS, "payments", (fail, None))
        with pytest.raises(RuntimeError, match="stopped"):
            daily_refresh.replace_silver(spark, odd_dir, home)
    assert daily_refresh.current_silver(spark, home) == before
    daily_refresh.open_staging_views(spark, home)
    assert spark.table("stg_orders").count() == sum(held.values())

    after = daily_refresh.replace_silver(spark, odd_dir, home)
    assert daily_refresh.current_silver(spark, home) == after and after.path != before.path


def test_report_tables_equal_the_jobs_over_raw_tables(spark, odd_dir, small_dir, tmp_path):
    home = str(tmp_path / "daily")
    for folder in (small_dir, odd_dir):  # silver of other raw tables is not used
        counts = {r.table_name: r.rows for r in daily_refresh.refresh_report_tables(spark, folder, home).collect()}
    assert set(counts) == set(JOBS)
    for name, job in JOBS.items():
        stored, wanted = read_table(spark, f"{home}/reports/{name}"), job(spark, odd_dir)
        assert stored.columns == wanted.columns
        assert rows(stored) == rows(wanted), name
        assert counts[name] == wanted.count()
    state = daily_refresh.current_silver(spark, home)
    daily_refresh.refresh_report_tables(spark, odd_dir, home)
    assert daily_refresh.current_silver(spark, home) == state
