"""Silver jobs: laws, the silver store, staging views and plan shape."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from bozor.plans import cleaning_jobs, daily_refresh
from bozor.plans.silver import (
    ORDER_COLUMNS,
    clean_customers,
    clean_order_items,
    clean_orders,
    clean_payments,
    clean_products,
    type_ad_report,
)
from bozor.plans.staging import publish_views
from bozor.session import LAKE_ROOT_KEY, fresh_folder
from bozor.sources.store import input_roots, read_table, scan_table_path, write_table
from bozor.sources.tables import read_raw

AT = datetime(2026, 1, 1, 12, 0, tzinfo=timezone.utc)


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize(
    "clean, table",
    [(clean_orders, "raw_orders"), (clean_customers, "raw_customers"), (clean_products, "raw_products"),
     (clean_order_items, "raw_order_items")],
)
def test_doubling_the_input_changes_nothing(spark, odd_dir, clean, table):
    raw = read_raw(spark, odd_dir, table)
    assert same_rows(clean(raw, AT), clean(raw.unionAll(raw), AT))


def test_relanded_payment_files_count_once(spark, odd_dir):
    files = read_raw(spark, odd_dir, "payment_files")
    single = clean_payments(files, AT).count()
    assert clean_payments(files.unionAll(files), AT).count() == single


def test_silver_orders_schema(spark, small_dir):
    df = clean_orders(read_raw(spark, small_dir, "raw_orders"), AT)
    assert df.columns == ORDER_COLUMNS
    types = dict(df.dtypes)
    assert types["ordered_at"] == "timestamp_ntz" and types["ordered_at_utc"] == "timestamp_ntz"
    assert types["total_uzs"] == "decimal(18,2)" and types["silver_ingested_at"] == "timestamp"


def test_ad_report_drops_summary_lines_and_types_text(spark):
    # Report lines made up for the test, including a summary line and bad values.
    rows = [
        ("2024-01-05", "c", "g", "mobile", "10", "2", "1,234.50", "1.0", "UZS"),
        ("2024-01-05", "c", "g", "mobile", "10", "2", "1,234.50", "1.0", "UZS"),
        ("Total: Search", "", "", "", "99", "9", "", "3", "UZS"),
        ("2024-13-01", "c", "g", "tablet", "x", "", "", "abc", "UZS"),
    ]
    df = spark.createDataFrame(rows, "report_day string, campaign string, ad_group string, device string, "
                               "impressions string, clicks string, cost string, conversions string, currency string")
    got = type_ad_report(df, AT).collect()
    assert len(got) == 3
    assert str(got[0].cost_uzs) == "1234.50" and got[0].impressions == 10
    bad = [r for r in got if r.device == "tablet"][0]
    assert bad.report_day is None and bad.impressions is None and bad.clicks is None
    assert bad.cost_uzs is None and bad.conversions is None


def test_write_twice_keeps_one_copy_and_types(spark, small_dir):
    stored = cleaning_jobs.write_silver_table(spark, small_dir, at=AT)
    expected = clean_orders(read_raw(spark, small_dir, "raw_orders"), AT)
    assert stored.dtypes == expected.dtypes
    assert same_rows(stored, expected)


def test_overwriting_an_input_is_refused_before_deleting(spark, small_dir):
    path = fresh_folder(spark, "silver/orders")
    write_table(clean_orders(read_raw(spark, small_dir, "raw_orders"), AT), path)
    stored = read_table(spark, path)
    with pytest.raises(ValueError):
        write_table(stored.filter("order_id > 0"), path)
    assert read_table(spark, path).count() == stored.count() > 0


def test_view_shows_a_rewritten_table(spark, small_dir):
    path = fresh_folder(spark, "silver/orders")
    raw = read_raw(spark, small_dir, "raw_orders")
    write_table(clean_orders(raw, AT), path)
    publish_views(spark, {"orders": path}, ["stg_orders"])
    before = spark.table("stg_orders").count()
    write_table(clean_orders(raw.limit(10), AT), path)
    assert spark.table("stg_orders").count() == 10 < before


def test_scan_by_path_returns_stored_rows(spark, small_dir):
    path = fresh_folder(spark, "silver/products")
    write_table(clean_products(read_raw(spark, small_dir, "raw_products"), AT), path)
    scanned = scan_table_path(spark, path)
    assert same_rows(scanned, read_table(spark, path))
    assert spark.catalog.listTables() == [t for t in spark.catalog.listTables() if t.isTemporary]


def test_refresh_all_is_repeatable(spark, small_dir, tmp_path):
    home = str(tmp_path)
    first = {r.table_name: r.rows for r in daily_refresh.refresh_all_silver(spark, small_dir, AT, home).collect()}
    before = daily_refresh.current_silver(spark, home)
    snapshot = {name: before.table(spark, name).collect() for name in first}
    second = {r.table_name: r.rows for r in daily_refresh.refresh_all_silver(spark, small_dir, AT, home).collect()}
    assert first == second
    after = daily_refresh.current_silver(spark, home)
    assert after.run == before.run + 1
    for name, rows in snapshot.items():
        assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, after.table(spark, name).collect()), key=repr)
    assert set(first) == {"customers", "orders", "products", "payments", "order_items", "ad_stats"}


def test_a_silver_job_replaces_its_table_and_counts(spark, small_dir, odd_dir, tmp_path):
    spark.conf.set(LAKE_ROOT_KEY, str(tmp_path))
    try:
        for table, raw in (("orders", "raw_orders"), ("payments", "payment_files"), ("ad_stats", "ad_stats")):
            job = getattr(cleaning_jobs, f"silver_{table}")
            job(spark, odd_dir, AT)
            stored = job(spark, small_dir, AT)
            counts = {r.stage: r.rows for r in cleaning_jobs.stored_row_counts(spark, table).collect()}
            assert counts["written"] == stored.count() == read_table(spark, f"{tmp_path}/silver/{table}").count()
            if raw != "payment_files":
                assert counts["read"] == read_raw(spark, small_dir, raw).count()
        found = {path.name for path in (tmp_path / "silver").iterdir()}
        assert found == {"orders", "payments", "payments-quarantine", "ad_stats", "row_counts"}
    finally:
        spark.conf.unset(LAKE_ROOT_KEY)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("clean, table", [(clean_orders, "raw_orders"), (clean_products, "raw_products"),
                                          (clean_customers, "raw_customers")])
def test_silver_jobs_shuffle_once_and_stay_in_the_jvm(spark, small_dir, clean, table):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(clean(read_raw(spark, small_dir, table), AT))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_silver_payments_never_shuffle_payment_objects(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(clean_payments(read_raw(spark, small_dir, "payment_files"), AT))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_publish_a_subset_of_views(spark, small_dir):
    counts = {r.view_name: r.rows for r in cleaning_jobs.publish_staging_views(spark, small_dir, ["stg_products"], AT).collect()}
    assert counts == {"stg_products": clean_products(read_raw(spark, small_dir, "raw_products"), AT).count()}
    assert spark.table("stg_products").columns == [
        "product_id", "name", "category", "price_listed", "price_uzs_clean", "is_usd_error_detected", "stock",
        "is_active", "silver_ingested_at",
    ]


def test_data_tests_read_stored_tables_only(spark, small_dir):
    from bozor.plans.quality_reports import data_quality_tests

    assert not [path for path in input_roots(data_quality_tests(spark, small_dir)) if path.endswith(".parquet")]


def test_data_tests_on_published_views_match_the_rebuilt_models(spark, small_dir):
    from bozor.plans.quality_reports import check_published_views, data_quality_tests

    daily_refresh.refresh_all_silver(spark, small_dir, AT)
    on_views = {(r.model, r.column_name, r.test): r.failures for r in check_published_views(spark).collect()}
    rebuilt = {(r.model, r.column_name, r.test): r.failures for r in data_quality_tests(spark, small_dir).collect()}
    assert on_views == rebuilt and len(on_views) == 13
