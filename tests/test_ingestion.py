"""Extracts and landings: exact round trips through storage."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bozor.functions.schemas import AD_REPORT, RAW_ORDERS
from bozor.plans import ingestion_jobs
from bozor.session import fresh_folder, local_path
from bozor.sources.extracts import extract_tables, land_by_manifest, select_tables
from bozor.sources.jsonl import scan_jsonl, write_jsonl
from bozor.sources.landing import land_by_prefix, land_csv, read_csv_text, read_landed_drops
from bozor.sources.store import read_table, write_table
from bozor.sources.tables import read_raw


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_jsonl_round_trip_keeps_every_row(spark, odd_dir):
    raw = read_raw(spark, odd_dir, "raw_orders")
    assert same_rows(ingestion_jobs.write_jsonl_extract(spark, odd_dir), raw)


def test_jsonl_overwrite_replaces_and_append_adds(spark, odd_dir):
    raw = read_raw(spark, odd_dir, "raw_orders")
    path = fresh_folder(spark, "extracts") + "/orders"
    write_jsonl(raw, path)
    write_jsonl(raw, path)
    assert same_rows(scan_jsonl(spark, path, RAW_ORDERS), raw)
    appended = fresh_folder(spark, "extracts") + "/orders"
    write_jsonl(raw, appended, "append")
    write_jsonl(raw, appended, "append")
    assert same_rows(scan_jsonl(spark, appended, RAW_ORDERS), raw.unionAll(raw))


def test_broken_line_reads_as_nulls_with_its_text(spark):
    folder = local_path(fresh_folder(spark, "extracts"))
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.json"), "w", encoding="utf-8") as handle:
        # Lines made up for the test: a valid row with an extra key, a truncated line, a row missing keys.
        handle.write('{"order_id": 5, "status": "paid", "extra": 1, "total_uzs": 12.5}\n{"order_id": 1,\n{"status": "x"}\n')
    rows = ingestion_jobs.scan_extract(spark, folder).collect()
    assert len(rows) == 3
    broken = [r for r in rows if r._corrupt_record is not None]
    assert len(broken) == 1 and broken[0]._corrupt_record == '{"order_id": 1,'
    assert all(broken[0][c] is None for c in RAW_ORDERS.fieldNames())
    assert [r.order_id for r in rows if r.status == "paid"] == [5]


def test_inferred_schema_keeps_times_as_text(spark, small_dir):
    got = [(r.position, r.column_name, r.data_type) for r in ingestion_jobs.infer_extract_schema(spark, small_dir).collect()]
    assert got == [
        (1, "customer_id", "bigint"), (2, "delivered_at", "string"), (3, "order_id", "bigint"),
        (4, "ordered_at", "string"), (5, "payment_method", "string"), (6, "shipped_at", "string"),
        (7, "status", "string"), (8, "total_uzs", "double"), (9, "tz_label", "string"),
    ]


def test_only_allow_listed_tables_are_extracted():
    assert select_tables(["orders", "staff_salaries", "customers"], ["customers", "products", "orders"]) == [
        "customers", "orders",
    ]


def test_extract_and_manifest_landing_count_every_line(spark, small_dir):
    counts = {r.source_name: r.lines for r in ingestion_jobs.land_extracts_by_manifest(spark, small_dir).collect()}
    for table, raw in ingestion_jobs.SHOP_TABLES.items():
        assert counts[f"public-{table}.jsonl"] == read_raw(spark, small_dir, raw).count()


def test_missing_listed_extract_fails(spark, small_dir):
    run = fresh_folder(spark, "landing")
    extract_tables(ingestion_jobs.shop_database(spark, small_dir), ["customers"], f"{run}/extracts")
    with pytest.raises(FileNotFoundError):
        land_by_manifest(spark, f"{run}/extracts", f"{run}/bronze")


def test_prefix_landing_routes_and_keeps_bodies(spark, odd_dir):
    files = read_raw(spark, odd_dir, "payment_files")
    bronze = fresh_folder(spark, "bronze")
    landed = read_landed_drops(spark, land_by_prefix(files, bronze))
    assert read_table(spark, f"{bronze}/payments/click").count() == landed.filter("route = 'payments/click'").count() > 0
    routes = {r.route for r in landed.select("route").distinct().collect()}
    assert routes <= {"payments/payme", "payments/click"}
    names = landed.select("file_name")
    assert names.distinct().count() == names.count()
    latest = files.groupBy("file_name").agg(F.max_by("body", F.struct("landed_at", "file_id")).alias("body"))
    joined = landed.join(latest, "file_name").filter(landed.body != latest.body)
    assert joined.count() == 0
    assert landed.filter(~F.col("file_name").startswith("payme_") & ~F.col("file_name").startswith("click_")).count() == 0


def test_prefix_landing_without_matches_is_empty(spark):
    files = spark.createDataFrame([(1, "readme.txt", None, "hi")], "file_id bigint, file_name string, landed_at timestamp, body string")
    landed = read_landed_drops(spark, land_by_prefix(files, fresh_folder(spark, "bronze")))
    assert landed.count() == 0


def test_csv_landing_round_trip(spark, odd_dir):
    # Values made up for the test: commas, quotes, spaces, line breaks and empty text must survive.
    extra = spark.createDataFrame(
        [("2024-01-01", 'camp, "quoted"', "", "mobile", "1", "0", "1,000.00", "0.0", "UZS"),
         ("2024-01-02", "  spaces  ", "two\nlines", "mobile", "1", "0", " 5", "0.0", "UZS ")], AD_REPORT
    )
    report = read_raw(spark, odd_dir, "ad_stats").unionByName(extra)
    landed = read_csv_text(spark, land_csv(report, fresh_folder(spark, "bronze")))
    assert same_rows(landed, report)


@pytest.mark.parametrize("folder", ["plain", "with space", "50%25 off", "буюртмалар"])
def test_no_writer_overwrites_what_it_reads(spark, small_dir, folder):
    base = f"{fresh_folder(spark, 'guard')}/{folder}"
    orders = read_raw(spark, small_dir, "raw_orders")
    write_table(orders, f"{base}/table")
    write_jsonl(orders, f"{base}/lines")
    report = land_csv(read_raw(spark, small_dir, "ad_stats"), base)
    stored = {
        "table": (read_table(spark, f"{base}/table"), write_table),
        "lines": (scan_jsonl(spark, f"{base}/lines", RAW_ORDERS), write_jsonl),
        "ads": (read_csv_text(spark, report), lambda df, _: land_csv(df, base)),
    }
    for name, (df, write) in stored.items():
        rows = df.count()
        with pytest.raises(ValueError):
            write(df.limit(1), f"{base}/{name}")
        assert df.count() == rows > 0
