"""Payment drop files: selection, parsing, quarantine and the silver payments job."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from bozor.functions.schemas import PAYMENT_FILES
from bozor.plans import cleaning_jobs
from bozor.plans.silver import clean_payments
from bozor.sources.payments import payment_documents, provider_payments, quarantined_landings
from bozor.streaming.payment_drops import incremental_rows

PAYME_BODY = """[
  {"payment_id": "aa01", "order_id": 7, "amount": 12345, "currency": "UZS", "status": "paid",
   "source": "payme", "paid_at": "2024-01-01 10:00:00"},
  {"payment_id": "aa02", "order_id": null, "amount": 500, "currency": "860", "status": "pending",
   "source": "Payme", "paid_at": null}
]"""
CLICK_BODY = '[{"payment_id": "77", "order_id": 9, "amount": 100.50, "status": "paid", "source": "click"}]'


def drop_folder(spark):
    # File names and bodies are made up for the test; one body is truncated on purpose.
    rows = [
        (1, "payme_20240101_01.json", datetime(2024, 1, 1, 12), PAYME_BODY),
        (2, "click_20240101_01.json", datetime(2024, 1, 1, 13), CLICK_BODY),
        (3, "click_20240101_01.json", datetime(2024, 1, 2, 13), CLICK_BODY),
        (4, "payme_20240102_02.json", datetime(2024, 1, 2, 9), '[{"payment_id": "aa03",'),
        (5, "payme_20240102_03.json.tmp", datetime(2024, 1, 2, 9), "id,amount\n1,1000\n"),
        (6, "Payme_20240102_04.json", datetime(2024, 1, 2, 9), PAYME_BODY),
        (7, "click_20240103_05.json", datetime(2024, 1, 3, 9), '{"payment_id": "78", "amount": 1}'),
        (8, "click_20240103_06.json", datetime(2024, 1, 3, 9), "[]"),
    ]
    return spark.createDataFrame(rows, PAYMENT_FILES)


def test_only_provider_files_once_each_and_readable(spark):
    objects = provider_payments(drop_folder(spark)).collect()
    assert sorted(o.payment_id for o in objects) == ["77", "aa01", "aa02"]


def test_quarantine_lists_every_unreadable_provider_landing(spark):
    names = sorted(r.file_name for r in quarantined_landings(drop_folder(spark)).collect())
    assert names == ["click_20240103_05.json", "payme_20240102_02.json"]


def test_silver_payments_values(spark):
    got = {r.payment_id: r for r in clean_payments(drop_folder(spark)).collect()}
    assert got["aa01"].amount_uzs == Decimal("123.45")
    assert got["aa01"].paid_at == datetime(2024, 1, 1, 10, 0)
    assert got["aa02"].amount_uzs == Decimal("500.00")
    assert got["aa02"].order_id is None and got["aa02"].paid_at is None
    assert got["77"].amount_uzs == Decimal("100.50") and got["77"].currency is None


def test_documents_of_one_provider_mark_corrupt_bodies(spark):
    rows = payment_documents(drop_folder(spark), "click").collect()
    by_file = {}
    for row in rows:
        by_file.setdefault(row.file_name, []).append(row)
    assert len(by_file["click_20240101_01.json"]) == 1
    assert [r.payment_id for r in by_file["click_20240103_05.json"]] == ["78"]
    assert "click_20240103_06.json" not in by_file
    corrupt = payment_documents(drop_folder(spark), "payme").filter("corrupt").collect()
    assert [(r.file_name, r.payment_id) for r in corrupt] == [("payme_20240102_02.json", None)]


def test_stage_counts_come_from_the_writing_run(spark, medium_dir):
    counts = {(r.job, r.stage): r.rows for r in cleaning_jobs.silver_stage_row_counts(spark, medium_dir).collect()}
    for job in ("customers", "orders", "products"):
        assert counts[(job, "deduplicated")] <= counts[(job, "read")]
        assert counts[(job, "written")] == counts[(job, "deduplicated")]
    payments = {counts[("payments", s)] for s in ("read", "merged", "scaled", "written")}
    assert len(payments) == 1


def test_silver_payments_keep_every_object(spark, medium_dir):
    silver = cleaning_jobs.silver_payments(spark, medium_dir)
    feeds = {r.feed: r.rows for r in cleaning_jobs.payment_feed_counts(spark, medium_dir).collect()}
    assert silver.count() == feeds[None] == feeds["payme"] + feeds["click"]


def test_drop_folder_of_real_files(spark):
    import os

    from bozor.session import fresh_folder, local_path
    from bozor.sources.payments import read_drop_folder

    folder = local_path(fresh_folder(spark, "drops"))
    os.makedirs(folder)
    # Drop files made up for the test, one of them a stray export.
    files = {"payme_20240101_01.json": PAYME_BODY, "click_20240101_01.json": CLICK_BODY, "click-export_1.csv": "id\n1\n"}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
            handle.write(text)
    landed = read_drop_folder(spark, folder)
    assert sorted(r.file_name for r in landed.collect()) == sorted(files)
    bodies = {r.file_name: r.body for r in landed.collect()}
    assert bodies["payme_20240101_01.json"] == PAYME_BODY
    assert sorted(r.payment_id for r in clean_payments(landed).collect()) == ["77", "aa01", "aa02"]


def test_status_history_lists_each_status_once_in_first_landing_order(spark):
    import json

    from bozor.plans.payment_reports import payment_status_history
    from bozor.session import fresh_folder
    from bozor.sources.tables import table_path

    # Payment drops made up for the test: "p1" goes pending, pending, paid, then
    # pending again; "hot" is delivered in many files; "p2" gets two statuses in one file.
    deliveries = [("p1", "pending", 1), ("p1", "pending", 2), ("p1", "paid", 3), ("p1", "pending", 4)]
    deliveries += [("hot", "pending" if day % 7 else "failed", day) for day in range(1, 300)]
    deliveries += [("hot", "paid", 300)]
    rows = []
    for file_id, (payment, status, day) in enumerate(deliveries):
        body = json.dumps([{"payment_id": payment, "order_id": 1, "amount": 100, "status": status, "source": "click"}])
        rows.append((file_id, f"click_{file_id:05d}.json", datetime(2024, 1, 1) + timedelta(days=day), body))
    rows.append((900, "click_99999.json", datetime(2025, 1, 1), json.dumps([
        {"payment_id": "p2", "status": "paid", "source": "click"},
        {"payment_id": "p2", "status": "pending", "source": "click"},
    ])))
    root = fresh_folder(spark, "history")
    spark.createDataFrame(rows, PAYMENT_FILES).write.parquet(table_path(root, "payment_files"))

    got = {r.payment_id: r for r in payment_status_history(spark, root).collect()}
    assert got["p1"].status_history == ["pending", "paid"]
    assert got["p1"].latest_status == "pending" and got["p1"].settled is False
    assert got["p1"].deliveries == 4
    assert got["hot"].status_history == ["pending", "failed", "paid"]
    assert got["hot"].deliveries == 300 and got["hot"].latest_status == "paid" and got["hot"].settled is True
    # Same landing and file: statuses tie and go in name order; the latest is the larger status.
    assert got["p2"].status_history == ["paid", "pending"] and got["p2"].latest_status == "pending"


def bodies(spark):
    # Bodies made up for the test: an array after blanks is sound, anything beside the array isn't.
    sound = {"lf": "\n" + CLICK_BODY, "tab": "\t" + CLICK_BODY + "\r\n"}
    unsound = {"text": CLICK_BODY + " end", "two": CLICK_BODY + CLICK_BODY, "comma": CLICK_BODY + "," + CLICK_BODY, "blank": " "}
    rows = [
        (i, f"click_20240101_{name}.json", datetime(2024, 1, 1, 13), body)
        for i, (name, body) in enumerate((sound | unsound).items())
    ]
    name = lambda key: f"click_20240101_{key}.json"
    return spark.createDataFrame(rows, PAYMENT_FILES), sorted(map(name, sound)), sorted(map(name, unsound))


def test_blanks_around_an_array_are_fine_and_other_text_is_not(spark):
    files, sound, unsound = bodies(spark)
    assert sorted(r.file_name for r in provider_payments(files).collect()) == sound
    assert sorted(r.file_name for r in quarantined_landings(files).collect()) == unsound
    documents = payment_documents(files, "click").collect()
    assert sorted(r.file_name for r in documents if r.corrupt) == unsound
    assert sorted(r.file_name for r in documents if not r.corrupt) == sound
    rows = incremental_rows(files).collect()
    assert sorted(r.file_name for r in rows if r.kind == "quarantine") == unsound
    assert sum(r.kind == "payment" for r in rows) == len(sound)
