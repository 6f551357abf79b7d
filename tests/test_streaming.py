"""The incremental payments stream: restart from a checkpoint, re-landed names, quarantine."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from bozor.functions.schemas import PAYMENT_FILES, PAYMENT_REFUNDS
from bozor.plans.silver import clean_payments
from bozor.session import fresh_folder
from bozor.streaming.payment_drops import (
    landed_files_stream,
    read_incremental_payments,
    read_incremental_quarantine,
    start_incremental_payments,
)
from bozor.streaming.payment_refunds import read_payment_refunds, refund_notices_stream, start_payment_refunds

AT = datetime(2026, 1, 1, tzinfo=timezone.utc)


def body(*ids: str, source: str = "payme") -> str:
    objects = ",".join(
        f'{{"payment_id": "{i}", "order_id": 1, "amount": 1000, "currency": "UZS", "status": "paid", '
        f'"source": "{source}", "paid_at": "2024-01-01 10:00:00"}}'
        for i in ids
    )
    return f"[{objects}]"


# Landed files made up for the test.
FIRST = [
    (1, "payme_20240101_a.json", datetime(2024, 1, 1, 10), body("p1", "p2")),
    (2, "click_20240101_a.json", datetime(2024, 1, 1, 11), body("c1", source="click")),
    (3, "readme_1.txt", datetime(2024, 1, 1, 12), "not a provider file"),
]
SECOND = [
    (4, "payme_20240101_a.json", datetime(2024, 1, 3, 10), body("p1", "p2")),
    (5, "payme_20240102_b.json", datetime(2024, 1, 3, 11), '[{"payment_id": "p3",'),
    (6, "click_20240102_b.json", datetime(2024, 1, 3, 12), body("c2", "c1", source="click")),
]


def land(spark, folder, rows):
    spark.createDataFrame(rows, PAYMENT_FILES).coalesce(1).write.mode("append").parquet(folder)


def run_stream(spark, source, output, checkpoint):
    query = start_incremental_payments(landed_files_stream(spark, source), output, checkpoint, AT)
    query.awaitTermination()


def test_restart_neither_loses_nor_repeats_rows(spark):
    source = fresh_folder(spark, "landing-log")
    run = fresh_folder(spark, "stream")
    output, checkpoint = f"{run}/out", f"{run}/checkpoint"
    land(spark, source, FIRST)
    run_stream(spark, source, output, checkpoint)
    assert read_incremental_payments(spark, output).count() == 3
    run_stream(spark, source, output, checkpoint)
    assert read_incremental_payments(spark, output).count() == 3
    land(spark, source, SECOND)
    run_stream(spark, source, output, checkpoint)
    streamed = read_incremental_payments(spark, output)
    assert sorted(r.payment_id for r in streamed.collect()) == ["c1", "c1", "c2", "p1", "p2"]
    batch = clean_payments(spark.createDataFrame(FIRST + SECOND, PAYMENT_FILES), AT)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    quarantined = read_incremental_quarantine(spark, output).collect()
    assert [(r.file_name, r.body) for r in quarantined] == [("payme_20240102_b.json", SECOND[1][3])]


def test_stream_straight_from_a_drop_folder(spark):
    import os

    from bozor.session import local_path
    from bozor.streaming.payment_drops import drop_folder_stream

    drops = fresh_folder(spark, "drops")
    os.makedirs(local_path(drops))
    # Pretty-printed over several lines, as providers send them.
    for name, body_text in (("payme_20240105_a.json", body("p9")), ("click_20240105_a.json", body("c9", source="click"))):
        with open(os.path.join(local_path(drops), name), "w", encoding="utf-8") as handle:
            handle.write(body_text.replace(", ", ",\n  ").replace("[", "[\n").replace("]", "\n]\n"))
    run = fresh_folder(spark, "stream")
    query = start_incremental_payments(drop_folder_stream(spark, drops), f"{run}/out", f"{run}/checkpoint", AT)
    query.awaitTermination()
    rows = read_incremental_payments(spark, f"{run}/out").collect()
    assert sorted((r.payment_id, str(r.amount_uzs)) for r in rows) == [("c9", "1000.00"), ("p9", "10.00")]


def test_refunds_meet_their_payments_whichever_lands_first(spark):
    files, notices = fresh_folder(spark, "landing-log"), fresh_folder(spark, "notices")
    run = fresh_folder(spark, "refund-stream")

    def arrive(landed, refunds):
        if landed:
            land(spark, files, landed)
        if refunds:
            rows = [(i, payment, "click", Decimal(5), status, at) for i, payment, status, at in refunds]
            spark.createDataFrame(rows, PAYMENT_REFUNDS).coalesce(1).write.mode("append").parquet(notices)
        start_payment_refunds(
            landed_files_stream(spark, files), refund_notices_stream(spark, notices), f"{run}/rows", f"{run}/checkpoint"
        ).awaitTermination()
        found = read_payment_refunds(spark, f"{run}/rows").collect()
        return sorted((row.payment_id, row.refund_id or 0) for row in found)

    # Made-up notices: one before its payment is known, one pending, one a second too late, one on the last second.
    early = [
        (1, "c2", "done", "2024-01-05 10:00:00"), (2, "p1", "pending", "2024-01-05 10:00:00"),
        (3, "p2", "done", "2024-03-01 10:00:01"), (4, "p2", "done", "2024-03-01 10:00:00"),
    ]
    assert arrive(FIRST, early) == [("c1", 0), ("p1", 0), ("p2", 4)]
    assert arrive([], []) == [("c1", 0), ("p1", 0), ("p2", 4)]
    assert arrive(SECOND, []) == [("c1", 0), ("c2", 1), ("p1", 0), ("p2", 4)]
    late = [(5, "c1", "done", "2024-01-01 10:00:00"), (4, "p2", "done", "2024-03-01 10:00:00"), (6, "c1", "done", "2023-12-31 10:00:00")]
    assert arrive([], late) == [("c1", 5), ("c2", 1), ("p1", 0), ("p2", 4)]
