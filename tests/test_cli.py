"""The command line lists the jobs that take a folder of raw tables."""

from __future__ import annotations

from bozor.__main__ import jobs, main


def test_jobs_are_the_runnable_reports():
    found = jobs()
    assert {"refresh_all_silver", "daily_order_value_utc", "payment_health_mart", "usd_price_error_model"} <= set(found)
    assert "build_silver" not in found and "shop_database" not in found


def test_list_prints_every_job(capsys):
    assert main(["list"]) == 0
    assert set(capsys.readouterr().out.split()) == set(jobs())
