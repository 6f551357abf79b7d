"""Command line: run the refresh or any job over a folder of raw tables.

    python -m bozor list
    python -m bozor refresh /data/shop/raw --lake /shared/lake
    python -m bozor run daily_order_value_utc /data/shop/raw --output /shared/reports/daily --format parquet

On a cluster, submit the same module with spark-submit; the session's own
settings (master, executors, ``spark.checkpoint.dir``) are used as given.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bozor.plans import (
    buyer_accounts,
    buyer_reports,
    cleaning_jobs,
    daily_refresh,
    ingestion_jobs,
    order_reports,
    payment_follow_up,
    payment_reports,
    price_model,
    quality_reports,
    review_reports,
    sales_reports,
    sales_summaries,
)
from bozor.session import LAKE_ROOT_KEY, build_session
from bozor.sources.store import write_table

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job that takes (spark, folder of raw tables), by name."""
    found: dict[str, Job] = {}
    for module in (buyer_accounts, buyer_reports, cleaning_jobs, daily_refresh, ingestion_jobs, order_reports, payment_follow_up,
                   payment_reports, price_model, quality_reports, review_reports, sales_reports, sales_summaries):
        for name in dir(module):
            value = getattr(module, name)
            if name.startswith("_") or not callable(value) or getattr(value, "__module__", None) != module.__name__:
                continue
            code = getattr(value, "__code__", None)
            if code is None or code.co_varnames[:2] != ("spark", "root"):
                continue
            required = code.co_argcount - len(value.__defaults__ or ())
            if required == 2 and value.__annotations__.get("return") == "DataFrame":
                found[name] = value
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bozor", description=__doc__.split("\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    refresh = commands.add_parser("refresh", help="rebuild every silver table and publish the staging views")
    refresh.add_argument("tables")
    refresh.add_argument("--check", action="store_true", help="run the data tests on the published views")
    run = commands.add_parser("run", help="run one job and show or store its result")
    run.add_argument("job")
    run.add_argument("tables")
    run.add_argument("--output", help="store the result at this path instead of showing it")
    run.add_argument("--format", default="parquet")
    run.add_argument("--rows", type=int, default=50, help="how many rows to show without --output (default 50)")
    for sub in (refresh, run):
        sub.add_argument("--lake", help=f"lake root ({LAKE_ROOT_KEY}); default: a folder in spark.checkpoint.dir")
        sub.add_argument("--master", help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        print("\n".join(sorted(available)))
        return 0
    conf = {LAKE_ROOT_KEY: args.lake} if args.lake else {}
    spark = build_session(args.master, "bozor", conf)
    if args.command == "refresh":
        home = daily_refresh.default_home(spark)
        daily_refresh.refresh_all_silver(spark, args.tables, home=home).show(truncate=False)
        print(f"silver tables: {daily_refresh.current_silver(spark, home).path}")
        if args.check:
            quality_reports.check_published_views(spark).show(truncate=False)
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see `python -m bozor list`")
    result = available[args.job](spark, args.tables)
    if args.output:
        write_table(result, args.output, args.format)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
