"""Shared fixtures: one local Spark session and the sample table folders.

TEST_DATA_DIR names the folder that holds the sample folders sf0.001, sf0.01
and sf0.1 (and the small ``odd`` sample with nulls and repeated keys).
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from bozor.session import build_session

DATA_DIR = Path(os.environ["TEST_DATA_DIR"])
TABLES = [
    "raw_customers", "raw_products", "raw_orders", "raw_order_items", "payment_files", "payment_refunds", "ad_stats",
]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="bozor-tests-")
    session = build_session(
        "local[4]",
        "bozor-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": scratch,
            "spark.sql.session.timeZone": "UTC",
        },
    )
    session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(DATA_DIR / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(DATA_DIR / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(DATA_DIR / "odd")


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over views named after the raw tables of `folder`."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(folder) / f"{table}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def _norm(value):
    if isinstance(value, float):
        return round(value, 6) if abs(value) < 1e6 else float(f"{value:.10g}")
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral() else value.quantize(Decimal("0.000001"))
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, date):
        return value
    return value


def normalise_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, expected_columns: list[str], expected_rows: list[tuple]) -> None:
    """The DataFrame has the expected columns and the same multiset of rows."""
    assert df.columns == expected_columns
    got = normalise_rows(df.collect())
    want = normalise_rows(expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
