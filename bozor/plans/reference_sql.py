"""DuckDB SQL that states the expected result of each report, for testing.

Each ``sql/<name>.sql`` file computes, over views named after the raw tables,
what the job of the same name returns. The SQL is an independent statement of
the rules (written for a single-machine engine), not used by the jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(path.stem for path in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of job `name`."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in names()}
