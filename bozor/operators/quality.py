"""Generic data tests and duplicate-inflation measures.

Each test gives one failure count and never drops or changes rows. All tests
of a run are unioned into one plan, so Spark reuses the shared scans and
shuffles of the models they read.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_SCHEMA = "model string, column_name string, test string, failures bigint, passed boolean"


@dataclass(frozen=True)
class Check:
    """One generic test: `test` is unique, not_null, accepted_values or relationships."""

    model: str
    column: str
    test: str
    values: tuple[str, ...] = ()
    parent_model: str | None = None
    parent_column: str | None = None


def _result(check: Check, failures: DataFrame) -> DataFrame:
    return failures.select(
        F.lit(check.model).alias("model"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.test).alias("test"),
        F.col("failures").cast(T.LongType()).alias("failures"),
    )


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values that occur more than once."""
    repeated = df.filter(F.col(column).isNotNull()).groupBy(column).count().filter(F.col("count") > 1)
    return repeated.agg(F.count(F.lit(1)).alias("failures"))


def relationships_failures(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null value has no parent row.

    Child rows are counted per value first (a partial aggregation, so a value
    held by a large share of rows arrives as one row), and only the distinct
    values meet the parent keys in the anti join.
    """
    keys = parent.select(F.col(parent_column).alias(column)).filter(F.col(column).isNotNull()).distinct()
    per_value = child.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    orphans = per_value.join(keys, column, "left_anti")
    return orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("failures"))


def _column_checks(df: DataFrame, model: str, checks: Sequence[Check]) -> DataFrame:
    """not_null and accepted_values checks of one model, all in one aggregation over it."""
    metrics = []
    for i, check in enumerate(checks):
        column = F.col(check.column)
        if check.test == "not_null":
            metrics.append(F.count_if(column.isNull()).alias(f"c{i}"))
        else:
            outside = column.isNotNull() & ~column.isin(list(check.values))
            metrics.append(F.count_distinct(F.when(outside, column)).alias(f"c{i}"))
    counts = df.agg(*metrics)
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(check.model).alias("model"),
                    F.lit(check.column).alias("column_name"),
                    F.lit(check.test).alias("test"),
                    F.col(f"c{i}").cast(T.LongType()).alias("failures"),
                )
                for i, check in enumerate(checks)
            ]
        )
    )
    return counts.select(stacked)


def run_checks(models: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per check: model, column_name, test, failures and passed (failures = 0).

    Row-local tests (not_null, accepted_values) of a model share one
    aggregation; unique needs a grouping per column and relationships an
    anti join.
    """
    results = []
    row_local: dict[str, list[Check]] = {}
    for check in checks:
        df = models[check.model]
        if check.test in ("not_null", "accepted_values"):
            row_local.setdefault(check.model, []).append(check)
            continue
        if check.test == "unique":
            failures = unique_failures(df, check.column)
        elif check.test == "relationships":
            failures = relationships_failures(df, check.column, models[check.parent_model], check.parent_column)
        else:
            raise ValueError(f"unknown test {check.test!r}")
        results.append(_result(check, failures))
    for model, model_checks in row_local.items():
        results.append(_column_checks(models[model], model, model_checks))
    union = results[0]
    for result in results[1:]:
        union = union.unionByName(result)
    return union.withColumn("passed", F.col("failures") == 0)


def inflation(df: DataFrame, name: str, key: Sequence[str]) -> DataFrame:
    """One row: rows, distinct rows (nulls equal), distinct non-null keys and rows per distinct row.

    Copies are counted before anything is shuffled; rows and keys are then
    counted on the distinct rows alone.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(*key).agg(F.sum("_copies").alias("_copies"), F.count(F.lit(1)).alias("_versions"))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    counts = per_key.agg(
        total("_copies").alias("rows"),
        total("_versions").alias("distinct_rows"),
        F.count_if(reduce(and_, [F.col(column).isNotNull() for column in key])).alias("distinct_keys"),
    )
    return counts.select(
        F.lit(name).alias("table_name"),
        "rows",
        "distinct_rows",
        "distinct_keys",
        F.try_divide(F.col("rows").cast(T.DoubleType()), F.col("distinct_rows").cast(T.DoubleType())).alias("inflation"),
    )
