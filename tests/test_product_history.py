"""The product history keeps closed versions, reopens returning rows and survives reruns."""

from __future__ import annotations

from datetime import date

import pytest

from bozor.functions.schemas import RAW_PRODUCTS
from bozor.plans.product_history import apply_extract, product_history

ONE, TWO, THREE, FOUR = (date(2026, 1, d) for d in (1, 2, 3, 4))


def extract(spark, *rows):
    """Products as (id, stock); a null in another column must compare equal."""
    return spark.createDataFrame([(i, None, "Дом", None, stock, True) for i, stock in rows], RAW_PRODUCTS)


def periods(spark, path):
    found = product_history(spark, path).select("product_id", "stock", "valid_from", "valid_to").collect()
    return sorted((tuple(r) for r in found), key=str)


def test_history_across_extracts(spark, tmp_path):
    path = str(tmp_path / "product history")
    assert periods(spark, path) == []
    apply_extract(spark, path, extract(spark, (1, 5), (1, 5), (1, 6), (2, None)), ONE)
    apply_extract(spark, path, extract(spark, (1, 5), (3, 1)), TWO)
    apply_extract(spark, path, extract(spark, (1, 5), (2, None)), THREE)
    wanted = [(1, 5, ONE, None), (1, 6, ONE, TWO), (2, None, ONE, TWO), (2, None, THREE, None), (3, 1, TWO, THREE)]
    assert periods(spark, path) == sorted(wanted, key=str)

    apply_extract(spark, path, extract(spark, (1, 5), (2, None)), THREE)
    assert periods(spark, path) == sorted(wanted, key=str)
    with pytest.raises(ValueError, match="too late"):
        apply_extract(spark, path, extract(spark, (1, 5)), TWO)


def test_an_empty_extract_closes_everything(spark, tmp_path):
    path = str(tmp_path / "history")
    apply_extract(spark, path, extract(spark, (1, 5)), ONE)
    apply_extract(spark, path, extract(spark), TWO)
    apply_extract(spark, path, extract(spark), THREE)
    apply_extract(spark, path, extract(spark, (1, 5)), FOUR)
    assert periods(spark, path) == sorted([(1, 5, ONE, TWO), (1, 5, FOUR, None)], key=str)


def test_a_stopped_run_leaves_the_last_day_readable(spark, tmp_path):
    path = str(tmp_path / "history")
    apply_extract(spark, path, extract(spark, (1, 5)), ONE)
    apply_extract(spark, path, extract(spark, (1, 6)), TWO)
    (tmp_path / "history" / f"extract_day={TWO}" / "_SUCCESS").unlink()  # as if the second day had not finished
    assert periods(spark, path) == [(1, 5, ONE, None)]
    apply_extract(spark, path, extract(spark, (1, 7)), TWO)
    assert periods(spark, path) == sorted([(1, 5, ONE, TWO), (1, 7, TWO, None)], key=str)
