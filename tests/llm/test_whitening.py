"""Whitened embeddings against a dense decomposition, and the solver on matrices with close eigenvalues."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from bozor.llm.whitening import fit_whitening, leading_eigenpairs, stepped_vectors, whitened_embeddings, whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, x string, id string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, 0, "x", "y") for i, v in rows], SCHEMA)


def clouded(count: int, size: int, seed: int = 1) -> list[list[float]]:
    pick = np.random.default_rng(seed)
    return (pick.standard_normal((count, size)) * np.linspace(3, 0.5, size) + 40).astype(np.float32).tolist()


@pytest.mark.parametrize("size, spread", [(3, 1), (40, 1), (300, 1), (300, 1e-6), (500, 0)])
def test_solver_finds_the_leading_pairs(size, spread):
    pick = np.random.default_rng(5)
    basis = np.linalg.qr(pick.standard_normal((size, size)))[0]
    values = np.sort(1 + spread * pick.random(size))[::-1].copy()
    values[: size // 3] += 1
    matrix = basis * values @ basis.T
    found, vectors = leading_eigenpairs(lambda block: matrix @ block, size)
    assert np.abs(found - values[: len(found)]).max() < 1e-12
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() < 1e-12


def test_components_equal_a_dense_decomposition(spark):
    vectors = clouded(300, 20)
    broken = [None, [None] * 20, [float("nan")] * 20, [float("inf")] + [0.0] * 19, [1e30] * 20, [1.0, 2.0], []]
    rows = [(i, v) for i, v in enumerate([*vectors, vectors[0], *broken])] + [(None, vectors[1]), (2**60 + 1, vectors[2])]
    steps = stepped_vectors(table(spark, rows))
    fitted = fit_whitening(steps)
    x = np.unique(np.floor(64 * np.array(vectors, dtype=float)).astype(np.int64) + 1_000_000, axis=0)
    values, wanted = np.linalg.eigh(np.cov(x.T, bias=True))
    assert fitted.centre.count == len(x) and fitted.identity_error < 1e-9
    assert np.allclose(fitted.values, values[::-1][:16], rtol=1e-10)
    assert np.allclose(fitted.explained, values[::-1][:16] / values.sum(), rtol=1e-10)
    assert np.allclose(np.abs((fitted.vectors * wanted[:, ::-1][:, :16]).sum(axis=0)), 1, atol=1e-10)

    found = {r.id: r for r in whitened_vectors(steps, fitted).collect()}
    assert set(found) == {*range(301), None, 2**60 + 1}
    own = np.floor(64 * np.array(vectors[7], dtype=float)).astype(int) + 1_000_000
    sums = x.sum(axis=0)
    assert found[7].deviation == sum((len(x) * int(v) - int(s)) ** 2 for v, s in zip(own, sums, strict=True))
    centred = np.array([float(int(v) - Fraction(int(s), len(x))) for v, s in zip(own, sums, strict=True)])
    assert np.allclose(found[7].whitened, centred @ fitted.vectors / np.sqrt(fitted.values), atol=1e-9)


def test_vectors_without_variance(spark):
    flat = [(i, [float(i), 2.0 * i, 5.0]) for i in range(9)]
    assert len(fit_whitening(stepped_vectors(table(spark, flat))).values) == 1
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert fit_whitening(stepped_vectors(table(spark, rows))) is None


def test_stored_embeddings(spark, small_dir, tmp_path):
    found = whitened_embeddings(spark, small_dir).toPandas()
    assert found.groupby("vec_id").size().eq(16).all()
    assert found["identity_error"].max() < 1e-9
    table(spark, []).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).count() == 0
