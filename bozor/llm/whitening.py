"""Whitening of embeddings: their strongest principal components, each scaled to unit variance.

Components are the leading eigenvectors of the covariance matrix, found by the
Jacobi-Davidson method. The matrix is never formed. Each task multiplies its own
centred vectors with a few candidate directions, and only these small products
are summed. Candidates are improved by a correction equation, solved by MINRES
in the space orthogonal to what is known, and joined to a search space; the best
vectors of that space (Rayleigh-Ritz) are locked once their residual is as small
as double precision allows.

Entries are counted in steps of 1/64 from a fixed offset, so that sums, means
and distances from the mean are exact whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bozor.llm.scratch import Scratch
from bozor.sources.tables import table_path

COMPONENTS = 16
GUARD = 8  # candidates beyond those wanted, so that close eigenvalues are not mixed up
INNER_STEPS = 3
STEPS, OFFSET = 64, 1_000_000
PRECISION = 100 * np.finfo(float).eps


def _minres(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column, all improved by the same products."""
    old, beta = np.zeros_like(right), np.linalg.norm(right, axis=0)
    now = right / np.where(beta > 0, beta, 1)
    solution, way, way_old = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    left = beta.copy()
    cos = cos_old = np.ones_like(beta)
    sin = sin_old = np.zeros_like(beta)
    for _ in range(steps):
        image = apply(now)
        delta = (now * image).sum(axis=0)
        following = image - delta * now - beta * old
        beta_next = np.linalg.norm(following, axis=0)
        turned = cos * delta - cos_old * sin * beta
        size = np.hypot(turned, beta_next)
        safe = np.where(size > 0, size, 1)
        way_next = (now - (sin * delta + cos_old * cos * beta) * way - sin_old * beta * way_old) / safe
        cos_old, sin_old, cos, sin = cos, sin, turned / safe, beta_next / safe
        solution += cos * left * way_next
        left = -sin * left
        way_old, way, old, now = way, way_next, now, following / np.where(beta_next > 0, beta_next, 1)
        beta = beta_next
    return solution


def _new_directions(found: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``found`` adds to the span of the known orthonormal vectors."""
    found = found / np.maximum(np.linalg.norm(found, axis=0), np.finfo(float).tiny)
    for _ in range(2):  # once more, as the first pass leaves rounding errors
        for basis in known:
            found = found - basis @ (basis.T @ found)
        left, sizes, _ = np.linalg.svd(found, full_matrices=False)
        found = left[:, sizes > 1e-8]
    return found


def leading_eigenpairs(
    product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int = COMPONENTS, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """(values, vectors): the largest eigenvalues, falling, of the symmetric matrix behind ``product``.

    ``product`` multiplies the matrix with a few columns at once. Residuals end
    at ``PRECISION`` of the largest eigenvalue, or where rounding stops them.
    """
    wanted = min(wanted, size)
    width = min(size, wanted + GUARD)
    space = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, width)))[0]
    images = product(space)
    locked, values = np.empty((size, 0)), []
    best, stalled = np.inf, 0
    while True:
        ritz, turn = np.linalg.eigh((space.T @ images + images.T @ space) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        residuals = images - space * ritz
        residuals -= locked @ (locked.T @ residuals)
        errors = np.linalg.norm(residuals, axis=0)
        scale = max([abs(ritz[0]), *values])
        open_errors = errors[: wanted - len(values)]
        best, stalled = (open_errors.max(), 0) if open_errors.max() < best / 2 else (best, stalled + 1)
        complete = space.shape[1] + locked.shape[1] == size or (stalled > 4 and best < 1e-10 * scale)
        done = 0
        while done < len(open_errors) and (complete or errors[done] <= PRECISION * scale):
            done += 1
        if done:
            values += ritz[:done].tolist()
            locked = np.hstack([locked, space[:, :done]])
            best = np.inf
        if len(values) == wanted:
            order = np.argsort(values)[::-1]
            return np.array(values)[order], locked[:, order]
        space, images, ritz, residuals = space[:, done:], images[:, done:], ritz[done:], residuals[:, done:]
        if space.shape[1] > 4 * width:  # go on from the best part of a large space
            space, images = space[:, : 2 * width], images[:, : 2 * width]
        some = min(width - len(values), space.shape[1])
        near, shifts = space[:, :some], ritz[:some]

        def outside(block: np.ndarray, near=near) -> np.ndarray:
            block = block - near * (near * block).sum(axis=0)
            return block - locked @ (locked.T @ block)

        corrections = _minres(
            lambda block, shifts=shifts: outside(product(outside(block)) - shifts * outside(block)), -residuals[:, :some], INNER_STEPS
        )
        new = _new_directions(corrections, space, locked)
        if not new.shape[1]:
            new = _new_directions(np.random.default_rng(len(values)).standard_normal((size, width)), space, locked)
        space, images = np.hstack([space, new]), np.hstack([images, product(new)])


BLOCK_ENTRIES = 2_000_000
Part = Callable[[np.ndarray], np.ndarray]


def stepped_vectors(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(id, x): each usable vector in whole steps.

    Vectors that are null or hold a null, infinite or undefined entry, or one too
    large to count, are left out. So are vectors of another length than most.
    """
    entries = F.col(column).cast("array<double>")
    countable = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < F.lit(2.0**50)))
    steps = F.transform(entries, lambda c: F.floor(c * STEPS).cast("long") + OFFSET)
    found = vectors.where(F.col(column).isNotNull() & countable & (F.size(entries) > 0))
    found = found.select(F.col(id_column).cast("long").alias("id"), steps.alias("x"))
    lengths = found.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("size"))
    usual = lengths.first()
    return found.where(F.size("x") == (usual["size"] if usual else 0))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """A column of vectors of equal length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            matrix = _matrix(batch["x"])
            rows = max(1, BLOCK_ENTRIES // matrix.shape[1])
            parts = [matrix[i : i + rows] for i in range(0, len(matrix), rows)]
            yield pa.RecordBatch.from_pydict(
                {"vectors": [len(part) for part in parts], "data": [part.tobytes() for part in parts]}
            )


def _summed(blocks: DataFrame, size: int, part: Part, exact: bool = False) -> np.ndarray:
    """The sum of ``part`` over all stored blocks. Each task sends one array, and these are summed entry by entry."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for data in batch["data"]:
                own = part(np.frombuffer(data, np.int64).reshape(-1, size)).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pd.DataFrame({"entry": np.arange(len(total)), "value": total})

    parts = blocks.select("data").mapInPandas(run, f"entry long, value {'long' if exact else 'double'}")
    value = F.sum(F.col("value").cast("decimal(38,0)")) if exact else F.sum("value")
    rows = parts.groupBy("entry").agg(value.alias("value")).collect()
    out = np.empty(len(rows), dtype=object if exact else float)
    for row in rows:
        out[row.entry] = int(row.value) if exact else row.value
    return out


@dataclass(frozen=True)
class Centre:
    """The exact mean of ``count`` vectors: ``whole + rest / count`` in each dimension."""

    count: int
    whole: np.ndarray
    rest: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.count

    def deviation(self, x: np.ndarray) -> list[str]:
        """For each vector the squared distance from the mean, times the square of ``count``, in full."""
        off = self.count * (x - self.whole) - self.rest
        if off.size and float(np.abs(off).max()) ** 2 * off.shape[1] >= 2.0**62:
            off = off.astype(object)
        return [str(total) for total in (off * off).sum(axis=1)]


@dataclass(frozen=True)
class Whitening:
    """Fitted components (columns of ``vectors``) with their share of all variance, and how well they whiten the fit list."""

    centre: Centre
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centre.centred(x) @ (self.vectors / np.sqrt(self.values))


def fit_whitening(steps: DataFrame, components: int = COMPONENTS, scratch: Scratch | None = None) -> Whitening | None:
    """Fit to each distinct vector of ``steps`` (x) once. None if there are no vectors or all are equal.

    Components without variance, as in vectors that lie in a plane, are left out.
    """
    scratch = scratch or Scratch(steps.sparkSession, "whitening")
    blocks = scratch.keep(steps.select("x").distinct().mapInArrow(_packed, "vectors long, data binary"), "fit-list")
    count = blocks.agg(F.sum("vectors")).first()[0] or 0
    if count < 2:
        return None
    size = len(blocks.first()["data"]) // 8 // blocks.first()["vectors"]
    sums = _summed(blocks, size, lambda x: x.sum(axis=0), exact=True)
    centre = Centre(count, (sums // count).astype(np.int64), (sums % count).astype(np.int64))

    def product(directions: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = centre.centred(x)
            return centred.T @ (centred @ directions)

        return _summed(blocks, size, part).reshape(directions.shape) / count

    values, vectors = leading_eigenpairs(product, size, components)
    kept = values > 1e-10 * values[0]
    values, vectors = values[kept], vectors[:, kept]
    scaled = vectors / np.sqrt(values)

    def part(x: np.ndarray) -> np.ndarray:
        centred = centre.centred(x)
        white = centred @ scaled
        return np.concatenate([[np.square(centred).sum()], white.sum(axis=0), (white.T @ white).ravel()])

    total = _summed(blocks, size, part) / count
    means, products = total[1 : len(values) + 1], total[len(values) + 1 :].reshape(len(values), -1)
    error = np.abs(products - np.outer(means, means) - np.eye(len(values))).max()
    return Whitening(centre, values, vectors, values / total[0], float(error))


def whitened_vectors(steps: DataFrame, fitted: Whitening) -> DataFrame:
    """(id, deviation, whitened) for every row of ``steps`` (id, x); repeated rows each give one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch["x"])
                white = fitted.apply(x)
                ends = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], pa.array(fitted.centre.deviation(x)), pa.ListArray.from_arrays(ends, white.ravel())],
                    ["id", "deviation", "whitened"],
                )

    found = steps.mapInArrow(run, "id long, deviation string, whitened array<double>")
    return found.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable stored embedding on its 16 leading components, one row for each component."""
    steps = stepped_vectors(spark.read.parquet(table_path(root, "embeddings")))
    fitted = fit_whitening(steps)
    if fitted is None:
        return spark.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        )
    shares = F.array(*[F.lit(float(share)) for share in fitted.explained])
    rows = whitened_vectors(steps, fitted).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), F.lit(fitted.centre.count).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened", shares[F.col("at")].alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )
