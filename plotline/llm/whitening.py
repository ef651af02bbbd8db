"""Whitening of embeddings: pivoted Cholesky of the scatter, then one-sided Jacobi rotations.

Entries are rounded down to whole 256ths, so sums over all vectors are exact and do
not depend on how Spark deals the rows. The model is fitted on each distinct vector once.
Tasks add up products of centred entries; Spark's driver receives one number per pair of
dimensions, factors that matrix with pivoted Cholesky, and rotates the factor's columns
until they are orthogonal. Their squared norms are the eigenvalues of the covariance, and
the normalised columns its components. The covariance is never squared or solved as a
whole, so small eigenvalues stay accurate.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotline.llm.shared import ship_package, stage

#: Steps per unit that entries are rounded down to.
STEPS = 256
#: Larger entries do not fit a long after scaling and count as not finite.
_LARGEST = 2.0**54
#: Largest sum of products that doubles hold exactly.
_EXACT = 2**53


class Whitening(NamedTuple):
    """What was learned from `n` distinct vectors: their sums per dimension, the eigenvalues of
    their covariance (falling), its components as columns, and its trace."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    trace: float

    def explained(self) -> np.ndarray:
        """The share of all variance that each component holds."""
        return self.eigenvalues / self.trace if self.trace else self.eigenvalues


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor F with F @ F.T equal to the positive semidefinite matrix, one column per rank."""
    rest, factor = matrix.astype(np.float64), np.zeros_like(matrix, np.float64)
    # What rounding may leave of a variance that is zero.
    least = len(matrix) * np.finfo(np.float64).eps * max(np.trace(rest), 0)
    for k in range(len(matrix)):
        pivot = int(np.argmax(np.diagonal(rest)))
        if rest[pivot, pivot] <= least:
            return factor[:, :k]
        factor[:, k] = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(factor[:, k], factor[:, k])
        rest[pivot], rest[:, pivot] = 0, 0
    return factor


def jacobi(factor: np.ndarray, sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and unit eigenvectors of factor @ factor.T, by rotating pairs of columns."""
    columns = factor.T.copy()
    for _ in range(sweeps):
        rotated = False
        for p in range(len(columns)):
            for q in range(p + 1, len(columns)):
                a, b, both = columns[p] @ columns[p], columns[q] @ columns[q], columns[p] @ columns[q]
                if abs(both) <= 1e-15 * np.sqrt(a * b):
                    continue
                rotated = True
                slope = (b - a) / (2 * both)
                tangent = (1 if slope >= 0 else -1) / (abs(slope) + np.hypot(1, slope))
                cosine = 1 / np.hypot(1, tangent)
                columns[p], columns[q] = (
                    cosine * (columns[p] - tangent * columns[q]),
                    cosine * (columns[q] + tangent * columns[p]),
                )
        if not rotated:
            break
    values = (columns**2).sum(1)
    order = np.argsort(-values, kind="stable")
    vectors = (columns[order] / np.sqrt(values[order])[:, None]).T
    # Either sign is right; the largest entry is made positive, so that runs agree.
    largest = vectors[np.abs(vectors).argmax(0), np.arange(vectors.shape[1])] if vectors.size else np.ones(0)
    return values[order], vectors * np.sign(largest)


def _whole(vector: str) -> Column:
    """The vector in whole steps, or null if it has null or non-finite entries."""
    usable = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < _LARGEST), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(F.lit(float(STEPS)) * c.cast("double"))))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _totals(fit: DataFrame, width: int, centre: np.ndarray | None) -> list[int]:
    """Exact sums over all vectors: of each dimension, or with a centre of each centred
    dimension and then of each product of two."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: np.ndarray | int = 0
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            if centre is None:
                sums = sums + x.astype(object).sum(0) if _large(x) else sums + x.sum(0)
                continue
            x = x - centre
            if _large(x):
                x = x.astype(object)
                products = x.T @ x
            else:
                products = (x.T.astype(np.float64) @ x.astype(np.float64)).astype(np.int64)
            sums = sums + np.concatenate([x.sum(0), products.ravel()]).astype(object)
        if isinstance(sums, np.ndarray):
            whole = pa.array([int(s) for s in sums], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), whole], ["place", "value"])

    found = fit.mapInArrow(run, "place bigint, value decimal(38,0)").groupBy("place").agg(F.sum("value").alias("value"))
    # One row per dimension or pair of dimensions, whatever the number of vectors.
    return [int(row["value"]) for row in sorted(found.collect())]


def _large(x: np.ndarray) -> bool:
    """Whether sums of products of the entries could leave the numbers that doubles hold exactly."""
    return len(x) > 0 and float(np.abs(x.astype(np.float64)).max()) ** 2 * len(x) >= _EXACT


def fit_whitening(fit: DataFrame, width: int) -> Whitening:
    """Fit on all rows of `fit` (x: vectors of whole numbers, each `width` long)."""
    n = fit.count()
    if not n or not width:
        return Whitening(n, np.zeros(width, object), np.zeros(0), np.zeros((width, 0)), 0.0)
    sums = np.array(_totals(fit, width, None), object)
    centre = np.array([round(int(s) / n) for s in sums], np.int64)
    totals = _totals(fit, width, centre)
    rest, products = np.array(totals[:width], object), np.array(totals[width:], object).reshape(width, width)
    # The centre is a whole number near the mean; what it is off by is taken out exactly.
    scatter = n * products - np.outer(rest, rest)
    covariance = np.array([[int(v) / n**2 for v in row] for row in scatter])
    values, components = jacobi(pivoted_cholesky(covariance))
    return Whitening(n, sums, values, components, float(np.trace(covariance)))


def project(vectors: DataFrame, model: Whitening, count: int, *keys: str) -> DataFrame:
    """The keys of each row of `vectors` (x), its squared distance `deviation` from the mean, times
    n squared (null if beyond a long), and `whitened`: its first `count` components, each with variance 1."""
    width, n = len(model.sums), model.n
    weights = model.components[:, :count] / np.sqrt(model.eigenvalues[:count])
    limit = max((abs(int(s)) for s in model.sums), default=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("x"), width)
            short = (n * int(np.abs(x).max(initial=0)) + limit) ** 2 * max(width, 1) < 2**63
            away = x * n - model.sums.astype(np.int64) if short else x.astype(object) * n - model.sums
            deviation = [d if d < 2**63 else None for d in (away**2).sum(1).tolist()]
            whitened = (away / n).astype(np.float64) @ weights
            ends = np.arange(len(x) + 1, dtype=np.int32) * weights.shape[1]
            columns = [batch.column(k) for k in keys]
            columns += [pa.array(deviation, pa.int64()), pa.ListArray.from_arrays(ends, whitened.ravel())]
            yield pa.RecordBatch.from_arrays(columns, [*keys, "deviation", "whitened"])

    kinds = "".join(f"{key} bigint, " for key in keys)
    return vectors.select(*keys, "x").mapInArrow(run, f"{kinds}deviation bigint, whitened array<double>")


def whiten(embeddings: DataFrame, components: int = 4, vector: str = "embedding") -> DataFrame:
    """The leading whitened components of every vector, and how well the model fits.

    Returns per row of `embeddings` (vec_id and the vector) that can be used: vec_id, n (distinct vectors),
    deviation, whitened and explained (arrays, one entry per component) and identity_error: how far the
    covariance of the whitened distinct vectors is from the identity at most.

    Rows are left out if their vector is null, has null or non-finite entries, or is not
    as long as most distinct vectors (of equally frequent lengths the longest counts). Repeated
    rows each give a row. Directions without any variance give no component, so an empty
    table gives no rows, and equal vectors give empty arrays.
    """
    ship_package(embeddings.sparkSession)
    rows = embeddings.select("vec_id", _whole(vector).alias("x")).where("x IS NOT NULL")
    fit = stage(rows.select("x").distinct(), "distinct-vectors")
    lengths = fit.groupBy(F.size("x").alias("width")).count()
    best = lengths.agg(F.max(F.struct("count", "width"))["width"]).first()[0]
    width = best or 0
    fit = fit.where(F.size("x") == width)
    model = fit_whitening(fit, width)
    count = min(components, len(model.eigenvalues))
    pairs = [(a, b) for a in range(count) for b in range(a, count)]
    error = 0.0
    if pairs:
        part = [F.col("whitened")[i] for i in range(count)]
        found = project(fit, model, count).agg(*(F.covar_pop(part[a], part[b]) for a, b in pairs)).first()
        error = max(abs(value - (a == b)) for (a, b), value in zip(pairs, found))
    explained = F.array(*(F.lit(float(share)) for share in model.explained()[:count])).cast("array<double>")
    return project(rows.where(F.size("x") == width), model, count, "vec_id").select(
        "vec_id",
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained.alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
