"""Whitening of embeddings by their principal components.

The components come from the covariance by spectral divide and conquer: the
polar factor of the covariance less a shift tells the directions above the
shift from those below, which cuts the space in two; each part is cut again
until single components are left. The polar factor is computed by dynamically
weighted Halley steps (QDWH), which need only QR factorizations and products.

Spark sums over all vectors; what reaches the driver is as large as the square
of a vector's length, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.lineage import checkpointed

SCALE = 256
_EPS = float(np.finfo(float).eps)


# ---------------------------------------------------------------------------
# Components of a symmetric matrix
# ---------------------------------------------------------------------------


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: its eigenvalues become their signs."""
    n = len(a)
    x = a / np.linalg.norm(a)
    low = _EPS  # a bound below all singular values that matter; it rises to 1
    for _ in range(12):
        square = low * low
        d = (4 * (1 - square) / square**2) ** (1 / 3)
        root = np.sqrt(1 + d)
        p = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        factors = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))[0]
        after = q / r * x + (p - q / r) / np.sqrt(r) * factors[:n] @ factors[n:].T
        after = (after + after.T) / 2
        low = min(1.0, low * (p + q * square) / (1 + r * square))
        change, x = np.linalg.norm(after - x), after
        if change < 1e-13 * n or low == 1.0 and change < 1e-8:
            break
    return x


def components(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    vectors = _divide(a, np.eye(len(a)), count, _EPS * max(float(np.linalg.norm(a)), np.finfo(float).tiny))
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")[:count]
    return values[order], vectors[:, order]


def _divide(a: np.ndarray, basis: np.ndarray, count: int, tolerance: float) -> np.ndarray:
    """Eigenvectors of ``a`` within the invariant subspace ``basis``; at least its ``count`` first ones."""
    part = basis.T @ a @ basis
    part, n = (part + part.T) / 2, len(part)
    if n == 1 or np.abs(part - np.eye(n) * np.trace(part) / n).max() <= tolerance:
        return basis
    if np.abs(part - np.diag(np.diag(part))).max() <= tolerance:
        return basis[:, np.argsort(-np.diag(part), kind="stable")]
    draw = np.random.default_rng(n)
    while True:
        # Any value between the least and the largest diagonal entry has eigenvalues on both sides.
        low, high = np.diag(part).min(), np.diag(part).max()
        shift = low + draw.uniform(0.3, 0.7) * (high - low)
        above = (np.eye(n) + polar_factor(part - shift * np.eye(n))) / 2
        size = round(float(np.trace(above)))
        if 0 < size < n and np.abs(above @ above - above).max() < 1e-10:
            break
        # The shift hit an eigenvalue, or the diagonal is flat: look at the space from another side.
        turn = np.linalg.qr(draw.normal(size=(n, n)))[0]
        basis, part = basis @ turn, turn.T @ part @ turn
    upper = np.linalg.qr(above @ draw.normal(size=(n, size)))[0]
    both = np.linalg.qr(above @ upper, mode="complete")[0]
    first = _divide(a, basis @ both[:, :size], count, tolerance)
    if size >= count:
        return first
    return np.hstack([first, _divide(a, basis @ both[:, size:], count - size, tolerance)])


# ---------------------------------------------------------------------------
# Vectors as whole numbers
# ---------------------------------------------------------------------------


def _whole(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose vector takes part, and these vectors times ``SCALE``, rounded down."""
    column = column.cast(pa.large_list(pa.float64()))
    rows = np.flatnonzero(np.asarray(pc.list_value_length(column).fill_null(-1)) == length)
    found = column.take(pa.array(rows))
    values = found.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), length)
    good = np.isfinite(values).all(axis=1)
    return rows[good], np.floor(SCALE * values[good]).astype(np.int64)


def _vector_length(vectors: DataFrame) -> int:
    """The most frequent length of a vector, the longer of two; 0 if there is none."""
    sizes = vectors.where("embedding IS NOT NULL").groupBy(F.size("embedding").alias("n")).count()
    first = sizes.where("n > 0").orderBy(F.desc("count"), F.desc("n")).first()
    return first["n"] if first else 0


def fit_list(vectors: DataFrame) -> DataFrame:
    """Each different vector once, as whole numbers (column x); written once, since several sums read it."""
    length = _vector_length(vectors)

    def whole(batches):
        for batch in batches:
            x = _whole(batch.column(0), length)[1]
            ends = pa.array(np.arange(len(x) + 1) * length, pa.int32())
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, pa.array(x.ravel()))], ["x"])

    return checkpointed(vectors.select("embedding").mapInArrow(whole, "x array<bigint>").distinct())


def _added(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = None
    for array in arrays:
        total = array if total is None else total + array
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])


def _summed(fitted: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
    """The sum of ``of`` (blocks of vectors to a small array, always of one size) over the fit list.

    Every task sends one array; a few tasks add these up before the driver adds the rest.
    """

    def blocks(batches):
        columns = (batch.column(0) for batch in batches if batch.num_rows)
        return _added(of(c.flatten().to_numpy(zero_copy_only=False).reshape(len(c), -1)) for c in columns)

    def totals(batches):
        return _added(np.frombuffer(x.as_py(), kind) for batch in batches for x in batch.column(0))

    parts = fitted.mapInArrow(blocks, "total binary").repartition(16).mapInArrow(totals, "total binary").toArrow()
    return sum((np.frombuffer(x.as_py(), kind) for x in parts["total"]), np.zeros(0 if not len(parts) else 1, kind))


# ---------------------------------------------------------------------------
# The model
# ---------------------------------------------------------------------------


class Whitening(NamedTuple):
    """Number and sums of the fitted vectors, components as columns, their variances and shares of the whole."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.vectors / np.sqrt(self.variances)


def fit(fitted: DataFrame, count: int = 4) -> Whitening:
    """The first ``count`` components of a fit list; fewer where the vectors span less."""
    totals = _summed(fitted, lambda x: np.append(x.sum(axis=0), len(x)), np.int64)
    if not len(totals):
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    n, sums = int(totals[-1]), totals[:-1]
    mean, length = sums / n, len(sums)
    covariance = _summed(fitted, lambda x: (x - mean).T @ (x - mean), np.float64).reshape(length, length) / n
    covariance = (covariance + covariance.T) / 2
    values, vectors = components(covariance, min(count, length))
    real = values > length * _EPS * max(values[0], 0)
    return Whitening(n, sums, vectors[:, real], values[real], values[real] / max(np.trace(covariance), np.finfo(float).tiny))


def identity_error(fitted: DataFrame, model: Whitening) -> float:
    """The largest difference between the whitened fit list's covariance and the identity."""
    size = len(model.variances)
    if not size:
        return 0.0
    mean = _summed(fitted, lambda x: model.project(x).sum(axis=0), np.float64) / model.n

    def products(x: np.ndarray) -> np.ndarray:
        y = model.project(x) - mean
        return y.T @ y

    covariance = _summed(fitted, products, np.float64).reshape(size, size) / model.n
    return float(np.abs(covariance - np.eye(size)).max())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, component (from 1), deviation, whitened and explained for every vector and component.

    Reads vec_id and embedding. Vectors that are null, hold a null or
    non-finite entry, or differ in length from the most frequent one take no
    part; repeated rows count once for the components and are all returned. A
    table without variance has no components and gives an empty result.
    ``deviation`` is the exact squared distance from the mean times the
    squared number of fitted vectors, null beyond 64 bits.
    """
    size = len(model.variances)

    def rows(batches):
        for batch in batches:
            at, x = _whole(batch.column(1), len(model.sums))
            away = np.abs(model.n * x.astype(float) - model.sums)
            exact = (model.n * x - model.sums) ** 2
            fits = (away**2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array(exact.sum(axis=1), pa.int64(), mask=~fits)
            columns = [
                batch.column(0).take(pa.array(np.repeat(at, size))),
                pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(at))),
                deviation.take(pa.array(np.repeat(np.arange(len(at)), size))),
                pa.array(model.project(x).ravel()),
                pa.array(np.tile(model.explained, len(at))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "deviation", "whitened", "explained"])

    key = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {key}, component int, deviation bigint, whitened double, explained double"
    if not size:
        return vectors.sparkSession.createDataFrame([], schema)
    return vectors.select("vec_id", "embedding").mapInArrow(rows, schema)
