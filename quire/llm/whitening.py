"""Whitening of embeddings: uncorrelated components of unit variance, the strongest first.

The covariance is summed by Spark over the distinct integer vectors, centred first and without
any rounding.  Its eigenvectors are found in mixed precision: a fast solve in 32-bit floats,
then Ogita-Aishima refinement, which needs only matrix products in extended precision and
about squares the error each time.  Eigenvalues that lie too close together for the current
error are split by a small solve of their own, with their mean taken out.

Rows whose vector is null or has null or non-finite components are left out.  Shorter vectors
count as if they ended in zeros.  Components without any variance are left out, so equal
vectors give no rows at all.  Rows that repeat are returned as often as they occur, but count
once in the covariance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.vectors import exact, peak, quantized, to_matrix, usable
from quire.session import scratch_path

COMPONENTS = 4


def _off_diagonal(a: np.ndarray) -> np.ndarray:
    return a - np.diag(np.diag(a))


def eigenvectors(matrix: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues and unit eigenvectors (columns) of a symmetric matrix, to more than
    double precision where the platform's ``longdouble`` has it."""
    a = np.asarray(matrix, dtype=np.longdouble)
    size = np.abs(a).max() if a.size else 0
    if not size:
        return np.zeros(len(a), dtype=np.longdouble), np.eye(len(a), dtype=np.longdouble)
    a = a / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    one, norm, before = np.eye(len(a), dtype=np.longdouble), np.sqrt((a * a).sum()), np.inf
    for _ in range(steps):
        r, s = one - x.T @ x, x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        order = np.argsort(-values)
        x, values, r, s = x[:, order], values[order], r[np.ix_(order, order)], s[np.ix_(order, order)]
        error = 2 * (np.sqrt((_off_diagonal(s) ** 2).sum()) + norm * np.sqrt((r * r).sum()))
        if error > before / 2:
            break
        before = error
        gaps = values[None, :] - values[:, None]
        near = np.abs(gaps) <= error
        change = np.where(near, r / 2, (s + values[None, :] * r) / np.where(near, 1, gaps))
        x = x + x @ change
        # neighbours within the error of each other form clusters
        breaks = np.flatnonzero(~near[np.arange(len(a) - 1), np.arange(1, len(a))]) + 1
        for cluster in np.split(np.arange(len(a)), breaks):
            if len(cluster) > 1:
                part = x[:, cluster]
                inner = part.T @ a @ part
                inner = inner - np.eye(len(cluster), dtype=np.longdouble) * (np.trace(inner) / len(cluster))
                spread = np.abs(inner).max()
                if spread > 0:
                    turn = np.linalg.eigh((inner / spread).astype(np.float64))[1]
                    x[:, cluster] = part @ turn.astype(np.longdouble)
        # back to right angles, which nearly equal eigenvalues leave a little open
        x = x @ (1.5 * one - x.T @ x / 2)
    x = x @ (1.5 * one - x.T @ x / 2)
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values)
    return values[order] * size, x[:, order]


@dataclass
class Whitening:
    """What turns an integer vector into whitened components."""

    n: int
    sums: list[int]
    #: One column for each component: a unit eigenvector over the root of its eigenvalue.
    weights: np.ndarray
    #: Each component's share of the total variance.
    explained: list[float]
    #: Largest absolute entry of the whitened covariance minus the identity.
    identity_error: float


def _summed(parts: DataFrame) -> dict[tuple[int, int], int]:
    """Sums of ``value`` for each ``(i, j)``: one row for each pair of dimensions."""
    return {(r["i"], r["j"]): int(r["v"]) for r in parts.groupBy("i", "j").agg(F.sum("value").alias("v")).collect()}


_ENTRIES = "i int, j int, value decimal(38,0)"


def _entries(i: np.ndarray, j: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    numbers = pa.array([int(v) for v in values], pa.decimal128(38, 0))
    return pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), numbers], names=["i", "j", "value"])


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fits on each distinct vector of column ``x`` (integers, all of one length) once; None
    without rows."""
    path = scratch_path(vectors.sparkSession, "whitening")
    vectors.select("x").distinct().write.parquet(path)
    distinct = vectors.sparkSession.read.parquet(path)
    n = distinct.count()
    if not n:
        return None
    width = distinct.select(F.size("x")).first()[0]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, dtype=object)
        for batch in batches:
            x = to_matrix(batch.column(0), width)
            total += exact(x, peak(x) * len(x)).sum(axis=0).astype(object)
        at = np.arange(width)
        yield _entries(at, at, total)

    found = _summed(distinct.mapInArrow(sums, _ENTRIES))
    total = [found.get((i, i), 0) for i in range(width)]
    centre = np.array([round(s / n) for s in total], dtype=np.int64)
    upper = np.triu_indices(width)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros(len(upper[0]), dtype=object)
        for batch in batches:
            x = to_matrix(batch.column(0), width) - centre
            x = exact(x, peak(x) ** 2 * len(x))
            gram += (x.T @ x)[upper].astype(object)
        yield _entries(*upper, gram)

    found = _summed(distinct.mapInArrow(products, _ENTRIES))
    # what the whole-number centre leaves of the mean is taken out in whole numbers as well
    rest = [s - n * int(c) for s, c in zip(total, centre)]
    covariance = np.zeros((width, width), dtype=np.longdouble)
    for (i, j), v in found.items():
        covariance[i, j] = covariance[j, i] = np.longdouble(n * v - rest[i] * rest[j]) / np.longdouble(n * n)
    values, vectors_ = eigenvectors(covariance)
    trace = np.trace(covariance)
    k = min(components, int((values > trace * width * np.finfo(np.float64).eps).sum()))
    weights = vectors_[:, :k] / np.sqrt(values[:k])
    error = weights.T @ covariance @ weights - np.eye(k)
    return Whitening(n, total, weights.astype(np.float64), [float(v / trace) for v in values[:k]],
                     float(np.abs(error).max()) if k else 0.0)


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row for each usable row and component: ``key``, ``component`` (from 1), ``n``
    (vectors in the fit), ``deviation`` (exact squared distance to the mean, times n * n),
    ``whitened``, ``explained`` and ``identity_error``."""
    some = rows.where(usable(vector)).select(F.col(key).alias("key"), quantized(vector).alias("x"))
    width = some.agg(F.max(F.size("x"))).first()[0] or 0
    some = some.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))))
    model = fit(some, components)
    kind = rows.schema[key].dataType.simpleString()
    schema = (f"`{key}` {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    squares = sum(s * s for s in model.sums)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = model.weights.shape[1]
        totals, mean = np.array(model.sums, dtype=object), np.array([s / model.n for s in model.sums])
        for batch in batches:
            x = to_matrix(batch.column("x"), width)
            own = exact(x, peak(x) ** 2 * max(1, width))
            largest = peak(x) * max(map(abs, model.sums), default=0) * max(1, width)
            across = exact(x, largest) @ exact(totals, largest)
            # sum of (n * x - sums) ** 2, multiplied out
            deviation = (own * own).sum(axis=1).astype(object) * model.n**2 - across.astype(object) * (2 * model.n) + squares
            repeated = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(repeated)),
                 pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                 pa.array(np.full(len(repeated), model.n), pa.int64()),
                 pa.array([int(d) for d in deviation[repeated]], pa.decimal128(38, 0)),
                 pa.array(((x - mean) @ model.weights).ravel(), pa.float64()),
                 pa.array(np.tile(model.explained, len(x)), pa.float64()),
                 pa.array(np.full(len(repeated), model.identity_error), pa.float64())],
                names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return some.mapInArrow(transform, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The four strongest whitened components of every embedding; a deviation that is too large
    for 64 bits is null."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet")
    return whiten(rows).withColumn("deviation", F.expr("try_cast(deviation as long)"))
