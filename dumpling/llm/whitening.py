"""Whitening of vectors: uncorrelated components of variance one.

Tasks sum the products of centred vectors, so the covariance matrix, whose size depends on
the number of dimensions only, is all that reaches the driver. Its eigenvectors are first
found in single precision and then corrected in double precision by the iteration of Ogita
and Aishima, which needs matrix products only and doubles the correct digits each time.
It cannot tell apart eigenvectors whose eigenvalues lie closer together than the present
error; these are separated by solving the small problem within the space they span.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

#: Directions whose share of the largest variance is below this do not vary but for rounding.
LEAST_VARIANCE = 1e-12
#: Corrections of the eigenvectors. Two reach double precision from single; clusters need a few more.
ROUNDS = 10
#: Eigenvalues count as clustered if they differ by less than so many times the error.
CLUSTER = 10


class Moments(NamedTuple):
    """Number of vectors, their sums by dimension, and their covariance with divisor ``count``."""

    count: int
    sums: np.ndarray
    covariance: np.ndarray


class Whitening(NamedTuple):
    """Moments of the vectors it was fitted to, variances by falling size, and unit axes as columns."""

    moments: Moments
    variances: np.ndarray
    axes: np.ndarray


def is_finite_vector(vector: Column) -> Column:
    """Whether ``vector`` is there and holds finite numbers only."""
    numbers = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(numbers, F.lit(False))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _summed(vectors: DataFrame, size: int, rows: int, compute: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of the ``rows`` x ``size`` matrix that ``compute`` gives for many of them at once."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rows, size))
        for batch in batches:
            total += compute(_matrix(batch.column(0), size))
        yield pa.RecordBatch.from_pydict({"row": pa.array(range(rows), pa.int32()), "sums": pa.array(list(total), pa.list_(pa.float64()))})

    sums = vectors.mapInArrow(partial, "row int, sums array<double>").select("row", F.posexplode("sums").alias("column", "sum"))
    result = np.zeros((rows, size))
    for row, column, value in sums.groupBy("row", "column").agg(F.sum("sum")).toLocalIterator():
        result[row, column] = value
    return result


def moments(df: DataFrame, vector_col: str) -> Moments | None:
    """Moments of the usable vectors: those of the most frequent length that hold finite numbers only.

    Of equally frequent lengths the smaller counts. None if there is no such vector.
    """
    vectors = df.select(F.col(vector_col).cast("array<double>").alias("v")).where(is_finite_vector(F.col("v")) & (F.size("v") > 0))
    most = vectors.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if most is None:
        return None
    size, count = most
    vectors = vectors.where(F.size("v") == size)
    sums = _summed(vectors, size, 1, lambda v: v.sum(0, keepdims=True))[0]
    mean = sums / count

    def products(v: np.ndarray) -> np.ndarray:
        return (v - mean).T @ (v - mean)

    return Moments(count, sums, _summed(vectors, size, size, products) / count)


def _separated(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, error: float) -> np.ndarray:
    """``vectors`` with those of clustered ``values`` replaced by the eigenvectors within the space that they span."""
    order = np.argsort(values)
    breaks = np.flatnonzero(np.diff(values[order]) > error) + 1
    vectors = vectors.copy()
    for cluster in np.split(order, breaks):
        if len(cluster) > 1:
            basis = np.linalg.qr(vectors[:, cluster])[0]
            shifted = matrix @ basis - values[cluster].mean() * basis
            inner = basis.T @ shifted
            vectors[:, cluster] = basis @ np.linalg.eigh((inner + inner.T) / 2)[1]
    return vectors


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric ``matrix`` by falling size, and its unit eigenvectors as columns."""
    scale = np.abs(matrix).max() or 1.0
    matrix = matrix / scale
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.float64)
    norm, unit = np.linalg.norm(matrix, 2), np.eye(len(matrix))
    for _ in range(ROUNDS):
        skew = unit - vectors.T @ vectors
        product = vectors.T @ (matrix @ vectors)
        product = (product + product.T) / 2
        values = np.diag(product) / (1 - np.diag(skew))
        error = CLUSTER * (np.linalg.norm(product - np.diag(values), 2) + norm * np.linalg.norm(skew, 2))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > error
        change = np.where(apart, (product + values * skew) / np.where(apart, gaps, 1.0), skew / 2)
        vectors = _separated(matrix, vectors + vectors @ change, values, error)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors) / np.einsum("ij,ij->j", vectors, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, (vectors / np.linalg.norm(vectors, axis=0))[:, order]


def fit_whitening(df: DataFrame, vector_col: str, components: int) -> Whitening | None:
    """Learn the first ``components`` of the usable vectors of ``df``; see :func:`moments`.

    There are fewer if the vectors vary in fewer directions, none if they are all equal.
    None if no vector is usable.
    """
    found = moments(df, vector_col)
    if found is None:
        return None
    variances, axes = eigenvectors(found.covariance)
    varying = int((variances > LEAST_VARIANCE * max(variances[0], 0)).sum())
    used = min(components, varying)
    return Whitening(found, variances[:used], axes[:, :used])


def whiten(df: DataFrame, model: Whitening, keep: list[str], vector_col: str, whitened_col: str = "whitened") -> DataFrame:
    """The columns ``keep`` of all rows and ``whitened``, an array with the value of each component.

    Vectors that :func:`moments` leaves out get null. Repeated rows give repeated results.
    ``whitened_col`` must not be among ``keep``.
    """
    size = len(model.moments.sums)
    mean, axes = model.moments.sums / model.moments.count, model.axes / np.sqrt(model.variances)
    vector = F.col(vector_col).cast("array<double>")
    usable = F.when(is_finite_vector(vector) & (F.size(vector) == size), vector)
    names = [f"kept_{i}" for i in range(len(keep))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(len(keep))
            placed = (_matrix(column.drop_null(), size) - mean) @ axes
            rows = iter(placed)
            values = [next(rows) if there else None for there in column.is_valid().to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(values, pa.list_(pa.float64()))], names=[*names, "whitened"])

    kept = [F.col(c).alias(name) for c, name in zip(keep, names, strict=True)]
    schema = StructType([*(StructField(n, df.schema[c].dataType) for c, n in zip(keep, names, strict=True)), StructField("whitened", ArrayType(DoubleType()))])
    return df.select(*kept, usable.alias("vector")).mapInArrow(run, schema).toDF(*keep, whitened_col)
