"""Nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned from a bounded sample turns each vector into a short binary code
that keeps neighbours close. The code is cut into substrings, and vectors are filed
under the value of each one. A code within ``radius`` bits of a query differs from it
in at most ``radius / substrings`` bits of some substring, so probing the values that
near finds every such code. Their original vectors are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dumpling.llm.labels import in_random_order
from dumpling.llm.storage import saved

SAMPLE = 10_000
#: Queries handled in one pass over the vectors; bounds what is broadcast.
BLOCK_QUERIES = 10_000
SUBSTRING_BITS = 16
#: Share of true neighbours in the sample that the radius must reach.
RECALL = 0.97
_ONES = np.bitwise_count(np.arange(1 << SUBSTRING_BITS, dtype=np.uint32)).astype(np.uint8)


class Codes(NamedTuple):
    """Mean and rotation that turn vectors into codes, and the search radius in bits."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One row of 16-bit substrings for each vector."""
        bits = (vectors - self.mean) @ self.rotation > 0
        padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % SUBSTRING_BITS)))
        return np.packbits(padded, axis=1).view(np.uint16)


def valid_vectors(column: pa.Array, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows that hold a vector of ``size`` finite numbers, not all zero, and these vectors.

    Without ``size`` the most frequent length counts.
    """
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    if size is None:
        size = int(np.bincount(lengths[lengths > 0]).argmax()) if (lengths > 0).any() else 0
    rows = np.flatnonzero((lengths == size) & (size > 0))
    values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = values.reshape(len(rows), max(size, 1))
    fit = np.isfinite(vectors).all(1) & vectors.any(1)
    return rows[fit], vectors[fit]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of two arrays of doubles."""
    return np.sqrt(((a - b) ** 2).sum(1))


def learn_codes(sample: np.ndarray, k: int, rounds: int = 30) -> Codes:
    """Rotate the principal axes so that signs lose little, and pick the radius that reaches ``k`` neighbours."""
    mean = sample.mean(0)
    centred = sample - mean
    axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1]
    placed = centred @ axes
    turn = np.linalg.qr(np.random.default_rng(7).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(placed @ turn > 0, 1.0, -1.0).T @ placed)
        turn = (left @ right).T
    codes = Codes(mean, axes @ turn, 0)
    own, far = codes.encode(sample), []
    for i in range(0, min(len(sample), 300)):
        gap = distances(sample, sample[i])
        gap[i] = np.inf
        near = np.argsort(gap, kind="stable")[: min(k, len(sample) - 1)]
        far.extend(_ONES[own[near] ^ own[i]].sum(1).tolist())
    return codes._replace(radius=int(np.quantile(far, RECALL, method="higher")) if far else 0)


class Index:
    """Codes of a batch of vectors, filed under the value of each substring."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.files = []
        for values in codes.T:
            order = np.argsort(values, kind="stable")
            present, first = np.unique(values[order], return_index=True)
            self.files.append((order, present, np.append(first, len(values))))

    def within(self, query: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from ``query`` in at most ``radius`` bits."""
        allowed = radius // len(self.files)
        probed = np.zeros(len(self.codes), dtype=bool)
        for (order, present, ends), value in zip(self.files, query, strict=True):
            for_value = _ONES[present ^ value] <= allowed
            probed[order[np.repeat(for_value, np.diff(ends))]] = True
        rows = np.flatnonzero(probed)
        return rows[_ONES[self.codes[rows] ^ query].sum(1, dtype=np.int64) <= radius]


def _search(codes: Codes, shared, k: int):
    """Tasks' part of the search: the ``k`` nearest vectors of each query in a partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries, radius = shared.value
        query_codes = codes.encode(queries)
        best: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            rows, vectors = valid_vectors(batch.column("embedding"), queries.shape[1])
            if not len(rows):
                continue
            ids, index = batch.column("vec_id").to_numpy()[rows], Index(codes.encode(vectors))
            for i, query in enumerate(queries):
                near = index.within(query_codes[i], radius)
                near = near[ids[near] != query_ids[i]]
                gap = np.concatenate([best[i][0], distances(vectors[near], query)])
                found = np.concatenate([best[i][1], ids[near]])
                first = np.lexsort((found, gap))[:k]
                best[i] = (gap[first], found[first])
        counts = [len(b[0]) for b in best]
        if sum(counts):
            columns = [np.repeat(query_ids, counts), np.concatenate([b[1] for b in best]), np.concatenate([b[0] for b in best])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query, nearest first.

    Both tables have ``vec_id`` and ``embedding``; ``score`` is the Euclidean distance and
    ties go to the smaller id. A vector is no neighbour of a query with its own id.
    Vectors that are null, zero, of another length than most, or hold a null or
    non-finite number take no part. Queries that find fewer than ``k`` vectors within
    the radius are searched again among all vectors.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "embedding").where("vec_id is not null and embedding is not null").distinct()
    schema = "query_id long, vec_id long, score double"
    sample = vectors.orderBy(*in_random_order("vec_id")).limit(SAMPLE).toArrow()
    _, known = valid_vectors(sample.column("embedding").combine_chunks())
    found = spark.createDataFrame([], schema)
    if len(known):
        codes = learn_codes(known, k)
        for ids, block in _query_blocks(queries, known.shape[1]):
            near = _pass(vectors, codes, ids, block, codes.radius, k, schema)
            counts = {r["query_id"]: r["count"] for r in near.groupBy("query_id").count().collect()}
            short = np.array([counts.get(int(i), 0) < k for i in ids])
            if short.any():
                all_bits = SUBSTRING_BITS * codes.encode(block[:1]).shape[1]
                again = _pass(vectors, codes, ids[short], block[short], all_bits * 2, k, schema)
                near = near.join(F.broadcast(again.select("query_id").distinct()), "query_id", "left_anti").union(again)
            found = found.union(near)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _pass(vectors: DataFrame, codes: Codes, ids: np.ndarray, block: np.ndarray, radius: int, k: int, schema: str) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast((ids, block, radius))
    return saved(vectors.mapInArrow(_search(codes, shared, k), schema), "nearest-found")


def _query_blocks(queries: DataFrame, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of the usable queries, in blocks of bounded size."""
    rows: list = []
    for row in queries.select("vec_id", "embedding").where("vec_id is not null and embedding is not null").distinct().toLocalIterator():
        rows.append(row)
        if len(rows) == BLOCK_QUERIES:
            yield from _usable(rows, size)
            rows = []
    yield from _usable(rows, size)


def _usable(rows: list, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    column = pa.array([r["embedding"] for r in rows], pa.list_(pa.float64()))
    fit, vectors = valid_vectors(column, size)
    if len(fit):
        yield np.array([rows[i]["vec_id"] for i in fit], dtype=np.int64), vectors
