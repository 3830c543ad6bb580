"""Whitened vectors against numpy on the whole table, and eigenvectors of clustered eigenvalues."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dumpling.llm import whitening


@pytest.mark.parametrize(
    "values",
    [
        np.arange(1.0, 41.0),
        np.r_[np.ones(20), 1 + 1e-9 * np.arange(10), 5.0, 5.0 + 1e-13, 1e4],
        np.r_[np.zeros(6), 1.0, 2.0],
        np.ones(7),
        np.zeros(3),
        1 + np.arange(30) * 1e-7,
    ],
)
def test_eigenvectors_reach_double_precision(values):
    rng = np.random.default_rng(4)
    turn = np.linalg.qr(rng.normal(size=(len(values),) * 2))[0]
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.eigenvectors(matrix)
    bound = 50 * len(values) * np.finfo(float).eps * max(values.max(), 1)
    assert np.abs(found - np.sort(values)[::-1]).max() < bound
    assert np.abs(matrix @ vectors - vectors * found).max() < bound
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 50 * len(values) * np.finfo(float).eps


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(1)
    table = rng.normal(size=(500, 12)) @ rng.normal(size=(12, 12)) + 1e5
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<double>")
    model = whitening.fit_whitening(docs.repartition(5), "embedding", 4)
    centred = table - table.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(table))
    expected = (centred @ axes / np.sqrt(values))[:, ::-1][:, :4]
    got = np.array([r.whitened for r in whitening.whiten(docs, model, ["vec_id"], "embedding").orderBy("vec_id").collect()])
    signs = np.sign((got * expected).sum(0))
    assert np.abs(got - expected * signs).max() < 1e-8
    assert np.abs(got.T @ got / len(got) - np.eye(4)).max() < 1e-10


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.0, 0.0, 7.0]), (2, [2.0, 0.0, 7.0]), (2, [2.0, 0.0, 7.0]), (None, [4.0, 0.0, 7.0]), (5, None), (6, []), (7, [1.0, None, 2.0]), (8, [nan, 1.0, 1.0]), (9, [1.0, inf, 1.0]), (10, [3.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("vector", F.lit("a name in use"))
    model = whitening.fit_whitening(vectors, "embedding", 8)
    assert model.moments.count == 4 and model.variances == pytest.approx([2.0])
    got = [(r.vec_id, r.vector, r.whitened and round(abs(r.whitened[0]), 9)) for r in whitening.whiten(vectors, model, ["vec_id", "vector"], "embedding").collect()]
    root = round(2**0.5, 9)
    values = {1: root, 2: 0.0, None: root}
    assert sorted(got, key=str) == sorted([(i, "a name in use", values.get(i)) for i, _ in rows], key=str)
    assert whitening.fit_whitening(vectors.limit(0), "embedding", 8) is None
    same = whitening.fit_whitening(vectors.where("vec_id = 2"), "embedding", 8)
    assert [r.whitened for r in whitening.whiten(vectors.where("vec_id = 2"), same, ["vec_id"], "embedding").collect()] == [[], []]
