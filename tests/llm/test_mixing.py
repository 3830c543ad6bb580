"""Mixed sources against a plain computation of their targets. All texts are made up for the tests."""

from __future__ import annotations

import collections
import random

import pytest
from pyspark.sql import functions as F

from dumpling.llm import mixing

DOCS = "doc_id long, source string, text string"


def plain_targets(sizes, weights):
    """Share all words by weight; what exceeds three times a source goes to the others, again by weight."""
    capped, targets = set(), {}
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        open_weight = sum(weights[s] for s in sizes if s not in capped)
        targets = {s: 3 * sizes[s] if s in capped else left * weights[s] / open_weight for s in sizes}
        above = {s for s in sizes if s not in capped and targets[s] >= 3 * sizes[s]}
        if not above:
            return targets
        capped |= above


def test_targets_are_met_within_half_a_document(spark):
    rng = random.Random(3)
    counts = {None: 40, "a": 3, "b": 900, "é": 5, "z": 60, "B": 30}
    rows = [(s, rng.randint(1, 80)) for s, n in counts.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, s, " w\n" * n) for i, (s, n) in enumerate(rows)], DOCS)
    weights = mixing.weights_in_turn(docs, [1, 2, 3])
    by_source = {r.source: r.weight for r in weights.collect()}
    assert by_source == {"B": 1, "a": 2, "b": 3, "z": 1, "é": 2, None: 3}
    got = mixing.mix_sources(docs, weights, ["doc_id", "source"]).collect()
    assert sorted(got) == sorted(mixing.mix_sources(docs.repartition(7), weights, ["doc_id", "source"]).collect(), key=lambda r: r.doc_id)
    sizes, taken = collections.Counter(), collections.Counter()
    for r in got:
        assert r["size"] == rows[r.doc_id][1] and 0 <= r.copies <= 3
        sizes[r.source] += r["size"]
        taken[r.source] += r.copies * r["size"]
    expected = plain_targets(sizes, by_source)
    for r in got:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(expected[r.source])
    assert 0 < sum(expected[s] == 3 * sizes[s] for s in sizes) < len(sizes)
    for source in sizes:
        assert abs(taken[source] - expected[source]) <= 40


def test_preferred_documents_are_taken_in_proportion(spark):
    """In 400 sources of the same ten documents, the copies come near the expected ones."""
    rows = [(10 * s + i, f"s{s}", "five words in each text") for s in range(400) for i in range(10)]
    docs = spark.createDataFrame(rows, DOCS)
    weights = docs.select("source", F.lit(1.0).alias("weight")).distinct()
    preference = F.when(F.col("doc_id") % 10 == 0, 40).otherwise(1 + F.col("doc_id") % 2)
    mixed = mixing.mix_sources(docs, weights, ["doc_id"], preference=preference)
    mean = {r.k: r.copies for r in mixed.groupBy((F.col("doc_id") % 10).alias("k")).agg(F.avg("copies").alias("copies")).collect()}
    assert mean[0] == 3
    unit = 7 / 14
    for k in range(1, 10):
        assert mean[k] == pytest.approx(unit * (1 + k % 2), abs=0.09)


def test_odd_rows_and_clashing_names(spark):
    rows = [(1, "a", None), (2, "a", ""), (3, None, " \t"), (4, "a", "x" * 70_000), (5, "b", "one two"), (5, "b", "one two"), (None, None, "no id here")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("size", F.lit("a name in use")).withColumn("level", F.lit(None).cast("string"))
    weights = spark.createDataFrame([("a", 1.0), (None, 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights, ["doc_id", "size"])
    assert mixed.columns == ["doc_id", "size", "size_", "source_size", "target", "copies"]
    got = sorted(((r.doc_id or 0, r.size_, r.source_size, r.target, r.copies) for r in mixed.collect()))
    assert got == [(0, 3, 3, 5.0, 2), (1, 0, 1, 3.0, 0), (2, 0, 1, 3.0, 0), (3, 0, 3, 5.0, 0), (4, 1, 1, 3.0, 3), (5, 2, 4, 0.0, 0), (5, 2, 4, 0.0, 0)]
    empty = docs.limit(0)
    assert mixing.mix_sources(empty, mixing.weights_in_turn(empty, [1]), ["doc_id"]).count() == 0
