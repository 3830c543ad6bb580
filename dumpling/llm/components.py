"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpling.llm.storage import saved


def _to_least_neighbour(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Reconnect the neighbours of every node to the least node among it and its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = edges.join(least, "a")
    moved = joined.where("b > a") if larger_only else joined
    moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved if larger_only else moved.union(least.select("a", F.col("m").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the undirected ``edges`` (``a, b``) with a neighbour other than itself.

    ``root`` is the least node of the component. Alternates between linking larger
    and smaller neighbours to the local minimum, which takes few passes even on
    long chains and never gathers a component in one task. The roots themselves
    are rows too.
    """
    edges, before = saved(edges.where("a <> b").distinct(), "component-edges"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _to_least_neighbour(both, larger_only=True).where("a <> b").distinct()
        small = _to_least_neighbour(large, larger_only=False).where("a <> b").distinct()
        edges = saved(small, "component-edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
