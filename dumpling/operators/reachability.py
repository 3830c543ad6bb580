"""Which nodes of a graph can reach each other: connected parts, and counts of all nodes below a node.

Both work by rounds over stored tables. Sizes of parts and subtrees do not matter to a
task: no group of nodes is ever gathered in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dumpling.session import stored


def _one_way(edges: DataFrame) -> DataFrame:
    """Each pair of different nodes once, whatever its direction."""
    return edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connected parts of an undirected graph: ``node, component, n_nodes``, named by their least node.

    ``edges`` has ``a, b``; the one column of ``nodes`` adds nodes that may have no edge. NULL is no
    node, and an edge with one does not count. In each round every node is merged
    into the first of its neighbours in an order that is drawn anew, so a constant share of
    the nodes that still have neighbours disappears whatever the graph's shape, and a long chain takes
    a number of rounds that grows with the logarithm of its length.
    """
    edges = edges.where("a is not null and b is not null")
    named = nodes.toDF("node").where("node is not null").union(edges.select("a")).union(edges.select("b")).distinct()
    places = stored(named.select("node", F.col("node").alias("place")), "component-places")
    edges = stored(_one_way(edges), "component-edges")
    turn = 0
    while not edges.isEmpty():

        def drawn(node: str, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), node).alias("draw"), F.col(node).alias("node"))

        first = edges.union(edges.select("b", "a")).groupBy("a").agg(F.min(drawn("b")).alias("first"))
        first = first.select(F.col("a").alias("old"), F.least("first", drawn("a"))["node"].alias("new"))
        first = stored(first, "component-merges")
        moved = edges.join(first, F.col("a") == F.col("old")).select(F.col("new").alias("a"), "b")
        moved = moved.join(first, F.col("b") == F.col("old")).select("a", F.col("new").alias("b"))
        edges = stored(_one_way(moved), "component-edges")
        places = places.join(first, F.col("place") == F.col("old"), "left")
        places = stored(places.select("node", F.coalesce("new", "place").alias("place")), "component-places")
        turn += 1
    sizes = places.groupBy("place").agg(F.min("node").alias("component"), F.count("*").alias("n_nodes"))
    return places.join(sizes, "place").select("node", "component", "n_nodes")


def descendant_counts(links: DataFrame) -> DataFrame:
    """Nodes below each node of a hierarchy: ``node, n_children, n_below``.

    ``links`` has ``title, parent``, a NULL parent for a title at the top. Titles may have several
    parents and circles are allowed; each title counts once for a node, however many ways lead up to
    it, and never for itself. Titles that nothing stands below, which are most, climb together
    if they have the same parents. The pairs of such a group or a title with all that is above
    it are stored, so the work grows with the depth of the hierarchy and the square of its circles.
    """
    links = stored(links.select("title", "parent").distinct(), "hierarchy-links")
    up = links.where("parent is not null and parent <> title")
    inner = up.select(F.col("parent").alias("title")).distinct()
    sets = up.groupBy("title").agg(F.array_sort(F.collect_list("parent")).alias("parents"))
    alone = sets.join(inner, "title", "left_semi").select("title", "parents", F.lit(1).cast("long").alias("weight"))
    together = sets.join(inner, "title", "left_anti").groupBy("parents").agg(F.count("*").alias("weight"))
    climbers = alone.unionByName(together, allowMissingColumns=True).withColumn("id", F.monotonically_increasing_id())
    climbers = stored(climbers, "hierarchy-climbers")

    inner_up = stored(up.join(inner, "title", "left_semi"), "hierarchy-inner")
    latest = stored(climbers.select("id", F.explode("parents").alias("node")), "hierarchy-pairs")
    above = latest
    while True:
        higher = latest.join(inner_up, F.col("node") == F.col("title")).select("id", F.col("parent").alias("node")).distinct()
        latest = stored(higher.join(above, ["id", "node"], "left_anti"), "hierarchy-pairs")
        if latest.isEmpty():
            break
        above = above.union(latest)

    below = above.join(climbers.select("id", "title", "weight"), "id").where("title is null or title <> node")
    below = below.groupBy("node").agg(F.sum("weight").alias("n_below"))
    children = up.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = links.select(F.col("title").alias("node")).union(up.select("parent")).distinct()
    counted = nodes.join(children, "node", "left").join(below, "node", "left")
    return counted.select("node", F.coalesce("n_children", F.lit(0)).alias("n_children"), F.coalesce("n_below", F.lit(0)).alias("n_below"))
