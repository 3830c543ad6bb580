"""Connected parts and subtree counts against plain searches on made-up graphs."""

from __future__ import annotations

import collections
import math
import random

from dumpling.operators import reachability


def reached(start, neighbours):
    seen, open_nodes = set(), [start]
    while open_nodes:
        for n in neighbours[open_nodes.pop()] - seen:
            seen.add(n)
            open_nodes.append(n)
    return seen


def test_components_equal_a_search_from_every_node(spark):
    rng = random.Random(8)
    edges = [(f"n{rng.randrange(150)}", f"n{rng.randrange(150)}") for _ in range(90)]
    edges += [("hub", f"leaf{i}") for i in range(60)] + [("self", "self"), ("Aa_b", "Aa b"), ("x", None), ("é", "z"), ("é", "z")]
    nodes = [("alone",), ("n0",), (None,)]
    neighbours = collections.defaultdict(set)
    for a, b in edges:
        if b is not None:
            neighbours[a].add(b)
            neighbours[b].add(a)
    want = {"alone": ("alone", 1)}
    for node in {n for (n,) in nodes if n} | set(neighbours):
        part = reached(node, neighbours) | {node}
        want[node] = (min(part, key=str.encode), len(part))
    got = reachability.components(spark.createDataFrame(edges, "a string, b string"), spark.createDataFrame(nodes, "title string"))
    rows = got.collect()
    assert len(rows) == len(want) and {r.node: (r.component, r.n_nodes) for r in rows} == want


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    tables = []
    keep = reachability.stored
    monkeypatch.setattr(reachability, "stored", lambda df, name: tables.append(name) or keep(df, name))
    length = 3_000
    chain = spark.range(length - 1).selectExpr("id as a", "id + 1 as b")
    parts = reachability.components(chain, chain.select("a"))
    assert parts.where(f"component = 0 and n_nodes = {length}").count() == length
    assert tables.count("component-merges") <= 2 * math.log2(length)


def test_subtrees_with_diamonds_and_circles(spark):
    rng = random.Random(2)
    links = [("top", None), ("a", "top"), ("b", "top"), ("c", "a"), ("c", "b"), ("d", "c"), ("d", "c"), ("e", "c"), ("f", "no page")]
    links += [("p", "q"), ("q", "r"), ("r", "p"), ("s", "q"), ("r", "top"), ("own", "own"), ("one", "other"), ("other", "one")]
    links += [(f"t{i}", f"t{rng.randrange(40)}") for i in range(80) for _ in range(rng.randrange(3))]
    up = collections.defaultdict(set)
    for title, parent in links:
        if parent and parent != title:
            up[title].add(parent)
    nodes = {t for t, _ in links} | {p for _, p in links if p}
    above = {t: reached(t, up) - {t} for t in list(up)}
    want = {n: (sum(n in up[t] for t in above), sum(n in a for a in above.values())) for n in nodes}
    rows = reachability.descendant_counts(spark.createDataFrame(links, "title string, parent string")).collect()
    assert len(rows) == len(want) and {r.node: (r.n_children, r.n_below) for r in rows} == want
