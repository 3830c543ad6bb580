"""Checks against brute force, sketch error bounds, and physical-plan shape, on the stored test tables."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from dumpling.operators import search
from dumpling.plans import graph_jobs, taxonomy_jobs, weblog_jobs, wiki_jobs
from dumpling.sources.lines import read_lines
from dumpling.sources.records import tagged_records
from tests.compare import duck


def _literal_search(rows):
    """Repeat expand-then-merge on Python rows until no row is GRAY (the definition of the search)."""
    rank = {"WHITE": 0, "GRAY": 1, "BLACK": 2}
    name = {v: k for k, v in rank.items()}

    def merge(items):
        by_id = collections.defaultdict(list)
        for r in items:
            by_id[r[0]].append(r)
        out = []
        for i, rs in by_id.items():
            lists = [r[1] for r in rs if r[1]]
            dists = [r[2] for r in rs if r[2] is not None]
            d = min(dists) if dists else None
            parents = [r[4] for r in rs if d is not None and r[2] == d and r[4] is not None]
            out.append((i, max(lists) if lists else [], d, name[max(rank[r[3]] for r in rs)],
                        min(parents) if parents else None))
        return out

    state = merge(rows)
    while any(r[3] == "GRAY" for r in state):
        expanded = []
        for r in state:
            expanded.append((r[0], r[1], r[2], "BLACK" if r[3] == "GRAY" else r[3], r[4]))
            if r[3] == "GRAY":
                for nb in r[1]:
                    expanded.append((nb, [], None if r[2] is None else r[2] + 1, "GRAY", r[0]))
        state = merge(expanded)
    return state


def test_shortest_paths_equals_repeated_steps(spark, sf_small, tmp_path):
    rows = [tuple(r) for r in graph_jobs.read_search_state(spark, sf_small)
            .select(*search.STATE_COLUMNS).collect()]
    expected = sorted((r[0], r[2], r[3], r[4]) for r in _literal_search(rows))
    got = graph_jobs.shortest_paths(spark, sf_small, output_dir=str(tmp_path / "a"))
    assert sorted((r.id, r.distance, r.color, r.parent) for r in got.collect()) == expected
    resumed = graph_jobs.shortest_paths_resume(spark, sf_small, output_dir=str(tmp_path / "b"))
    assert sorted((r.id, r.distance, r.color, r.parent) for r in resumed.collect()) == expected
    hist = graph_jobs.hop_histogram(spark, sf_small, output_dir=str(tmp_path / "c")).collect()
    assert sum(r.n_nodes for r in hist) == len(expected)


def test_every_reached_node_is_one_hop_past_its_parent(spark, sf_small, tmp_path):
    final = {r.id: r for r in graph_jobs.shortest_paths(spark, sf_small, output_dir=str(tmp_path / "a")).collect()}
    for r in final.values():
        if r.parent is not None:
            assert final[r.parent].distance + 1 == r.distance
            assert r.id in final[r.parent].neighbors


def test_search_on_taxon_graph_matches_bfs(spark, sf_small, tmp_path):
    graph = {r.title: r.links for r in taxonomy_jobs.build_taxon_graph(
        spark, sf_small, output_dir=str(tmp_path / "g")).collect()}
    source = min(graph)
    dist, parent, frontier = {source: 0}, {source: None}, [source]
    while frontier:
        nxt = {}
        for u in frontier:
            for v in graph.get(u, []):
                if v not in dist:
                    nxt[v] = min(nxt.get(v, u), u)
        for v, p in nxt.items():
            dist[v], parent[v] = dist[frontier[0]] + 1, p
        frontier = sorted(nxt)
    expected = {t: (dist.get(t), parent.get(t)) for t in graph}
    expected.update({t: (dist[t], parent[t]) for t in dist})
    got = {r.id: (r.distance, r.parent) for r in taxonomy_jobs.search_on_taxon_graph(
        spark, sf_small, output_dir=str(tmp_path / "s")).collect()}
    assert got == expected


def test_records_under_tiny_splits(spark, sf_small):
    lines = read_lines(spark, sf_small, "wiki_dump")
    base = sorted(tuple(r) for r in tagged_records(lines, "<page>", "</page>").collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        small = sorted(tuple(r) for r in tagged_records(read_lines(spark, sf_small, "wiki_dump"), "<page>", "</page>",
                                                        chunk_bytes=1024).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert small == base


def _exact(con, sql):
    return dict(con.sql(sql).fetchall())


def _check_frequent(got: dict, exact: dict, total: int):
    for item, n in exact.items():
        if n > 0.001 * total:
            assert item in got, item
    for item, est in got.items():
        assert exact.get(item, 0) >= 0.0009 * total, item
        assert abs(est - exact.get(item, 0)) <= 0.0001 * total, item


def test_approx_top_clients(spark, sf_mid):
    con = duck(sf_mid)
    from dumpling.plans.weblog_sql import HITS_PER_IP_SQL

    exact = _exact(con, HITS_PER_IP_SQL)
    got = {r.ip: r.est_hits for r in weblog_jobs.approx_top_clients(spark, sf_mid).collect()}
    _check_frequent(got, exact, sum(exact.values()))


def test_approx_top_link_targets(spark, sf_mid):
    from dumpling.plans.wiki_sql import LINK_COUNTS_SQL

    exact = _exact(duck(sf_mid), LINK_COUNTS_SQL)
    got = {r.target: r.est_n for r in wiki_jobs.approx_top_link_targets(spark, sf_mid).collect()}
    _check_frequent(got, exact, sum(exact.values()))


def test_approx_distinct_clients(spark, sf_mid):
    from dumpling.plans.weblog_sql import CLIENT_IPS_SQL

    con = duck(sf_mid)
    sql = f"""
    SELECT date_trunc('hour', timezone('UTC', a.received_at)) AS hour, count(*) AS n, count(DISTINCT c.ip) AS d
    FROM ({CLIENT_IPS_SQL}) c JOIN (SELECT DISTINCT hit_id, received_at FROM access_log) a USING (hit_id)
    GROUP BY 1"""
    exact = {r[0]: (r[1], r[2]) for r in con.sql(sql).fetchall()}
    got = {r.hour: (r.n_hits, r.n_clients) for r in weblog_jobs.approx_distinct_clients(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for hour, (n, d) in exact.items():
        assert got[hour][0] == n
        assert abs(got[hour][1] - d) <= 0.03 * d


def test_approx_distinct_link_targets(spark, sf_mid):
    from dumpling.plans.wiki_sql import LINK_COUNTS_SQL

    exact = _exact(duck(sf_mid), LINK_COUNTS_SQL)
    row = wiki_jobs.approx_distinct_link_targets(spark, sf_mid).first()
    assert row.n_links == sum(exact.values())
    assert abs(row.n_targets - len(exact)) <= 0.03 * len(exact)


def test_approx_page_size_quantiles(spark, sf_mid):
    sizes = sorted(r.n_bytes for r in wiki_jobs.page_sizes(spark, sf_mid).collect())
    n = len(sizes)
    for r in wiki_jobs.approx_page_size_quantiles(spark, sf_mid).collect():
        positions = [i + 1 for i, s in enumerate(sizes) if s == r.n_bytes]
        assert positions, r
        assert min(abs(i - r.q * n) for i in positions) <= 0.005 * n + 1


@pytest.mark.parametrize("job", [
    wiki_jobs.most_linked_titles, wiki_jobs.page_size_histogram, wiki_jobs.red_links, weblog_jobs.hits_per_ip,
    taxonomy_jobs.build_taxon_graph, graph_jobs.pagerank_step,
])
def test_plans_stay_in_the_jvm(spark, sf_small, job, tmp_path):
    kwargs = {} if job in (wiki_jobs.red_links, graph_jobs.pagerank_step) else {"output_dir": str(tmp_path / "o")}
    df = job(spark, sf_small, **kwargs)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_record_scan_plan_has_no_python_or_product(spark, sf_small):
    df = wiki_jobs.title_inlinks(spark, sf_small, output_dir=None)
    plan = wiki_jobs._inlinks(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert df.count() > 0
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "parquet" in plan.lower()


def test_scan_prunes_columns(spark, sf_small):
    plan = weblog_jobs.client_ips(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "received_at" not in plan and "server" not in plan


def test_sparse_title_scan_equals_dense(spark, sf_small):
    lines = read_lines(spark, sf_small, "wiki_dump")
    for chunk in (4096, 32 * 1024 * 1024):
        dense = sorted(tuple(r) for r in tagged_records(lines, "<title>", "</title>", unterminated="drop",
                                                        chunk_bytes=chunk).collect())
        sparse = sorted(tuple(r) for r in tagged_records(lines, "<title>", "</title>", unterminated="drop",
                                                         chunk_bytes=chunk, sparse=True).collect())
        assert sparse == dense and dense
