"""Reading text files by path, merging earlier totals, and runs that do not meet each other's state."""

from __future__ import annotations

from pathlib import Path

import pytest

from dumpling.operators import counts, search, weblog, wiki
from dumpling.operators import pagerank as pr
from dumpling.plans import taxonomy_jobs, wiki_jobs
from dumpling.plans.common import read_report
from dumpling.session import fixed_partitioning, latest_path, materialize, partitions_for
from dumpling.sources.graph_text import parse_ranked_graph
from dumpling.sources.text_files import load_text_files
from tests.conftest import lines_df


def test_text_offsets_do_not_depend_on_splits(spark, tmp_path):
    texts = {"a.txt": "one\r\n\n ünï \x0b x\n" + "long line " * 40 + "\nlast", "b.txt": "\n\nend\n", "c.txt": ""}
    want = set()
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
        offset = 0
        for line in text.split("\n")[: -1 if text.endswith("\n") or not text else None]:
            want.add((name, offset, line))
            offset += len(line.encode()) + 1
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("7", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = [(r.file.rsplit("/", 1)[1], r.offset, r.line) for r in load_text_files(spark, str(tmp_path)).collect()]
            assert len(rows) == len(want) and set(rows) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        load_text_files(spark, str(tmp_path / "none"))


def test_merging_totals_counts_their_rows(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 5)], "key string, n long")
    more = spark.createDataFrame([("a", 4)], "key string, n long")
    got = counts.merge_counts(counts.union_counts(counts.merge_counts(rows), more))
    assert {tuple(r) for r in got.collect()} == {("a", 7, 3), ("b", 5, 1)}


def test_a_used_run_folder_is_refused(spark, tmp_path):
    nodes = spark.createDataFrame([("A", 0.1, ["B"]), ("B", 0.1, ["A"])], "title string, rank double, links array<string>")
    pr.run_pagerank(nodes, str(tmp_path / "run"), rounds=1)
    with pytest.raises(ValueError, match="another run"):
        pr.run_pagerank(nodes, str(tmp_path / "run"), rounds=1)


def test_rounds_do_not_shuffle_the_links(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pr, "EDGES_PER_PARTITION", 1)
    nodes = spark.createDataFrame([("A", 0.1, ["B", "A"]), ("B", 0.1, ["A"])], "title string, rank double, links array<string>")
    pr._save_static_tables(nodes, str(tmp_path), None, 10)
    ranks = spark.createDataFrame([("A", 0, 0.1), ("B", 0, 0.1)], "src string, salt int, rank double").repartition(3, "src", "salt")
    with pr._stored_edges(spark, str(tmp_path), 3) as edges:
        joined = edges.hint("merge").join(ranks, ["src", "salt"])
        assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
        assert sorted(r.dst for r in joined.collect()) == ["A", "A", "B"]


def test_levels_shuffle_only_proposals(spark):
    state = spark.createDataFrame(
        [("1", 0, "GRAY", None, True), ("2", None, "WHITE", None, True)],
        "id string, distance int, color string, parent string, present boolean",
    )
    lists = spark.createDataFrame([("1", ["2"])], "id string, neighbors array<string>")
    state, lists = (materialize(df.repartition(3, "id"), partitioned=True) for df in (state, lists))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with fixed_partitioning(spark, 3):
            level = search._level(state, lists)
            plan = level._jdf.queryExecution().executedPlan().toString()
            assert plan.count("Exchange hashpartitioning") == 1
            assert {(r.id, r.distance, r.color, r.parent) for r in level.collect()} == {("1", 0, "BLACK", None), ("2", 1, "GRAY", "1")}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_a_second_run_replaces_the_text(spark, sf_small, sf_mid, tmp_path):
    out = str(tmp_path / "sizes")
    for folder in (sf_mid, sf_small):
        sizes = wiki_jobs.page_size_histogram(spark, folder, output_dir=out)
    parts = sorted(Path(latest_path(spark, f"{out}/text")).glob("part-*"))
    lines = [line for part in parts for line in part.read_text().splitlines()]
    assert lines == [f"{r.n_bytes}\t{r.n_pages}" for r in sizes.orderBy("n_bytes").collect()]
    assert read_report(spark, latest_path(spark, f"{out}/report")) == {"records": sum(r.n_pages for r in sizes.collect())}
    with pytest.raises(ValueError, match="no complete output"):
        latest_path(spark, f"{out}/tex")


def test_a_resumed_search_keeps_links_with_separators(spark, tmp_path):
    rows = [("A", ["D|d", "B,b"], 0, "GRAY", None), ("D|d", ["E"], None, "WHITE", None), ("E", [], None, "WHITE", None)]
    schema = "id string, neighbors array<string>, distance int, color string, parent string"
    state = spark.createDataFrame(rows, schema)
    whole = search.run_search(state, str(tmp_path / "whole"))
    search.run_search(state, str(tmp_path / "stopped"), max_levels=1)
    resumed = search.resume_search(spark, str(tmp_path / "stopped"))
    got = {r.id: (r.neighbors, r.distance, r.parent) for r in resumed.collect()}
    assert got == {r.id: (r.neighbors, r.distance, r.parent) for r in whole.collect()}
    assert got["E"] == ([], 2, "D|d") and got["B,b"] == ([], 1, "A")


def test_page_sizes_shuffle_no_text(spark):
    text = "x<page>   a\r\n   b\tc  <page>  d\n</page>  <page>\n  e\r  f</page>\n <page>  tail ü\n\n  "
    lines = lines_df(spark, text)
    want = {tuple(r) for r in wiki.page_sizes(wiki.dump_records(lines)).collect()}
    for chunk_bytes in (7, 1 << 20):
        sizes = wiki.dump_page_sizes(lines, chunk_bytes=chunk_bytes)
        assert {tuple(r) for r in sizes.collect()} == want and len(want) == 3
    plan = sizes._jdf.queryExecution().optimizedPlan()
    windows = [line for line in plan.toString().splitlines() if "Window [" in line]
    assert windows and not any("text#" in line or "line#" in line for line in windows)


def test_graph_text_holds_every_row_that_a_line_can(spark, sf_mid, tmp_path):
    graph = taxonomy_jobs.build_taxon_graph(spark, sf_mid, output_dir=str(tmp_path / "graph"))
    rows = {(r.title, r.rank, tuple(r.links)) for r in graph.collect()}
    text = parse_ranked_graph(load_text_files(spark, str(tmp_path / "graph" / "text")))
    read = {(r.title, r.rank, tuple(r.links)) for r in text.collect()}
    report = read_report(spark, str(tmp_path / "graph" / "report"))
    assert read <= rows and report == {"rows": len(rows), "not_in_text": len(rows) - len(read)}


def test_canonical_titles(spark):
    names = {
        "ab_Cd|x": "Ab Cd", "Ab Cd#History": "Ab Cd", " Ab  Cd ": "Ab Cd", "category:ab": "Category:Ab",
        "Category:ab": "Category:Ab", "user talk:é": "User talk:É", "#History": "", "ßa": "ßa",
        "a&amp;amp;b": "A&amp;b", "&#233;&#x4E2D;&lt;": "É中<", "&#0;x": "&", "": "",
    }
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.name: r.c for r in df.select("name", wiki.canonical_title(df["name"]).alias("c")).collect()}
    assert got == names


def test_sessions_end_after_a_pause(spark):
    # log lines made up for the test
    times = ["00:00:00", "00:30:00", "01:00:01", "01:00:01", "23:59:00"]
    line = '192.0.2.1 - - [02/Mar/2026:{} +0000] "GET / HTTP/1.1" 200 1 "-" "-"'
    rows = [(i, line.format(t)) for i, t in enumerate(times)] * 2 + [(99, "no address")]
    got = weblog.client_sessions(spark.createDataFrame(rows, "hit_id long, line string"))
    found = sorted((f"{r.started_at:%H:%M:%S}", f"{r.ended_at:%H:%M:%S}", r.hits) for r in got.collect())
    assert found == [("00:00:00", "00:30:00", 2), ("01:00:01", "01:00:01", 2), ("23:59:00", "23:59:00", 1)]


def test_large_searches_occupy_many_cores():
    assert partitions_for(3_000_000, search.ROWS_PER_PARTITION) >= 24
