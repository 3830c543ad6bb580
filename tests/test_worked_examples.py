"""Small worked examples that pin the text, count, wiki, log, taxonomy, PageRank and search rules."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from dumpling.functions.text import fold_whitespace
from dumpling.operators import pagerank as pr
from dumpling.operators import search, taxonomy, weblog, wiki
from dumpling.operators.counts import count_histogram
from dumpling.sources.counts import parse_counts
from dumpling.sources.graph_text import parse_ranked_graph, parse_search_state
from tests.conftest import lines_df


WIKI = """<mediawiki>
<page><title>A</title><text>[[B]] [[B]] [[C|see]] [[Z]]</text></page>
<page><title>B</title><text>[[A]] [[C]] [[b]]</text></page>
<page><title>C</title><text>[[File:x|a [[B]] c]]</text></page>
<page><title>D</title><text>[[B]]</text></page>
<page><title>D</title><text>plain</text></page>
</mediawiki>
"""


@pytest.fixture
def wiki_parts(spark):
    lines = lines_df(spark, WIKI)
    records = wiki.dump_records(lines)
    titles = wiki.title_elements(lines)
    counts = wiki.link_counts(wiki.wiki_links(records))
    return lines, records, titles, counts


def test_link_counts(wiki_parts):
    _, _, _, counts = wiki_parts
    got = {r.target: r.n for r in counts.collect()}
    assert got == {"B": 3, "A": 1, "C": 1, "Z": 1, "b": 1, "C|see": 1, "File:x|a [[B": 1}


def test_title_inlinks_keeps_duplicate_title_with_zero(wiki_parts):
    _, _, titles, counts = wiki_parts
    inlinks = wiki.title_inlinks(titles, counts)
    assert {r.title: r.n for r in inlinks.collect()} == {"A": 1, "B": 3, "C": 1, "D": 0}
    ranked = [(r.pos, r.n, r.title) for r in wiki.most_linked_titles(inlinks).collect()]
    assert sorted(ranked) == [(1, 3, "B"), (2, 1, "A"), (3, 1, "C"), (4, 0, "D")]
    hist = {r.n: r.n_titles for r in wiki.inlink_histogram(inlinks).collect()}
    assert hist == {0: 1, 1: 2, 3: 1}


def test_page_size_histogram(wiki_parts):
    _, records, _, _ = wiki_parts
    hist = {r.n_bytes: r.n_pages for r in wiki.page_size_histogram(wiki.page_sizes(records)).collect()}
    assert hist == {47: 2, 59: 1, 62: 1, 69: 1}


def test_red_links(wiki_parts):
    _, _, titles, counts = wiki_parts
    assert {r.target for r in wiki.red_links(counts, titles).collect()} == {"Z", "b", "C|see", "File:x|a [[B"}


@pytest.mark.parametrize(
    "raw, folded",
    [("   a", " a"), ("a\n   b", "a b"), ("a\r\n b", "a  b"), ("a\t  b", "a   b"), ("a  b", "a  b")],
)
def test_fold_whitespace(spark, raw, folded):
    df = spark.createDataFrame([(raw,)], "s string")
    assert df.select(fold_whitespace(F.col("s"))).first()[0] == folded


def test_unterminated_record_kept_or_dropped(spark):
    lines = lines_df(spark, "<page>a</page><page>b\n")
    kept = sorted((r.record, r.closed) for r in wiki.dump_records(lines).collect())
    assert kept == [("<page>a</page>", True), ("<page>b\n", False)]
    dropped = [r.record for r in taxonomy.taxon_records(lines).collect()]
    assert dropped == ["<page>a</page>"]


def test_marker_after_partial_match(spark):
    lines = lines_df(spark, "x<<page>y</page>\n")
    rows = [(r.pos, r.record) for r in wiki.dump_records(lines).collect()]
    assert rows == [(2, "<page>y</page>")]


def test_records_do_not_depend_on_chunk_size(spark):
    text_ = WIKI + "<page>tail\nmore\n"
    lines = lines_df(spark, text_)
    base = sorted(tuple(r) for r in wiki.dump_records(lines).collect())
    for chunk in (5, 17, 64, 1000):
        assert sorted(tuple(r) for r in wiki.dump_records(lines, chunk_bytes=chunk).collect()) == base


def _log(spark, counts):
    rows, hit = [], 0
    for first, n in counts:
        for _ in range(n):
            hit += 1
            line = f'{first} - - [01/Jan/2024:00:00:07 +0000] "GET /view HTTP/1.1" 200 512'
            rows.append((hit, "2024-01-01 00:00:07", "web-1", line))
    df = spark.createDataFrame(rows, "hit_id bigint, ts string, server string, line string")
    return df.select("hit_id", F.to_timestamp("ts").alias("received_at"), "server", "line")


def test_access_log_heavy_hitters(spark):
    log = _log(spark, [("10.0.0.1", 150), ("10.0.0.2", 101), ("10.0.0.3", 101), ("10.0.0.4", 100),
                       ("999", 1), ("::1", 200), ("host.example", 200)])
    log = log.unionByName(log.where(F.col("hit_id") <= 3))  # the same hits delivered twice
    counts = weblog.hits_per_ip(weblog.client_ips(log))
    assert {r.ip: r.hits for r in counts.collect()} == {
        "10.0.0.1": 150, "10.0.0.2": 101, "10.0.0.3": 101, "10.0.0.4": 100, "999": 1}
    assert [(r.pos, r.hits, r.ip) for r in weblog.heavy_hitters(counts).orderBy("pos").collect()] == [
        (1, 150, "10.0.0.1"), (2, 101, "10.0.0.2"), (3, 101, "10.0.0.3")]
    assert sorted(tuple(r) for r in weblog.heavy_hitter_per_count(counts).collect()) == [
        (101, "10.0.0.2"), (150, "10.0.0.1")]
    assert weblog.quarantined_hits(log).count() == 400


@pytest.mark.parametrize(
    "line, expected",
    [("a\t3", ("a", 3)), ("a\tb\t 4 ", ("a\tb", 4)), ("a\t+7", ("a", 7)), ("a\t-2", ("a", -2)),
     ("\t5", ("", 5)), ("a\tx", None), ("a\t1.5", None), ("12", None), ("a\t99999999999999999999", None)],
)
def test_parse_counts(spark, line, expected):
    df = spark.createDataFrame([("counts/x/part-0", 0, line)], "file string, offset bigint, line string")
    rows = [(r.key, r.n) for r in parse_counts(df).collect()]
    assert rows == ([] if expected is None else [expected])


def test_count_histogram_adds_up(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1), ("a", 3)], "key string, n bigint")
    hist = count_histogram(df).collect()
    assert sum(r.n_keys for r in hist) == 3


@pytest.mark.parametrize(
    "fragment, name",
    [
        ("== Name ==\n''Felis catus'' L., 1758", "Felis catus"),
        ("==Name== [[Ursidae]]", "Ursidae"),
        ("==Name== ''[[Lynx]]''", "Lynx"),
        ("==Name==\n* Aves [[Linnaeus]]", "Aves"),
        ("==Name== Aa [[X]] ''Bb cc''", "Bb cc"),
        ("==Name== One ==Name== Two", "Two"),
        ("==Name== Rhea (bird)", "Rhea"),
        ("===Name=== X", None),
        ("==Name== Aves\nmore</text></page>", "Aves\nmore</text></page>"),
    ],
)
def test_taxon_names(spark, fragment, name):
    records = spark.createDataFrame([("f", 0, fragment)], "file string, pos bigint, record string")
    got = [r.title for r in taxonomy.taxon_names(records).collect()]
    assert got == ([] if name is None else [name])


@pytest.mark.parametrize(
    "fragment, links",
    [
        ("==Name== N ==Taxonavigation== [[A b]] [[en:C]] [[D|d]] (x) [[E]]", ["A_b", "en_C", "D|d"]),
        ("==Name== N == Taxonavigation == [[A]] [[B (c)]]", ["A"]),
        ("==Name== N ==Taxonavigation== [[A]] ==X== [[N]] ==Taxonavigation== [[A]]", ["A", "A"]),
    ],
)
def test_taxon_links(spark, fragment, links):
    records = spark.createDataFrame([("f", 0, fragment)], "file string, pos bigint, record string")
    assert [r.links for r in taxonomy.taxon_links(records).collect()] == [links]


def test_one_line_pages(spark):
    lines = lines_df(spark, "\n".join([
        "Felis,== Taxonavigation == [[Felis catus]] (x) [[en:Cat]] == Name == [[Author]]",
        "Felis,== Taxonavigation == [[Lynx]] == Name ==",
        "Lynx,==Taxonavigation== [[Felis]] ==Name==",
        "no comma here",
        ",empty title",
        "Puma,== Taxonavigation == [[Felis]]",
    ]) + "\n")
    graph = taxonomy.build_graph_weighted(taxonomy.line_page_links(lines))
    got = sorted((r.title, round(r.rank, 12), r.links) for r in graph.collect())
    assert got == [("Felis", 0.2, ["Felis_catus", "Lynx", "en_Cat"]), ("Lynx", 0.1, [])]


GRAPH = "A\t1:  B C\nB\t1:  C\nC\t1:  A X\nD\t1:\n"
ROUND_1 = {"A": 0.14375, "B": 0.14375, "C": 0.35625, "D": 0.0375, "X": 0.10625}
ROUND_2 = {"A": 0.0753515625, "B": 0.0527734375, "C": 0.0833203125, "D": 0.0375, "X": 0.0378515625}


def test_pagerank_rounds(spark, tmp_path):
    nodes = pr.first_line_per_title(parse_ranked_graph(lines_df(spark, GRAPH)))
    one = {r.title: r.rank for r in pr.pagerank_step(nodes, n=4).collect()}
    assert all(math.isclose(one[k], v, abs_tol=1e-12) for k, v in ROUND_1.items()) and set(one) == set(ROUND_1)
    two = pr.run_pagerank(nodes, str(tmp_path / "run"), rounds=2, n=4).collect()
    got = {r.title: r.rank for r in two}
    assert all(math.isclose(got[k], v, abs_tol=1e-12) for k, v in ROUND_2.items())
    assert [r.links for r in two if r.title == "X"] == [None]
    listing = sorted((r for r in two if r.links is not None), key=lambda r: (-r.rank, r.title))
    assert [r.title for r in listing] == ["C", "A", "B", "D"]


def test_pagerank_resume_equals_uninterrupted(spark, tmp_path):
    nodes = pr.first_line_per_title(parse_ranked_graph(lines_df(spark, GRAPH)))
    full = {r.title: r.rank for r in pr.run_pagerank(nodes, str(tmp_path / "a"), rounds=5).collect()}
    pr.run_pagerank(nodes, str(tmp_path / "b"), rounds=2)
    resumed = {r.title: r.rank for r in pr.resume_pagerank(spark, str(tmp_path / "b"), rounds=5).collect()}
    assert set(full) == set(resumed)
    assert all(math.isclose(full[k], resumed[k], rel_tol=1e-12) for k in full)


def test_a_resumed_run_keeps_any_name(spark, tmp_path):
    rows = [("a\r", 0.1, ["b\n", "c d", "", "no node\r"]), ("b\n", 0.1, ["a\r", "a\tb"]), ("c d", 0.1, []), ("a\tb", 0.1, ["c d"] * 5)]
    graph = spark.createDataFrame(rows, "title string, rank double, links array<string>")
    full = pr.run_pagerank(graph, str(tmp_path / "a"), rounds=4, edges_per_salt=2)
    pr.run_pagerank(graph, str(tmp_path / "b"), rounds=2, edges_per_salt=2)
    resumed = pr.resume_pagerank(spark, str(tmp_path / "b"), rounds=4)
    want = {r.title: (r.rank, r.links) for r in full.collect()}
    got = {r.title: (r.rank, r.links) for r in resumed.collect()}
    assert set(got) == set(want) == {"a\r", "b\n", "c d", "", "no node\r", "a\tb"}
    assert all(math.isclose(got[k][0], want[k][0], rel_tol=1e-12) and got[k][1] == want[k][1] for k in want)


def test_rounds_do_not_shuffle_the_stored_edges(spark, tmp_path, monkeypatch):
    run, threshold = str(tmp_path / "run"), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    graph = spark.createDataFrame([(str(i), 0.1, [str(i // 2), "0"]) for i in range(50)], "title string, rank double, links array<string>")
    monkeypatch.setattr(pr, "EDGES_PER_PARTITION", 20)
    pr._save_static_tables(graph, run, None, 10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with pr._stored_edges(spark, run, 5) as edges:
            sources = spark.read.parquet(f"{run}/sources")
            passed = pr._contributions(edges, graph.select("title", "rank"), sources, 5, 0.85)
            assert passed.count() == 100
            mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
            plan = passed._jdf.queryExecution().explainString(mode)
            exchanged = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
            assert exchanged and not any("dst" in columns for columns in exchanged)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_pagerank_salting_gives_the_same_ranks(spark, tmp_path):
    nodes = pr.first_line_per_title(parse_ranked_graph(lines_df(spark, GRAPH)))
    plain = {r.title: r.rank for r in pr.run_pagerank(nodes, str(tmp_path / "p"), rounds=3).collect()}
    salted = {r.title: r.rank for r in pr.run_pagerank(nodes, str(tmp_path / "s"), rounds=3,
                                                        edges_per_salt=1).collect()}
    assert all(math.isclose(plain[k], salted[k], rel_tol=1e-12) for k in plain)


def test_ranked_graph_parsing(spark):
    rows = parse_ranked_graph(lines_df(spark, "E\tbad: A\nX\t0.1\nNs:T\t1: A\nR\t 1e-3 :  B  C\n"))
    got = sorted((r.title, r.rank, r.links) for r in rows.collect())
    assert got == [("E", 0.5, ["A"]), ("Ns:T", 1.0, ["A"]), ("R", 0.001, ["B", "C"])]


SEARCH = "1\t2,3|0|GRAY|\n2\t1,4||WHITE|\n3\t1,4||WHITE|\n4\t2,3,6||WHITE|\n5\t||WHITE|\n"


def test_shortest_paths(spark, tmp_path):
    rows = parse_search_state(lines_df(spark, SEARCH)).select(*search.STATE_COLUMNS)
    final = search.run_search(search.merge_search_state(rows), str(tmp_path / "run"))
    got = sorted((r.id, r.distance, r.color, r.parent) for r in final.collect())
    assert got == [("1", 0, "BLACK", None), ("2", 1, "BLACK", "1"), ("3", 1, "BLACK", "1"),
                   ("4", 2, "BLACK", "2"), ("5", None, "WHITE", None), ("6", 3, "BLACK", "4")]


def test_search_state_parsing(spark):
    text_ = "7\ta,b,,a|2147483647|WHITE|\n8\t|Integer.MAX_VALUE|GRAY|x|extra\n9 a|1|GRAY|\n10\t|1|gray|\n"
    got = sorted(tuple(r)[2:] for r in parse_search_state(lines_df(spark, text_)).collect())
    assert got == [("7", ["a", "b", "a"], None, "WHITE", None), ("8", [], None, "GRAY", "x")]


def test_normalized_titles_meet_their_links(spark):
    rows = spark.createDataFrame([("A b", ["C_d"]), ("C d", ["A_b"])], "title string, links array<string>")
    plain = {r.title for r in taxonomy.build_graph(rows).collect()}
    joined = {r.title for r in taxonomy.build_graph(rows, normalize_titles=True).collect()}
    assert plain == {"A b", "C d"} and joined == {"A_b", "C_d"}


def test_tagged_values_fold_the_value(spark):
    from dumpling.sources.records import tagged_values

    lines = lines_df(spark, "<t>  a\n b</t> <t>\tc</t>\n")
    assert sorted(r.value for r in tagged_values(lines, "<t>", "</t>").collect()) == [" a b", " c"]


def test_sort_by_key_writes_ordered_parts(spark, tmp_path):
    from dumpling.sources.writers import sort_by_key

    df = spark.createDataFrame([(str(i % 97), i) for i in range(500)], "key string, n bigint")
    out = str(tmp_path / "sorted")
    sort_by_key(df, "key", num_files=4).write.parquet(out)
    keys = [r.key for r in sort_by_key(spark.read.parquet(out), "key", 1).collect()]
    assert keys == sorted(keys)


def test_sparse_assembly_gives_the_same_records(spark):
    from dumpling.sources.records import tagged_records

    text_ = "<t>a</t> x <t>b\nc\nd</t>\nplain\n<t>e</t><t>open\nrest\n"
    lines = lines_df(spark, text_)
    for keep in ("keep", "drop"):
        for chunk in (3, 8, 1000):
            dense = sorted(tuple(r) for r in tagged_records(lines, "<t>", "</t>", unterminated=keep,
                                                            chunk_bytes=chunk).collect())
            sparse = sorted(tuple(r) for r in tagged_records(lines, "<t>", "</t>", unterminated=keep,
                                                             chunk_bytes=chunk, sparse=True).collect())
            assert sparse == dense


def test_dump_file_check(spark):
    complete = lines_df(spark, "<mediawiki>\n<page><title>A</title></page>\n<page>no title</page>\n </mediawiki> \r\n\n", "a.xml")
    cut = lines_df(spark, "<mediawiki>\n<page><title>B</title></page>\n<page><title>C</title>\n", "b.xml")
    empty = lines_df(spark, "<mediawiki>\n</mediawiki>\n", "c.xml")
    lines = complete.unionByName(cut).unionByName(empty)
    got = {r.file: tuple(r)[1:] for r in wiki.dump_file_check(lines, wiki.dump_records(lines)).collect()}
    assert got == {
        "a.xml": (5, 2, 0, 1, True),
        "b.xml": (3, 2, 1, 0, False),
        "c.xml": (2, 0, 0, 0, True),
    }
