"""Page views in sessions, and changes between dumps."""

from __future__ import annotations

from dumpling.operators import clickstream, taxonomy
from dumpling.plans import wiki_jobs


def test_views_follow_each_other_within_sessions(spark):
    # made-up requests: client, minute of the day, rest of the request
    requests = [
        ("1.1.1.1", 5, "GET /wiki/first_page HTTP/1.1"),
        ("1.1.1.1", 29, "GET /wiki/A+b%2Bc?action=view HTTP/1.1"),
        ("1.1.1.1", 31, "GET /style.css HTTP/1.1"),
        ("1.1.1.1", 61, "GET /wiki/100%_%C3%A9t%c3%a9 HTTP/1.1"),  # 32 minutes after the last view, 30 after the last hit
        ("1.1.1.1", 61, "GET /wiki/%C3 HTTP/1.1"),
        ("1.1.1.1", 61, "GET /wiki/__ HTTP/1.1"),
        ("1.1.1.1", 62, "GET /wiki/%EF%BF%BD HTTP/1.1"),
        ("1.1.1.1", 62, "GET /wiki/%EF%BF%BD%BD HTTP/1.1"),
        ("1.1.1.1", 93, "GET /wiki/category:new HTTP/1.1"),
        ("2.2.2.2", 30, "GET /wiki/first_page HTTP/1.1"),
        ("host", 30, "GET /wiki/first_page HTTP/1.1"),
    ]
    rows = [(i, f'{ip} - - [02/Mar/2026:{m // 60:02}:{m % 60:02}:00 +0000] "{r}" 200 5 "-" "-"') for i, (ip, m, r) in enumerate(requests)]
    views = clickstream.page_views(spark.createDataFrame([*rows, rows[0]], "hit_id long, line string"))
    links = spark.createDataFrame([("First page", "A+b+c"), (None, "First page")], "src string, title string")
    assert sorted(tuple(r) for r in clickstream.clickstream(views, links).collect()) == [
        ("", "Category:New", 1, False),
        ("", "First page", 2, False),
        ("100% été", "�", 1, False),
        ("A+b+c", "100% été", 1, False),
        ("First page", "A+b+c", 1, True),
    ]


def test_page_views_read_the_log_once(spark):
    # log lines made up for the test
    log = spark.range(200).selectExpr("id AS hit_id", """concat('10.0.0.', id % 9, ' - - [01/Jan/2024:10:', lpad(id % 60, 2, '0'), ':00 +0000] "GET /wiki/P', id % 7, ' HTTP/1.1" 200 1') AS line""")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    assert len(clickstream.page_views(log.mapInArrow(counted, log.schema)).collect()) == 200
    assert read.value == 200


def test_each_dump_brings_the_pages_up_to_date(spark, tmp_path):
    def load(rows):
        revisions = spark.createDataFrame(rows, "page_id long, rev_id long, title string")
        return {r.page_id: tuple(r)[1:] for r in wiki_jobs.load_pages(spark, revisions, f"{tmp_path}/pages").collect()}

    old = [(1, 5, "A"), (1, 6, "B"), (2, 1, "C"), (2, 1, "D"), (3, 1, "E"), (None, 1, "F")]
    new = [(1, 6, "B"), (2, 1, "C"), (4, None, None)]
    assert load(old) == {i: ("added", None, None, rev, title) for i, rev, title in [(1, 6, "B"), (2, 1, "D"), (3, 1, "E")]}
    assert load(old) == {}
    there = {2: ("changed", 1, "D", 1, "C"), 3: ("removed", 1, "E", None, None), 4: ("added", None, None, None, None)}
    assert load(new) == there
    assert load(new) == {}
    assert {i: c[0] for i, c in load(old).items()} == {2: "changed", 3: "added", 4: "removed"}


def test_taxa_that_only_one_side_relates(spark):
    def page(name, navigation):
        return f"<page>==Taxonavigation==\n{navigation}\n==Name==\n''{name}''</page>"

    pages = [
        page("Aa", "''[[Aa bus]]''<br />''[[Aa cus|A. cus]]'' ''[[Aa]]'' ''[[]]'' ''[[No page]]'' [[Aa dus]]"),
        page("Aa", "''[[Aa bus]]''"),
        page("Aa bus", "Genus: [[Aa]]"),
        page("Aa cus", "Genus: [[Bb]]"),
        page("Aa dus", "Genus: [[Aa|the Aa]]"),
    ]
    records = spark.createDataFrame([("f", i, p) for i, p in enumerate(pages)], "file string, pos long, record string")
    found = taxonomy.taxon_mismatches(taxonomy.taxon_relatives(records)).collect()
    assert sorted(tuple(r) for r in found) == [("Aa", "Aa cus", "parent_entry"), ("Aa", "Aa dus", "child_entry")]
