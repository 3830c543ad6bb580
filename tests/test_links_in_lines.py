"""Links taken line by line against those of whole records, on made-up pages with links across lines."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from dumpling.operators import wiki
from dumpling.sources import records
from dumpling.sources.lines import read_lines
from tests.conftest import lines_df


def test_links_equal_those_of_whole_records(spark):
    rng = random.Random(1)
    parts = ["[[", "]]", "[[a]]", "\n", "\n", " x ", "é", "]", "[", "<page>", "</page>", "[[b|\n  c]]", "<page>[[d]]</page>", "y" * 50]
    for chunk_bytes in (40, 1 << 20):
        lines = lines_df(spark, "", "none")
        for file in range(8):
            lines = lines.union(lines_df(spark, "".join(rng.choices(parts, k=150)), f"f{file}"))
        whole = wiki.wiki_links(wiki.dump_records(lines)).drop("n").collect()
        by_line = wiki.dump_links(lines, wiki.page_spans(lines, chunk_bytes=chunk_bytes), chunk_bytes=chunk_bytes).collect()
        assert sorted(by_line) == sorted(whole) and len(whole) > 50


def test_only_matches_are_shuffled(spark, sf_small, monkeypatch):
    written, keep = {}, records.stored
    monkeypatch.setattr(records, "stored", lambda df, name: written.setdefault(name, df) and keep(df, name))
    lines = read_lines(spark, sf_small, "wiki_dump")
    wiki.dump_links(lines, wiki.page_spans(lines))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = written["matches-in-lines"]._jdf.queryExecution().explainString(mode)
    exchanged = re.findall(r"\) (?:Broadcast)?Exchange\nInput \[\d+\]: (.*)", plan)
    assert exchanged and not any(re.search("text|line|record", columns) for columns in exchanged)


def test_page_titles_come_from_lines(spark):
    text = (
        "<page><title>One</title>\n<title>other</title> [[two]]</page>\n<page>\n<title>T\n  wo</title>[[one]] [[Two]]</page>\n"
        "<title>outside</title>\n<page>[[three]]\n</page>\n<page><title>open [[one]]\n</page>"
    )
    lines = lines_df(spark, text)
    whole = wiki.dump_records(lines).select("file", "pos", wiki.record_title(F.col("record")).alias("title")).where("title is not null")
    spans = wiki.page_spans(lines)
    assert sorted(wiki.dump_record_titles(lines, spans).collect()) == sorted(whole.collect())
    links = {tuple(r) for r in wiki.page_links(lines, spans).collect()}
    assert links == {("One", "Two"), ("T wo", "One"), ("T wo", "Two"), (None, "Three"), (None, "One")}
