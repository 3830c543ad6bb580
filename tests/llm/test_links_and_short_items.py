"""Links between hosts, long pages and short benchmark items. All texts and hosts are made up for the tests."""

from __future__ import annotations

import collections
import random
import time

import pytest

from dumpling.llm import decontamination, jobs, url_filter

PAGES = "page_id long, url string, html string"


def test_long_pages_and_names_in_text(spark):
    html = ["a." * 3_000, "x" * 60_000, "//" * 30_000, "http://" + "a." * 3_000, "written in ASP.NET", '<a href="//shop.net/x">', None]
    pages = spark.createDataFrame([(i, f"http://h{i}.test/", h) for i, h in enumerate(html)], PAGES)
    start = time.monotonic()
    verdicts = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, jobs.URL_RULES).collect()}
    assert time.monotonic() - start < 60
    assert verdicts == {i: "block" if i == 5 else "allow" for i in range(len(html))}
    empty = url_filter.judge_urls(pages.limit(0), jobs.URL_RULES)
    assert empty.count() == 0


def test_scores_equal_a_plain_pagerank(spark):
    rng = random.Random(6)
    hosts = [f"h{i}.{'net' if i < 4 else 'test'}" for i in range(30)] + ["x.example.net"]
    rows = []
    for i, host in enumerate(hosts * 2):
        links = rng.choices(hosts, k=rng.randrange(5))
        path = "en/" if host == "x.example.net" else "p"
        rows.append((i, f"http://{host}/{path}", " ".join(f'<a href="https://{other.upper()}/">' for other in links)))
    got = {r.host: r for r in url_filter.judge_urls(spark.createDataFrame(rows, PAGES), jobs.URL_RULES).collect()}
    links = collections.Counter()
    for _, url, html in rows:
        for part in html.split("https://")[1:]:
            links[url.split("/")[2], part.split("/")[0].lower()] += 1
    links = {pair: n for pair, n in links.items() if pair[0] != pair[1]}
    for name, edges, seeds in (
        ("trust", links, {"x.example.net": 1.0}),
        ("distrust", {(b, a): n for (a, b), n in links.items()}, {f"h{i}.net": 0.25 for i in range(4)}),
    ):
        out = collections.Counter()
        for (a, _), n in edges.items():
            out[a] += n
        scores = dict(seeds)
        for _ in range(url_filter.ROUNDS):
            new = {h: (1 - url_filter.DAMPING) * s for h, s in seeds.items()}
            for (a, b), n in edges.items():
                new[b] = new.get(b, 0) + url_filter.DAMPING * scores.get(a, 0) * n / out[a]
            scores = new
        for host in hosts:
            assert got[host][name] == pytest.approx(scores.get(host, 0), abs=1e-12)


def test_short_benchmark_items_are_found_whole(spark):
    items = spark.createDataFrame([(1, "Blue whale song"), (2, "one"), (3, "six words are in this item"), (4, " "), (5, None)], "item_id long, text string")
    texts = ["a blue WHALE, song!", "blue whale", "whale song blue", "one more", "here six words are in this item", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.covered_words) for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(0, 1, 3), (3, 2, 1), (4, 3, 6)}
