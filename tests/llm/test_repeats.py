"""Periodic runs against a search of every start, end and period. All texts are made up for the tests."""

from __future__ import annotations

import random
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from dumpling.llm import repeats


def brute_force(words):
    """Every stretch of every period, without regard to cost."""
    n, runs = len(words), []
    for period in range(1, n // 4 + 1):
        i = period
        while i < n:
            end = i
            while end < n and words[end] == words[end - period]:
                end += 1
            start = i - period
            stretch = words[start:end]
            smaller = any(stretch[q:] == stretch[:-q] for q in range(1, period))
            if end - start >= max(6, 4 * period) and not smaller:
                runs.append((start, end - start, period))
            i = end + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.text("ab", min_size=1, max_size=9), st.integers(1, 7)), max_size=6))
def test_runs_equal_brute_force_on_repeated_pieces(pieces):
    words = list("".join(piece * times for piece, times in pieces))
    assert repeats.periodic_runs(words) == brute_force(words)


def test_runs_of_long_periods_equal_brute_force():
    rng = random.Random(5)
    for period in [1, 2, 3, 4, 5, 7, 8, 12, 13, 19, 20, 30, 31, 47, 90]:
        for extra in (-1, 0, 1, period // 2):
            block = rng.choices("abcdef", k=period)
            head, tail = rng.choices("xyz", k=rng.randrange(9)), rng.choices("uvw", k=rng.randrange(9))
            words = head + (block * 6)[: max(4 * period + extra, 5)] + tail
            assert repeats.periodic_runs(words) == brute_force(words)


def test_only_the_first_period_of_each_run_stays():
    words = "say it again it again it again it again it please".split()
    runs = repeats.periodic_runs(words)
    assert runs == [(1, 9, 2)]
    assert repeats.without_repeats(words, runs) == "say it again please".split()


def test_one_word_throughout_a_long_text_takes_seconds():
    start = time.monotonic()
    assert repeats.periodic_runs(["so"] * 200_000) == [(0, 200_000, 1)]
    assert time.monotonic() - start < 30


def test_odd_rows_and_clashing_names(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "no no " * 6), (4, "no no " * 6), (None, "a b " * 4), (6, "x" * 70_000)]
    docs = spark.createDataFrame([(i, t, "a name in use") for i, t in rows], "doc_id long, text string, runs string")
    got = repeats.find_runs(docs, ["doc_id", "runs"], runs_col="runs_")
    found = sorted((r.doc_id or 0, r.runs, [tuple(x) for x in r.runs_], r.collapsed) for r in got.collect())
    assert [f[2] for f in found] == [[(0, 8, 2)], [], [], [], [(0, 6, 1)], [(0, 6, 1)], []]
    assert [f[3] for f in found] == ["a b", "", "", "", "no no", "no no", "x" * 70_000]
    assert {f[1] for f in found} == {"a name in use"}
    assert repeats.find_runs(docs.limit(0), ["doc_id"]).count() == 0
