"""Text rules against plain-Python statements of them, on generated strings."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dumpling.functions.text import client_address, fold_whitespace, java_trim, strip_whitespace
from dumpling.sources.counts import parse_counts

ALPHABET = st.sampled_from(list("ab19.: \t\r\n\x0b\x0c\xa0+-x") + ["é", "漢"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=150)
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def _fold(s: str) -> str:
    out, i = [], 0
    if s.startswith(" "):
        i = len(s) - len(s.lstrip(" "))
        out.append(" ")
    while i < len(s):
        c = s[i]
        if c in "\r\n":
            out.append(" ")
            i += 1
            while i < len(s) and s[i] == " ":
                i += 1
        elif c == "\t":
            out.append(" ")
            i += 1
        else:
            out.append(c)
            i += 1
    return "".join(out)


def _java_trim(s: str) -> str:
    lo, hi = 0, len(s)
    while lo < hi and ord(s[lo]) <= 0x20:
        lo += 1
    while hi > lo and ord(s[hi - 1]) <= 0x20:
        hi -= 1
    return s[lo:hi]


def _address(s: str):
    m = re.match(r"([0-9.]+)[ \t\n\x0b\x0c\r]", s)
    return m.group(1) if m else None


def _count(line: str):
    if "\t" not in line:
        return None
    key, tail = line.rsplit("\t", 1)
    tail = _java_trim(tail)
    if not re.fullmatch(r"[+-]?[0-9]+", tail):
        return None
    value = int(tail)
    return (key, value) if -(2**63) <= value < 2**63 else None


@SETTINGS
@given(TEXTS)
def test_column_rules_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    rows = df.select(
        "i",
        fold_whitespace(F.col("s")).alias("folded"),
        java_trim(F.col("s")).alias("trimmed"),
        strip_whitespace(F.col("s")).alias("stripped"),
        client_address(F.col("s")).alias("ip"),
    ).collect()
    for r in rows:
        s = texts[r.i]
        assert r.folded == _fold(s)
        assert r.trimmed == _java_trim(s)
        assert r.stripped == re.sub(r"[ \t\r\n]", "", s)
        assert r.ip == _address(s)


@SETTINGS
@given(TEXTS)
def test_count_parsing_matches_python(spark, texts):
    df = spark.createDataFrame([("counts/x/part", i, t) for i, t in enumerate(texts)],
                               "file string, offset bigint, line string")
    got = {r.offset: (r.key, r.n) for r in parse_counts(df).collect()}
    expected = {i: _count(t) for i, t in enumerate(texts) if _count(t) is not None}
    assert got == expected


RANKS = st.lists(st.one_of(
    st.floats(allow_nan=False, allow_infinity=False).map(repr),
    st.text(alphabet=st.sampled_from(list("0123456789.eE+- \tx")), max_size=8),
), min_size=1, max_size=150)


def _rank(text: str, default: float) -> float:
    t = _java_trim(text)
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    return default


@SETTINGS
@given(RANKS)
def test_rank_text_matches_python(spark, ranks):
    from dumpling.sources.graph_text import parse_ranked_graph

    lines = [("g", i, f"T{i}\t{r}: a b") for i, r in enumerate(ranks) if ":" not in r]
    df = spark.createDataFrame(lines, "file string, offset bigint, line string")
    got = {r.offset: r.rank for r in parse_ranked_graph(df, default_rank=0.5).collect()}
    for _, offset, line in lines:
        rank_text = line.split("\t", 1)[1].split(":", 1)[0]
        assert got[offset] == _rank(rank_text, 0.5)
