"""Lines and records read from files by path, however the files are split. All texts are made up for the tests."""

from __future__ import annotations

import bz2
import gzip
import re
from pathlib import Path

import pytest

from dumpling.sources.records import tagged_records, tagged_values
from dumpling.sources.text_files import load_text_files, read_tagged_records, read_tagged_values
from tests.conftest import lines_df

TEXTS = {
    "plain": "<x>\n <page>a\r\n<title>T ü</title></page>\n  <page>b <page> c</page></page>\n</x>\n",
    "ends_at_marker": "<page>1</page>\n<page>2</page>",
    "open": "<page>1</page>\n\n<page>  2 <title>\n never closed\n",
    "open_without_line_end": "<page>1</page><page>2 never closed",
    "only_open": "<page>",
    "no_record": "\n\n text </page>\n",
    "marked": "﻿<page>1</page>\n<page>2",
    "marked_lines": "﻿\nü\n\n",
    "long": "".join(f"<page>{'é' * (i % 37)}{i}\n\n</page>\n " for i in range(300)),
}


@pytest.fixture(params=["4194304", "23"])
def split_bytes(spark, request):
    """Files read whole, or in splits of a few bytes."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield int(request.param)
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    spark.conf.unset("spark.sql.files.openCostInBytes")


def name(file: str) -> str:
    return file.rsplit("/", 1)[1]


def expected_records(text: str) -> set:
    data, found, at = text.encode(), set(), 0
    while (start := data.find(b"<page>", at)) >= 0:
        end = data.find(b"</page>", start)
        at = len(data) if end < 0 else end + 7
        found.add((start, data[start:at].decode(), end >= 0))
    return found


def test_records_and_lines_of_files(spark, split_bytes, tmp_path):
    for key, text in TEXTS.items():
        (tmp_path / key).write_bytes(text.encode())
        (tmp_path / f"{key}.bz2").write_bytes(bz2.compress(text.encode()))
        (tmp_path / f"{key}.gz").write_bytes(gzip.compress(text.encode()))
    want = {(key + suffix, *record) for key, text in TEXTS.items() for suffix in ("", ".bz2", ".gz") for record in expected_records(text)}
    records = read_tagged_records(spark, str(tmp_path), "<page>", "</page>").collect()
    assert len(records) == len(want)
    assert {(name(r.file), r.pos, r.record, r.closed) for r in records} == want
    closed = read_tagged_records(spark, str(tmp_path), "<page>", "</page>", unterminated="drop")
    assert closed.count() == sum(w[-1] for w in want)
    rows = load_text_files(spark, str(tmp_path)).orderBy("file", "offset").collect()
    for key, text in TEXTS.items():
        for suffix in ("", ".bz2", ".gz"):
            own = [(r.offset, r.line) for r in rows if name(r.file) == key + suffix]
            starts = [0, *(m.end() for m in re.finditer(b"\n", text.encode()))]
            lines = text.removesuffix("\n").split("\n")
            assert own == list(zip(starts, lines, strict=False))


def test_same_rows_as_the_line_table(spark, tmp_path):
    (tmp_path / "f").write_text(TEXTS["plain"] + TEXTS["long"])
    lines = lines_df(spark, TEXTS["plain"] + TEXTS["long"])
    from_files = read_tagged_records(spark, str(tmp_path), "<page>", "</page>")
    from_lines = tagged_records(lines, "<page>", "</page>")
    columns = ["pos", "record", "closed"]
    assert set(from_files.select(columns).collect()) == set(from_lines.select(columns).collect())
    values = read_tagged_values(spark, str(tmp_path), "<title>", "</title>").select("pos", "value")
    assert set(values.collect()) == set(tagged_values(lines, "<title>", "</title>").select("pos", "value").collect())


def test_text_is_not_shuffled(spark, tmp_path):
    (tmp_path / "f").write_text(TEXTS["long"])
    for df, text in ((read_tagged_records(spark, str(tmp_path), "<page>", "</page>"), "record"), (load_text_files(spark, str(tmp_path)), "line")):
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        plan = df._jdf.queryExecution().explainString(mode)
        exchanged = re.findall(r"\) (?:Broadcast)?Exchange\nInput \[\d+\]: (.*)", plan)
        assert exchanged and not any(text in columns or "value" in columns for columns in exchanged)


def test_missing_paths_fail(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        read_tagged_records(spark, [str(Path(tmp_path)), str(tmp_path / "none")], "<a>", "</a>")
