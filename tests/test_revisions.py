"""Revisions of page records with missing, repeated and malformed parts, all made up for the test."""

from __future__ import annotations

import datetime

from dumpling.operators import wiki
from tests.conftest import lines_df

PAGES = """<page>
 <title lang="en">A &amp;amp; &#233;</title><ns>-1</ns><id>7</id>
 <revision><id>1</id><timestamp>2026-03-02T10:00:00Z</timestamp><username>Ü</username><text xml:space="preserve">x <revision> &lt;b&gt;
 y</text></revision> gap é
 <revision><id>99999999999999999999</id><timestamp>2026-02-30T10:00:00Z</timestamp><text bytes="0" /></revision>
</page>
<page><title>no end<ns>4294967296</ns><id>1 2</id><revision><id>-5</id><timestamp>2026-03-02</timestamp><username></username></revision></page>
<page><title>no revision</title></page>
<page><revision>cut <id>3</id> off"""


def test_revisions(spark):
    records = wiki.dump_records(lines_df(spark, PAGES))
    data = (PAGES + "\n").encode()
    starts = [i for i in range(len(data)) if data.startswith(b"<revision>", i)]
    del starts[1]
    got = sorted(tuple(r)[1:] for r in wiki.revisions(records).collect())
    time = datetime.datetime(2026, 3, 2, 10)
    page = ("A &amp; é", -1, 7)
    assert got == [
        (starts[0], *page, 1, time, "Ü", "x <revision> <b>\n y"),
        (starts[1], *page, None, None, None, None),
        (starts[2], None, None, None, -5, None, "", None),
        (starts[3], None, None, None, 3, None, None, None),
    ]
