"""Phrase search against a scan of the word sequence, and distinct clients from saved summaries."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta

import pytest
from dumpling.plans import weblog_jobs
from dumpling.sources.lines import ACCESS_LOG_SCHEMA


def _write_log(spark, path, clients_by_day):
    rows = []
    for day, clients in clients_by_day.items():
        at = datetime.combine(day, datetime.min.time(), UTC) + timedelta(hours=23, minutes=59)
        rows += [(len(rows) + i, at, "s", f"10.0.{c // 256}.{c % 256} - -") for i, c in enumerate(clients)]
        rows.append((len(rows), at, "s", "no address"))
    spark.createDataFrame([*rows, *rows[:50]], ACCESS_LOG_SCHEMA).write.parquet(f"{path}/access_log.parquet")


def test_weeks_and_totals_come_from_saved_days(spark, tmp_path):
    start = date(2026, 3, 1)
    days = {start + timedelta(days=d): range(d * 100, d * 100 + 1_000) for d in (0, 1, 2, 6, 7, 9)}
    _write_log(spark, f"{tmp_path}/old", days)
    out = f"{tmp_path}/out"

    def check():
        got = {r.day: r for r in weblog_jobs.clients_from_summaries(spark, out).collect()}
        assert set(got) == {day for day, clients in days.items() if clients}
        for day, row in got.items():
            week = set().union(*[c for d, c in days.items() if day - timedelta(days=6) <= d <= day])
            total = set().union(*[c for d, c in days.items() if d <= day])
            for value, exact in zip(row[1:], (days[day], week, total), strict=True):
                assert value == pytest.approx(len(exact), rel=0.03)

    weblog_jobs.save_client_summaries(spark, f"{tmp_path}/old", out)
    check()
    # a day done again replaces its summary; the log of the other days is gone by then
    again, empty = start + timedelta(days=1), start + timedelta(days=2)
    days |= {again: range(5_000, 5_300), empty: range(0)}
    _write_log(spark, f"{tmp_path}/new", {again: days[again], empty: days[empty]})
    weblog_jobs.save_client_summaries(spark, f"{tmp_path}/new", out, days=[again, empty])
    check()
