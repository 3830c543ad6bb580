"""Day-by-day running totals: re-running a day, or all days, changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from dumpling.operators import weblog
from dumpling.plans import weblog_jobs
from dumpling.sources.lines import read_access_log


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rerunning_days_changes_nothing(spark, sf_small, tmp_path):
    root = str(tmp_path / "totals")
    first = _rows(weblog_jobs.ip_hit_totals_upsert(spark, sf_small, output_dir=root))
    log = read_access_log(spark, sf_small)
    expected = weblog.hits_per_ip(weblog.client_ips(log))
    assert sorted((r[0], r[1]) for r in first) == _rows(expected)

    hits = weblog.client_ips_with_time(log)
    days = [r[0] for r in hits.select(F.to_date("received_at").alias("d")).distinct().orderBy("d").collect()]
    assert weblog_jobs.merge_day(spark, hits, days[0], root) is False
    assert _rows(weblog_jobs.current_totals(spark, root)) == first
    again = _rows(weblog_jobs.ip_hit_totals_upsert(spark, sf_small, output_dir=root))
    assert again == first
    merged = weblog_jobs.merged_days(spark, root).collect()
    assert {r.day for r in merged} == {str(d) for d in days}


def test_a_day_reads_its_own_rows_and_ids(spark, tmp_path, monkeypatch):
    rows = [(1, "2026-03-02 23:59:59.999999", "1.1.1.1"), (2, "2026-03-03 00:00:00", "1.1.1.1"), (3, "2026-03-03 12:00:00", "2.2.2.2")]
    log = spark.createDataFrame(rows, "hit_id long, received_at string, ip string")
    log.withColumn("received_at", F.to_timestamp("received_at")).write.parquet(str(tmp_path / "log"))
    hits, root = spark.read.parquet(str(tmp_path / "log")), str(tmp_path / "totals")
    batches = []
    save = weblog_jobs.save_table
    monkeypatch.setattr(weblog_jobs, "save_table", lambda df, path: batches.append(df) or save(df, path))
    changed = [weblog_jobs.merge_day(spark, hits, day, root) for day in ("2026-03-02", "2026-03-03", "2026-03-03")]
    assert changed == [True, True, False]
    assert {(r.ip, r.hits) for r in weblog_jobs.current_totals(spark, root).collect()} == {("1.1.1.1", 2), ("2.2.2.2", 1)}
    plan = batches[1]._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(received_at,2026-03-03" in plan and "LessThan(received" in plan
    assert [any("merged_ids" in f for f in b.inputFiles()) for b in batches] == [False, False, True]
