"""The streaming access-log jobs on small made-up logs, stopped and restarted from their checkpoints."""

from __future__ import annotations

import collections
import datetime as dt
import shutil

from pyspark.sql import functions as F

from dumpling.streaming import weblog_stream

BASE = dt.datetime(2026, 3, 2, 0, 0, 0)


def _rows():
    """Made-up hits: (hit_id, arrival, request time as written, client)."""
    rows, hit = [], 0
    # Two busy clients over three hours of request time, arriving in order.
    for minute in range(0, 180, 2):
        for ip in ("10.0.0.1", "10.0.0.2"):
            hit += 1
            t = BASE + dt.timedelta(minutes=minute)
            rows.append((hit, t + dt.timedelta(seconds=5), t.strftime("%d/%b/%Y:%H:%M:%S") + " +0000", ip))
    # A row written with a +0200 offset: 02:30 local is 00:30 UTC.
    hit += 1
    rows.append((hit, BASE + dt.timedelta(hours=3, minutes=1), "02/Mar/2026:02:30:00 +0200", "10.0.0.1"))
    # A late row: request time more than two hours before what arrived earlier.
    hit += 1
    rows.append((hit, BASE + dt.timedelta(hours=3, minutes=2), "02/Mar/2026:00:10:00 +0000", "10.0.0.2"))
    # A host-name client and a line without request time are ignored.
    hit += 1
    rows.append((hit, BASE + dt.timedelta(hours=3, minutes=3), "02/Mar/2026:02:59:00 +0000", "host.example"))
    return rows


def _line(ip, stamp):
    return f'{ip} - - [{stamp}] "GET / HTTP/1.1" 200 1 "-" "test"' if stamp else f"{ip} - - no time here"


def _frame(spark, rows):
    data = [(h, at, "web-1", _line(ip, stamp)) for h, at, stamp, ip in rows]
    df = spark.createDataFrame(data, "hit_id bigint, received_at timestamp, server string, line string")
    return df.select("hit_id", "received_at", "server", "line")


def _deliver(spark, rows, folder, name):
    tmp = f"{folder}-{name}-staging"
    _frame(spark, rows).coalesce(1).sortWithinPartitions("received_at").write.parquet(tmp)
    jvm = spark.sparkContext._jvm
    src = jvm.org.apache.hadoop.fs.Path(tmp)
    fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for st in fs.listStatus(src):
        if st.getPath().getName().endswith(".parquet"):
            fs.rename(st.getPath(), jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet"))


def _brute_force(rows, threshold, lateness=dt.timedelta(hours=2)):
    seen, parsed = set(), []
    for h, at, stamp, ip in rows:
        if h in seen or not ip[0].isdigit() or not stamp:
            continue
        seen.add(h)
        local = dt.datetime.strptime(stamp[:20], "%d/%b/%Y:%H:%M:%S")
        sign = 1 if stamp[21] == "+" else -1
        offset = dt.timedelta(hours=int(stamp[22:24]), minutes=int(stamp[24:26]))
        parsed.append((at, local - sign * offset, ip))
    counts = collections.Counter()
    for at, rt, ip in parsed:
        earlier = [r for a, r, _ in parsed if a < at]
        if earlier and rt < max(earlier) - lateness:
            continue
        counts[(rt.replace(minute=0, second=0, microsecond=0), ip)] += 1
    return {k: v for k, v in counts.items() if v > threshold}


def test_windowed_heavy_hitters_survive_a_restart(spark, tmp_path):
    rows = _rows()
    rows.append(rows[5])  # a hit delivered twice, in the second file
    landing, run_dir = str(tmp_path / "landing"), str(tmp_path / "run")
    half = len(rows) // 2
    for i, part in enumerate((rows[:half], rows[half:])):
        _deliver(spark, part, landing, f"part-{i}")
        weblog_stream.start_windowed_heavy_hitters(spark, landing, run_dir, threshold=20).awaitTermination()
    weblog_stream.flush_windows(spark, run_dir, threshold=20)
    got = {(r.window_start, r.ip): r.hits for r in weblog_stream.flagged_windows(spark, run_dir).collect()}
    assert got == _brute_force(rows, 20)


def test_hits_per_ip_counts_each_hit_once_across_restarts(spark, tmp_path):
    rows = _rows()
    rows.append(rows[0])  # the first hit delivered again later
    landing, run_dir = str(tmp_path / "landing"), str(tmp_path / "run")
    for i, part in enumerate((rows[:100], rows[100:])):
        _deliver(spark, part, landing, f"part-{i}")
        weblog_stream.start_hits_per_ip(spark, landing, run_dir).awaitTermination()
    got = {r.ip: r.hits for r in weblog_stream.current_hits_per_ip(spark, run_dir).collect()}
    expected = collections.Counter(ip for h, _, _, ip in {r[0]: r for r in rows}.values() if ip[0].isdigit())
    assert got == dict(expected)


def test_an_unfinished_or_repeated_attempt_changes_nothing(spark, tmp_path):
    rows, landing = _rows(), str(tmp_path / "landing")
    _deliver(spark, rows, landing, "part")
    for run, start, result in (
        ("hits", weblog_stream.start_hits_per_ip, weblog_stream.current_hits_per_ip),
        ("windows", lambda *a: weblog_stream.start_windowed_heavy_hitters(*a, threshold=20), weblog_stream.flagged_windows),
    ):
        run_dir = str(tmp_path / run)
        start(spark, landing, run_dir).awaitTermination()
        before = sorted(result(spark, run_dir).collect())
        for attempt in [p for p in (tmp_path / run).glob("*/batch_id=*/attempt=*")]:
            shutil.copytree(attempt, attempt.with_name("attempt=0"), ignore=shutil.ignore_patterns("_SUCCESS", "._SUCCESS.crc"))
        assert before and sorted(result(spark, run_dir).collect()) == before
        _deliver(spark, [(999, BASE + dt.timedelta(hours=9), "02/Mar/2026:09:00:00 +0000", "10.0.0.3")], landing, run)
        start(spark, landing, run_dir).awaitTermination()
        after = sorted(result(spark, run_dir).collect())
        assert set(before) <= set(after)


def test_ids_are_kept_in_the_state_store(spark, tmp_path):
    rows, landing = _rows(), str(tmp_path / "landing")
    for i, part in enumerate((rows[:100], rows[50:])):
        _deliver(spark, part, landing, f"part-{i}")
        query = weblog_stream.start_hits_per_ip(spark, landing, str(tmp_path / "run"))
        query.awaitTermination()
    ids = next(s for s in query.lastProgress["stateOperators"] if s["operatorName"] == "dedupe")
    assert ids["numRowsTotal"] == len(rows) and "rocksdbPutCount" in ids["customMetrics"]


def test_hits_that_land_late_are_counted(spark, tmp_path):
    landing, run_dir = str(tmp_path / "landing"), str(tmp_path / "run")
    stamp = "02/Mar/2026:00:00:00 +0000"
    on_time = [(i, BASE + dt.timedelta(hours=9, minutes=i), stamp, "10.0.0.1") for i in range(10)]
    late = [(100 + i, BASE + dt.timedelta(minutes=i), stamp, "10.0.0.1") for i in range(5)]
    for i, part in enumerate((on_time, late, late[:2] + on_time[:2])):
        _deliver(spark, part, landing, f"part-{i}")
        weblog_stream.start_hits_per_ip(spark, landing, run_dir).awaitTermination()
    assert [tuple(r) for r in weblog_stream.current_hits_per_ip(spark, run_dir).collect()] == [("10.0.0.1", 15)]


def test_request_time_reads_the_offset(spark):
    df = spark.createDataFrame([('1.2.3.4 - - [02/Mar/2026:02:30:00 +0200] "GET /"',)], "line string")
    got = df.select(F.unix_micros(weblog_stream.request_time(F.col("line")))).first()[0]
    assert got == int(dt.datetime(2026, 3, 2, 0, 30, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
