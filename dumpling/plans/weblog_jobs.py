"""Access-log jobs: each reads the ``access_log`` table from a data folder.

Every job takes ``(spark, data_dir)`` plus keyword options, writes its outputs
to ``output_dir`` (a fresh folder under the work folder by default) and returns
its result as a DataFrame.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta
from functools import reduce
from operator import or_
from time import time_ns

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpling.operators import sketches, weblog
from dumpling.plans.common import observe_counts, output_folder, save_table, write_report
from dumpling.session import fresh_path, list_dirs, path_exists
from dumpling.sources.lines import read_access_log
from dumpling.sources.writers import pair_line, write_lines


def client_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client address of every hit that has one: ``hit_id, ip``."""
    return weblog.client_ips(read_access_log(spark, data_dir))


def hits_per_ip(spark: SparkSession, data_dir: str, *, output_dir: str | None = None) -> DataFrame:
    """Hits per client address; writes ``ip TAB hits`` lines in ascending byte order of ip.

    The text output fails if its folder already exists, as a count job should
    never overwrite an earlier result.
    """
    out = output_folder(spark, output_dir, "hits_per_ip")
    counts = save_table(weblog.hits_per_ip(client_ips(spark, data_dir)), f"{out}/table")
    write_lines(counts.orderBy("ip").select(pair_line(F.col("ip"), F.col("hits"))), f"{out}/text", mode="errorifexists")
    return counts


def _ip_counts(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """The per-address counts, written as the intermediate output of the finders."""
    counts = save_table(weblog.hits_per_ip(client_ips(spark, data_dir)), f"{out}/counts")
    write_lines(counts.select(pair_line(F.col("ip"), F.col("hits"))), f"{out}/counts-text", mode="errorifexists")
    return counts


def heavy_hitters(spark: SparkSession, data_dir: str, *, threshold: int = 100,
                  output_dir: str | None = None) -> DataFrame:
    """Every address with more than ``threshold`` hits, highest first: ``pos, hits, ip``.

    Writes the per-address counts, then ``hits TAB ip`` lines in position order.
    """
    out = output_folder(spark, output_dir, "heavy_hitters")
    ranked = weblog.heavy_hitters(_ip_counts(spark, data_dir, out), threshold)
    result = save_table(ranked, f"{out}/table")
    write_lines(result.orderBy("pos").select(pair_line(F.col("hits"), F.col("ip"))), f"{out}/text")
    return result


def heavy_hitter_per_count(spark: SparkSession, data_dir: str, *, threshold: int = 100,
                           output_dir: str | None = None) -> DataFrame:
    """One address (the least) per distinct hit count above ``threshold``: ``hits, ip``.

    Writes the per-address counts, then ``ip TAB hits`` lines by descending hits.
    """
    out = output_folder(spark, output_dir, "heavy_hitter_per_count")
    result = save_table(weblog.heavy_hitter_per_count(_ip_counts(spark, data_dir, out), threshold), f"{out}/table")
    write_lines(result.orderBy(F.col("hits").desc()).select(pair_line(F.col("ip"), F.col("hits"))), f"{out}/text")
    return result


def log_line_quarantine(spark: SparkSession, data_dir: str, *, output_dir: str | None = None) -> DataFrame:
    """Hits whose line has no client address, kept in their own table with a reason.

    Reports how many hits were kept (they have an address) and how many were
    quarantined; the quarantined count is taken while the table is written.
    """
    out = output_folder(spark, output_dir, "log_line_quarantine")
    log = read_access_log(spark, data_dir)
    quarantined, obs = observe_counts(weblog.quarantined_hits(log), "quarantine", quarantined=F.count(F.lit(1)))
    quarantined.write.mode("errorifexists").parquet(f"{out}/quarantine")
    kept = weblog.client_ips(log).count()
    write_report(spark, f"{out}/report", {"kept": kept, "quarantined": obs.get.get("quarantined", 0)})
    return spark.read.parquet(f"{out}/quarantine")


# ---------------------------------------------------------------------------
# Running per-address totals, merged one UTC day at a time.


TOTALS_SCHEMA = "ip string, hits bigint, first_seen timestamp, last_seen timestamp"


COMMIT_SCHEMA = "day string, version int, changed boolean, totals string, ids string"


def _commits(spark: SparkSession, root: str) -> list[dict]:
    """Committed merges in version order, read from their commit records."""
    folders = [
        f"{root}/commits/{name}"
        for name in list_dirs(spark, f"{root}/commits")
        if name.startswith("v") and path_exists(spark, f"{root}/commits/{name}/_SUCCESS")
    ]
    if not folders:
        return []
    # One row per committed merge, read in a single pass.
    found = [r.asDict() for r in spark.read.schema(COMMIT_SCHEMA).json(folders).collect()]
    return sorted(found, key=lambda c: c["version"])


def merge_day(spark: SparkSession, hits: DataFrame, day, root: str) -> bool:
    """Merge one UTC day of hits (``hit_id, ip, received_at``) into the totals under ``root``.

    A hit id that an earlier merge already counted is skipped, so re-running a
    day, also with repeats delivered since, changes nothing. All copies of a hit
    carry the same ``received_at``, so a merge reads the log and the merged ids
    of its own day only. It writes
    new totals and the hit ids it counted to folders of their own, and only
    then a commit record naming the day and both folders; readers follow the
    latest commit, so a merge that fails half-way is ignored. Nothing is
    overwritten or removed. Returns whether the totals changed.
    """
    commits = _commits(spark, root)
    current = commits[-1] if commits else None
    nxt = (current["version"] if current else 0) + 1
    start = datetime.combine(date.fromisoformat(str(day)), time.min, UTC)
    batch = hits.where((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(start + timedelta(days=1))))
    id_paths = [c["ids"] for c in commits if c["ids"] and c["day"] == str(day)]
    if id_paths:
        batch = batch.join(spark.read.parquet(*id_paths).select("hit_id"), "hit_id", "left_anti")
    batch = save_table(batch.select("hit_id", "ip", "received_at"), f"{root}/staging/v{nxt}")
    changed = not batch.isEmpty()
    ids_path = None
    if changed:
        totals = weblog.day_totals(batch)
        if current:
            totals = weblog.merge_totals(spark.read.parquet(current["totals"]), totals)
        totals_path = fresh_path(spark, f"{root}/totals/v{nxt}")
        totals.write.mode("errorifexists").parquet(totals_path)
        ids_path = fresh_path(spark, f"{root}/merged_ids/v{nxt}")
        batch.select("hit_id").write.mode("errorifexists").parquet(ids_path)
    elif current:
        totals_path = current["totals"]
    else:
        totals_path = fresh_path(spark, f"{root}/totals/v{nxt}")
        spark.createDataFrame([], TOTALS_SCHEMA).write.mode("errorifexists").parquet(totals_path)
    record = [(str(day), nxt, changed, totals_path, ids_path)]
    spark.createDataFrame(record, COMMIT_SCHEMA).coalesce(1).write.mode("errorifexists").json(
        fresh_path(spark, f"{root}/commits/v{nxt:06d}")
    )
    return changed


def merged_days(spark: SparkSession, root: str) -> DataFrame:
    """The merge log: one row per committed merge with its day, version and whether it changed totals."""
    rows = [(c["day"], c["version"], c["changed"]) for c in _commits(spark, root)]
    return spark.createDataFrame(rows, "day string, version int, changed boolean")


def current_totals(spark: SparkSession, root: str) -> DataFrame:
    """The totals of the latest committed merge."""
    commits = _commits(spark, root)
    if not commits:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return spark.read.parquet(commits[-1]["totals"])


def ip_hit_totals_upsert(spark: SparkSession, data_dir: str, *, output_dir: str | None = None,
                         days: list | None = None) -> DataFrame:
    """Running per-address totals, merged one UTC day of arrivals at a time in day order.

    Returns ``ip, hits, first_seen, last_seen`` after the last day.
    """
    root = output_folder(spark, output_dir, "ip_hit_totals")
    hits = weblog.client_ips_with_time(read_access_log(spark, data_dir))
    if days is None:
        days = [r[0] for r in hits.select(weblog.utc_day(F.col("received_at")).alias("d")).distinct().orderBy("d").collect()]
    for day in days:
        merge_day(spark, hits, day, root)
    return current_totals(spark, root)


# ---------------------------------------------------------------------------
# Bounded-memory summaries


def approx_top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses with more than 0.1% of all hits, with estimated hits: ``ip, est_hits``."""
    ips = client_ips(spark, data_dir)
    return sketches.frequent_items(ips, "ip").withColumnRenamed("est", "est_hits")


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of arrival: exact hits and an estimate of distinct addresses.

    Returns ``hour, n_hits, n_clients``. Each hour keeps one fixed-size
    HyperLogLog sketch per task, so a busy hour costs no more memory than a
    quiet one.
    """
    hits = weblog.client_ips_with_time(read_access_log(spark, data_dir))
    hour = F.timestamp_micros(F.floor(F.unix_micros("received_at") / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
    return hits.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_hits"),
        sketches.distinct_estimate("ip").alias("n_clients"),
    )


SUMMARY_SCHEMA = "day date, clients binary, saved_at bigint"


def save_client_summaries(spark: SparkSession, data_dir: str, output_dir: str, *, days: list[date] | None = None) -> None:
    """Save a summary of the clients of each UTC day, or of the given ``days`` only, under ``output_dir``.

    Each call writes a folder of its own. A day's newest summary counts, so doing a day
    again replaces it; a given day without hits is saved as empty.
    """
    log, saved_at = read_access_log(spark, data_dir), time_ns()
    if days is None:
        summaries = weblog.client_summaries(log)
    else:
        starts = [datetime.combine(day, time.min, UTC) for day in days]
        at = F.col("received_at")
        own = [(at >= F.lit(start)) & (at < F.lit(start + timedelta(days=1))) for start in starts]
        asked = spark.createDataFrame([(day,) for day in days], "day date").distinct()
        summaries = asked.join(weblog.client_summaries(log.where(reduce(or_, own, F.lit(False)))), "day", "left")
    save_table(summaries.withColumn("saved_at", F.lit(saved_at)), f"{output_dir}/summaries/{saved_at:020d}")


def clients_from_summaries(spark: SparkSession, output_dir: str) -> DataFrame:
    """Daily, weekly and total distinct clients from the saved summaries alone: ``day, day_clients, week_clients, total_clients``."""
    folder = f"{output_dir}/summaries"
    done = [f"{folder}/{name}" for name in list_dirs(spark, folder) if path_exists(spark, f"{folder}/{name}/_SUCCESS")]
    saved = spark.read.schema(SUMMARY_SCHEMA).parquet(*done)
    newest = saved.groupBy("day").agg(F.max_by(F.struct("clients"), "saved_at").alias("newest"))
    return weblog.distinct_clients(newest.select("day", "newest.clients").where("clients is not null"))


def daily_weekly_clients(spark: SparkSession, data_dir: str, *, output_dir: str | None = None) -> DataFrame:
    """Estimates of the distinct clients of each day, its week and all days so far: ``day, day_clients, week_clients, total_clients``."""
    out = output_folder(spark, output_dir, "daily_weekly_clients")
    save_client_summaries(spark, data_dir, out)
    return clients_from_summaries(spark, out)


def hourly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per UTC hour and HTTP status class with the class's share: ``hour, status_class, hits, share``."""
    return weblog.hourly_status_counts(read_access_log(spark, data_dir))


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each client address, split where it pauses for over 30 minutes: ``ip, started_at, ended_at, hits``."""
    return weblog.client_sessions(read_access_log(spark, data_dir))
