"""Structured Streaming versions of the access-log jobs.

Both jobs read access-log rows arriving as Parquet files in a landing folder,
in arrival (``received_at``) order, and keep their progress and state under a
run folder so that a stopped job restarts where it stopped.

A hit delivered twice has one ``hit_id``. The ids seen so far are in Spark's state store, so a repeat
is dropped and a hit that is delivered late is still counted, however late it
lands. The store is RocksDB: it keeps state on disk and saves only what a batch changed, so a
batch takes as long as its own rows need, however many came before.

A micro-batch that is replayed after a failure finds the state of the batch before it and
gives the same rows again. Outputs are such that equal rows written twice, or an attempt that was cut
off while it was written, change no result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dumpling.functions.text import client_address, request_time
from dumpling.session import fresh_path, list_dirs, materialize, path_exists, work_dir
from dumpling.sources.lines import ACCESS_LOG_SCHEMA

HOUR_MICROS = 3_600_000_000
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def arriving_hits(spark: SparkSession, landing_dir: str, *, files_per_batch: int = 1) -> DataFrame:
    """The access log as a stream of hits with their client address, each ``hit_id`` once."""
    raw = (
        spark.readStream.schema(ACCESS_LOG_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    return raw.select(
        "hit_id",
        "received_at",
        client_address(F.col("line")).alias("ip"),
        F.unix_micros(request_time(F.col("line"))).alias("rt_us"),
    ).dropDuplicates(["hit_id"])


# ---------------------------------------------------------------------------
# Running hits per address


def start_hits_per_ip(spark: SparkSession, landing_dir: str, run_dir: str, *, files_per_batch: int = 1,
                      available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Start the running count of hits per address.

    After each batch the new totals of the addresses in it (``ip, hits``) are written to
    ``run_dir/totals/batch_id=N``; :func:`current_hits_per_ip` finds the latest ones.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(_attempt_path(f"{run_dir}/totals", batch_id))

    hits = arriving_hits(spark, landing_dir, files_per_batch=files_per_batch).where("ip is not null")
    totals = hits.groupBy("ip").agg(F.count(F.lit(1)).alias("hits"))
    return _start_update(spark, totals.writeStream.outputMode("update"), run_dir, write_batch, available_now, state_partitions)


def _start_update(spark: SparkSession, stream, run_dir: str, handler, available_now: bool,
                  state_partitions: int | None = None) -> StreamingQuery:
    """Start a foreachBatch query with its checkpoint under ``run_dir``.

    ``state_partitions`` sets how many partitions the query's state (and its
    shuffles) use. Spark fixes that number when a query first starts and keeps
    it in the checkpoint, so it is a sizing decision for the stream's whole
    life; it is applied to the stream's own copy of the session only.
    """
    writer = stream.foreachBatch(handler).option("checkpointLocation", f"{run_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    settings = dict(STATE_STORE)
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(int(state_partitions))
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def current_hits_per_ip(spark: SparkSession, run_dir: str) -> DataFrame:
    """The latest total of every address: ``ip, hits``. Totals only grow, so that is the greatest one."""
    log = spark.read.parquet(f"{run_dir}/totals")
    return log.groupBy("ip").agg(F.max("hits").alias("hits"))


# ---------------------------------------------------------------------------
# Hourly heavy hitters by request time, ignoring late rows


def _attempt_path(root: str, batch_id: int) -> str:
    """A new folder for one attempt at writing a batch's output.

    Readers see ``batch_id`` (and ``attempt``) as partition columns. A failed
    attempt leaves only Spark's hidden temporary files, which readers skip,
    so nothing ever has to be removed.
    """
    return f"{root}/batch_id={batch_id}/attempt={uuid.uuid4().hex[:12]}"


def _finished(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """The folder of a completed attempt at the batch's output, if there is one."""
    folder = f"{root}/batch_id={batch_id}"
    return next((f"{folder}/{a}" for a in list_dirs(spark, folder) if path_exists(spark, f"{folder}/{a}/_SUCCESS")), None)


def _running_max_before(rows: DataFrame, carried_us: int | None) -> DataFrame:
    """Add ``m_us``: the greatest request time among rows with strictly smaller ``received_at``.

    The running maximum is a prefix scan over arrival time. It is computed in
    two levels so that no task holds the whole batch: per arrival second,
    then within each second. ``carried_us`` is the maximum of earlier batches
    (all of which arrived strictly earlier). Times are microseconds since the epoch.
    """
    rows = rows.withColumn("_t", F.unix_micros("received_at")).withColumn(
        "_sec", F.floor(F.col("_t") / F.lit(1_000_000))
    )
    per_sec = rows.groupBy("_sec").agg(F.max("rt_us").alias("_sec_max"))
    before = per_sec.select(
        "_sec",
        F.max("_sec_max").over(Window.orderBy("_sec").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev"),
    )
    within = Window.partitionBy("_sec").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    # One row per arrival second of this batch: the broadcast is bounded by the batch's time span.
    joined = rows.join(F.broadcast(before), "_sec")
    carried = F.lit(carried_us).cast("long")
    return joined.withColumn(
        "m_us", F.greatest(carried, F.col("_prev"), F.max("rt_us").over(within))
    ).drop("_t", "_sec", "_prev")


def start_windowed_heavy_hitters(spark: SparkSession, landing_dir: str, run_dir: str, *, threshold: int = 100,
                                 lateness_hours: int = 2, files_per_batch: int = 1,
                                 available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Start the hourly heavy-hitter job.

    A row is late, and ignored, when its request time is more than
    ``lateness_hours`` before the greatest request time of the rows that
    arrived strictly before it. Counts per (hour of request time, address)
    are kept for the windows that can still change; once the greatest request
    time seen passes a window's end by ``lateness_hours``, no later row can
    count in it, so its addresses above ``threshold`` are written to
    ``run_dir/flagged/batch_id=N`` and its counts leave the state. The state
    after batch N (open counts and the greatest request time seen) is written
    to ``run_dir/state/batch_id=N``; a replayed batch finds it and does nothing.
    """
    work_dir(spark)
    hits = arriving_hits(spark, landing_dir, files_per_batch=files_per_batch)
    lateness = lateness_hours * HOUR_MICROS
    state_root = f"{run_dir}/state"

    def process(batch: DataFrame, batch_id: int) -> None:
        # The batch belongs to the stream's own session, which carries its partition sizing.
        session = batch.sparkSession
        if _finished(session, state_root, batch_id):
            return
        open_counts = None
        carried_us = None
        if batch_id > 0:
            prev = session.read.parquet(_finished(session, state_root, batch_id - 1))
            carried_us = prev.agg(F.max("seen_us")).first()[0]
            open_counts = prev.where(F.col("window_start").isNotNull()).select("window_start", "ip", "hits")
        # The batch is read several times below, so the state store is asked about its hits once.
        rows = materialize(batch.where("ip is not null and rt_us is not null").select("ip", "received_at", "rt_us"))
        scored = _running_max_before(rows, carried_us)
        on_time = scored.where(F.col("m_us").isNull() | (F.col("rt_us") >= F.col("m_us") - F.lit(lateness)))
        hour = F.timestamp_micros(F.floor(F.col("rt_us") / F.lit(HOUR_MICROS)) * F.lit(HOUR_MICROS))
        counts = on_time.groupBy(hour.alias("window_start"), "ip").agg(F.count(F.lit(1)).alias("hits"))
        if open_counts is not None:
            counts = open_counts.unionByName(counts).groupBy("window_start", "ip").agg(F.sum("hits").alias("hits"))
        batch_max = rows.agg(F.max("rt_us")).first()[0]
        seen = max([t for t in (carried_us, batch_max) if t is not None], default=None)
        counts = materialize(counts)
        if seen is None:
            closes = F.lit(False)
        else:
            closes = F.unix_micros("window_start") + F.lit(HOUR_MICROS) <= F.lit(seen - lateness)
        counts.where(closes & (F.col("hits") > F.lit(threshold))).write.mode("errorifexists").parquet(
            _attempt_path(f"{run_dir}/flagged", batch_id)
        )
        kept = counts.where(~closes).select(
            "window_start", "ip", "hits", F.lit(None).cast("long").alias("seen_us")
        )
        marker = session.createDataFrame(
            [(None, None, None, seen)], "window_start timestamp, ip string, hits bigint, seen_us bigint"
        )
        kept.unionByName(marker).write.mode("errorifexists").parquet(_attempt_path(state_root, batch_id))

    return _start_update(spark, hits.writeStream, run_dir, process, available_now, state_partitions)


def flush_windows(spark: SparkSession, run_dir: str, *, threshold: int = 100) -> None:
    """Close every open window once the whole input has arrived, writing its heavy hitters."""
    state_root = f"{run_dir}/state"
    batches = sorted((int(name.removeprefix("batch_id=")) for name in list_dirs(spark, state_root)), reverse=True)
    last = next(filter(None, (_finished(spark, state_root, b) for b in batches)), None)
    if last is None:
        return
    prev = spark.read.parquet(last)
    prev.where(F.col("window_start").isNotNull() & (F.col("hits") > F.lit(threshold))).select(
        "window_start", "ip", "hits"
    ).write.mode("errorifexists").parquet(fresh_path(spark, f"{run_dir}/flagged_at_end"))


def flagged_windows(spark: SparkSession, run_dir: str) -> DataFrame:
    """All flagged (hour, address) rows written so far: ``window_start, ip, hits``."""
    flagged = spark.read.parquet(f"{run_dir}/flagged").select("window_start", "ip", "hits")
    for name in list_dirs(spark, run_dir):
        if name.startswith("flagged_at_end") and path_exists(spark, f"{run_dir}/{name}/_SUCCESS"):
            flagged = flagged.unionByName(spark.read.parquet(f"{run_dir}/{name}").select("window_start", "ip", "hits"))
            break
    return flagged.distinct()
