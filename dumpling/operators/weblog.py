"""Access-log operators: client addresses, hits per address and heavy hitters.

A hit is a distinct ``hit_id``; a hit delivered twice arrives as two identical
rows and counts once. The client address of a line is its leading run of
ASCII digits and dots when a whitespace character follows it directly. It is
not validated: ``999``, ``010.0.0.1`` and ``300.1.1.1`` are addresses as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dumpling.functions.text import client_address, is_blank, request_time
from dumpling.operators.ordering import with_positions


def utc_day(at: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(at) / F.lit(86_400_000_000)).cast("int"))


def hits_with_address(log: DataFrame) -> DataFrame:
    """Every distinct hit with all its columns and its address (NULL when the line has none).

    Copies of a hit are identical rows, so ``distinct`` is exact; it hashes
    whole rows, so use it only where every column is needed.
    """
    return log.distinct().withColumn("ip", client_address(F.col("line")))


def client_ips(log: DataFrame) -> DataFrame:
    """One row per hit whose line has an address: ``hit_id, ip``.

    The address is extracted before de-duplication, so the shuffle carries
    only ``(hit_id, ip)`` rather than whole log lines; copies of a hit share
    their line and hence their address, which keeps this exact.
    """
    ip = client_address(F.col("line"))
    return log.select("hit_id", ip.alias("ip")).where(F.col("ip").isNotNull()).distinct()


def client_ips_with_time(log: DataFrame) -> DataFrame:
    """Like :func:`client_ips`, with the arrival time: ``hit_id, ip, received_at``."""
    ip = client_address(F.col("line"))
    return log.select("hit_id", ip.alias("ip"), "received_at").where(F.col("ip").isNotNull()).distinct()


def quarantine_reason(line: Column) -> Column:
    """``empty`` for a line of only whitespace control characters, else ``no_address``."""
    return F.when(is_blank(line), F.lit("empty")).otherwise(F.lit("no_address"))


def quarantined_hits(log: DataFrame) -> DataFrame:
    """The hits whose line yields no address, with the reason.

    ``reason`` is ``empty`` for a line of only spaces, tabs, CR, LF, vertical
    tabs and form feeds, else ``no_address``. Every hit is either here or in
    :func:`client_ips`. Only rows without an address are de-duplicated.
    """
    return (
        log.where(client_address(F.col("line")).isNull())
        .distinct()
        .select("hit_id", "received_at", "server", "line", quarantine_reason(F.col("line")).alias("reason"))
    )


def hits_per_ip(ips: DataFrame) -> DataFrame:
    """Hits per address: ``ip, hits``.

    A hot address is summed in each task before the shuffle (partial
    aggregation), so the shuffle carries one row per address and task.
    """
    return ips.groupBy("ip").agg(F.count(F.lit(1)).alias("hits"))


def over_threshold(counts: DataFrame, threshold: int = 100, column: str = "hits") -> DataFrame:
    """Rows whose count is strictly above ``threshold``."""
    return counts.where(F.col(column) > F.lit(threshold))


def heavy_hitters(counts: DataFrame, threshold: int = 100) -> DataFrame:
    """Every address above the threshold, highest first: ``pos, hits, ip``.

    Ties in hits are all kept and ordered by address bytes.
    """
    kept = over_threshold(counts, threshold).select("hits", "ip")
    return with_positions(kept, F.col("hits").desc(), F.col("ip").asc())


def heavy_hitter_per_count(counts: DataFrame, threshold: int = 100) -> DataFrame:
    """One address per distinct count above the threshold: the least address by bytes.

    Grouping by the count keeps the aggregation partial, so no count value
    gathers all its addresses in one task.
    """
    return (
        over_threshold(counts, threshold)
        .groupBy("hits")
        .agg(F.min("ip").alias("ip"))
    )


def day_totals(hits: DataFrame) -> DataFrame:
    """Per-address totals of a batch of hits: ``ip, hits, first_seen, last_seen``."""
    return hits.groupBy("ip").agg(
        F.count(F.lit(1)).alias("hits"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


def merge_totals(totals: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold a batch's per-address totals into running totals (hits add up, times widen)."""
    t = totals.alias("t")
    b = batch.alias("b")
    return t.join(b, F.col("t.ip") == F.col("b.ip"), "full_outer").select(
        F.coalesce(F.col("t.ip"), F.col("b.ip")).alias("ip"),
        (F.coalesce(F.col("t.hits"), F.lit(0)) + F.coalesce(F.col("b.hits"), F.lit(0))).alias("hits"),
        F.least(F.col("t.first_seen"), F.col("b.first_seen")).alias("first_seen"),
        F.greatest(F.col("t.last_seen"), F.col("b.last_seen")).alias("last_seen"),
    )


def client_summaries(log: DataFrame, lg_k: int = 16) -> DataFrame:
    """One sketch of the distinct addresses for each UTC day of arrival: ``day, clients``.

    A sketch has at most ``2**lg_k`` bytes or little more, however many clients a day has,
    and repeated hits don't change it.
    """
    ip = client_address(F.col("line"))
    hits = log.select(utc_day(F.col("received_at")).alias("day"), ip.alias("ip")).where("ip is not null")
    return hits.groupBy("day").agg(F.hll_sketch_agg("ip", lg_k).alias("clients"))


def distinct_clients(summaries: DataFrame) -> DataFrame:
    """Distinct addresses by day, in the seven days ending with it and up to it: ``day, day_clients, week_clients, total_clients``.

    Takes the :func:`client_summaries` of all days. There is one small row for each day,
    so a single task puts them in order.
    """
    by_day = Window.orderBy(F.unix_date("day"))

    def estimate(sketch: Column) -> Column:
        return F.hll_sketch_estimate(sketch).cast("bigint")

    return summaries.select(
        "day",
        estimate(F.col("clients")).alias("day_clients"),
        estimate(F.hll_union_agg("clients").over(by_day.rangeBetween(-6, 0))).alias("week_clients"),
        estimate(F.hll_union_agg("clients").over(by_day.rowsBetween(Window.unboundedPreceding, 0))).alias("total_clients"),
    )


def client_sessions(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each address: ``ip, started_at, ended_at, hits``.

    A hit that comes more than ``gap_minutes`` after the address's last one starts a
    new session. Hits less than that apart in one slot of the clock share a session
    anyway, so they are summed first: an address brings one row per slot to its window,
    however many hits it has. Hits without an address or a request time are left out.
    """
    line, gap = F.col("line"), gap_minutes * 60_000_000
    hits = log.select("hit_id", client_address(line).alias("ip"), request_time(line).alias("at"))
    slots = (
        hits.where("ip is not null and at is not null")
        .distinct()
        .groupBy("ip", F.floor(F.unix_micros("at") / F.lit(gap)).alias("slot"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("hits"))
    )
    in_order = Window.partitionBy("ip").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    sessions = slots.withColumn("new", F.when(pause <= gap, 0).otherwise(1)).withColumn(
        "session", F.sum("new").over(in_order)
    )
    return sessions.groupBy("ip", "session").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("hits").alias("hits")
    ).drop("session")


def hourly_status_counts(log: DataFrame) -> DataFrame:
    """Hits per UTC hour of request time and HTTP status class: ``hour, status_class, hits, share``.

    The status is the first number of three digits after a closing quote. Hits without
    a request time or a status are left out; ``share`` is the class's part of its hour.
    """
    status = F.regexp_extract("line", r'" ([1-5])[0-9]{2}(?: |\z)', 1)
    hour_us = F.lit(3_600_000_000)
    hour = F.timestamp_micros(F.floor(F.unix_micros(request_time(F.col("line"))) / hour_us) * hour_us)
    hits = (
        log.select("hit_id", hour.alias("hour"), status.alias("digit"))
        .where("hour is not null and digit <> ''")
        .distinct()
    )
    counts = hits.groupBy("hour", F.concat("digit", F.lit("xx")).alias("status_class")).agg(F.count("*").alias("hits"))
    return counts.withColumn("share", F.col("hits") / F.sum("hits").over(Window.partitionBy("hour")))
