"""How readers move through the wiki, from the access log and the pages' links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dumpling.functions.text import client_address, request_time
from dumpling.operators.wiki import page_name

PAGE_REQUEST_PATTERN = r'"GET /wiki/([^ ]*) '
# Stands in decoded text for bytes that are not UTF-8; also its own escapes.
REPLACEMENT, REPLACEMENT_PATTERN = "\ufffd", "\ufffd|(?i:%EF%BF%BD)"


def viewed_page(line: Column) -> Column:
    """The page that a log line's request opens, or NULL if it opens none or its name is not valid UTF-8."""
    raw = F.substring_index(F.regexp_extract(line, PAGE_REQUEST_PATTERN, 1), "?", 1)
    # a plus sign, and a percent sign without two hex digits, stand for themselves
    escaped = F.replace(F.regexp_replace(raw, "%(?![0-9A-Fa-f]{2})", "%25"), F.lit("+"), F.lit("%2B"))
    decoded = F.url_decode(escaped)
    valid = F.regexp_count(decoded, F.lit(REPLACEMENT)) == F.regexp_count(raw, F.lit(REPLACEMENT_PATTERN))
    name = page_name(decoded)
    return F.when(valid & (name != ""), name)


def page_views(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each page view with the one before it in its session: ``prev, title``; ``prev`` is empty for the first.

    Sessions end where an address pauses for over ``gap_minutes``. All its hits in one slot
    of the clock of that length share a session, so views are ordered within slots, and a
    row for each slot carries session and last page on. No task gets all hits of a busy address.
    The log is parsed and shuffled once, by address and slot; both uses of the hits share that shuffle.
    """
    line, gap = F.col("line"), gap_minutes * 60_000_000
    hits = (
        log.select("hit_id", client_address(line).alias("ip"), request_time(line).alias("at"), viewed_page(line).alias("title"))
        .withColumn("slot", F.floor(F.unix_micros("at") / F.lit(gap)))
        .where("ip is not null and slot is not null")
        .repartition("ip", "slot")
        .distinct()
    )
    when = F.when(F.col("title").isNotNull(), F.struct("at", "hit_id"))
    slots = hits.groupBy("ip", "slot").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max_by("title", when).alias("page"))
    by_slot = Window.partitionBy("ip").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_slot))
    sessions = slots.withColumn("session", F.sum(F.when(pause <= gap, 0).otherwise(1)).over(by_slot))
    earlier = Window.partitionBy("ip", "session").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = sessions.select("ip", "slot", F.last("page", ignorenulls=True).over(earlier).alias("carried"))
    earlier_hits = Window.partitionBy("ip", "slot").orderBy("at", "hit_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.last("title", ignorenulls=True).over(earlier_hits)
    views = hits.withColumn("before", before).where("title is not null").join(carried, ["ip", "slot"])
    return views.select(F.coalesce("before", "carried", F.lit("")).alias("prev"), "title")


def clickstream(views: DataFrame, links: DataFrame) -> DataFrame:
    """Views of each page after each other one, and whether a link leads there: ``prev, title, n, linked``.

    ``links`` are distinct pairs of page names, ``src, title``.
    """
    counts = views.groupBy("prev", "title").agg(F.count(F.lit(1)).alias("n"))
    known = links.where("src <> ''").select(F.col("src").alias("prev"), "title", F.lit(True).alias("linked"))
    return counts.join(known, ["prev", "title"], "left").select("prev", "title", "n", F.coalesce("linked", F.lit(False)).alias("linked"))
