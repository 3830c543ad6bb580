"""Parsers for ranked adjacency lines and breadth-first search state lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpling.functions.text import java_trim

# title TAB rank-text : links -- the rank text ends at the first colon after the first tab.
ADJACENCY_PATTERN = r"(?s)^([^\t]*)\t([^:]*):(.*)\z"
# A decimal number with optional sign, point and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

COLORS = ("WHITE", "GRAY", "BLACK")
# id TAB neighbours|distance|color|parent, further fields ignored.
SEARCH_STATE_PATTERN = r"(?s)^([^\t]*)\t([^|]*)\|([^|]*)\|([^|]*)\|([^|]*)(\|.*)?\z"
MAX_DISTANCE = 2147483646


def parse_ranked_graph(lines: DataFrame, default_rank: float = 0.5) -> DataFrame:
    """Adjacency lines to ``file, offset, title, rank, links``.

    A line is used when it has a tab and a colon after that tab. The rank
    text, trimmed of characters up to U+0020, must be a decimal number;
    anything else gives ``default_rank``. Links are split at spaces with empty
    pieces dropped; order and repeats stay.
    """
    used = lines.where(F.col("line").rlike(ADJACENCY_PATTERN))
    rank_text = java_trim(F.regexp_extract(F.col("line"), ADJACENCY_PATTERN, 2))
    rank = F.when(rank_text.rlike(DECIMAL_PATTERN), rank_text.try_cast("double"))
    links = F.array_remove(F.split(F.regexp_extract(F.col("line"), ADJACENCY_PATTERN, 3), " ", -1), "")
    return used.select(
        "file",
        "offset",
        F.regexp_extract(F.col("line"), ADJACENCY_PATTERN, 1).alias("title"),
        F.coalesce(rank, F.lit(float(default_rank))).alias("rank"),
        links.alias("links"),
    )


def parse_search_state(lines: DataFrame) -> DataFrame:
    """Search state lines to ``file, offset, id, neighbors, distance, color, parent``.

    The distance is read when it is ASCII digits with value 0 to 2147483646
    and is NULL otherwise (unreached). An empty parent is NULL. Lines without
    a tab, with fewer than four fields or an unknown colour are dropped.
    """
    def field(i: int):
        return F.regexp_extract(F.col("line"), SEARCH_STATE_PATTERN, i)

    dist_text = field(3)
    dist = dist_text.try_cast("bigint")
    distance = F.when(dist_text.rlike(r"^[0-9]+\z") & (dist <= F.lit(MAX_DISTANCE)), dist.cast("int"))
    parent = field(5)
    return (
        lines.where(F.col("line").rlike(SEARCH_STATE_PATTERN))
        .select(
            "file",
            "offset",
            field(1).alias("id"),
            F.array_remove(F.split(field(2), ",", -1), "").alias("neighbors"),
            distance.alias("distance"),
            field(4).alias("color"),
            F.when(parent != "", parent).alias("parent"),
        )
        .where(F.col("color").isin(*COLORS))
    )
