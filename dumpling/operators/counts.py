"""Operators on keyed counts (``key, n``): bag union, merge, the title join, histograms and ordering.

Keys are compared byte for byte. Every grouping here aggregates partially in
each task before its shuffle, so a key that holds a large share of the rows
sends one row per task, not all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpling.operators.ordering import with_positions


def union_counts(*tables: DataFrame) -> DataFrame:
    """Bag union of count tables (``key, n``): nothing is merged or removed.

    When some table holds merged totals with their ``n_rows``, the union keeps that
    column, with 1 for rows that were never merged.
    """
    if not tables:
        raise ValueError("union_counts needs at least one table")
    columns = ["key", "n"]
    if any("n_rows" in t.columns for t in tables):
        tables = tuple(t if "n_rows" in t.columns else t.withColumn("n_rows", F.lit(1).cast("long")) for t in tables)
        columns.append("n_rows")
    out = tables[0].select(*columns)
    for t in tables[1:]:
        out = out.unionByName(t.select(*columns))
    return out


def in_folders(parsed: DataFrame, folders: list[str] | None) -> DataFrame:
    """The parsed count rows (``folder, key, n``) of the given folders; all when ``folders`` is None."""
    if folders is None:
        return parsed.select("key", "n")
    return parsed.where(F.col("folder").isin(list(folders))).select("key", "n")


def merge_counts(counts: DataFrame) -> DataFrame:
    """One total per key: ``key, n`` (sum) and ``n_rows`` (rows summed).

    Sums and row counts add up, so merging a merged result with more rows
    gives the same totals as merging everything at once, in any order.
    """
    if "n_rows" in counts.columns:
        rows = F.sum("n_rows")
    else:
        rows = F.count(F.lit(1))
    return counts.groupBy("key").agg(F.sum("n").alias("n"), rows.alias("n_rows"))


def keys_in_several_rows(counts: DataFrame) -> DataFrame:
    """Keys found in more than one row, with the sum of their counts: ``title, n``.

    Over a bag of title rows (count 0) and link-count rows this is the join of
    existing titles with their link counts; a title listed twice with no link
    count comes out with 0.
    """
    return (
        counts.groupBy("key")
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
        .select(F.col("key").alias("title"), "n")
    )


def count_histogram(counts: DataFrame, value: str = "n", name: str = "n_keys") -> DataFrame:
    """How many rows have each count: ``n, <name>``."""
    return counts.groupBy(value).agg(F.count(F.lit(1)).alias(name))


def sort_by_count(counts: DataFrame, key: str = "key") -> DataFrame:
    """Rows by count descending, then key by bytes, with 1-based ``pos``: ``pos, n, key``."""
    return with_positions(counts.select("n", key), F.col("n").desc(), F.col(key).asc())
