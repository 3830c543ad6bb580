"""Approximate summaries with bounded memory per task: frequent items, distinct counts, quantiles.

All three use Spark's mergeable sketch aggregates, so each task keeps a
fixed-size sketch and the shuffle carries one sketch per task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items tracked per frequent-items sketch; its error is at most about 3.5 / MAX_TRACKED of all rows.
MAX_TRACKED = 200_000


def frequent_items(df: DataFrame, column: str, *, support: float = 0.001, slack: float = 0.0001,
                   max_tracked: int = MAX_TRACKED) -> DataFrame:
    """Items with more than ``support`` of all rows, with estimated counts: ``<column>, est``.

    A frequent-items sketch tracks ``max_tracked`` items per task and merges
    across tasks; its estimates are within ``3.5 / max_tracked`` of the row
    count of the truth. Items whose estimate exceeds ``support - slack / 2``
    are returned, so every item above ``support`` appears and none below
    ``support - slack`` does, as long as the sketch error stays under
    ``slack / 2`` (checked here).
    """
    if 3.5 / max_tracked > slack / 2:
        raise ValueError("max_tracked is too small for the requested slack")
    k = int(math.ceil(1.0 / (support - slack / 2))) + 1
    summary = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.expr(f"approx_top_k({column}, {k}, {max_tracked})").alias("_top"),
    )
    cut = support - slack / 2
    return (
        summary.select("_rows", F.explode("_top").alias("_t"))
        .where(F.col("_t.count") > F.lit(cut) * F.col("_rows"))
        .select(F.col("_t.item").alias(column), F.col("_t.count").cast("bigint").alias("est"))
    )


def distinct_estimate(column: str, lg_k: int = 16):
    """HyperLogLog estimate of distinct values (DataSketches, ``2**lg_k`` buckets).

    With ``lg_k`` 16 the relative standard error is about 0.4%, so an error
    of 3% lies beyond seven standard errors. Sketches merge across tasks, so
    memory per group is fixed whatever the cardinality.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("bigint")


def quantiles(df: DataFrame, column: str, qs: list[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles ``q, <column>``; each value is an actual value of the column.

    The rank error is at most ``1 / accuracy`` of the row count.
    """
    arr = F.percentile_approx(column, list(qs), accuracy)
    return (
        df.agg(arr.alias("_v"))
        .select(F.posexplode("_v").alias("_i", column))
        .select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"), column)
    )
