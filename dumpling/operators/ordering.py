"""Global order with 1-based positions, without moving all rows to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dumpling.session import materialize, work_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_positions(df: DataFrame, *order: Column | str, pos_col: str = "pos") -> DataFrame:
    """Sort ``df`` by ``order`` and add ``pos``, the 1-based position in that order.

    The sort is range-partitioned. Each row gets an id that is consecutive
    within its partition, the sorted rows are checkpointed so that the order
    and ids are fixed, and the position is the row's place in its partition
    plus the number of rows in earlier partitions. The per-partition counts
    have one row per partition, so broadcasting them is bounded by the
    partition count, not by the data. The result keeps the sorted order.
    """
    work_dir(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    ordered = materialize(ordered)
    part = F.shiftright(F.col("_rid"), _ROW_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    row_in_part = F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    joined = ordered.join(F.broadcast(offsets), part == F.col("_part"))
    cols = [c for c in df.columns if c != pos_col]
    return joined.select((F.col("_before") + row_in_part + 1).alias(pos_col), *cols)
