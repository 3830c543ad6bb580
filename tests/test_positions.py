"""Global positions across many range partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from dumpling.operators.ordering import with_positions


def test_positions_follow_the_global_order(spark):
    df = spark.range(0, 20000).select(((F.col("id") * 7919) % 1000).alias("n"), F.col("id").cast("string").alias("key"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = with_positions(df.repartition(16), F.col("n").desc(), F.col("key").asc()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = sorted(((r.n, r.key) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    got = sorted(ranked, key=lambda r: r.pos)
    assert [r.pos for r in got] == list(range(1, 20001))
    assert [(r.n, r.key) for r in got] == expected
