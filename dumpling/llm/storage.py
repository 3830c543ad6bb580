"""Intermediate tables kept in the session's shared work folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpling.llm.texts import free_name
from dumpling.session import new_output_dir


@contextmanager
def _freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of each query as soon as it ends."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def saved(df: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
    """``df`` written once as Parquet to the shared work folder and read back.

    Later steps read the files instead of computing ``df`` again, also after
    executors were lost. With ``free_shuffles``, the shuffle files behind ``df``
    are removed once it is written, not some time later.
    """
    path = new_output_dir(df.sparkSession, name)
    with _freed_shuffles(df.sparkSession) if free_shuffles else nullcontext():
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``df`` with a number of its own for each row, and the name of that column.

    The rows are saved with their numbers, so these stay the same whenever they are read.
    """
    key = free_name(df, "row_key")
    return saved(df.withColumn(key, F.monotonically_increasing_id()), name), key
