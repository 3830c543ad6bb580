"""Readers for the stored input tables.

Text files are stored line by line as ``file, offset, line``: the path of the
source file, the byte offset of the line in that file and the line without its
LF. The access log is stored one delivered hit per row. All readers pass an
explicit schema, so nothing is inferred and column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dumpling.session import path_exists, table_path
from dumpling.sources.text_files import load_text_files

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType(), False),
        T.StructField("offset", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

ACCESS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("hit_id", T.LongType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("server", T.StringType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

LINE_TABLES = (
    "wiki_dump",
    "taxon_dump",
    "taxon_lines",
    "graph_lines",
    "search_lines",
    "corpus_lines",
    "count_lines",
)


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored text-file table (``file, offset, line``) with its schema."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the line table ``name`` from ``data_dir``.

    Without such a table, the text files in the folder ``name`` are read instead.
    """
    if name not in LINE_TABLES:
        raise ValueError(f"{name!r} is not a line table; expected one of {LINE_TABLES}")
    folder = f"{data_dir.rstrip('/')}/{name}"
    if not path_exists(spark, table_path(data_dir, name)) and path_exists(spark, folder):
        return load_text_files(spark, folder)
    return read_line_table(spark, table_path(data_dir, name))


def read_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the access log: one row per delivered hit."""
    return spark.read.schema(ACCESS_LOG_SCHEMA).parquet(table_path(data_dir, "access_log"))
