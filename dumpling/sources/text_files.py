"""Text files read by path: lines and tagged records with their exact byte offsets.

Spark cuts files at a separator and reads large ones in blocks by many tasks. Text stays in
the task that reads it. Offsets are summed within each block as its pieces pass by; where a
block starts follows from the sizes of those before it, a table with one row per block.
So nothing depends on how the files were split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dumpling.functions.text import fold_whitespace
from dumpling.session import stored

BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_COMPRESSED = r"\.(bz2|gz|deflate|lz4|snappy|zst)$"


def _cut(spark: SparkSession, paths: str | list[str], separator: str) -> DataFrame:
    """The texts between separators; ``size`` counts the separator after each."""
    return spark.read.option("recursiveFileLookup", True).text(paths, lineSep=separator).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("block"),
        (F.octet_length("value") + len(separator.encode())).cast("long").alias("size"),
        "value",
    )


def _add_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the number of bytes before each piece in its block; ``split`` and ``size`` come first."""
    block, done = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        splits, sizes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        before = np.cumsum(sizes) - sizes
        first = np.append(splits[0] != block, splits[1:] != splits[:-1])
        start = np.maximum.accumulate(np.where(first, before, -1))
        within = before - np.where(start < 0, -done, start)
        block, done = splits[-1], int(within[-1] + sizes[-1])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(within)], names=[*batch.schema.names, "within"])


def _starts_with_mark(spark: SparkSession, file: str) -> bool:
    """Whether the text of a compressed file starts with a byte order mark, which Spark's reader leaves out."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    stream = codec.createInputStream(path.getFileSystem(conf).open(path))
    try:
        return all(stream.read() == byte for byte in BYTE_ORDER_MARK)
    finally:
        stream.close()


def _compressed_ends(spark: SparkSession, files: DataFrame) -> DataFrame:
    """``file, marked, ended`` of the compressed files, whose sizes on disk tell nothing about their text.

    Only their names reach the Spark driver. A file is read again, cut at line ends, only if it
    matters whether a separator ends it: cut either way, its sizes differ by the separators counted too many.
    """
    found = files.where(F.col("file").rlike(_COMPRESSED)).select("file", "total", "matters").collect()
    unclear = [r["file"] for r in found if r["matters"]]
    by_line = {}
    if unclear:
        by_line = {r["file"]: r["n"] for r in _cut(spark, unclear, "\n").groupBy("file").agg(F.sum("size").alias("n")).collect()}
    rows = [(r["file"], _starts_with_mark(spark, r["file"]), r["total"] <= by_line.get(r["file"], r["total"])) for r in found]
    return spark.createDataFrame(rows, "file string, marked boolean, ended boolean")


def text_pieces(spark: SparkSession, paths: str | list[str], separator: str, content: dict[str, Column], matters: Column) -> DataFrame:
    """The texts between separators: ``file, offset, ended`` and ``content``, expressions over the text ``value``.

    ``offset`` is the byte offset of the piece in the uncompressed file, a byte order mark
    included. ``ended`` is false for a last piece with no separator after it; for compressed files that is
    found out only if ``matters``, an expression over ``value``, holds for the piece. An
    empty text after the last separator is no piece. ``paths`` is a file, a folder or a list
    of them; a path that does not exist is an error.
    """
    width = len(separator.encode())
    if width == len(BYTE_ORDER_MARK):
        raise ValueError("a separator of three bytes cannot be told from a byte order mark")
    pieces = _cut(spark, paths, separator)
    sizes = pieces.withColumn("place", F.monotonically_increasing_id()).groupBy("file", "file_size", "block").agg(
        F.sum("size").alias("block_size"), F.max_by(matters, "place").alias("matters")
    )
    sizes = stored(sizes, "text-blocks")

    files = sizes.groupBy("file", "file_size").agg(
        F.sum("block_size").alias("total"), F.max("block").alias("last_block"), F.max_by("matters", "block").alias("matters")
    )
    too_many = F.col("total") - F.col("file_size")
    marked = too_many.isin(-len(BYTE_ORDER_MARK), width - len(BYTE_ORDER_MARK))
    plain = files.where(~F.col("file").rlike(_COMPRESSED)).select("file", marked.alias("marked"), (too_many <= 0).alias("ended"))
    facts = files.select("file", "last_block").join(plain.unionByName(_compressed_ends(spark, files)), "file")

    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("start", F.coalesce(F.sum("block_size").over(earlier), F.lit(0))).join(facts, "file")
    # Written too, so that Spark broadcasts the table while it is small and no text is shuffled for the join.
    starts = stored(starts.select(
        "file",
        "block",
        (F.col("start") + F.when(F.col("marked"), len(BYTE_ORDER_MARK)).otherwise(0)).alias("start"),
        F.when((F.col("block") == F.col("last_block")) & ~F.col("ended"), F.col("block_size")).alias("open_end"),
        "marked",
    ), "text-blocks")
    kept = pieces.select(F.xxhash64("file", "block").alias("split"), "size", "file", "block", *[c.alias(n) for n, c in content.items()])
    placed = kept.mapInArrow(_add_places, StructType([*kept.schema.fields, StructField("within", LongType())]))
    ended = F.coalesce(F.col("within") + F.col("size") != F.col("open_end"), F.lit(True))
    return placed.join(starts, ["file", "block"]).select("file", (F.col("start") + F.col("within")).alias("offset"), ended.alias("ended"), "marked", *content)


def load_text_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of text files as ``file, offset, line``, with the byte offset of each line.

    Only LF ends a line, and a byte order mark belongs to the first one. ``paths`` is a file,
    a folder or a list of them, plain or compressed; a path that does not exist is an error.
    """
    lines = text_pieces(spark, paths, "\n", {"line": F.col("value")}, F.lit(False))
    first = F.col("marked") & (F.col("offset") == len(BYTE_ORDER_MARK))
    return lines.select(
        "file",
        F.when(first, 0).otherwise(F.col("offset")).alias("offset"),
        F.when(first, F.concat(F.lit(BYTE_ORDER_MARK.decode()), "line")).otherwise(F.col("line")).alias("line"),
    )


def read_tagged_records(spark: SparkSession, paths: str | list[str], start: str, end: str, *, unterminated: str = "keep") -> DataFrame:
    """Records of text files from ``start`` to the next ``end``: ``file, pos, record, closed``.

    The rows are those that :func:`dumpling.sources.records.tagged_records` finds in the files'
    lines, but files are cut at the end marker, so each record comes from one task and no text
    is shuffled. ``pos`` is the byte offset in the uncompressed file. A record without an end
    marker runs to the end of its file and is not ``closed``; ``unterminated="drop"`` leaves it out.
    """
    if unterminated not in ("keep", "drop"):
        raise ValueError("unterminated must be 'keep' or 'drop'")
    value, at = F.col("value"), F.instr("value", F.lit(start))
    content = {
        "lead": F.octet_length(F.substring(value, F.lit(1), at - 1)),
        "record": F.when(at > 0, F.substring(value, at, F.length(value))),
    }
    found = text_pieces(spark, paths, end, content, at > 0).where("record is not null")
    if unterminated == "drop":
        found = found.where("ended")
    return found.select(
        "file",
        (F.col("offset") + F.col("lead")).alias("pos"),
        F.when(F.col("ended"), F.concat("record", F.lit(end))).otherwise(F.col("record")).alias("record"),
        F.col("ended").alias("closed"),
    )


def read_tagged_values(spark: SparkSession, paths: str | list[str], start: str, end: str, *, fold: bool = True) -> DataFrame:
    """The text between the markers of each record of text files: ``file, pos, value``.

    Values without an end marker are left out. With ``fold`` white space is folded as in
    :func:`dumpling.sources.records.tagged_values`.
    """
    records = read_tagged_records(spark, paths, start, end, unterminated="drop")
    value = F.col("record").substr(F.lit(len(start) + 1), F.length("record") - len(start) - len(end))
    return records.select("file", "pos", (fold_whitespace(value) if fold else value).alias("value"))
