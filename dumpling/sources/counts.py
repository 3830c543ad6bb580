"""Parsers for earlier job outputs in the ``key TAB count`` line format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpling.functions.text import JAVA_SPACE_CLASS, java_trim

# key: everything before the last tab; tail: everything after it.
KEY_COUNT_PATTERN = r"(?s)^(.*)\t([^\t]*)\z"
# A whole number: optional sign, then ASCII digits.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"
# A per-address hit line: digits and dots, one whitespace character, then digits.
IP_HITS_PATTERN = r"^([0-9.]+)" + JAVA_SPACE_CLASS + r"([0-9]+)"


def folder_of(file_col) -> F.Column:
    """The folder of a file path: the path without its last ``/``-separated part."""
    return F.regexp_extract(file_col, r"^(.*)/[^/]*$", 1)


def parse_counts(lines: DataFrame) -> DataFrame:
    """Parse ``key TAB count`` lines: ``file, offset, folder, key, n``.

    The line is cut at its last tab; the key keeps tabs and spaces and may be
    empty. The tail, with characters up to U+0020 trimmed from both ends, must
    be an optional sign and digits that fit a signed 64-bit integer; other
    lines (including lines with no tab) are dropped.
    """
    has_tab = F.col("line").contains("\t")
    tail = java_trim(F.regexp_extract(F.col("line"), KEY_COUNT_PATTERN, 2))
    n = F.when(F.col("_tail").rlike(WHOLE_NUMBER_PATTERN), F.col("_tail").try_cast("bigint"))
    return (
        lines.where(has_tab)
        .select(
            "file",
            "offset",
            folder_of(F.col("file")).alias("folder"),
            F.regexp_extract(F.col("line"), KEY_COUNT_PATTERN, 1).alias("key"),
            tail.alias("_tail"),
        )
        .withColumn("n", n)
        .where(F.col("n").isNotNull())
        .drop("_tail")
    )


def parse_ip_hits(lines: DataFrame) -> DataFrame:
    """Parse per-address hit lines: ``file, offset, ip, hits``.

    A line qualifies when it starts with digits or dots, one whitespace
    character and digits; the hits value is that run of digits (so ``1.5``
    reads as 1). Lines whose value does not fit a signed 64-bit integer are
    dropped.
    """
    hits = F.regexp_extract(F.col("line"), IP_HITS_PATTERN, 2).try_cast("bigint")
    return (
        lines.where(F.col("line").rlike(IP_HITS_PATTERN))
        .select(
            "file",
            "offset",
            F.regexp_extract(F.col("line"), IP_HITS_PATTERN, 1).alias("ip"),
            hits.alias("hits"),
        )
        .where(F.col("hits").isNotNull())
    )

