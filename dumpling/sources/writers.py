"""Text outputs in the ``key TAB value`` line format, and the graph and search formats.

Outputs are folders of part files, written by Spark. A sorted DataFrame is
written as range-partitioned part files whose names follow the sort order, so
reading the parts in name order gives the lines in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from dumpling.session import fresh_path


def write_lines(lines: DataFrame, path: str, *, mode: str = "errorifexists", compression: str | None = None,
                num_files: int | None = None) -> str:
    """Write a one-column string DataFrame as text lines; returns the folder written.

    With ``num_files`` neighbouring partitions are joined until there are at most so many files,
    which keeps lines in order.

    ``mode="errorifexists"`` fails when the folder exists. ``mode="new"``
    writes a replacement: to ``path`` when it is free, else to an unused
    sibling, so an earlier output is superseded without being removed;
    readers find the newest one with :func:`dumpling.session.latest_path`.
    """
    if len(lines.columns) != 1:
        raise ValueError("write_lines takes exactly one string column")
    target = fresh_path(lines.sparkSession, path) if mode == "new" else path
    writer = (lines if num_files is None else lines.coalesce(num_files)).write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(target)
    return target


def sort_by_key(df: DataFrame, key: str, num_files: int = 1) -> DataFrame:
    """Rows range-partitioned into ``num_files`` parts, each sorted by ``key``.

    Written out, the part files hold consecutive key ranges in name order, so
    the output is in ascending key order as a whole without a single-task sort.
    """
    return df.repartitionByRange(num_files, key).sortWithinPartitions(key)


def pair_line(key: Column, value: Column) -> Column:
    """``key TAB value`` as one string column."""
    return F.concat_ws("\t", key.cast("string"), value.cast("string")).alias("value")


def rank_text(rank: Column) -> Column:
    """A rank as text that reads back to the same double (Java's shortest round-trip form)."""
    return rank.cast("string")


def adjacency_line(title: Column, rank: Column, links: Column) -> Column:
    """``title TAB rank:`` followed by `` link`` per entry; ``title TAB rank`` when links is NULL.

    A NULL list marks a link target that has no line of its own; an empty list
    keeps the colon, so the two read back differently.
    """
    spaced = F.array_join(F.transform(links, lambda x: F.concat(F.lit(" "), x)), "")
    with_links = F.concat(title, F.lit("\t"), rank_text(rank), F.lit(":"), spaced)
    without = F.concat(title, F.lit("\t"), rank_text(rank))
    return F.when(links.isNull(), without).otherwise(with_links).alias("value")


def fits_adjacency_line(title: Column, links: Column) -> Column:
    """Whether a line can hold the row: no tab or LF in the title, no space, LF or empty text among the links."""
    broken = F.exists(links, lambda x: (x == "") | x.rlike(r"[ \n]"))
    return ~title.rlike(r"[\t\n]") & ~F.coalesce(broken, F.lit(False))


def write_ranked_graph(graph: DataFrame, path: str, *, mode: str = "errorifexists") -> int:
    """Write ``title, rank, links`` rows as adjacency lines.

    Rows that no line can hold are left out; returns how many, counted while the others are written.
    """
    fits = fits_adjacency_line(F.col("title"), F.col("links"))
    left_out = Observation()
    graph = graph.observe(left_out, F.count_if(~fits).alias("rows")).where(fits)
    write_lines(graph.select(adjacency_line(F.col("title"), F.col("rank"), F.col("links"))), path, mode=mode)
    return left_out.get.get("rows", 0)


def search_state_line() -> Column:
    """``id TAB n1,n2,…|distance|COLOR|parent``, with NULL distance and parent written empty."""
    return F.concat(
        F.col("id"),
        F.lit("\t"),
        F.array_join(F.col("neighbors"), ","),
        F.lit("|"),
        F.coalesce(F.col("distance").cast("string"), F.lit("")),
        F.lit("|"),
        F.col("color"),
        F.lit("|"),
        F.coalesce(F.col("parent"), F.lit("")),
    ).alias("value")


def fits_search_state_line(state_id: Column, neighbors: Column) -> Column:
    """Whether a line can hold the row: the id has no tab, pipe or line break, the neighbours no comma either."""
    return ~state_id.rlike(r"[\t|\r\n]") & ~F.exists(neighbors, lambda x: (x == "") | x.rlike(r"[,|\r\n]"))


def write_search_state(state: DataFrame, path: str, *, mode: str = "errorifexists") -> None:
    """Write search state rows in the text format that ``read_search_state`` reads."""
    write_lines(state.select(search_state_line()), path, mode=mode)
