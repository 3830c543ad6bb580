"""Jobs over earlier count outputs stored in the ``count_lines`` table.

Count outputs live in folders such as ``counts/linkcounts`` (link counts),
``counts/titles`` (titles with count 0) and ``counts/iphits`` (hits per client
address).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpling.operators import counts as ops
from dumpling.operators.ordering import with_positions
from dumpling.plans.common import observe_counts, output_folder, save_table, write_report
from dumpling.sources.counts import folder_of, parse_counts, parse_ip_hits
from dumpling.sources.lines import read_lines
from dumpling.sources.writers import pair_line, write_lines

LINK_COUNTS = "counts/linkcounts"
TITLES = "counts/titles"
IP_HITS = "counts/iphits"


def read_counts(spark: SparkSession, data_dir: str, *, output_dir: str | None = None) -> DataFrame:
    """Parse every count line: ``file, offset, folder, key, n``; reports how many lines were dropped."""
    out = output_folder(spark, output_dir, "read_counts")
    lines, read_obs = observe_counts(read_lines(spark, data_dir, "count_lines"), "count_lines", lines=F.count(F.lit(1)))
    parsed, kept_obs = observe_counts(parse_counts(lines), "parsed_counts", parsed=F.count(F.lit(1)))
    parsed = save_table(parsed, f"{out}/table")
    read = read_obs.get.get("lines", 0)
    kept = kept_obs.get.get("parsed", 0)
    write_report(spark, f"{out}/report", {"lines": read, "parsed": kept, "dropped": read - kept})
    return parsed


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_counts(read_lines(spark, data_dir, "count_lines"))


def union_counts(spark: SparkSession, data_dir: str, *, folders: list[str] | None = None) -> DataFrame:
    """Rows of the chosen count folders (all by default) as one bag: ``key, n``."""
    return ops.in_folders(_parsed(spark, data_dir), folders)


def merge_counts(spark: SparkSession, data_dir: str, *, folders: list[str] | None = None,
                 totals: DataFrame | None = None, output_dir: str | None = None) -> DataFrame:
    """One total per key over the chosen folders (``counts/linkcounts`` by default); written as a table.

    ``totals``, an earlier result, is merged in, as if its rows had been read again.
    """
    out = output_folder(spark, output_dir, "merge_counts")
    folders = [LINK_COUNTS] if folders is None else folders
    rows = ops.in_folders(_parsed(spark, data_dir), folders)
    merged = ops.merge_counts(rows if totals is None else ops.union_counts(totals, rows))
    return save_table(merged, f"{out}/totals")


def title_inlinks_from_counts(spark: SparkSession, data_dir: str, *, output_dir: str | None = None) -> DataFrame:
    """The title join over a link-count output and a title output: ``title, n``.

    Writes ``title TAB n`` lines in ascending byte order of title.
    """
    out = output_folder(spark, output_dir, "title_inlinks_from_counts")
    bag = ops.in_folders(_parsed(spark, data_dir), [LINK_COUNTS, TITLES])
    result = save_table(ops.keys_in_several_rows(bag), f"{out}/table")
    write_lines(result.orderBy("title").select(pair_line(F.col("title"), F.col("n"))), f"{out}/text")
    return result


def count_histogram(spark: SparkSession, data_dir: str, *, folders: list[str] | None = None,
                    output_dir: str | None = None) -> DataFrame:
    """How many rows have each count (``n, n_keys``); writes ``n TAB n_keys`` lines in ascending n."""
    out = output_folder(spark, output_dir, "count_histogram")
    folders = [LINK_COUNTS] if folders is None else folders
    result = save_table(ops.count_histogram(ops.in_folders(_parsed(spark, data_dir), folders)), f"{out}/table")
    write_lines(result.orderBy("n").select(pair_line(F.col("n"), F.col("n_keys"))), f"{out}/text")
    return result


def sort_by_count(spark: SparkSession, data_dir: str, *, folders: list[str] | None = None,
                  output_dir: str | None = None) -> DataFrame:
    """Count rows by count descending then key (``pos, n, key``); writes ``n TAB key`` lines in that order."""
    out = output_folder(spark, output_dir, "sort_by_count")
    folders = [LINK_COUNTS] if folders is None else folders
    ranked = ops.sort_by_count(ops.in_folders(_parsed(spark, data_dir), folders))
    result = save_table(ranked, f"{out}/table")
    write_lines(result.orderBy("pos").select(pair_line(F.col("n"), F.col("key"))), f"{out}/text")
    return result


def heavy_hitters_from_counts(spark: SparkSession, data_dir: str, *, threshold: int = 100,
                              output_dir: str | None = None) -> DataFrame:
    """Addresses above ``threshold`` hits read back from ``counts/iphits``: ``pos, hits, ip``.

    Each qualifying line gives a row, so an address on several lines appears
    several times. Writes ``hits TAB ip`` lines in position order.
    """
    out = output_folder(spark, output_dir, "heavy_hitters_from_counts")
    lines = read_lines(spark, data_dir, "count_lines")
    lines = lines.where(folder_of(F.col("file")) == F.lit(IP_HITS))
    kept = parse_ip_hits(lines).where(F.col("hits") > F.lit(threshold)).select("hits", "ip")
    result = save_table(with_positions(kept, F.col("hits").desc(), F.col("ip").asc()), f"{out}/table")
    write_lines(result.orderBy("pos").select(pair_line(F.col("hits"), F.col("ip"))), f"{out}/text")
    return result
