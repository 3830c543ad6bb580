"""Taxonomy jobs: graph building from the XML dump (``taxon_dump``) and from one-line pages
(``taxon_lines``), PageRank listings and hop distances over the built graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpling.operators import pagerank as pr
from dumpling.operators import reachability, search, taxonomy
from dumpling.operators.ordering import with_positions
from dumpling.plans.common import observe_counts, output_folder, save_table, write_report
from dumpling.sources.lines import read_lines
from dumpling.sources.writers import pair_line, write_lines, write_ranked_graph


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxonomy.taxon_records(read_lines(spark, data_dir, "taxon_dump"))


def read_taxon_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed page records of the taxonomy dump, unfolded: ``file, pos, record``."""
    return _records(spark, data_dir)


def taxon_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages named from their last Name section: ``file, pos, title``."""
    return taxonomy.taxon_names(_records(spark, data_dir))


def taxon_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named pages with their navigation links: ``file, pos, title, links``."""
    return taxonomy.taxon_links(_records(spark, data_dir))


def taxon_subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxa directly below each taxon, and on all levels below it: ``taxon, n_children, n_below``."""
    parents = taxonomy.taxon_parents(_records(spark, data_dir))
    return reachability.descendant_counts(parents).withColumnRenamed("node", "taxon")


def taxon_mismatches(spark: SparkSession, data_dir: str, *, output_dir: str | None = None) -> DataFrame:
    """Taxa whose page names a parent that does not list them, or the reverse: ``parent, child, missing``."""
    out = output_folder(spark, output_dir, "taxon_mismatches")
    relatives = save_table(taxonomy.taxon_relatives(_records(spark, data_dir)), f"{out}/relatives")
    return taxonomy.taxon_mismatches(relatives)


def _graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxonomy.build_graph(taxonomy.taxon_links(_records(spark, data_dir)))


def build_taxon_graph(spark: SparkSession, data_dir: str, *, output_dir: str | None = None) -> DataFrame:
    """The graph of the XML dump (``title, rank, links``), also written as adjacency text.

    Rows that no adjacency line can hold are only in the table; the report counts them.
    """
    out = output_folder(spark, output_dir, "taxon_graph")
    graph = save_table(_graph(spark, data_dir), f"{out}/table")
    left_out = write_ranked_graph(graph, f"{out}/text")
    write_report(spark, f"{out}/report", {"rows": graph.count(), "not_in_text": left_out})
    return graph


def taxon_dropped_pages(spark: SparkSession, data_dir: str, *, output_dir: str | None = None) -> DataFrame:
    """Records dropped for lack of a usable name, with the reason; written to their own table.

    Reports the numbers of named and dropped records, counted while the
    table is written.
    """
    out = output_folder(spark, output_dir, "taxon_dropped_pages")
    named = taxonomy.named_records(_records(spark, data_dir))
    named, obs = observe_counts(
        named,
        "taxon_named",
        named=F.count(F.when(F.col("title") != "", F.lit(1))),
        dropped=F.count(F.when(F.col("title").isNull() | (F.col("title") == ""), F.lit(1))),
    )
    has_title = F.col("record").rlike(taxonomy.TITLE_ELEMENT_PATTERN)
    dropped = named.where(F.col("title").isNull() | (F.col("title") == "")).select(
        "file",
        "pos",
        F.when(has_title, F.regexp_extract(F.col("record"), taxonomy.TITLE_ELEMENT_PATTERN, 1)).alias("title"),
        F.when(F.col("_body").isNull(), F.lit("no_name_section")).otherwise(F.lit("empty_name")).alias("reason"),
    )
    result = save_table(dropped, f"{out}/dropped")
    write_report(spark, f"{out}/report", dict(obs.get))
    return result


def line_page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title of each one-line page: ``file, offset, title``."""
    return taxonomy.line_page_titles(read_lines(spark, data_dir, "taxon_lines"))


def line_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Navigation links of each one-line page: ``file, offset, title, links``."""
    return taxonomy.line_page_links(read_lines(spark, data_dir, "taxon_lines"))


def _weighted_graph_with_counts(spark: SparkSession, data_dir: str, out: str):
    """Build, write and count the weighted graph of the one-line pages.

    The counts come from tables: metrics of a stage that runs again after a loss would count twice.
    """
    lines = read_lines(spark, data_dir, "taxon_lines")
    built = save_table(taxonomy.build_graph_weighted(taxonomy.line_page_links(lines), count_col="n_kept"), f"{out}/table")
    n_pages, n_kept = built.agg(F.count("*"), F.coalesce(F.sum("n_kept"), F.lit(0))).first()
    graph = built.select("title", "rank", "links")
    counts = {"n_lines": lines.count(), "n_kept": n_kept, "n_pages": n_pages}
    write_report(spark, f"{out}/report", counts | {"not_in_text": write_ranked_graph(graph, f"{out}/text")})
    return graph, counts


def build_taxon_graph_weighted(spark: SparkSession, data_dir: str, *, output_dir: str | None = None) -> DataFrame:
    """The weighted graph of the one-line pages (``title, rank, links``), also written as adjacency text."""
    out = output_folder(spark, output_dir, "taxon_graph_weighted")
    graph, _ = _weighted_graph_with_counts(spark, data_dir, out)
    return graph


def taxon_page_count(spark: SparkSession, data_dir: str, *, output_dir: str | None = None) -> DataFrame:
    """Lines read, lines kept and graph nodes written by the one-line builder: ``n_lines, n_kept, n_pages``."""
    out = output_folder(spark, output_dir, "taxon_page_count")
    _, counts = _weighted_graph_with_counts(spark, data_dir, out)
    return spark.createDataFrame([(counts["n_lines"], counts["n_kept"], counts["n_pages"])],
                                 "n_lines bigint, n_kept bigint, n_pages bigint")


def _listing(graph_rows: DataFrame, out: str) -> DataFrame:
    """Graph titles by rank (``pos, title, rank``), written as ``rank TAB title`` lines in order, but for titles with LF."""
    titles = graph_rows.where(F.col("links").isNotNull()).select("title", "rank")
    listed = save_table(with_positions(titles, F.col("rank").desc(), F.col("title").asc()), f"{out}/listing")
    in_lines = listed.where(~F.col("title").contains("\n")).orderBy("pos")
    write_lines(in_lines.select(pair_line(F.col("rank"), F.col("title"))), f"{out}/listing-text")
    return listed.select("pos", "title", "rank")


def taxon_rank_end_to_end(spark: SparkSession, data_dir: str, *, rounds: int = 20, damping: float = 0.85,
                          output_dir: str | None = None) -> DataFrame:
    """XML dump lines to the ranked listing: build the graph, run the rounds, list by rank."""
    out = output_folder(spark, output_dir, "taxon_rank")
    graph = save_table(_graph(spark, data_dir), f"{out}/graph")
    write_ranked_graph(graph, f"{out}/graph-text")
    ranked = pr.run_pagerank(graph, f"{out}/rounds", rounds=rounds, damping=damping)
    return _listing(ranked, out)


def weighted_taxon_rank(spark: SparkSession, data_dir: str, *, rounds: int = 20, damping: float = 0.85,
                        output_dir: str | None = None) -> DataFrame:
    """One-line pages to the ranked listing, with n the builder's page count."""
    out = output_folder(spark, output_dir, "weighted_taxon_rank")
    graph, counts = _weighted_graph_with_counts(spark, data_dir, f"{out}/graph")
    ranked = pr.run_pagerank(graph, f"{out}/rounds", rounds=rounds, damping=damping, n=counts["n_pages"])
    return _listing(ranked, out)


def search_on_taxon_graph(spark: SparkSession, data_dir: str, *, sources: list[str] | None = None,
                          output_dir: str | None = None) -> DataFrame:
    """Hop distances over the XML dump's graph from ``sources`` (default: the least title): ``id, distance, parent``."""
    out = output_folder(spark, output_dir, "taxon_search")
    graph = save_table(_graph(spark, data_dir), f"{out}/graph")
    if sources is None:
        least = graph.agg(F.min("title")).first()[0]
        sources = [] if least is None else [least]
    is_source = F.col("title").isin(list(sources))
    state = graph.select(
        F.col("title").alias("id"),
        F.col("links").alias("neighbors"),
        F.when(is_source, F.lit(0)).cast("int").alias("distance"),
        F.when(is_source, F.lit("GRAY")).otherwise(F.lit("WHITE")).alias("color"),
        F.lit(None).cast("string").alias("parent"),
    )
    final = search.run_search(state, f"{out}/levels")
    return final.select("id", "distance", "parent")
