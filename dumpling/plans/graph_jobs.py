"""Ranked-graph (``graph_lines``) and search-state (``search_lines``) jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpling.operators import pagerank as pr
from dumpling.operators import reachability, search
from dumpling.operators.ordering import with_positions
from dumpling.plans.common import new_run, observe_counts, output_folder, save_table, write_report
from dumpling.session import stored
from dumpling.sources.graph_text import parse_ranked_graph, parse_search_state
from dumpling.sources.lines import read_lines
from dumpling.sources.writers import pair_line, write_lines, write_search_state

ITERATE_DEFAULT_RANK = 0.5
LISTING_DEFAULT_RANK = 0.0


# ---------------------------------------------------------------------------
# PageRank on adjacency lines


def read_ranked_graph(spark: SparkSession, data_dir: str, *, default_rank: float = ITERATE_DEFAULT_RANK) -> DataFrame:
    """Adjacency lines parsed to ``file, offset, title, rank, links``."""
    return parse_ranked_graph(read_lines(spark, data_dir, "graph_lines"), default_rank)


def _nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.first_line_per_title(read_ranked_graph(spark, data_dir))


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link entries per node: ``title, out_degree``."""
    return pr.out_degree(_nodes(spark, data_dir))


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected part of each title and link entry, named by its least node: ``node, component, n_nodes``."""
    graph = stored(read_ranked_graph(spark, data_dir).select("title", "links"), "graph-lines")
    links = graph.select(F.col("title").alias("a"), F.explode("links").alias("b"))
    return reachability.components(links, graph.select("title"))


def rank_contributions(spark: SparkSession, data_dir: str, *, damping: float = 0.85) -> DataFrame:
    """Share of rank passed along each link entry: ``src, dst, contribution``."""
    return pr.rank_contributions(_nodes(spark, data_dir), damping=damping)


def pagerank_step(spark: SparkSession, data_dir: str, *, damping: float = 0.85) -> DataFrame:
    """One round of the project's rule: ``title, rank, links``."""
    return pr.pagerank_step(_nodes(spark, data_dir), damping=damping)


def pagerank(spark: SparkSession, data_dir: str, *, rounds: int = 20, damping: float = 0.85,
             formula: str = "reference", output_dir: str | None = None) -> DataFrame:
    """Exactly ``rounds`` rounds with snapshots of every round: ``title, rank, links`` of the last."""
    run_dir = output_folder(spark, output_dir, f"pagerank-{formula}")
    return pr.run_pagerank(_nodes(spark, data_dir), run_dir, rounds=rounds, damping=damping, formula=formula)


def pagerank_standard(spark: SparkSession, data_dir: str, *, rounds: int = 20, damping: float = 0.85,
                      output_dir: str | None = None) -> DataFrame:
    """The same job with the standard rule (contributions not divided by n)."""
    return pagerank(spark, data_dir, rounds=rounds, damping=damping, formula="standard", output_dir=output_dir)


def pagerank_resume(spark: SparkSession, data_dir: str, *, stop_after: int = 10, rounds: int = 20,
                    damping: float = 0.85, output_dir: str | None = None) -> DataFrame:
    """A run interrupted after ``stop_after`` rounds and finished from what it had saved."""
    run_dir = output_folder(spark, output_dir, "pagerank-resume")
    pr.run_pagerank(_nodes(spark, data_dir), run_dir, rounds=stop_after, damping=damping)
    return pr.resume_pagerank(spark, run_dir, rounds=rounds, damping=damping)


def rank_listing(spark: SparkSession, data_dir: str, *, output_dir: str | None = None) -> DataFrame:
    """Used adjacency lines by rank (bad ranks read as 0.0): ``pos, title, rank``.

    Writes ``rank TAB title`` lines in position order.
    """
    out = output_folder(spark, output_dir, "rank_listing")
    rows = read_ranked_graph(spark, data_dir, default_rank=LISTING_DEFAULT_RANK).select("title", "rank")
    listed = save_table(with_positions(rows, F.col("rank").desc(), F.col("title").asc()), f"{out}/table")
    write_lines(listed.orderBy("pos").select(pair_line(F.col("rank"), F.col("title"))), f"{out}/text")
    return listed.select("pos", "title", "rank")


# ---------------------------------------------------------------------------
# Breadth-first search on search state lines


def read_search_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search state lines parsed to ``file, offset, id, neighbors, distance, color, parent``."""
    return parse_search_state(read_lines(spark, data_dir, "search_lines"))


def _state_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_search_state(spark, data_dir).select(*search.STATE_COLUMNS)


def expand_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scatter half of one level: ``id, neighbors, distance, color, parent``."""
    return search.expand_frontier(_state_rows(spark, data_dir))


def merge_search_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gather half of one level: one merged row per id."""
    return search.merge_search_state(_state_rows(spark, data_dir))


def search_step(spark: SparkSession, data_dir: str, *, output_dir: str | None = None) -> DataFrame:
    """One level; writes the new state as search state text and reports its GRAY rows."""
    out = output_folder(spark, output_dir, "search_step")
    state = save_table(search.search_step(_state_rows(spark, data_dir)), f"{out}/table")
    text, obs = observe_counts(state, "search_step_gray", gray=F.count(F.when(F.col("color") == "GRAY", F.lit(1))))
    write_search_state(text, f"{out}/state")
    write_report(spark, f"{out}/report", {"gray": obs.get.get("gray", 0)})
    return state


def shortest_paths(spark: SparkSession, data_dir: str, *, output_dir: str | None = None,
                   max_levels: int | None = None) -> DataFrame:
    """Levels from the merged input state until no row is GRAY; every level's state is written as text."""
    run_dir = new_run(output_folder(spark, output_dir, "shortest_paths"))
    start = search.merge_search_state(_state_rows(spark, data_dir))
    return search.run_search(start, run_dir, max_levels=max_levels)


def shortest_paths_resume(spark: SparkSession, data_dir: str, *, stop_after: int = 2,
                          output_dir: str | None = None) -> DataFrame:
    """A search stopped after ``stop_after`` levels and finished from that level's text alone."""
    run_dir = new_run(output_folder(spark, output_dir, "shortest_paths_resume"))
    search.run_search(search.merge_search_state(_state_rows(spark, data_dir)), run_dir, max_levels=stop_after)
    return search.resume_search(spark, run_dir)


def hop_histogram(spark: SparkSession, data_dir: str, *, output_dir: str | None = None) -> DataFrame:
    """Nodes per hop distance, NULL for unreached: ``distance, n_nodes``."""
    final = shortest_paths(spark, data_dir, output_dir=output_dir)
    return final.groupBy("distance").agg(F.count(F.lit(1)).alias("n_nodes"))
