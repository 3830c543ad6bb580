"""Wiki dump jobs: each reads the ``wiki_dump`` line table from a data folder.

The page records are rebuilt from the stored lines once per job and every
statistic is a lazy plan on top of them; outputs go to ``output_dir`` (a fresh
folder under the work folder by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpling.operators import clickstream as clicks
from dumpling.operators import pagerank as pr
from dumpling.operators import sketches, wiki
from dumpling.plans.common import observe_counts, output_folder, save_table, write_report
from dumpling.session import latest_path, path_exists
from dumpling.sources.lines import read_access_log, read_lines
from dumpling.sources.records import DEFAULT_CHUNK_BYTES
from dumpling.sources.text_files import read_tagged_records
from dumpling.sources.writers import pair_line, write_lines

SIZE_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, "wiki_dump")


def _records(spark: SparkSession, data_dir: str, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    return wiki.dump_records(_lines(spark, data_dir), chunk_bytes=chunk_bytes)


def _titles(spark: SparkSession, data_dir: str, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    return wiki.title_elements(_lines(spark, data_dir), chunk_bytes=chunk_bytes)


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    return wiki.dump_links(lines, wiki.page_spans(lines))


def _counted(records: DataFrame, name: str):
    return observe_counts(records, name, records=F.count(F.lit(1)))


def read_dump_records(spark: SparkSession, data_dir: str, *, chunk_bytes: int = DEFAULT_CHUNK_BYTES,
                      output_dir: str | None = None) -> DataFrame:
    """Page records of the dump (``file, pos, record, closed``), written as a table; reports the count."""
    out = output_folder(spark, output_dir, "dump_records")
    records, obs = _counted(_records(spark, data_dir, chunk_bytes), "dump_records")
    result = save_table(records, f"{out}/records")
    write_report(spark, f"{out}/report", {"records": obs.get.get("records", 0)})
    return result


def convert_dump_files(spark: SparkSession, paths: str | list[str], *, output_dir: str | None = None,
                       num_files: int | None = None) -> DataFrame:
    """Page records of dump files given by path, plain or compressed: ``file, pos, record, closed``.

    Written as a table of ``num_files`` files, or as many as tasks read the dumps; reports the count.
    """
    out = output_folder(spark, output_dir, "dump_files")
    records, obs = _counted(read_tagged_records(spark, paths, wiki.PAGE_START, wiki.PAGE_END), "dump_files")
    result = save_table(records if num_files is None else records.repartition(num_files), f"{out}/records")
    write_report(spark, f"{out}/report", {"records": obs.get.get("records", 0)})
    return result


def revision_table(spark: SparkSession, data_dir: str, *, output_dir: str | None = None) -> DataFrame:
    """Page revisions with their page, time, editor and wikitext, written as a table:
    ``file, pos, title, ns, page_id, rev_id, edited_at, editor, text``.
    """
    out = output_folder(spark, output_dir, "revision_table")
    return save_table(wiki.revisions(_records(spark, data_dir)), f"{out}/revisions")


def load_pages(spark: SparkSession, revisions: DataFrame, output_dir: str) -> DataFrame:
    """Bring the stored table of current pages to the state of a new dump and return what changed.

    ``revisions`` are those of the dump (``page_id, rev_id, title`` and more). The pages are
    kept under ``output_dir``, where the first load finds none and so adds all. The changes
    are written before the new pages: a load that fails half-way can be done again.
    """
    pages = f"{output_dir}/pages"
    now = save_table(wiki.current_pages(revisions), f"{output_dir}/read")
    before = spark.read.parquet(latest_path(spark, pages)) if path_exists(spark, pages) else now.limit(0)
    changes = save_table(wiki.page_changes(before, now), f"{output_dir}/changes")
    save_table(now, pages)
    return changes


def fold_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record folded to one line: ``file, pos, folded``."""
    return wiki.folded_records(_records(spark, data_dir))


def strip_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw record without spaces, tabs, CR and LF: ``file, pos, stripped, n_bytes``."""
    return wiki.stripped_records(_records(spark, data_dir))


def page_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded byte size of each record: ``file, pos, n_bytes``."""
    return wiki.dump_page_sizes(_lines(spark, data_dir))


def namespace_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages and folded bytes per namespace, judged by title prefix: ``namespace, n_pages, n_bytes``."""
    return wiki.namespace_page_counts(_records(spark, data_dir))


def page_size_histogram(spark: SparkSession, data_dir: str, *, output_dir: str | None = None) -> DataFrame:
    """Pages of each exact folded size (``n_bytes, n_pages``).

    Writes ``n_bytes TAB n_pages`` lines in ascending size as a new output
    that supersedes an earlier one (never removing it), and reports the
    number of records read.
    """
    out = output_folder(spark, output_dir, "page_size_histogram")
    hist = save_table(wiki.page_size_histogram(wiki.dump_page_sizes(_lines(spark, data_dir))), f"{out}/table")
    write_lines(hist.orderBy("n_bytes").select(pair_line(F.col("n_bytes"), F.col("n_pages"))), f"{out}/text",
                mode="new")
    write_report(spark, f"{out}/report", {"records": hist.agg(F.coalesce(F.sum("n_pages"), F.lit(0))).first()[0]})
    return hist


def page_titles(spark: SparkSession, data_dir: str, *, output_dir: str | None = None) -> DataFrame:
    """Every title element with count 0 (``title, n``); writes ``title TAB 0`` lines in title order."""
    out = output_folder(spark, output_dir, "page_titles")
    titles = save_table(wiki.page_titles(_titles(spark, data_dir)), f"{out}/table")
    text, obs = observe_counts(titles.orderBy("title").select(pair_line(F.col("title"), F.col("n"))),
                               "titles_written", titles=F.count(F.lit(1)))
    write_lines(text, f"{out}/text", mode="new")
    write_report(spark, f"{out}/report", {"titles": obs.get.get("titles", 0)})
    return titles


def wiki_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link occurrence of every page record: ``file, pos, target``."""
    return _links(spark, data_dir)


def link_counts(spark: SparkSession, data_dir: str, *, output_dir: str | None = None) -> DataFrame:
    """Occurrences per link target (``target, n``).

    Writes ``target TAB n`` lines in ascending target order as a new output
    that supersedes an earlier one, and reports the number of records read.
    """
    out = output_folder(spark, output_dir, "link_counts")
    lines = _lines(spark, data_dir)
    spans = wiki.page_spans(lines)
    counts = save_table(wiki.link_counts(wiki.dump_links(lines, spans)), f"{out}/table")
    write_lines(counts.orderBy("target").select(pair_line(F.col("target"), F.col("n"))), f"{out}/text",
                mode="new")
    write_report(spark, f"{out}/report", {"records": spans.count()})
    return counts


def dump_file_check(spark: SparkSession, data_dir: str, *, output_dir: str | None = None) -> DataFrame:
    """Per-file validation report, written as a table, plus the list of incomplete files."""
    out = output_folder(spark, output_dir, "dump_file_check")
    lines = _lines(spark, data_dir)
    report = save_table(wiki.dump_file_check(lines, wiki.dump_records(lines)), f"{out}/report")
    write_lines(report.where(~F.col("complete")).select(F.col("file").alias("value")).orderBy("value"),
                f"{out}/incomplete", mode="new")
    return report


def _inlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = wiki.link_counts(_links(spark, data_dir))
    return wiki.title_inlinks(_titles(spark, data_dir), counts)


def title_inlinks(spark: SparkSession, data_dir: str, *, output_dir: str | None = None) -> DataFrame:
    """Existing titles with their in-link counts (``title, n``); writes ``title TAB n`` lines by title."""
    out = output_folder(spark, output_dir, "title_inlinks")
    result = save_table(_inlinks(spark, data_dir), f"{out}/table")
    write_lines(result.orderBy("title").select(pair_line(F.col("title"), F.col("n"))), f"{out}/text")
    return result


def inlink_histogram(spark: SparkSession, data_dir: str, *, output_dir: str | None = None) -> DataFrame:
    """Titles per in-link count (``n, n_titles``); writes ``n TAB n_titles`` lines in ascending n."""
    out = output_folder(spark, output_dir, "inlink_histogram")
    result = save_table(wiki.inlink_histogram(_inlinks(spark, data_dir)), f"{out}/table")
    write_lines(result.orderBy("n").select(pair_line(F.col("n"), F.col("n_titles"))), f"{out}/text")
    return result


def most_linked_titles(spark: SparkSession, data_dir: str, *, output_dir: str | None = None) -> DataFrame:
    """From raw dump lines to the existing titles ranked by in-links: ``pos, n, title``.

    Writes ``n TAB title`` lines in position order as a new output that
    supersedes an earlier one, and reports the records read and rows written.
    """
    out = output_folder(spark, output_dir, "most_linked_titles")
    lines = _lines(spark, data_dir)
    spans = wiki.page_spans(lines)
    inlinks = wiki.title_inlinks(wiki.title_elements(lines), wiki.link_counts(wiki.dump_links(lines, spans)))
    ranked = save_table(wiki.most_linked_titles(inlinks), f"{out}/table")
    text, written = observe_counts(ranked.orderBy("pos").select(pair_line(F.col("n"), F.col("title"))),
                                   "most_linked_rows", rows=F.count(F.lit(1)))
    write_lines(text, f"{out}/text", mode="new")
    write_report(spark, f"{out}/report",
                 {"records": spans.count(), "rows_written": written.get.get("rows", 0)})
    return ranked


def red_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link targets that no title equals, with their counts: ``target, n``."""
    counts = wiki.link_counts(_links(spark, data_dir))
    return wiki.red_links(counts, _titles(spark, data_dir))


def canonical_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links per page, however its name is spelled in them, and whether it exists: ``target, n, exists``."""
    counts = wiki.link_counts(_links(spark, data_dir))
    return wiki.canonical_link_counts(counts, _titles(spark, data_dir))


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that no other page links to: ``title``."""
    lines = _lines(spark, data_dir)
    return wiki.orphan_pages(wiki.page_links(lines, wiki.page_spans(lines)), wiki.title_elements(lines))


def clickstream(spark: SparkSession, data_dir: str, *, output_dir: str | None = None) -> DataFrame:
    """Which page readers open after which, and whether a link leads there, written as a table: ``prev, title, n, linked``."""
    out = output_folder(spark, output_dir, "clickstream")
    views = clicks.page_views(read_access_log(spark, data_dir))
    lines = _lines(spark, data_dir)
    return save_table(clicks.clickstream(views, wiki.page_links(lines, wiki.page_spans(lines))), f"{out}/table")


def wiki_link_graph(spark: SparkSession, data_dir: str, *, output_dir: str | None = None) -> DataFrame:
    """One edge per link occurrence from the linking page's title, written as a table: ``src, dst, exists``."""
    out = output_folder(spark, output_dir, "wiki_link_graph")
    return save_table(wiki.link_graph(_records(spark, data_dir), _titles(spark, data_dir)), f"{out}/edges")


def pagerank_on_wiki_links(spark: SparkSession, data_dir: str, *, rounds: int = 20, damping: float = 0.85,
                           output_dir: str | None = None) -> DataFrame:
    """PageRank of the existing pages over links to existing titles: ``title, rank``.

    V is the set of distinct titles; the edges are link occurrences between
    titles of V. Every node starts at 0.1 and the rounds use the project's
    rule with n = |V|. The edges are built once and each round's ranks are
    saved as Parquet.
    """
    run_dir = output_folder(spark, output_dir, "pagerank_on_wiki_links")
    titles = _titles(spark, data_dir).select("title").distinct()
    edges = wiki.link_graph(_records(spark, data_dir), titles).where("exists")
    out_links = edges.groupBy("src").agg(F.collect_list("dst").alias("links"))
    graph = titles.join(out_links, titles["title"] == out_links["src"], "left").select(
        "title",
        F.lit(0.1).alias("rank"),
        F.coalesce(F.col("links"), F.array().cast("array<string>")).alias("links"),
    )
    graph = save_table(graph, f"{run_dir}/graph")
    result = pr.run_pagerank(graph, run_dir, rounds=rounds, damping=damping, snapshots="ranks")
    return result.where(F.col("links").isNotNull()).select("title", "rank")


def approx_page_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of folded page sizes: ``q, n_bytes`` (actual sizes)."""
    return sketches.quantiles(wiki.dump_page_sizes(_lines(spark, data_dir)), "n_bytes", SIZE_QUANTILES)


def approx_distinct_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact link occurrences and an estimate of distinct targets: ``n_links, n_targets``."""
    links = _links(spark, data_dir)
    return links.agg(
        F.count(F.lit(1)).alias("n_links"),
        sketches.distinct_estimate("target").alias("n_targets"),
    )


def approx_top_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets with more than 0.1% of all link occurrences, with estimates: ``target, est_n``."""
    links = _links(spark, data_dir)
    return sketches.frequent_items(links, "target").withColumnRenamed("est", "est_n")
