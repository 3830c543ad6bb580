"""Taxonomy page operators: names, navigation links and graph building.

A taxon page is named from its last Name section, not from its title element,
and links to the taxa listed in its Taxonavigation sections. All rules are
column expressions, each step named as a column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dumpling.functions.text import java_trim
from dumpling.sources.records import DEFAULT_CHUNK_BYTES, tagged_records

# A section is a heading followed by one or more characters other than (, ) and =.
NAME_SECTION_PATTERN = r"(?:== Name ==|==Name==)([^()=]+)"
NAVIGATION_SECTION_PATTERN = r"(?:== Taxonavigation ==|==Taxonavigation==)([^()=]+)"
# A link: from [[ to the first ]] after it, across lines.
TAXON_LINK_PATTERN = r"(?s)\[\[(.*?)\]\]"
# The first non-empty text between two '' marks.
QUOTED_PATTERN = r"(?s)''(.+?)''"
# The first element of the page as written.
TITLE_ELEMENT_PATTERN = r"(?s)<title>(.*?)</title>"
SPACED_NAVIGATION = "== Taxonavigation =="
SPACED_NAME = "== Name =="


def taxon_records(lines: DataFrame, *, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Page records of taxonomy dump lines; an unterminated last record is dropped: ``file, pos, record``."""
    return tagged_records(lines, "<page>", "</page>", unterminated="drop", chunk_bytes=chunk_bytes).select(
        "file", "pos", "record"
    )


def name_from_body(body: Column) -> Column:
    """The taxon name read from the body of a Name section (empty when there is none).

    1. skip leading apostrophes, spaces, tabs, LFs and asterisks (not CRs);
    2. take the text before the first ``[[`` (or all of it) and trim;
    3. if that is empty use the text inside the first ``[[…]]``; if it has
       exactly two characters and the body has a non-empty ``''…''`` span,
       use the first such span;
    4. drop leading ``'`` and ``[``, cut at the next ``'`` or ``]`` and trim.

    Trimming removes every character up to U+0020, as Java's ``trim`` does.
    """
    skipped = F.regexp_replace(body, r"^['\t\n *]+", "")
    head = java_trim(F.substring_index(skipped, "[[", 1))
    inside = F.regexp_extract(skipped, TAXON_LINK_PATTERN, 1)
    quoted = F.regexp_extract(body, QUOTED_PATTERN, 1)
    chosen = (
        F.when(head == "", inside)
        .when((F.length(head) == 2) & (quoted != ""), quoted)
        .otherwise(head)
    )
    return java_trim(F.regexp_extract(chosen, r"^['\[]*([^'\]]*)", 1))


def last_name_body(record: Column) -> Column:
    """Body of the last Name section of a record, or NULL when it has none."""
    return F.try_element_at(F.regexp_extract_all(record, F.lit(NAME_SECTION_PATTERN), 1), F.lit(-1))


def named_records(records: DataFrame) -> DataFrame:
    """Every record with its name (``""`` when unusable, NULL when it has no Name section)."""
    body = last_name_body(F.col("record"))
    return records.withColumn("_body", body).withColumn(
        "title", F.when(F.col("_body").isNotNull(), name_from_body(F.col("_body")))
    )


def taxon_names(records: DataFrame) -> DataFrame:
    """Records with a usable name: ``file, pos, title``."""
    return named_records(records).where(F.col("title") != "").select("file", "pos", "title")


def dropped_pages(records: DataFrame) -> DataFrame:
    """Records without a usable name: ``file, pos, title, reason``.

    ``title`` is the first ``<title>`` element as written (NULL if none);
    ``reason`` is ``no_name_section`` or ``empty_name``.
    """
    named = named_records(records)
    has_title = F.col("record").rlike(TITLE_ELEMENT_PATTERN)
    return named.where(F.col("title").isNull() | (F.col("title") == "")).select(
        "file",
        "pos",
        F.when(has_title, F.regexp_extract(F.col("record"), TITLE_ELEMENT_PATTERN, 1)).alias("title"),
        F.when(F.col("_body").isNull(), F.lit("no_name_section")).otherwise(F.lit("empty_name")).alias("reason"),
    )


def underscore(links: Column) -> Column:
    """Every space and colon of each link turned into ``_``."""
    return F.transform(links, lambda x: F.translate(x, " :", "__"))


def navigation_links(record: Column) -> Column:
    """Links of all Taxonavigation sections of a record, in order, with spaces and colons as ``_``."""
    bodies = F.regexp_extract_all(record, F.lit(NAVIGATION_SECTION_PATTERN), 1)
    per_body = F.transform(bodies, lambda b: F.regexp_extract_all(b, F.lit(TAXON_LINK_PATTERN), 1))
    return underscore(F.flatten(per_body))


def taxon_links(records: DataFrame) -> DataFrame:
    """Named records with their navigation links: ``file, pos, title, links``."""
    named = named_records(records).where(F.col("title") != "")
    return named.select("file", "pos", "title", navigation_links(F.col("record")).alias("links"))


# A link with what marks it as a parent (a rank's colon and space) or a child (two apostrophes), if that is there.
RANKED_LINK_PATTERN = r"(?s)(?:: )?\[\[.*?\]\]"
CHILD_LINK_PATTERN = r"(?s)(?:'')?\[\[.*?\]\]"


def taxon_relatives(records: DataFrame) -> DataFrame:
    """Named records with the taxa that their navigation puts above and below them: ``file, pos, title, parent, children``.

    Both come from the first Taxonavigation section. The parent is the last link that
    follows a rank, as in ``Ordo: [[Aa]]``, and children are the links in italics, as in
    ``''[[Aa bus]]''``, up to any ``|`` and otherwise as written. Empty names and the
    page itself are neither; ``parent`` is NULL if there is none.
    """
    body = F.regexp_extract("record", NAVIGATION_SECTION_PATTERN, 1)

    def names(pattern: str, mark: str) -> Column:
        marked = F.filter(F.regexp_extract_all(body, F.lit(pattern), 0), lambda link: link.startswith(f"{mark}[["))
        return F.transform(marked, lambda link: F.substring_index(F.regexp_extract(link, TAXON_LINK_PATTERN, 1), "|", 1))

    def is_other(name: Column) -> Column:
        return (name != "") & (name != F.col("title"))

    named = named_records(records).where(F.col("title") != "")
    found = named.select(
        "file", "pos", "title", F.try_element_at(names(RANKED_LINK_PATTERN, ": "), F.lit(-1)).alias("parent"), names(CHILD_LINK_PATTERN, "''").alias("children")
    )
    return found.withColumns({"parent": F.when(is_other(F.col("parent")), F.col("parent")), "children": F.filter("children", is_other)})


def taxon_parents(records: DataFrame) -> DataFrame:
    """Named records with the taxon above them, as in :func:`taxon_relatives`: ``file, pos, title, parent``."""
    return taxon_relatives(records).select("file", "pos", "title", "parent")


def taxon_mismatches(relatives: DataFrame) -> DataFrame:
    """Pairs of taxa with pages of which only one names the other: ``parent, child, missing``.

    ``missing`` is ``child_entry`` where the parent does not list the child and
    ``parent_entry`` where the child does not name the parent.
    """
    upward = relatives.where("parent is not null").select("parent", F.col("title").alias("child"), F.lit(True).alias("by_child"))
    downward = relatives.select(F.col("title").alias("parent"), F.explode("children").alias("child"), F.lit(False).alias("by_child"))
    one_sided = (
        upward.unionByName(downward)
        .groupBy("parent", "child")
        .agg(F.bool_or("by_child").alias("by_child"), F.bool_and("by_child").alias("only_child"))
        .where("by_child = only_child")
    )
    titles = relatives.select("title").distinct()
    for side in ("parent", "child"):
        one_sided = one_sided.join(titles.withColumnRenamed("title", side), side, "left_semi")
    return one_sided.select("parent", "child", F.when(F.col("by_child"), "child_entry").otherwise("parent_entry").alias("missing"))


def normalized_titles(page_links: DataFrame) -> DataFrame:
    """Titles written like links: every space and colon turned into ``_``.

    Links are rewritten this way but titles are not, so a multi-word title is
    never reached by a link; normalising the titles as well joins them up.
    """
    return page_links.withColumn("title", F.translate(F.col("title"), " :", "__"))


def build_graph(page_links: DataFrame, initial_rank: float = 0.1, *, normalize_titles: bool = False) -> DataFrame:
    """One node per distinct title: ``title, rank, links`` (merged links, sorted by bytes, repeats kept).

    A title's merged list is one row by definition, so it must fit in memory;
    the lists of the pages sharing a title are gathered by one grouping. With
    ``normalize_titles`` titles get the same underscores as links.
    """
    if normalize_titles:
        page_links = normalized_titles(page_links)
    return page_links.groupBy("title").agg(
        F.array_sort(F.flatten(F.collect_list("links"))).alias("links")
    ).select("title", F.lit(float(initial_rank)).alias("rank"), "links")


def build_graph_weighted(page_links: DataFrame, rank_per_line: float = 0.1, *, normalize_titles: bool = False,
                         count_col: str | None = None) -> DataFrame:
    """Like :func:`build_graph`, with starting rank ``rank_per_line`` times the title's number of lines.

    That number is returned too, as ``count_col``, if this is given.
    """
    if normalize_titles:
        page_links = normalized_titles(page_links)
    merged = page_links.groupBy("title").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.array_sort(F.flatten(F.collect_list("links"))).alias("links"),
    )
    counted = [] if count_col is None else [F.col("_lines").alias(count_col)]
    return merged.select("title", (F.lit(float(rank_per_line)) * F.col("_lines")).alias("rank"), "links", *counted)


def line_page_titles(lines: DataFrame) -> DataFrame:
    """Title of each one-line page: the text before the first comma, untrimmed: ``file, offset, title``."""
    return lines.where(F.instr(F.col("line"), ",") > 1).select(
        "file", "offset", F.substring_index(F.col("line"), ",", 1).alias("title")
    )


def line_page_links(lines: DataFrame) -> DataFrame:
    """Links between the first spaced Taxonavigation heading and the first spaced Name heading.

    With no such Taxonavigation heading the list is empty; when the Name
    heading is missing or comes before it, the line gives no row. A link must
    close before the Name heading. Returns ``file, offset, title, links``.
    """
    titled = lines.where(F.instr(F.col("line"), ",") > 1).select(
        "file", "offset", F.substring_index(F.col("line"), ",", 1).alias("title"), "line"
    )
    s = F.instr(F.col("line"), SPACED_NAVIGATION)
    e = F.instr(F.col("line"), SPACED_NAME)
    span = F.expr("substring(line, _s, _e - _s)")
    links = underscore(F.regexp_extract_all(span, F.lit(TAXON_LINK_PATTERN), 1))
    return (
        titled.withColumn("_s", s)
        .withColumn("_e", e)
        .where((F.col("_s") == 0) | (F.col("_e") > F.col("_s")))
        .select(
            "file",
            "offset",
            "title",
            F.when(F.col("_s") == 0, F.array().cast("array<string>")).otherwise(links).alias("links"),
        )
    )
