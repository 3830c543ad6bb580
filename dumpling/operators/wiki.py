"""Wiki dump operators: page records, sizes, titles, links and the title join.

Page records are reassembled from the dump's lines by
:func:`dumpling.sources.records.tagged_records`. Links and titles are kept as
written: case, labels, anchors, XML entities and trailing spaces all stay, so
``[[Ab_cd]]`` is not a link to ``Ab cd``. Only whitespace is folded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dumpling.functions.text import (
    LINK_PATTERN,
    bytes_len,
    decode_references,
    fold_after_prefix,
    fold_whitespace,
    strip_whitespace,
)
from dumpling.operators.counts import keys_in_several_rows
from dumpling.operators.ordering import with_positions
from dumpling.sources.records import (
    DEFAULT_CHUNK_BYTES,
    folded_record_sizes,
    matches_in_records,
    tagged_records,
    tagged_spans,
    tagged_values,
)

PAGE_START, PAGE_END = "<page>", "</page>"
TITLE_START, TITLE_END = "<title>", "</title>"
# The first title element inside a page record.
RECORD_TITLE_PATTERN = r"(?s)<title>(.*?)</title>"
# Namespaces that have a title prefix; all but Talk also have one for their talk pages.
NAMESPACE_PATTERN = r"^(Talk|(?:User|Project|File|Template|Help|Category)(?: talk)?):"


def dump_records(lines: DataFrame, *, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Page records of dump lines, keeping an unterminated last record: ``file, pos, record, closed``."""
    return tagged_records(lines, PAGE_START, PAGE_END, unterminated="keep", chunk_bytes=chunk_bytes)


def folded_records(records: DataFrame) -> DataFrame:
    """Each record flattened to one line by the dump reader's folding: ``file, pos, folded``.

    The leading ``<page>`` marker stays as it is and the rest is folded once.
    """
    return records.select("file", "pos", fold_after_prefix(F.col("record"), len(PAGE_START)).alias("folded"))


def stripped_records(records: DataFrame) -> DataFrame:
    """Each raw record without spaces, tabs, CR and LF: ``file, pos, stripped, n_bytes``."""
    stripped = strip_whitespace(F.col("record"))
    return records.select("file", "pos", stripped.alias("stripped"), bytes_len(stripped).alias("n_bytes"))


def page_sizes(records: DataFrame) -> DataFrame:
    """UTF-8 size of each folded record, both markers included: ``file, pos, n_bytes``."""
    folded = fold_after_prefix(F.col("record"), len(PAGE_START))
    return records.select("file", "pos", bytes_len(folded).alias("n_bytes"))


def dump_page_sizes(lines: DataFrame, *, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """The rows of :func:`page_sizes` straight from dump lines, without shuffling their text."""
    return folded_record_sizes(lines, PAGE_START, PAGE_END, chunk_bytes=chunk_bytes)


REVISION_PATTERN = r"(?s)<revision>.*?(?:</revision>|\z)"


def element(text: Column, name: str) -> Column:
    """What stands between the first start tag of ``name``, with or without attributes, and the next end tag; else NULL."""
    pattern = rf"(?s)<{name}(?:\s[^>]*)?>(.*?)</{name}>"
    return F.try_element_at(F.regexp_extract_all(text, F.lit(pattern), 1), F.lit(1))


def whole_number(text: Column, kind: str) -> Column:
    """ASCII digits, perhaps after a minus sign, as a number; NULL for other text and for numbers beyond ``kind``."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text).try_cast(kind)


def revisions(records: DataFrame) -> DataFrame:
    """Revisions of page records: ``file, pos, title, ns, page_id, rev_id, edited_at, editor, text``.

    A revision runs from its start tag to the next end tag, or to the end of a record that was
    cut off; ``pos`` is its byte offset in the file. The page's fields come from what precedes
    its first revision. A missing or malformed value is NULL. References in titles, names and
    texts are decoded once.
    """
    head = F.substring_index("record", "<revision>", 1)
    found = records.where(F.col("record").contains("<revision>")).select(
        "file",
        "pos",
        head.alias("head"),
        F.regexp_extract_all("record", F.lit(REVISION_PATTERN), 0).alias("revisions"),
        F.transform(F.split("record", REVISION_PATTERN, -1), F.octet_length).alias("gaps"),
    )
    # Each start follows from the one before by the length of that revision and of the gap after it.
    steps = F.zip_with(F.transform("revisions", F.octet_length), F.slice("gaps", 2, F.size("gaps")), lambda r, g: (r + g).cast("long"))
    first = F.array(F.col("pos") + F.element_at("gaps", 1))
    starts = F.aggregate(steps, first, lambda found, step: F.array_append(found, F.element_at(found, -1) + step))
    page = found.select(
        "file",
        decode_references(element(F.col("head"), "title")).alias("title"),
        whole_number(element(F.col("head"), "ns"), "int").alias("ns"),
        whole_number(element(F.col("head"), "id"), "long").alias("page_id"),
        F.explode(F.arrays_zip(starts.alias("pos"), F.col("revisions").alias("revision"))).alias("at"),
    ).where("at.revision is not null")
    revision, time = F.col("at.revision"), element(F.col("at.revision"), "timestamp")
    real_time = F.when(time.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"), time).try_cast("timestamp")
    return page.select(
        "file",
        "at.pos",
        "title",
        "ns",
        "page_id",
        whole_number(element(revision, "id"), "long").alias("rev_id"),
        real_time.alias("edited_at"),
        decode_references(element(revision, "username")).alias("editor"),
        decode_references(element(revision, "text")).alias("text"),
    )


def namespace_page_counts(records: DataFrame) -> DataFrame:
    """Pages and folded bytes per namespace: ``namespace, n_pages, n_bytes``.

    The namespace is the one whose name and colon start the page's title, with case;
    the empty string stands for the main one, which also takes pages without a title.
    """
    namespace = F.regexp_extract(F.coalesce(record_title(F.col("record")), F.lit("")), NAMESPACE_PATTERN, 1)
    size = bytes_len(fold_after_prefix(F.col("record"), len(PAGE_START)))
    return records.groupBy(namespace.alias("namespace")).agg(
        F.count(F.lit(1)).alias("n_pages"), F.sum(size).alias("n_bytes")
    )


def page_size_histogram(sizes: DataFrame) -> DataFrame:
    """Number of records of each exact size: ``n_bytes, n_pages``."""
    return sizes.groupBy("n_bytes").agg(F.count(F.lit(1)).alias("n_pages"))


def title_elements(lines: DataFrame, *, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Every ``<title>…</title>`` pair of the dump files: ``file, pos, title``.

    Each ``<title>`` pairs with the first ``</title>`` after it and the scan
    resumes after that, over whole files rather than page records. The value
    is folded once, with ``^`` meaning the start of the value. A ``<title>``
    left open at the end of a file gives no row.
    """
    values = tagged_values(lines, TITLE_START, TITLE_END, unterminated="drop", chunk_bytes=chunk_bytes)
    return values.select("file", "pos", F.col("value").alias("title"))


def page_titles(titles: DataFrame) -> DataFrame:
    """Title rows with a count of zero, duplicates kept: ``title, n``."""
    return titles.select("title", F.lit(0).cast("bigint").alias("n"))


def record_title(record: Column) -> Column:
    """The folded value of the first title element of a page record, or NULL."""
    found = F.regexp_extract(record, RECORD_TITLE_PATTERN, 1)
    return F.when(record.rlike(RECORD_TITLE_PATTERN), fold_whitespace(found))


def wiki_links(records: DataFrame) -> DataFrame:
    """One row per ``[[…]]`` occurrence in each raw record: ``file, pos, n, target``.

    A link is the text between ``[[`` and the first ``]]`` after it, within
    its page record (links do not nest; one left open at the end of the record
    gives nothing), folded once. ``n`` is the link's place in its page.
    """
    found = F.regexp_extract_all(F.col("record"), F.lit(LINK_PATTERN), 1)
    return records.select("file", "pos", F.posexplode(found).alias("n", "raw")).select(
        "file", "pos", "n", fold_whitespace(F.col("raw")).alias("target")
    )


def page_spans(lines: DataFrame, *, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Byte extents of the records of :func:`dump_records`, a row for each."""
    return tagged_spans(lines, PAGE_START, PAGE_END, unterminated="keep", chunk_bytes=chunk_bytes)


def dump_links(lines: DataFrame, spans: DataFrame, *, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """The links of :func:`wiki_links` straight from dump lines, without shuffling their text: ``file, pos, target``."""
    found = matches_in_records(lines, spans, PAGE_START, PAGE_END, "[[", "]]", chunk_bytes=chunk_bytes)
    return found.select("file", "pos", fold_whitespace(F.col("match")).alias("target"))


def link_counts(links: DataFrame) -> DataFrame:
    """Occurrences of each target: ``target, n``. Hub targets are summed per task first."""
    return links.groupBy("target").agg(F.count(F.lit(1)).alias("n"))


def title_inlinks(titles: DataFrame, counts: DataFrame) -> DataFrame:
    """Existing titles with their link counts: ``title, n``.

    One bag of title rows (``n`` 0, one per title occurrence) and link-count
    rows, grouped by key; keys with more than one row are kept with the sum.
    So a linked title gets its count, a title occurring twice with no links
    gets 0, and a single unlinked title or a target that is no title is absent.
    """
    bag = page_titles(titles).select(F.col("title").alias("key"), "n").unionByName(
        counts.select(F.col("target").alias("key"), "n")
    )
    return keys_in_several_rows(bag)


def inlink_histogram(inlinks: DataFrame) -> DataFrame:
    """How many existing titles have each in-link count: ``n, n_titles``."""
    return inlinks.groupBy("n").agg(F.count(F.lit(1)).alias("n_titles"))


def most_linked_titles(inlinks: DataFrame) -> DataFrame:
    """Existing titles by in-link count, highest first, ties by title bytes: ``pos, n, title``."""
    return with_positions(inlinks.select("n", "title"), F.col("n").desc(), F.col("title").asc())


def red_links(counts: DataFrame, titles: DataFrame) -> DataFrame:
    """Link targets that no title equals, byte for byte: ``target, n``."""
    return counts.join(titles.select(F.col("title").alias("target")), "target", "left_anti")


def _upper_first(col: Column) -> Column:
    """``col`` with its first character in upper case, if that is a single character too."""
    upper = F.upper(F.substring(col, 1, 1))
    return F.when(F.length(upper) == 1, F.concat(upper, col.substr(F.lit(2), F.length(col)))).otherwise(col)


def page_name(name: Column) -> Column:
    """``name`` as the wiki spells it.

    Underscores are spaces, runs of spaces count as one and outer ones not at all, and
    the first letter is in upper case, as is the one after a namespace's colon.
    """

    def after_namespace(name: Column) -> Column:
        prefix = F.regexp_extract(name, NAMESPACE_PATTERN, 0)
        return F.concat(prefix, _upper_first(name.substr(F.length(prefix) + 1, F.length(name))))

    name = F.trim(F.regexp_replace(F.translate(name, "_", " "), " +", " "))
    # the lambdas keep Spark from repeating the whole expression wherever a step uses its input twice
    return F.transform(F.transform(F.array(name), _upper_first), after_namespace)[0]


def canonical_title(title: Column) -> Column:
    """The :func:`page_name` that a title or link target stands for: references decoded, without label and anchor."""
    return page_name(F.substring_index(F.substring_index(decode_references(title), "|", 1), "#", 1))


def canonical_link_counts(counts: DataFrame, titles: DataFrame) -> DataFrame:
    """Links per page name and whether the page exists: ``target, n, exists``.

    ``counts`` are the :func:`link_counts` of targets as written. Links to no page
    name, such as ``[[#History]]``, are left out.
    """
    named = counts.groupBy(canonical_title(F.col("target")).alias("target")).agg(F.sum("n").alias("n"))
    known = titles.select(canonical_title(F.col("title")).alias("target")).distinct().withColumn("exists", F.lit(True))
    return named.where("target <> ''").join(known, "target", "left").select(
        "target", "n", F.coalesce("exists", F.lit(False)).alias("exists")
    )


def dump_record_titles(lines: DataFrame, spans: DataFrame, *, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """The :func:`record_title` of each page record that has one, straight from dump lines: ``file, pos, title``."""
    found = matches_in_records(lines, spans, PAGE_START, PAGE_END, TITLE_START, TITLE_END, chunk_bytes=chunk_bytes)
    first = found.groupBy("file", "pos").agg(F.min_by("match", "place").alias("match"))
    return first.select("file", "pos", fold_whitespace(F.col("match")).alias("title"))


def page_links(lines: DataFrame, spans: DataFrame, *, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Distinct links between page names: ``src, title``; ``src`` is null for pages without a title.

    Links meet the titles of their records by the records' places, so the pages' texts are not shuffled.
    """
    titles = dump_record_titles(lines, spans, chunk_bytes=chunk_bytes).select("file", "pos", canonical_title(F.col("title")).alias("src"))
    links = dump_links(lines, spans, chunk_bytes=chunk_bytes).join(titles, ["file", "pos"], "left").select("src", "target").distinct()
    return links.select("src", canonical_title(F.col("target")).alias("title")).distinct()


def orphan_pages(links: DataFrame, titles: DataFrame) -> DataFrame:
    """Page names that no other page links to: ``title``.

    ``links`` are those of :func:`page_links`, and titles are compared as :func:`canonical_title`
    gives them. Links from a page to itself do not count; those of a page without a title do.
    """
    linked = links.where("src is null or src <> title")
    names = titles.select(canonical_title(F.col("title")).alias("title")).where("title <> ''").distinct()
    return names.join(linked.select("title").distinct(), "title", "left_anti")


def link_graph(records: DataFrame, titles: DataFrame) -> DataFrame:
    """The directed link graph: one edge per link occurrence, ``src, dst, exists``.

    ``src`` is the title of the linking page (its first title element), ``dst``
    the link target and ``exists`` whether some title element equals it.
    Links of pages without a title have no source and are left out.
    """
    found = F.regexp_extract_all(F.col("record"), F.lit(LINK_PATTERN), 1)
    links = records.select(record_title(F.col("record")).alias("src"), F.explode(found).alias("raw")).where(
        F.col("src").isNotNull()
    )
    known = titles.select(F.col("title").alias("dst")).distinct().withColumn("exists", F.lit(True))
    return links.select("src", fold_whitespace(F.col("raw")).alias("dst")).join(known, "dst", "left").select(
        "src", "dst", F.coalesce(F.col("exists"), F.lit(False)).alias("exists")
    )


def current_pages(revisions: DataFrame) -> DataFrame:
    """The newest revision of each page: ``page_id, rev_id, title``; of equal ones the greatest title by bytes."""
    newest = F.max(F.struct("rev_id", "title")).alias("newest")
    return revisions.where("page_id is not null").groupBy("page_id").agg(newest).select("page_id", "newest.*")


def page_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pages that differ between two states of :func:`current_pages`:
    ``page_id, change, old_rev_id, old_title, new_rev_id, new_title``.

    ``change`` is ``added``, ``removed`` or ``changed``.
    """
    before = old.select("page_id", F.struct("rev_id", "title").alias("old"))
    after = new.select("page_id", F.struct("rev_id", "title").alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return before.join(after, "page_id", "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "page_id",
        change.alias("change"),
        F.col("old.rev_id").alias("old_rev_id"),
        F.col("old.title").alias("old_title"),
        F.col("new.rev_id").alias("new_rev_id"),
        F.col("new.title").alias("new_title"),
    )


def dump_file_check(lines: DataFrame, records: DataFrame) -> DataFrame:
    """One row per dump file: ``file, n_lines, n_records, n_unclosed, n_untitled, complete``.

    ``complete`` is true when the file's last line with a character other than
    space, tab and CR reads ``</mediawiki>`` once those are trimmed from both
    ends. All figures are partial aggregates per file, so a large file is
    counted in many tasks.
    """
    trimmed = F.regexp_replace(F.col("line"), r"^[ \t\r]+|[ \t\r]+\z", "")
    per_file = lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max_by(F.when(trimmed != "", trimmed), F.when(trimmed != "", F.col("offset"))).alias("_last"),
    )
    per_record = records.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(~F.col("closed"), F.lit(1))).alias("n_unclosed"),
        F.count(F.when(~F.col("record").rlike(RECORD_TITLE_PATTERN), F.lit(1))).alias("n_untitled"),
    )
    return per_file.join(per_record, "file", "left").select(
        "file",
        "n_lines",
        F.coalesce(F.col("n_records"), F.lit(0)).alias("n_records"),
        F.coalesce(F.col("n_unclosed"), F.lit(0)).alias("n_unclosed"),
        F.coalesce(F.col("n_untitled"), F.lit(0)).alias("n_untitled"),
        F.coalesce(F.col("_last") == F.lit("</mediawiki>"), F.lit(False)).alias("complete"),
    )
