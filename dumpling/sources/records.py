"""Reassembly of tagged records, such as ``<page> … </page>``, from stored lines.

A file's text is its lines in offset order, each followed by LF. Scanning a
file from its start, a record begins at the start marker and ends with the
first end marker after it; the scan then resumes after that end. Records never
span files. Start markers inside a record and end markers outside one are
plain text.

The scan is sequential by nature, but its state after any marker depends only
on that marker: after a start marker the scan is inside a record, after an end
marker it is outside. So a start marker opens a record exactly when the marker
before it in the file is an end marker (or there is none), and the record ends
at the next end marker. That turns the scan into window functions over the
markers, which are few compared with the lines.

The markers and the record extents are small (about two rows per record)
and are checkpointed once, so the lines are read twice in all: once for the
markers and once for the text.

Nothing here partitions by file alone: one file may hold a large share of all
lines. Markers and lines are grouped by ``(file, chunk)``, where a chunk is a
fixed range of byte offsets, and state crosses chunk borders through a small
per-chunk summary (a two-level prefix scan). The rows do not depend on the
chunk size or on how the input is split for reading.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dumpling.functions.text import bytes_len, fold_inside, fold_whitespace
from dumpling.session import materialize, stored, work_dir

DEFAULT_CHUNK_BYTES = 32 * 1024 * 1024
# Lines around a record that has to be put together are found by cells of this size.
CELL_BYTES = 64 * 1024


def _alternation(*markers: str) -> str:
    """A Java regex matching any of the literal ``markers``, longest first."""
    return "|".join(re.escape(m) for m in sorted(markers, key=len, reverse=True))


def _chunk(pos: Column, chunk_bytes: int) -> Column:
    return F.floor(pos / F.lit(chunk_bytes)).cast("long")


def _line_text() -> Column:
    """The line as it stands in the file: its text followed by LF."""
    return F.concat(F.col("line"), F.lit("\n"))


def marker_events(lines: DataFrame, start: str, end: str) -> DataFrame:
    """One row per occurrence of either marker: ``file, pos, is_start, line_start, line_end``.

    ``pos`` is the byte offset of the marker's first byte in its file, ``line_start`` that
    of its line and ``line_end`` the offset just past its line's LF. Only lines that contain a
    marker reach the positional work.
    """
    pattern = _alternation(start, end)
    has_marker = F.col("line").contains(start) | F.col("line").contains(end)
    text = _line_text()
    found = lines.where(has_marker).select(
        "file",
        "offset",
        F.split(text, pattern, -1).alias("_pieces"),
        F.regexp_extract_all(text, F.lit(pattern), 0).alias("_marks"),
        F.lit(start).alias("_start"),
        "line",
    )
    # Position of marker i: the bytes of the pieces before it and of the markers before it.
    positions = F.expr(
        "transform(_marks, (m, i) -> named_struct("
        "'pos', offset"
        " + aggregate(slice(_pieces, 1, i + 1), 0L, (a, p) -> a + octet_length(p))"
        " + aggregate(slice(_marks, 1, i), 0L, (a, x) -> a + octet_length(x)),"
        "'is_start', m = _start,"
        "'line_start', offset,"
        "'line_end', offset + octet_length(line) + 1))"
    )
    return found.select("file", F.inline(positions))


def tagged_spans(
    lines: DataFrame,
    start: str,
    end: str,
    *,
    unterminated: str = "keep",
    chunk_bytes: int = DEFAULT_CHUNK_BYTES,
) -> DataFrame:
    """Byte extents of the records: ``file, start, end, start_line, start_line_end``.

    ``end`` is the exclusive byte end of the end marker, or NULL for a record
    whose end marker never comes (it then runs to the end of its file);
    ``start_line`` and ``start_line_end`` are where the line of the start marker begins and ends, so a record
    lies on one line when ``end <= start_line_end``. With
    ``unterminated="drop"`` such records are left out.
    """
    if unterminated not in ("keep", "drop"):
        raise ValueError("unterminated must be 'keep' or 'drop'")
    work_dir(lines.sparkSession)
    # Markers are about two rows per record; saving them once lets the window and the
    # per-chunk summary below share one scan of the lines instead of one each.
    ev = marker_events(lines, start, end).withColumn("chunk", _chunk(F.col("pos"), chunk_bytes))
    ev = materialize(ev)
    in_chunk = Window.partitionBy("file", "chunk").orderBy("pos")
    ev = ev.select(
        "file",
        "chunk",
        "pos",
        "is_start",
        "line_start",
        "line_end",
        F.lag("is_start").over(in_chunk).alias("prev_is_start"),
        F.min(F.when(~F.col("is_start"), F.col("pos")))
        .over(in_chunk.rowsBetween(1, Window.unboundedFollowing))
        .alias("next_end"),
    )
    # One row per chunk that has markers: the last marker's kind and the first end marker.
    summary = ev.groupBy("file", "chunk").agg(
        F.max_by("is_start", "pos").alias("last_is_start"),
        F.min(F.when(~F.col("is_start"), F.col("pos"))).alias("first_end"),
    )
    by_chunk = Window.partitionBy("file").orderBy("chunk")
    carry = summary.select(
        "file",
        "chunk",
        F.lag("last_is_start").over(by_chunk).alias("carried_is_start"),
        F.min("first_end").over(by_chunk.rowsBetween(1, Window.unboundedFollowing)).alias("carried_end"),
    )
    opened = (
        ev.where("is_start")
        .join(carry, ["file", "chunk"])
        .where(~F.coalesce(F.col("prev_is_start"), F.col("carried_is_start"), F.lit(False)))
        .select(
            "file",
            F.col("pos").alias("start"),
            (F.coalesce(F.col("next_end"), F.col("carried_end")) + F.lit(len(end.encode("utf-8")))).alias("end"),
            F.col("line_start").alias("start_line"),
            F.col("line_end").alias("start_line_end"),
        )
    )
    if unterminated == "drop":
        opened = opened.where(F.col("end").isNotNull())
    # One row per record, read several times by the caller: saved once.
    return materialize(opened)


def _segments(lines: DataFrame, start: str, end: str, chunk_bytes: int) -> DataFrame:
    """The file text cut at every marker boundary: ``file, offset, chunk, pos, text``.

    ``offset`` is that of the segment's line.

    A line without markers is one segment; a marker is a segment of its own.
    Every record begins and ends on a segment boundary.
    """
    pattern = _alternation(start, end)
    boundary = f"(?=(?:{pattern}))|(?<=(?:{pattern}))"
    text = _line_text()
    has_marker = F.col("line").contains(start) | F.col("line").contains(end)
    cut = F.split(text, boundary, -1)
    placed = F.transform(
        cut,
        lambda p, i: F.struct(
            (
                F.col("offset")
                + F.aggregate(F.slice(cut, 1, i), F.lit(0).cast("long"), lambda a, x: a + F.octet_length(x))
            ).alias("pos"),
            p.alias("text"),
        ),
    )
    whole = F.array(F.struct(F.col("offset").alias("pos"), text.alias("text")))
    segs = lines.select("file", "offset", F.inline(F.when(has_marker, placed).otherwise(whole)))
    return segs.where(F.col("text") != "").withColumn("chunk", _chunk(F.col("pos"), chunk_bytes))


def _with_last_chunk(lines: DataFrame, spans: DataFrame, chunk_bytes: int) -> DataFrame:
    """Add to record extents the ``last_chunk`` that each reaches into.

    An open record runs to its file's last chunk. There is at most one per file, so only
    those few rows meet the per-file table (which reads just file and offset).
    """
    closed = spans.where(F.col("end").isNotNull()).withColumn("last_chunk", _chunk(F.col("end") - 1, chunk_bytes))
    file_last = lines.groupBy("file").agg(_chunk(F.max("offset"), chunk_bytes).alias("last_chunk"))
    return closed.unionByName(spans.where(F.col("end").isNull()).join(file_last, "file"))


def _record_segments(
    lines: DataFrame, spans: DataFrame, start: str, end: str, content: Column, *, chunk_bytes: int, sparse: bool = False
) -> DataFrame:
    """The segments inside records: ``file, chunk, pos, content, rec``.

    ``spans`` are the records' extents with their last chunk. ``content`` is what the caller needs of
    a segment, an expression over the columns of :func:`_segments`; nothing else of the text is shuffled, and
    segments for which it is NULL are left out. ``rec`` holds the record's ``start``, ``end`` and ``last_chunk``.
    """
    rec = F.struct("start", "end", "last_chunk")
    anchors = spans.select(
        "file",
        F.explode(F.sequence(_chunk(F.col("start"), chunk_bytes), F.col("last_chunk"))).alias("chunk"),
        "start",
        rec.alias("rec"),
    ).select(
        "file",
        "chunk",
        F.greatest(F.col("start"), F.col("chunk") * F.lit(chunk_bytes)).alias("pos"),
        F.lit(0).alias("kind"),
        "rec",
    )
    text_lines = lines
    if sparse:
        has_marker = F.col("line").contains(start) | F.col("line").contains(end)
        several_lines = spans.where(F.col("end").isNull() | (F.col("end") > F.col("start_line_end")))
        covered = several_lines.select(
            "file", F.explode(F.sequence(_chunk(F.col("start"), chunk_bytes), F.col("last_chunk"))).alias("_chunk")
        ).distinct()
        inside = lines.where(~has_marker).withColumn("_chunk", _chunk(F.col("offset"), chunk_bytes)).join(
            covered, ["file", "_chunk"], "left_semi"
        ).drop("_chunk")
        text_lines = lines.where(has_marker).unionByName(inside)
    segs = _segments(text_lines, start, end, chunk_bytes).select(
        "file",
        "chunk",
        "pos",
        F.lit(1).alias("kind"),
        F.lit(None).cast(anchors.schema["rec"].dataType).alias("rec"),
        content.alias("content"),
    ).where("content is not null")
    anchors = anchors.withColumn("content", F.lit(None).cast(segs.schema["content"].dataType))
    # Each segment belongs to the latest record anchor at or before it in its chunk.
    upto_here = (
        Window.partitionBy("file", "chunk")
        .orderBy("pos", "kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        anchors.unionByName(segs)
        .select("file", "chunk", "pos", "kind", "content", F.last("rec", ignorenulls=True).over(upto_here).alias("rec"))
        .where(
            (F.col("kind") == 1)
            & F.col("rec").isNotNull()
            & (F.col("rec.end").isNull() | (F.col("pos") < F.col("rec.end")))
        )
        .drop("kind")
    )


def tagged_records(
    lines: DataFrame,
    start: str,
    end: str,
    *,
    unterminated: str = "keep",
    chunk_bytes: int = DEFAULT_CHUNK_BYTES,
    sparse: bool = False,
) -> DataFrame:
    """The records with their exact text: ``file, pos, record, closed``.

    ``pos`` is the byte offset of the record's first byte, ``record`` its text
    with both markers, CR and LF, and ``closed`` false for a record that runs
    to the end of its file. With ``unterminated="drop"`` those are left out.

    ``sparse`` suits records that cover few lines of the files, such as title
    elements: only the lines holding a marker, and the lines in chunks that a
    record spanning several lines covers, take part in the text assembly,
    instead of every line. The rows are the same either way.
    """
    spans = tagged_spans(lines, start, end, unterminated=unterminated, chunk_bytes=chunk_bytes)
    return _whole_records(lines, _with_last_chunk(lines, spans, chunk_bytes), start, end, chunk_bytes=chunk_bytes, sparse=sparse)


def _whole_records(lines: DataFrame, spans: DataFrame, start: str, end: str, *, chunk_bytes: int, sparse: bool = False) -> DataFrame:
    """Put together the text of the records in ``spans``: ``file, pos, record, closed``."""
    owned = _record_segments(lines, spans, start, end, F.col("text"), chunk_bytes=chunk_bytes, sparse=sparse)
    # Join each record's segments within a chunk; the grouping keeps the (file, chunk) partitioning.
    pieces = owned.groupBy("file", "chunk", "rec").agg(
        F.array_sort(F.collect_list(F.struct("pos", "content"))).alias("parts")
    )
    pieces = pieces.select(
        "file",
        "chunk",
        F.col("rec.start").alias("pos"),
        F.col("rec.end").alias("end"),
        (_chunk(F.col("rec.start"), chunk_bytes) == F.col("rec.last_chunk")).alias("one_chunk"),
        F.array_join(F.transform("parts", lambda p: p["content"]), "").alias("record"),
    )
    whole = pieces.where("one_chunk").select("file", "pos", "end", "record")
    # Records that cross a chunk border are stitched from their pieces, in chunk order.
    stitched = (
        pieces.where(~F.col("one_chunk"))
        .groupBy("file", "pos", "end")
        .agg(F.array_sort(F.collect_list(F.struct("chunk", "record"))).alias("parts"))
        .select("file", "pos", "end", F.array_join(F.transform("parts", lambda p: p["record"]), "").alias("record"))
    )
    return whole.unionByName(stitched).select(
        "file", "pos", "record", F.col("end").isNotNull().alias("closed")
    )


def folded_record_sizes(
    lines: DataFrame, start: str, end: str, *, chunk_bytes: int = DEFAULT_CHUNK_BYTES
) -> DataFrame:
    """UTF-8 size of each record once folded after its start marker: ``file, pos, n_bytes``.

    Same as measuring the folded records of :func:`tagged_records`, unterminated ones
    included, but every segment is measured where it is read, so only numbers are
    shuffled. Spaces at the start of a line belong to the line break before them; those
    right after the record's start marker fold into one.
    """
    text = F.col("text")
    spaces = F.length(text) - F.length(F.ltrim(text))
    at_line_start = F.col("pos") == F.col("offset")
    size = F.struct(
        bytes_len(fold_inside(F.when(at_line_start, F.ltrim(text)).otherwise(text))).alias("n_bytes"),
        F.when(at_line_start, 0).otherwise(spaces).alias("spaces"),
    )
    spans = _with_last_chunk(lines, tagged_spans(lines, start, end, chunk_bytes=chunk_bytes), chunk_bytes)
    segments = _record_segments(lines, spans, start, end, size, chunk_bytes=chunk_bytes)
    after_marker = F.col("pos") == F.col("rec.start") + F.lit(len(start.encode("utf-8")))
    saved = F.when(after_marker, F.greatest(F.col("content.spaces") - 1, F.lit(0))).otherwise(0)
    return segments.groupBy("file", F.col("rec.start").alias("pos")).agg(
        F.sum(F.col("content.n_bytes") - saved).alias("n_bytes")
    )


def matches_in_records(
    lines: DataFrame, spans: DataFrame, start: str, end: str, opening: str, closing: str, *, chunk_bytes: int = DEFAULT_CHUNK_BYTES
) -> DataFrame:
    """Texts from each ``opening`` to the first ``closing`` after it within a record: ``file, pos, place, match``.

    ``spans`` are the records' extents by :func:`tagged_spans`, and ``pos`` is the record's start. The scan of a
    record resumes after each match; one left open at the record's end gives nothing. ``place`` sorts a record's matches.

    Matches are taken line by line where the text is read, so only they are shuffled. That is
    exact unless a line leaves a match open: only records with such a line are put together
    whole, from the lines in the small cells of their files that they cover.
    """
    spans = _with_last_chunk(lines, spans, chunk_bytes)
    text, pattern = F.col("text"), f"(?s){re.escape(opening)}(.*?){re.escape(closing)}"
    left_open = F.substring_index(text, closing, -1).contains(opening)
    content = F.when(
        text.contains(opening),
        F.struct(F.regexp_extract_all(text, F.lit(pattern), 1).alias("matches"), left_open.alias("left_open")),
    )
    owned = _record_segments(lines, spans, start, end, content, chunk_bytes=chunk_bytes)
    owned = stored(owned.select("file", F.col("rec.start").alias("pos"), F.col("pos").alias("segment"), "content.*"), "matches-in-lines")
    open_records = stored(owned.where("left_open").select("file", "pos").distinct(), "open-records")
    by_line = owned.join(open_records, ["file", "pos"], "left_anti").select("file", "pos", "segment", F.posexplode("matches").alias("i", "match"))

    several_lines = spans.withColumnRenamed("start", "pos").join(open_records, ["file", "pos"], "left_semi").withColumnRenamed("pos", "start")
    last_byte = F.coalesce(F.col("end"), (F.col("last_chunk") + 1) * chunk_bytes)
    cells = F.sequence(_chunk(F.col("start_line"), CELL_BYTES), _chunk(last_byte, CELL_BYTES))
    covered = stored(several_lines.select("file", F.explode(cells).alias("cell")).distinct(), "open-cells")
    inside = lines.withColumn("cell", _chunk(F.col("offset"), CELL_BYTES)).join(covered, ["file", "cell"], "left_semi").drop("cell")
    whole = _whole_records(inside, several_lines, start, end, chunk_bytes=chunk_bytes)
    found = F.posexplode(F.regexp_extract_all("record", F.lit(pattern), 1)).alias("i", "match")
    across = whole.select("file", "pos", F.col("pos").alias("segment"), found)
    return by_line.unionByName(across).select("file", "pos", F.struct("segment", "i").alias("place"), "match")


def tagged_values(
    lines: DataFrame,
    start: str,
    end: str,
    *,
    fold: bool = True,
    unterminated: str = "drop",
    chunk_bytes: int = DEFAULT_CHUNK_BYTES,
    sparse: bool = True,
) -> DataFrame:
    """The text between the markers of each tagged record: ``file, pos, value``.

    With ``fold`` the value is folded once by the dump reader's whitespace
    rule, with ``^`` meaning the start of the value.
    """
    records = tagged_records(lines, start, end, unterminated=unterminated, chunk_bytes=chunk_bytes, sparse=sparse)
    inner_len = F.length("record") - F.lit(len(start)) - F.when(F.col("closed"), F.lit(len(end))).otherwise(F.lit(0))
    value = F.col("record").substr(F.lit(len(start) + 1), inner_len)
    return records.select("file", "pos", (fold_whitespace(value) if fold else value).alias("value"))
