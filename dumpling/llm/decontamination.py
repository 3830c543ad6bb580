"""Benchmark decontamination by greedy string tiling.

A document and a benchmark item that share a window of words are compared: the
longest common run of words not used yet is marked as a tile, again and again,
until no run of the least length is left. The share of the item's words inside
tiles is its coverage, which also finds passages whose parts were reordered.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpling.llm.storage import keyed
from dumpling.llm.texts import Words, find_words, ngrams, slices

#: Words in the shortest tile.
TILE_WORDS = 5
#: A document leaks an item when tiles cover at least this share of the item.
COVERAGE = 0.5
#: Benchmark characters handled in one pass over the documents; bounds what is broadcast.
BLOCK_CHARS = 20_000_000
_FILTER_BITS = 20


class Seeds(NamedTuple):
    """Windows of ``tile`` words of benchmark items, sorted by hash, and a small filter to rule most windows out."""

    tile: int
    ids: list
    sizes: np.ndarray
    hashes: np.ndarray
    item: np.ndarray
    place: np.ndarray
    filter: np.ndarray


def _blocks(benchmark: DataFrame) -> Iterator[list]:
    """The distinct benchmark items in blocks of bounded size."""
    block, chars = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        block.append(row)
        chars += len(row["text"])
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def seeds(ids: list, texts: list[str], tile: int = TILE_WORDS) -> Seeds:
    words = find_words(texts)
    hashes, first, offsets = ngrams(words.hashes, words.offsets, tile)
    item = np.repeat(np.arange(len(texts)), np.diff(offsets))
    order = np.argsort(hashes, kind="stable")
    present = np.zeros(1 << _FILTER_BITS, dtype=bool)
    present[hashes >> np.uint64(64 - _FILTER_BITS)] = True
    return Seeds(tile, ids, np.diff(words.offsets), hashes[order], item[order], (first - words.offsets[item])[order], present)


def seeds_by_length(ids: list, texts: list[str]) -> list[Seeds]:
    """Seeds of all items. Those too short for a tile are taken whole, one group for each number of words."""
    sizes = np.minimum(np.diff(find_words(texts).offsets), TILE_WORDS)
    groups = [(int(size), np.flatnonzero(sizes == size)) for size in np.unique(sizes[sizes > 0])]
    return [seeds([ids[i] for i in items], [texts[i] for i in items], size) for size, items in groups]


def tiles(text_at: np.ndarray, item_at: np.ndarray, item_words: int, tile: int = TILE_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(text position, item position, words)`` from the positions of equal windows.

    The longest run comes first; equal ones in text order. Tiles share no word of the text or the item.
    """
    order = np.lexsort((text_at, text_at - item_at))
    text_at, item_at = text_at[order], item_at[order]
    breaks = (np.diff(text_at) != 1) | (np.diff(item_at) != 1)
    starts = np.concatenate([[0], np.flatnonzero(breaks) + 1])
    lengths = np.diff(np.concatenate([starts, [len(text_at)]])) + tile - 1
    runs = list(zip(text_at[starts].tolist(), item_at[starts].tolist(), lengths.tolist()))
    found: list[tuple[int, int, int]] = []
    used = 0
    while runs and item_words - used >= tile:
        best = min(runs, key=lambda r: (-r[2], r[0], r[1]))
        found.append(best)
        used += best[2]
        runs = [piece for run in runs for piece in _outside(run, best) if piece[2] >= tile]
    return found


def _outside(run: tuple[int, int, int], mark: tuple[int, int, int]) -> list[tuple[int, int, int]]:
    """Parts of ``run`` that touch neither the text words nor the item words of ``mark``."""
    parts = [(0, run[2])]
    for side in (0, 1):
        a, b = mark[side] - run[side], mark[side] + mark[2] - run[side]
        parts = [p for x, y in parts for p in ((x, min(y, a)), (max(x, b), y)) if p[1] > p[0]]
    return [(run[0] + x, run[1] + x, y - x) for x, y in dict.fromkeys(parts)]


def matches(words: Words, known: Seeds, coverage: float) -> list[tuple[int, int, int, int]]:
    """``(text index, item index, tiles, covered words)`` of each item that a text covers enough."""
    tile = known.tile
    hashes, first, offsets = ngrams(words.hashes, words.offsets, tile)
    maybe = np.flatnonzero(known.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
    low, high = (np.searchsorted(known.hashes, hashes[maybe], side) for side in ("left", "right"))
    count = high - low
    if not count.sum():
        return []
    at = np.repeat(maybe, count)
    seed = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
    text = np.searchsorted(offsets, at, "right") - 1
    item, text_at, item_at = known.item[seed], first[at], known.place[seed]
    order = np.lexsort((item, text))
    text, item, text_at, item_at = text[order], item[order], text_at[order], item_at[order]
    ends = np.flatnonzero((np.diff(text) != 0) | (np.diff(item) != 0)) + 1
    found = []
    for a, b in zip([0, *ends.tolist()], [*ends.tolist(), len(text)]):
        size = int(known.sizes[item[a]])
        if len(np.unique(item_at[a:b])) + tile - 1 < coverage * size / tile:
            continue
        marked = tiles(text_at[a:b], item_at[a:b], size, tile)
        covered = sum(t[2] for t in marked)
        if covered >= coverage * size:
            found.append((int(text[a]), int(item[a]), len(marked), covered))
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``doc_id, item_id, n_tiles, covered_words, coverage`` for every benchmark item that a document leaks.

    Whole texts are compared with all items. An item of fewer than :data:`TILE_WORDS`
    words is found where all of it stands in a text. Null and empty texts match nothing. The
    benchmark goes to the tasks in blocks of bounded size, with one pass over the
    documents for each.
    """
    spark = docs.sparkSession
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, n_tiles int, covered_words int, coverage double"
    found = spark.createDataFrame([], schema)
    for block in _blocks(benchmark):
        shared = spark.sparkContext.broadcast(seeds_by_length([r["item_id"] for r in block], [r["text"] for r in block]))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, texts in slices(batch, "text"):
                    words = find_words(texts)
                    for known in shared.value:
                        rows = matches(words, known, coverage)
                        if rows:
                            text, item, n_tiles, covered = map(list, zip(*rows))
                            yield pa.RecordBatch.from_arrays(
                                [
                                    part.column("doc_id").take(pa.array(text)),
                                    pa.array([known.ids[i] for i in item]),
                                    pa.array(n_tiles, pa.int32()),
                                    pa.array(covered, pa.int32()),
                                    pa.array(covered / known.sizes[item], pa.float64()),
                                ],
                                names=["doc_id", "item_id", "n_tiles", "covered_words", "coverage"],
                            )

        found = found.union(docs.select("doc_id", "text").mapInArrow(run, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The rows of ``docs`` that leak no benchmark item, with all their columns.

    Each row is judged by its own text, also where ids are null or repeated.
    """
    rows, key = keyed(docs, "decontamination-rows")
    leaking = find_leaks(rows.select(F.col(key).alias("doc_id"), "text"), benchmark, coverage)
    return rows.join(leaking.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(docs.columns)
