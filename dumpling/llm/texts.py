"""Texts as numpy arrays: words, hashes and n-grams of many texts at once.

Tasks receive texts as Arrow batches. A batch is cut into slices of a few
megabytes, so memory does not depend on the batch size, and each slice becomes
one array of code points on which words are found and hashed without a Python
loop over words. A *word* is a run of letters, marks and digits, lower-cased;
hashes have 64 bits.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

SLICE_CHARS = 1_500_000
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15 | 5


class Words(NamedTuple):
    """Words of a list of texts; text ``i`` has the words ``offsets[i]:offsets[i + 1]``."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray
    sums: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: whether it belongs to a word, and its lower-case form."""
    chars = [chr(c) for c in range(0x110000)]
    in_word = np.array([unicodedata.category(c)[0] in "LNM" for c in chars])
    lower = np.array([ord(s) if len(s := c.lower()) == 1 else ord(c) for c in chars], dtype=np.uint32)
    return in_word, lower


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 2**64)
    tables = []
    for base in (_BASE, inverse):
        factors = np.full(length + 1, base, dtype=np.uint64)
        factors[0] = 1
        tables.append(np.multiply.accumulate(factors))
    return tables[0], tables[1]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def _running_sums(codes: np.ndarray) -> np.ndarray:
    """Sums of scrambled code points times powers of the hash base, before each position and at the end."""
    values = codes.astype(np.uint64) + np.uint64(1)
    values *= _MIX_1
    values ^= values >> np.uint64(29)
    values *= _powers(1 << max(21, len(codes).bit_length()))[0][: len(codes)]
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums


def _span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of spans of characters; equal spans have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _powers(1 << max(21, (len(sums) - 1).bit_length()))[1][starts])


def hash_spans(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``starts:ends`` of an array of code points."""
    return _span_hashes(_running_sums(codes), starts, ends)


def find_words(texts: list[str | None], by_line: bool = False) -> Words:
    """Words of each text, or of each line of all texts with ``by_line``. Null counts as empty."""
    codes = code_points("\n".join([t or "" for t in texts] + [""]))
    in_word, lower = _character_tables()
    inside = in_word[codes]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[::2], edges[1::2]
    if by_line:
        row_ends = np.flatnonzero(codes == 10)
    else:
        row_ends = np.cumsum([len(t or "") + 1 for t in texts]) - 1
    offsets = np.concatenate([[0], np.searchsorted(starts, row_ends)]).astype(np.int64)
    sums = _running_sums(lower[codes])
    hashes = _span_hashes(sums, starts, ends)
    return Words(codes, starts, ends, hashes, offsets, sums)


def prefix_hashes(words: Words, length: int) -> np.ndarray:
    """Hash of the first ``length`` characters of each word; equals the word's own hash if shorter."""
    return _span_hashes(words.sums, words.starts, np.minimum(words.starts + length, words.ends))


def word_hash(word: str) -> int:
    """The hash that :func:`find_words` gives to ``word``."""
    return int(find_words([word]).hashes[0])


def ngrams(hashes: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the ``n``-word windows inside each text, their first words, and offsets by text."""
    m = len(hashes) - n + 1
    if m <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros_like(offsets)
    grams = hashes[:m].copy()
    for k in range(1, n):
        grams = mix(grams) + hashes[k : k + m]
    whole = np.ones(len(hashes), dtype=bool)
    for k in range(1, n):
        last = offsets[1:] - k
        whole[last[last >= 0]] = False
    first = np.flatnonzero(whole[:m])
    return grams[first], first, np.searchsorted(first, offsets)


def slices(batch: pa.RecordBatch, text_col: str, chars: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Consecutive parts of ``batch`` with at most about ``chars`` characters of text, at least a row each."""
    texts = batch.column(batch.schema.get_field_index(text_col)).to_pylist()
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "") + 1
        if size >= chars or i == len(texts) - 1:
            yield batch.slice(start, i + 1 - start), texts[start : i + 1]
            start, size = i + 1, 0


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or with underscores added until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def add_text_columns(
    df: DataFrame,
    fields: list[StructField],
    compute: Callable[[list[str | None]], Iterable],
    keep: list[str],
    text_col: str = "text",
) -> DataFrame:
    """The columns ``keep`` of ``df`` and new columns that ``compute`` derives from slices of texts.

    ``compute`` gets the texts of a slice and returns one array or list for each
    field, in row order. Rows stay in their partition: there is no shuffle.
    """
    kept = [df.schema[c] for c in keep]
    columns = list(dict.fromkeys([*keep, text_col]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [to_arrow_type(f.dataType) for f in fields]
        for batch in batches:
            for part, texts in slices(batch, text_col):
                made = [pa.array(x, type=t) for x, t in zip(compute(texts), types, strict=True)]
                old = [part.column(part.schema.get_field_index(c)) for c in keep]
                yield pa.RecordBatch.from_arrays(old + made, names=keep + [f.name for f in fields])

    return df.select(*[f"`{c}`" for c in columns]).mapInArrow(run, StructType(kept + fields))
