"""Encoding texts as SentencePiece ids and decoding them again.

A text is cut between letters that no piece holds side by side, since no piece can
then cross the cut. This parts words, with the space marks before them, from each
other and mostly from the signs around them. The distinct words of a slice are
sorted, which is the depth-first order of their trie, and a forward pass fills one
state for each prefix. Words that share a prefix share its states, so only the new
letters of each word are worked on. A prefix also keeps the longest beginning of a
piece at its end: all pieces that can end at the next letter lie within it, so they
are looked up once for each such ending, not at every word.

For unigram models the state of a prefix is its highest sum of piece scores (Viterbi)
and the last piece of that sum. For byte-pair models, whose ids the highest sum would
not give, it is the last piece alone: exactly one piece continues a shorter prefix in
the way the model's merges would, and whether two pieces may stand side by side
depends on those two. Either way the ids equal those of the model's own encoder.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from dumpling.llm.texts import add_text_columns, code_points, hash_spans

SPACE = "▁"
#: Entries kept in a task's tables of words and of piece pairs before they start anew.
MEMORY_ENTRIES = 400_000
#: Size of the table of letters that stand side by side in a piece.
NEIGHBOUR_BITS = 22
#: Fields of a model file: its pieces, and how it was trained and prepares texts.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_MODEL_TYPE, _SPACE_LAST = 3, 24
_UNIGRAM, _BYTE_PAIR = 1, 2
_CHARACTER_MAP, _SPACE_FIRST, _DROP_SPACES, _MARK_SPACES = 2, 3, 4, 5
_PIECE_TYPE, _USER_DEFINED, _UNUSED = 3, 4, 5
#: How far an unknown letter scores below the worst piece of a unigram model.
UNKNOWN_PENALTY = 10.0


class Vocabulary(NamedTuple):
    """Pieces that texts may be merged into, with their scores, and all ids with their bytes."""

    name: str
    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    decoded: list[bytes]
    unigram: bool


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
        else:
            size = {1: 8, 5: 4}.get(kind) or number()
            yield field, message[at : at + size]
            at += size


def _settings(model: bytes, part: int) -> dict[int, int | bytes]:
    """The fields that a serialized model sets in one of its parts."""
    return dict(_fields(b"".join(value for field, value in _fields(model) if field == part)))


def is_unigram(model: bytes) -> bool:
    """Whether a serialized SentencePiece model is of the unigram type, which is the format's default.

    Raises ``ValueError`` for types other than unigram and byte-pair, for models that
    change texts other than by marking spaces, and for those with user-defined or unused pieces.
    """
    trainer, normalizer = _settings(model, _TRAINER), _settings(model, _NORMALIZER)
    kind = trainer.get(_MODEL_TYPE, _UNIGRAM)
    if kind not in (_UNIGRAM, _BYTE_PAIR):
        raise ValueError("the model is neither a unigram nor a byte-pair model")
    marks_spaces = normalizer.get(_SPACE_FIRST, 1) and normalizer.get(_MARK_SPACES, 1) and not trainer.get(_SPACE_LAST, 0)
    if normalizer.get(_CHARACTER_MAP) or normalizer.get(_DROP_SPACES, 1) or not marks_spaces:
        raise ValueError("the model's normalizer changes texts")
    if any(dict(_fields(value)).get(_PIECE_TYPE) in (_USER_DEFINED, _UNUSED) for field, value in _fields(model) if field == _PIECE):
        raise ValueError("the model has user-defined or unused pieces")
    return kind == _UNIGRAM


def read_vocabulary(model_file: str) -> Vocabulary:
    """The pieces of a SentencePiece model, unigram or byte-pair, with byte fallback.

    Raises ``ValueError`` for models that :func:`is_unigram` refuses, and for one whose
    pieces cross a word's end or that has no byte pieces, since words could then not be
    encoded one by one.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids, scores, byte_ids, decoded = {}, {}, [0] * 256, []
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            decoded.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i):
            decoded.append(b"")
        else:
            ids[piece], scores[piece] = i, model.get_score(i)
            decoded.append(piece.replace(SPACE, " ").encode())
    serialized = model.serialized_model_proto()
    unigram = is_unigram(serialized)
    if not all(byte_ids) or any("\n" in p or re.search(f"[^{SPACE}]{SPACE}", p) for p in ids):
        raise ValueError(f"{model_file} lacks byte fallback or has pieces that cross a word's end")
    return Vocabulary(blake2b(serialized).hexdigest(), ids, scores, byte_ids, decoded, unigram)


def default_model() -> str:
    """The SentencePiece model in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def merge(text: str, scores: dict[str, float]) -> list[str]:
    """Pieces of ``text`` by merging the best-scored neighbours, leftmost first, until none fit."""
    parts, none = list(text), float("-inf")
    gains = [scores.get(x + y, none) for x, y in zip(parts, parts[1:])]
    while gains and (best := max(gains)) > none:
        at = gains.index(best)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
        del gains[at]
        for i in range(max(0, at - 1), min(at + 1, len(gains))):
            gains[i] = scores.get(parts[i] + parts[i + 1], none)
    return parts


def _pair_cells(codes: np.ndarray) -> np.ndarray:
    """A cell of the table of neighbours for each letter and the one after it."""
    return (codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA6B)) >> np.uint32(32 - NEIGHBOUR_BITS)


def neighbours(pieces: Iterable[str]) -> np.ndarray:
    """The cells of all letters that stand side by side in a piece.

    Different pairs of letters may share a cell, so a few that no piece holds count as neighbours, too.
    """
    table = np.zeros(1 << NEIGHBOUR_BITS, dtype=bool)
    for piece in pieces:
        table[_pair_cells(code_points(piece))] = True
    return table


class Encoder:
    """Encodes slices of texts; remembers words, piece pairs and endings up to a fixed number."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.beginnings = {p[:n] for p in vocabulary.ids for n in range(1, len(p) + 1)}
        self.neighbours = neighbours(vocabulary.ids)
        self.pairs: dict[tuple[str, str], bool] = {}
        self.endings: dict[str, tuple[str, tuple[str, ...]]] = {}
        self.unknown = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self._forget_words()

    def _forget_words(self) -> None:
        self.index: dict[int, int] = {}
        self.flat, self.ends = array("i"), array("q", [0])

    def _may_follow(self, pair: tuple[str, str]) -> bool:
        """Whether merging leaves two pieces side by side as they are; remembered in ``pairs``."""
        if len(self.pairs) >= MEMORY_ENTRIES:
            self.pairs.clear()
        known = self.pairs[pair] = merge("".join(pair), self.vocabulary.scores) == [*pair]
        return known

    def _ending(self, text: str) -> tuple[str, tuple[str, ...]]:
        """The longest beginning of a piece at the end of ``text``, and the pieces there, longest first; remembered in ``endings``."""
        if len(self.endings) >= MEMORY_ENTRIES:
            self.endings.clear()
        start = next((i for i in range(len(text)) if text[i:] in self.beginnings), len(text))
        pieces = tuple(text[i:] for i in range(start, len(text)) if text[i:] in self.vocabulary.ids)
        known = self.endings[text] = text[start:], pieces
        return known

    def _merged_pieces(self, word: str, known: int, last: list[str], begun: list[str], best: list[float]) -> None:
        """Fill the states of the prefixes longer than ``known`` as a byte-pair model merges them."""
        endings, pairs, going_on = self.endings, self.pairs, begun[-1]
        for end, letter in enumerate(word[known:], known + 1):
            text = going_on + letter
            going_on, pieces = endings.get(text) or self._ending(text)
            state = letter
            for piece in pieces:
                start = end - len(piece)
                if start == 0 or start == end - 1:
                    state = piece
                    break
                pair = (last[start], piece)
                fits = pairs.get(pair)
                if fits or (fits is None and self._may_follow(pair)):
                    state = piece
                    break
            last.append(state)
            begun.append(going_on)

    def _best_pieces(self, word: str, known: int, last: list[str], begun: list[str], best: list[float]) -> None:
        """Fill the states of the prefixes longer than ``known`` with their highest sums of scores.

        Of equal sums the one with the longest last piece counts.
        """
        endings, scores, going_on = self.endings, self.vocabulary.scores, begun[-1]
        for end, letter in enumerate(word[known:], known + 1):
            text = going_on + letter
            going_on, pieces = endings.get(text) or self._ending(text)
            state, top = letter, float("-inf")
            for piece in pieces:
                total = best[end - len(piece)] + scores[piece]
                if total > top:
                    state, top = piece, total
            if letter not in scores and best[end - 1] + self.unknown > top:
                state, top = letter, best[end - 1] + self.unknown
            last.append(state)
            best.append(top)
            begun.append(going_on)

    def _learn(self, words: dict[str, int]) -> None:
        """Encode new words, given with their hashes, in sorted order, keeping the states of the prefix shared with the one before."""
        ids, byte_ids = self.vocabulary.ids, self.vocabulary.byte_ids
        fill = self._best_pieces if self.vocabulary.unigram else self._merged_pieces
        # for each prefix: its last piece, the longest beginning of a piece at its end, and its score
        last, begun, best, before = [""], [""], [0.0], ""
        for word in sorted(words):
            shared, limit = 0, min(len(word), len(before))
            while shared < limit and word[shared] == before[shared]:
                shared += 1
            del last[shared + 1 :], begun[shared + 1 :], best[shared + 1 :]
            fill(word, shared, last, begun, best)
            before, end, found = word, len(word), []
            while end:
                piece = last[end]
                one = ids.get(piece)
                found.extend([one] if one is not None else [byte_ids[b] for b in reversed(piece.encode())])
                end -= len(piece)
            self.index[words[word]] = len(self.index)
            self.flat.extend(reversed(found))
            self.ends.append(len(self.flat))

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Ids of each text; null for a null text and none for an empty one."""
        joined = "".join([SPACE + t.replace(" ", SPACE) for t in texts if t])
        codes = code_points(joined)
        text_ends = np.cumsum([len(t) + 1 if t else 0 for t in texts])
        cut = np.ones(len(codes) + 1, dtype=bool)
        cut[1:-1] = ~self.neighbours[_pair_cells(codes)]
        cut[text_ends] = True
        bounds = np.flatnonzero(cut) if len(codes) else np.zeros(1, dtype=np.int64)
        hashes, first, word = np.unique(hash_spans(codes, bounds[:-1], bounds[1:]), return_index=True, return_inverse=True)
        if len(self.index) >= MEMORY_ENTRIES:
            self._forget_words()
        keys = hashes.tolist()
        self._learn({joined[bounds[i] : bounds[i + 1]]: k for k, i in zip(keys, first) if k not in self.index})
        codes = np.array([self.index[k] for k in keys], dtype=np.int64)[word]
        ends, flat = np.array(self.ends), np.array(self.flat)
        lengths = ends[codes + 1] - ends[codes]
        done = np.concatenate([[0], np.cumsum(lengths)])
        ids = flat[np.arange(done[-1]) + np.repeat(ends[codes] - done[:-1], lengths)]
        offsets = done[np.searchsorted(bounds, np.concatenate([[0], text_ends]))]
        nulls = pa.array([t is None for t in texts])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids), mask=nulls)


#: Encoders of this Python process; the tasks that it runs one after another share their words.
_encoders: dict[str, Encoder] = {}


def decode(ids: list[int] | np.ndarray, vocabulary: Vocabulary) -> str:
    """The text of ``ids``; bytes that are not UTF-8 become replacement characters."""
    pieces = vocabulary.decoded
    return b"".join([pieces[i] for i in ids]).decode("utf-8", "replace").removeprefix(" ")


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, keep: list[str], ids_col: str = "token_ids") -> DataFrame:
    """The columns ``keep`` of ``docs`` and the piece ids of each whole text."""

    def compute(texts: list[str | None]) -> list[pa.Array]:
        if vocabulary.name not in _encoders:
            _encoders[vocabulary.name] = Encoder(vocabulary)
        return [_encoders[vocabulary.name].encode(texts)]

    return add_text_columns(docs, [StructField(ids_col, ArrayType(IntegerType()))], compute, keep)


def decode_texts(rows: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """``rows`` with the text that the ids in ``ids_col`` stand for; null for null."""
    schema = StructType([*[f for f in rows.schema if f.name != text_col], StructField(text_col, StringType())])
    names = schema.names[:-1]

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = part.column(part.schema.get_field_index(ids_col))
                texts = [None if x is None else decode(x.tolist(), vocabulary) for x in ids.to_numpy(zero_copy_only=False)]
                old = [part.column(part.schema.get_field_index(c)) for c in names]
                yield pa.RecordBatch.from_arrays([*old, pa.array(texts, pa.string())], names=schema.names)

    return rows.select(*[f"`{c}`" for c in names]).mapInArrow(run, schema)
