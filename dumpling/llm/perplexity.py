"""Language-model scores of documents by stupid backoff over the corpus's own counts.

The probability of a word after the words before it is the share of that n-gram among
the n-grams that begin alike. An n-gram that occurs only once has no evidence besides
the text being scored, so it backs off to the n-gram without its first word, times
:data:`BACKOFF`, and at last to the word's share of all words.

Texts are scored in blocks. A block asks once for each of its different n-grams, the
counts of all blocks are added up by ranges of n-grams, and each block gets the sums back
in the order in which it asked. So one number moves for each n-gram of a block, however
often it occurs there, and no ids or texts move with it.

:func:`ngram_gains` gives the same model as a table. Wherever an n-gram has a count, so
have the shorter ones at its end. The score of a word is therefore a sum: that of the word
alone, and for each longer n-gram with a count what it adds to the one below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import log10

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from dumpling.llm.storage import saved
from dumpling.llm.texts import find_words, mix, slices
from dumpling.session import partitions_for

BACKOFF = 0.4
#: Words in the longest n-gram.
LONGEST = 3
#: N-grams seen less often than this back off.
LEAST_COUNT = 2
#: Words and texts in a block, about.
BLOCK_WORDS = 1_000_000
#: N-grams of all blocks that are added up together, about.
RANGE_NGRAMS = 2_000_000
#: N-grams that occur more often meet their gain in several tasks, with about so many rows in each.
ROWS_TOGETHER = 100_000
#: Stands for each word before the first one of a text.
_START = np.uint64(0x9E3779B97F4A7C15)


def _chains(words: np.ndarray, lengths: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each length, the n-grams that end at the words of consecutive texts, and these without their last word."""
    starts = (np.cumsum(lengths) - lengths)[lengths > 0]
    grams, contexts, start = [words], [np.zeros_like(words)], _START
    for _ in range(1, LONGEST):
        context = np.roll(grams[-1], 1)
        context[starts] = start
        contexts.append(context)
        grams.append(mix(context) + words)
        start = mix(np.array([start]))[0] ^ _START
    return grams, contexts


def _ngrams(texts: list[str | None]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """The text of each word, and the n-grams and contexts of :func:`_chains`."""
    words = find_words(texts)
    lengths = np.diff(words.offsets)
    return np.repeat(np.arange(len(texts)), lengths), *_chains(words.hashes, lengths)


def ngram_counts(docs: DataFrame) -> DataFrame:
    """``gram, size, context, ending, n, followed`` for each n-gram of the texts.

    ``context`` is the n-gram without its last word and ``ending`` without its first;
    ``followed`` counts the occurrences before another word. The places before the
    first word of a text count as followed only.
    """
    names = ["gram", "size", "context", "ending", "n", "followed"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch, "text"):
                _, grams, contexts = _ngrams(texts)
                endings = [np.zeros_like(grams[0]), *grams]
                for i, own in enumerate(grams):
                    before = contexts[i + 1] if i + 1 < LONGEST else own[:0]
                    found, first, column = np.unique(np.concatenate([own, before]), return_index=True, return_inverse=True)
                    n = np.bincount(column[: len(own)], minlength=len(found))
                    followed = np.bincount(column[len(own) :], minlength=len(found))
                    at = np.where(n > 0, first, 0)
                    parts = [np.where(n > 0, x[at], 0).astype(np.uint64) for x in (contexts[i], endings[i])] if len(own) else [found, found]
                    columns = [found.view(np.int64), np.full(len(found), i + 1), *[x.view(np.int64) for x in parts], n, followed]
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=names)

    counted = docs.select("text").mapInArrow(run, ", ".join(f"{x} long" for x in names))
    return counted.groupBy("gram").agg(*[F.first(x).alias(x) for x in names[1:4]], *[F.sum(x).alias(x) for x in names[4:]])


def ngram_gains(docs: DataFrame) -> DataFrame:
    """``gram, size, n, gain``: what each word and each longer n-gram with a count adds to a text's score."""
    counts = saved(ngram_counts(docs).where((F.col("size") == 1) | (F.col("n") >= LEAST_COUNT) | (F.col("followed") >= LEAST_COUNT)), "ngram-counts")
    words = counts.where("size = 1 and n > 0")
    total = words.agg(F.sum("n")).first()[0] or 0
    backed_off = (F.lit(LONGEST) - F.col("size")) * log10(BACKOFF)
    begun = counts.select(F.col("gram").alias("context"), F.col("followed").alias("begun"))
    longer = counts.where((F.col("size") > 1) & (F.col("n") >= LEAST_COUNT)).join(begun, "context")
    scored = saved(
        words.withColumn("begun", F.lit(total))
        .unionByName(longer.select(*words.columns, "begun"))
        .select("gram", "size", "ending", "n", (F.log10(F.col("n") / F.col("begun")) + backed_off).alias("score")),
        "ngram-scores",
    )
    below = scored.where(F.col("size") < LONGEST).select(F.col("gram").alias("ending"), F.col("score").alias("below"))
    gained = scored.where("size > 1").join(below, "ending").select("gram", "size", "n", (F.col("score") - F.col("below")).alias("gain"))
    return scored.where("size = 1").select("gram", "size", "n", F.col("score").alias("gain")).union(gained)


def text_ngrams(docs: DataFrame) -> DataFrame:
    """``doc_id, gram, times``: the n-grams of each text, equal ones once."""
    kind = docs.schema["doc_id"].dataType
    schema = pa.schema([("doc_id", to_arrow_type(kind)), ("gram", pa.int64()), ("times", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                text, grams, _ = _ngrams(texts)
                for own in grams:
                    order = np.argsort(own, kind="stable")
                    new = np.ones(len(order), dtype=bool)
                    new[1:] = (np.diff(own[order]) != 0) | (np.diff(text[order]) != 0)
                    first = np.flatnonzero(new)
                    kept, times = order[first], np.diff(np.append(first, len(order)))
                    ids = part.column("doc_id").take(pa.array(text[kept]))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(own[kept].view(np.int64)), pa.array(times, pa.int32())], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind.simpleString()}, gram long, times int")


def spread(grams: DataFrame, gains: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables with ``salt``, which deals the rows of a frequent n-gram to several copies of its gain."""
    copies = F.ceil(F.col("n") / ROWS_TOGETHER).cast("int")
    frequent = gains.where(F.col("n") > ROWS_TOGETHER).select("gram", copies.alias("copies"))
    salt = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("copies")).cast("int"), F.lit(0))
    return (
        grams.join(F.broadcast(frequent), "gram", "left").withColumn("salt", salt).drop("copies"),
        gains.withColumn("salt", F.explode(F.sequence(F.lit(0), copies - 1))),
    )


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, those of equal place value together."""
    places = np.ascontiguousarray(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(places, codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    places = pa.decompress(data[8:], decompressed_size=8 * n, codec="zstd")
    return np.ascontiguousarray(np.frombuffer(places, np.uint8).reshape(8, n).T).view(np.int64).ravel()


def _packed_hashes(ascending: np.ndarray) -> bytes:
    """Ascending hashes as compressed steps."""
    return _packed(np.diff(ascending, prepend=np.uint64(0)).view(np.int64))


def _unpacked_hashes(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data).view(np.uint64), dtype=np.uint64)


def text_blocks(docs: DataFrame) -> DataFrame:
    """The words of the texts in blocks: ``block, doc_ids, n_words, lengths, vocabulary, words``.

    ``lengths`` counts the words of each text; ``words`` are places in ``vocabulary``, the hashes of the block's words.
    """
    kind, block_words = docs.schema["doc_id"].dataType, BLOCK_WORDS
    id_type = to_arrow_type(kind)
    names = ["block", "doc_ids", "n_words", "lengths", "vocabulary", "words"]

    def block(number: int, parts: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids = pa.concat_arrays([x.cast(id_type) for x, _, _ in parts])
        lengths, hashes = (np.concatenate([p[i] for p in parts]) for i in (1, 2))
        vocabulary, words = np.unique(hashes, return_inverse=True)
        columns = [[(TaskContext.get().partitionId() << 32) + number], pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)]
        columns += [[len(words)], [_packed(lengths)], [_packed_hashes(vocabulary)], [_packed(words)]]
        return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, number = [], 0, 0
        for batch in batches:
            for part, texts in slices(batch, "text"):
                words = find_words(texts)
                parts.append((part.column("doc_id"), np.diff(words.offsets), words.hashes))
                size += len(texts) + len(words.hashes)
                if size >= block_words:
                    yield block(number, parts)
                    parts, size, number = [], 0, number + 1
        if parts:
            yield block(number, parts)

    schema = f"block long, doc_ids array<{kind.simpleString()}>, n_words long, lengths binary, vocabulary binary, words binary"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _read_block(rows: pa.RecordBatch | pa.Table, row: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of a block, and the number of words of each text."""
    lengths, vocabulary, words = (rows.column(x)[row].as_py() for x in ("lengths", "vocabulary", "words"))
    return _unpacked_hashes(vocabulary)[_unpacked(words)], _unpacked(lengths)


def _asked(words: np.ndarray, lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of ``size`` words that a block asks for: those that end at its words, and last the one before a text's first word."""
    grams, contexts = _chains(words, lengths)
    before_first = contexts[size][(np.cumsum(lengths) - lengths)[lengths > 0][:1]] if size < LONGEST else words[:0]
    return np.concatenate([grams[size - 1], before_first]), np.cumsum(lengths)[lengths > 0] - 1


def asked_ngrams(blocks: DataFrame, size: int, ranges: int) -> DataFrame:
    """Each block's different n-grams of ``size`` words, cut into ranges: ``block, range, grams, n, followed``.

    ``n`` and ``followed`` are counts within the block, as in :func:`ngram_counts`.
    """
    bounds = np.array([(i << 64) // ranges for i in range(1, ranges)], dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                asked, ends = _asked(*_read_block(batch, row), size)
                found, n = np.unique(asked, return_counts=True)
                followed = n - np.bincount(np.searchsorted(found, asked[ends]), minlength=len(found))
                if size < LONGEST and len(asked):
                    first = np.searchsorted(found, asked[-1])
                    n[first] -= 1
                    followed[first] += len(ends) - 1
                cuts = [0, *np.searchsorted(found, bounds), len(found)]
                parts = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
                columns = [[batch.column("block")[row].as_py()] * ranges, pa.array(range(ranges), pa.int32()), [_packed_hashes(found[p]) for p in parts]]
                columns += [[_packed(x[p]) for p in parts] for x in (n, followed)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["block", "range", "grams", "n", "followed"])

    return blocks.select("block", "lengths", "vocabulary", "words").mapInArrow(run, "block long, range int, grams binary, n binary, followed binary")


def corpus_counts(asked: DataFrame, size: int) -> DataFrame:
    """The counts of all blocks together for the n-grams that each one asked for, in the same order: ``block, size, range, n, followed``."""

    def add_up(rows: pa.Table) -> pa.Table:
        lists = [_unpacked_hashes(x) for x in rows.column("grams").to_pylist()]
        found, at = np.unique(np.concatenate(lists), return_inverse=True)
        cuts = np.cumsum([len(x) for x in lists])[:-1]
        sums = []
        for name in ("n", "followed"):
            counts = np.concatenate([_unpacked(x) for x in rows.column(name).to_pylist()])
            total = np.bincount(at, counts, len(found)).astype(np.int64)
            sums.append(pa.array([_packed(total[x]) for x in np.split(at, cuts)], pa.binary()))
        sizes = pa.array([size] * len(lists), pa.int32())
        return pa.table([rows.column("block"), sizes, rows.column("range"), *sums], names=["block", "size", "range", "n", "followed"])

    return asked.groupBy("range").applyInArrow(add_up, "block long, size int, range int, n binary, followed binary")


def score_blocks(blocks: DataFrame, counts: DataFrame, total: int) -> DataFrame:
    """``doc_id, n_words, log10_prob`` for each text of the blocks; ``total`` is the number of words of all texts."""
    kind = blocks.schema["doc_ids"].dataType.elementType

    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        words, lengths = _read_block(block, 0)
        starts = (np.cumsum(lengths) - lengths)[lengths > 0]
        answers = sorted(answers.select(["size", "range", "n", "followed"]).to_pylist(), key=lambda r: (r["size"], r["range"]))
        score, begun = np.zeros(len(words)), np.full(len(words), total)
        for size in range(1, LONGEST + 1):
            at = np.unique(_asked(words, lengths, size)[0], return_inverse=True)[1]
            n, followed = (np.concatenate([_unpacked(r[x]) for r in answers if r["size"] == size]) for x in ("n", "followed"))
            own = at[: len(words)]
            known = n[own] >= (LEAST_COUNT if size > 1 else 1)
            score[known] = np.log10(n[own][known] / begun[known]) + (LONGEST - size) * log10(BACKOFF)
            begun = np.roll(followed[own], 1)
            begun[starts] = followed[at[-1:]]
        text = np.repeat(np.arange(len(lengths)), lengths)
        columns = [block.column("doc_ids")[0].values, pa.array(lengths), pa.array(np.bincount(text, score, len(lengths)))]
        return pa.table(columns, names=["doc_id", "n_words", "log10_prob"])

    schema = f"doc_id {kind.simpleString()}, n_words long, log10_prob double"
    return blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(run, schema)


def score_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, log10_prob, mean_log10`` for each id in ``docs`` (``doc_id, text``).

    ``log10_prob`` is the sum over all words of the whole text and ``mean_log10`` the sum
    per word, null for texts without words, null texts too. Rows that share an id are
    scored as one text in several parts; rows with a null id are left out.
    """
    blocks = saved(text_blocks(docs.select("doc_id", "text").where("doc_id is not null")), "ngram-blocks")
    total = blocks.agg(F.sum("n_words")).first()[0] or 0
    ranges = partitions_for(total, RANGE_NGRAMS)
    # one length after the other, so that only the n-grams of one length lie on disk
    counts = [
        saved(corpus_counts(asked_ngrams(blocks, size, ranges), size), f"ngram-counts-{size}", free_shuffles=True) for size in range(1, LONGEST + 1)
    ]
    parts = score_blocks(blocks, reduce(DataFrame.union, counts), total)
    scored = parts.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("log10_prob").alias("log10_prob"))
    return scored.withColumn("mean_log10", F.when(F.col("n_words") > 0, F.col("log10_prob") / F.col("n_words")))
