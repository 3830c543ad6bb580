"""Similarity join of documents on the Jaccard similarity of their word n-grams.

1. Every text becomes the set of its word n-grams. Texts with equal sets are copies
   and continue as one.
2. MinHash signatures are cut into bands; sets that share a band are candidates.
   The number of bands follows from the recall wanted at the threshold.
3. Candidates that hang together are brought into blocks of bounded size, where
   every pair is verified on the full n-gram sets. Only sums per set leave a block,
   so a large group of near copies never becomes a table of all its pairs.
4. Documents connected by verified links form a class.
"""

from __future__ import annotations

from hashlib import blake2b
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from dumpling.llm.components import components
from dumpling.llm.storage import saved
from dumpling.llm.texts import add_text_columns, find_words, mix, ngrams

NGRAM_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MAX_HASHES = 96
#: Most n-grams and texts in one block of candidates; a task holds two blocks.
BLOCK_NGRAMS, BLOCK_TEXTS = 1_500_000, 1_500
#: Tasks over which the members of one large group of candidates are spread.
GROUP_TASKS = 64
_COLUMNS_AT_ONCE = 4_096


def band_shape(similarity: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the most selective shape that finds pairs at ``similarity`` with ``recall``."""
    best = (max_hashes, 1)
    for rows in range(1, max_hashes + 1):
        chance = similarity**rows
        bands = ceil(log(1 - recall) / log(1 - chance)) if chance < 1 else 1
        if bands * rows <= max_hashes:
            best = (bands, rows)
    return best


def ngram_sets(texts: list[str | None], n: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text. A text of fewer words is a single n-gram."""
    words = find_words(texts)
    grams, _, offsets = ngrams(words.hashes, words.offsets, n)
    sets = []
    for i in range(len(texts)):
        own = grams[offsets[i] : offsets[i + 1]]
        short = words.hashes[words.offsets[i] : words.offsets[i + 1]]
        if not len(own) and len(short):
            own = short[:1].copy()
            for h in short[1:]:
                own = mix(own) + h
        sets.append(np.unique(own))
    return sets


def set_id(grams: np.ndarray) -> bytes | None:
    return blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None


def band_keys(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key for each band of the set's MinHash signature."""
    seeds = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64))
    factor, shift = seeds[::2] | np.uint64(1), seeds[1::2]
    least = np.full(bands * rows, np.iinfo(np.uint64).max)
    for at in range(0, len(grams), 4_096):
        least = np.minimum(least, (grams[at : at + 4_096, None] * factor + shift).min(0))
    keys = np.arange(bands, dtype=np.uint64)
    for row in least.reshape(bands, rows).T:
        keys = mix(keys) + row
    return keys.view(np.int64)


def _sketch(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    def compute(texts: list[str | None]) -> list[list]:
        sets = ngram_sets(texts, n)
        keys = [band_keys(s, bands, rows).tolist() if len(s) else None for s in sets]
        return [[set_id(s) for s in sets], [len(s) for s in sets], keys]

    fields = [
        StructField("set_id", BinaryType()),
        StructField("n_grams", LongType()),
        StructField("bands", ArrayType(LongType())),
    ]
    return add_text_columns(docs, fields, compute, keep=["doc_id"])


def _shared_columns(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
    """Row and column of each n-gram that several of ``sets`` hold, and the number of columns."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    keep = shared[column]
    return row[keep], (np.cumsum(shared) - 1)[column[keep]], int(shared.sum())


def linked(sets: list[np.ndarray], similarity: float, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which pairs of the rows ``left`` and ``right`` have at least ``similarity``: a matrix of booleans."""
    row, column, width = _shared_columns(sets)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    for at in range(0, width, _COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [at, at + _COLUMNS_AT_ONCE])
        part = np.zeros((len(sets), min(_COLUMNS_AT_ONCE, width - at)), dtype=np.float32)
        part[row[a:b], column[a:b] - at] = 1
        common += part[left] @ part[right].T
    size = np.array([len(s) for s in sets], dtype=np.float64)
    return common >= similarity * (size[left][:, None] + size[right][None] - common) - 1e-6


def _verify(similarity: float, n: int):
    """Links and local class of each set in a pair of blocks."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("set_id")
        ids = table.column("set_id").to_pylist()
        sets = ngram_sets(table.column("text").to_pylist(), n)
        # an id that several texts share brings rows of other sets, and copies bring a set twice
        seen: set[bytes] = set()
        use = []
        for i, grams in enumerate(sets):
            if ids[i] not in seen and set_id(grams) == ids[i]:
                seen.add(ids[i])
                use.append(i)
        sets, ids = [sets[i] for i in use], [ids[i] for i in use]
        copies = table.column("copies").to_numpy()[use].astype(np.float64)
        block, low, high = (table.column(c).to_numpy()[use] for c in ("block", "low", "high"))
        id_type = table.schema.field("doc_id").type
        schema = pa.schema(
            [("set_id", pa.binary()), ("first_id", id_type), ("root", pa.binary()), ("root_first_id", id_type), ("links", pa.int64())]
        )
        if not use:
            return schema.empty_table()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        pairs = linked(sets, similarity, left, right)
        if low[0] == high[0]:
            np.fill_diagonal(pairs, False)
        links = np.zeros(len(ids))
        links[left] += pairs @ copies[right]
        if low[0] != high[0]:
            links[right] += pairs.T @ copies[left]
        root, before = np.arange(len(ids)), None
        while before is None or (root != before).any():
            before = root.copy()
            if pairs.size:
                root[left] = np.minimum(root[left], np.where(pairs, root[right][None], len(ids)).min(1))
                root[right] = np.minimum(root[right], np.where(pairs, root[left][:, None], len(ids)).min(0))
        first = table.column("doc_id").take(pa.array(use))
        columns = [ids, first, [ids[i] for i in root], first.take(pa.array(root)), links.astype(np.int64)]
        return pa.table(columns, schema=schema)

    return run


def near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    n: int = NGRAM_WORDS,
    recall: float = RECALL,
) -> DataFrame:
    """``doc_id, class_id, n_links`` for each row of ``docs`` (``doc_id, text``) that has an id.

    ``n_links`` counts the other rows whose n-gram sets have at least ``similarity``
    with the row's, copies included. ``class_id`` is the least id among all rows
    connected by such links. Texts without words, null ones too, have no links and
    are their own class. Rows with a null id are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sketch = saved(_sketch(docs, n, *band_shape(similarity, recall)), "ngram-sketch")
    sets = saved(
        sketch.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("n_grams").alias("n_grams"), F.first("bands").alias("bands")),
        "ngram-sets",
    )
    banded = sets.select("set_id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("set_id").alias("b"), F.max("set_id").alias("last")).where("b <> last")
    candidates = components(banded.join(buckets, "band").select(F.col("set_id").alias("a"), "b"))
    groups = candidates.withColumnRenamed("node", "set_id").join(sets.drop("bands"), "set_id")
    blocks = groups.groupBy("root").agg(
        F.greatest(F.ceil(F.sum("n_grams") / BLOCK_NGRAMS), F.ceil(F.count("*") / BLOCK_TEXTS)).cast("int").alias("blocks")
    )
    # most groups fit in one block; the few larger ones meet their members in many tasks
    large = blocks.where("blocks > 1").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(GROUP_TASKS - 1))))
    place = F.xxhash64("set_id")
    members = (
        groups.withColumn("part", F.pmod(F.shiftright(place, 32), F.lit(GROUP_TASKS)).cast("int"))
        .join(large, ["root", "part"], "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(place, F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("root", "set_id", "copies", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), F.col("first_id").alias("doc_id"))
    )
    verified = saved(
        docs.join(members, "doc_id")
        .groupBy("root", "low", "high")
        .applyInArrow(_verify(similarity, n), f"set_id binary, first_id {id_type}, root binary, root_first_id {id_type}, links long"),
        "ngram-links",
    )
    # nodes begin with their document's id, so the least node of a class names the class
    classes = components(
        verified.select(F.struct("first_id", "set_id").alias("a"), F.struct(F.col("root_first_id").alias("first_id"), F.col("root").alias("set_id")).alias("b"))
    ).select("node.set_id", F.col("root.first_id").alias("class_id"))
    links = verified.groupBy("set_id").agg(F.sum("links").alias("links"))
    judged = (
        sets.select("set_id", "first_id", "copies")
        .join(classes, "set_id", "left")
        .join(links, "set_id", "left")
    )
    judged = judged.select("set_id", F.coalesce("class_id", "first_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketch.select("doc_id", "set_id").join(judged, "set_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
