"""Toxicity classifier: gradient-boosted trees over dense features of a text.

The features are densities of a lexicon of abusive words, how close they stand to
second-person pronouns, and rates of capitals, punctuation and obfuscated words.
The lexicon is learned from all labelled texts. For training, each half of them
gets the features of a lexicon learned from the other half, and a third of
the rows is kept from the trees for the isotonic calibration, so no step sees rows
that an earlier one was fitted to.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from dumpling.llm.labels import labelled_texts
from dumpling.llm.storage import saved
from dumpling.llm.texts import Words, add_text_columns, find_words, free_name, mix, prefix_hashes, slices, word_hash
from dumpling.session import partitions_for

#: Words count in full and by their first letters, so that inflected forms are caught.
STEM_LETTERS = 5
#: An entry stands after this many different words in toxic texts, and this many times as often as in clean ones.
LEXICON_SUPPORT, LEXICON_RATIO = 8, 12
#: One in so many preceding words decides first which keys clean texts rule out; a power of two.
SCREENED_SHARE = 16
#: Training rows in a partition while the trees grow.
TRAINING_ROWS = 50_000
#: Words between an abusive word and a pronoun that still count as near.
NEAR_WORDS = 5
#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos "
    "tú ti tuyo vosotros usted ustedes"
).split()
FEATURES = 11


def _entries(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Lexicon keys of each word: the word itself and its stem."""
    return words.hashes, mix(prefix_hashes(words, STEM_LETTERS) + np.uint64(STEM_LETTERS))


def _contexts(texts: DataFrame, name: str, keys: np.ndarray | None = None, share: int = 1) -> DataFrame:
    """How many different words stand before each lexicon key: ``key`` and ``name`` with 1, 2 and 3 added.

    These are the numbers in the texts of half 1, in those of half 2 and in all. With ``keys``, a sorted
    array, others are left out. With ``share``, a power of two, only one in so many preceding words counts.
    """

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, slice_texts in slices(batch, "text"):
                words = find_words(slice_texts)
                half = np.repeat(part.column("half").to_numpy(), np.diff(words.offsets))
                before = np.zeros_like(words.hashes)
                before[1:] = words.hashes[:-1]
                before[words.offsets[:-1][np.diff(words.offsets) > 0]] = 0
                counted = (before & np.uint64(share - 1)) == 0
                for key in _entries(words):
                    at = np.flatnonzero(counted if keys is None else counted & _contains(keys, key))
                    at = at[np.unique(mix(key[at]) + mix(before[at] + half[at].astype(np.uint64)), return_index=True)[1]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key[at].view(np.int64)), pa.array(before[at].view(np.int64)), pa.array(half[at])], names=["key", "before", "half"]
                    )

    pairs = texts.select("text", "half").mapInArrow(contexts, "key long, before long, half int").groupBy("key", "before").agg(F.bit_or("half").alias("halves"))
    return pairs.groupBy("key").agg(*[F.count_if(F.col("halves").bitwiseAND(h) != 0).alias(f"{name}{h}") for h in (1, 2, 3)])


def learn_lexicons(texts: DataFrame) -> list[np.ndarray]:
    """Keys of words and stems typical of toxic texts, from rows ``text, label, half``; sorted.

    The first lexicon is that of half 1, the second that of half 2, and the third that of all texts.
    Support is the number of different preceding words, not of texts, so a text
    that was copied many times does not put its whole vocabulary into the lexicon.

    Most keys are ruled out by a part of the words before them in clean texts: if these are too
    many already, so are all. Only for the others are all clean contexts compared.
    """

    def typical(half: int):
        toxic, clean = F.col(f"toxic{half}"), F.coalesce(f"clean{half}", F.lit(0))
        return (toxic >= LEXICON_SUPPORT) & (toxic >= LEXICON_RATIO * clean)

    toxic = _contexts(texts.where("label = 1"), "toxic").where(F.col("toxic3") >= LEXICON_SUPPORT)
    clean = texts.where("label = 0")
    likely = toxic.join(_contexts(clean, "clean", share=SCREENED_SHARE), "key", "left").where(typical(1) | typical(2) | typical(3))
    likely = saved(likely.select("key", "toxic1", "toxic2", "toxic3"), "toxicity-words", free_shuffles=True)
    keys = _sorted_keys([r["key"] for r in likely.select("key").collect()])
    found = likely.join(_contexts(clean, "clean", keys), "key", "left").select("key", *[typical(h).alias(f"in{h}") for h in (1, 2, 3)]).collect()
    return [_sorted_keys([r["key"] for r in found if r[f"in{h}"]]) for h in (1, 2, 3)]


def _sorted_keys(keys: list[int]) -> np.ndarray:
    return np.sort(np.array(keys, dtype=np.int64).view(np.uint64))


def _contains(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of ``values`` are in the sorted array ``keys``."""
    if not len(keys):
        return np.zeros(len(values), dtype=bool)
    return keys[np.minimum(np.searchsorted(keys, values), len(keys) - 1)] == values


def features(texts: list[str | None], lexicon: np.ndarray) -> np.ndarray:
    """One row of :data:`FEATURES` numbers for each text; zeros for a text without words."""
    words = find_words(texts)
    whole, stem = _entries(words)
    word_hit, stem_hit = _contains(lexicon, whole), _contains(lexicon, stem)
    hit = word_hit | stem_hit
    second = _contains(np.sort(np.array([word_hash(w) for w in SECOND_PERSON], dtype=np.uint64)), whole)
    # a word glued to the one before by a single symbol, as in "id*ot"
    glued = np.zeros(len(hit), dtype=bool)
    symbols = np.isin(words.codes[words.starts[1:] - 1], [ord(c) for c in "*@$#%!_.0"])
    glued[1:] = (words.starts[1:] == words.ends[:-1] + 1) & symbols
    out, at = np.zeros((len(texts), FEATURES)), 0
    for i, text in enumerate(texts):
        a, b = words.offsets[i : i + 2]
        n, size = int(b - a), len(text or "")
        codes = words.codes[at : at + size]
        at += size + 1
        if not n:
            continue
        hits, persons = np.flatnonzero(hit[a:b]), np.flatnonzero(second[a:b])
        near = np.searchsorted(persons, hits + NEAR_WORDS, "right") > np.searchsorted(persons, hits - NEAR_WORDS)
        symbol = (codes < 128) & ~(((codes | 32) >= 97) & ((codes | 32) <= 122)) & (codes > 32)
        out[i] = (
            len(hits) / n,
            len(hits),
            word_hit[a:b].sum() / n,
            stem_hit[a:b].sum() / n,
            near.sum() / n,
            len(persons) / n,
            ((codes >= 65) & (codes <= 90)).sum() / size,
            (codes == 33).sum() / size,
            symbol.sum() / size,
            glued[a:b].sum() / n,
            np.log1p(n),
        )
    return out


class ToxicityModel(NamedTuple):
    lexicon: np.ndarray
    trees: GBTClassificationModel | None
    #: Raw tree probabilities and the calibrated ones at these points, both ascending.
    raw: list[float]
    calibrated: list[float]


def _with_features(rows: DataFrame, lexicon: np.ndarray, keep: list[str], name: str) -> DataFrame:
    field = StructField(name, ArrayType(DoubleType(), containsNull=False))
    made = add_text_columns(rows, [field], lambda texts: [features(texts, lexicon).tolist()], keep)
    return made.withColumn(name, array_to_vector(name))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels.toxic`` of all labelled ``docs``.

    Without labelled rows of both kinds the model scores every text 0.
    """
    total = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    half, third = (F.pmod(F.xxhash64("doc_id", F.lit(n)), F.lit(n)) for n in (2, 3))
    texts = saved(labelled_texts(docs, labels, "toxic").withColumn("half", (half + 1).cast("int")), "toxicity-texts", free_shuffles=True)
    *halves, lexicon = learn_lexicons(texts)
    field = StructField("features", ArrayType(DoubleType(), containsNull=False))
    made = []
    for own, known in zip((1, 2), reversed(halves)):
        rows = texts.where(F.col("half") == own)
        made.append(add_text_columns(rows, [field], lambda texts, known=known: [features(texts, known).tolist()], ["doc_id", "label"]))
    rows = saved(made[0].union(made[1]), "toxicity-features").withColumn("features", array_to_vector("features"))
    rows = rows.withColumn("part", F.when(third == 2, 2).otherwise(1))
    sizes = {(r["part"], r["label"]): r["count"] for r in rows.groupBy("part", "label").count().collect()}
    if any(not sizes.get((t, v)) for t in (1, 2) for v in (0, 1)):
        return ToxicityModel(lexicon, None, [], [])
    trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=15, maxDepth=4, stepSize=0.3, seed=7)
    partitions = max(2, partitions_for(sizes[1, 0] + sizes[1, 1], TRAINING_ROWS))
    training = rows.where("part = 1").repartition(partitions).cache()
    trees = trees.fit(training)
    training.unpersist()
    # weights restore the shares among the labels, from which those of the third may differ
    weight = F.when(F.col("label") == 1, total[1] / sizes[2, 1]).otherwise(total[0] / sizes[2, 0])
    judged = trees.transform(rows.where("part = 2")).select(
        vector_to_array("probability")[1].alias("raw"), F.col("label").cast("double").alias("label"), weight.alias("w")
    )
    steps = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="w").fit(judged)
    return ToxicityModel(lexicon, trees, [float(x) for x in steps.boundaries], [float(x) for x in steps.predictions])


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str], score_col: str = "score") -> DataFrame:
    """The columns ``keep`` of ``docs`` and the calibrated probability that the whole text is toxic.

    Null and empty texts are scored by all-zero features like other texts without a lexicon word.
    """
    if model.trees is None:
        return docs.select(*[f"`{c}`" for c in keep], F.lit(0.0).alias(score_col))
    names = [free_name(docs, f"_toxicity_{x}") for x in ("features", "raw", "probability", "prediction")]
    rows = _with_features(docs, model.lexicon, keep, names[0])
    trees = model.trees.copy()
    for param, name in zip(("featuresCol", "rawPredictionCol", "probabilityCol", "predictionCol"), names, strict=True):
        trees.set(trees.getParam(param), name)
    raw = vector_to_array(names[2])[1]
    return trees.transform(rows).select(*[f"`{c}`" for c in keep], _interpolate(raw, model).alias(score_col))


def _interpolate(raw, model: ToxicityModel):
    """The calibration curve at ``raw``: linear between its points and flat outside them."""
    points = list(zip(model.raw, model.calibrated, strict=True))
    curve = F.when(raw <= points[0][0], points[0][1])
    for (x0, y0), (x1, y1) in zip(points, points[1:]):
        slope = (y1 - y0) / (x1 - x0) if x1 > x0 else 0.0
        curve = curve.when(raw <= x1, y0 + (raw - x0) * slope)
    return curve.otherwise(points[-1][1])
