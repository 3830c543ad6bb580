"""Quality classifier: a Bradley-Terry ranking of documents by surface features.

Each pair of a good and a bad training document is a preference. The model gives a
document the worth ``w . features`` and fits ``w`` by logistic loss on the feature
differences of the pairs, in which every labelled document takes part. A quantile of
all training worths, taken at the share of bad documents, becomes the threshold, and worths map to scores in 0 to 1 so that
this threshold lies at :data:`KEEP_SCORE`.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from dumpling.llm.storage import saved
from dumpling.llm.texts import add_text_columns, code_points, find_words, ngrams
from dumpling.operators.ordering import with_positions

KEEP_SCORE = 0.7
#: Pairs in which each training document of the more frequent kind takes part.
MEETINGS = 8
#: The threshold's rank among the training worths is off by at most one in so many.
QUANTILE_ACCURACY = 100_000
#: Rates are taken over this many characters more, so that one symbol does not decide about a short text.
SHORT_TEXT_CHARS = 40
FEATURES = 16


@cache
def _kinds() -> np.ndarray:
    """Kind of each code point: 0 lower-case letter, 1 capital, 2 digit, 3 space, 4 line end,
    5 sentence mark, 6 exclamation or question mark, 7 other symbol."""
    kinds = np.full(0x110000, 7, dtype=np.uint8)
    for c in map(chr, range(0x110000)):
        if c.isalpha():
            kinds[ord(c)] = 1 if c.isupper() else 0
        elif c.isdigit():
            kinds[ord(c)] = 2
        elif c.isspace():
            kinds[ord(c)] = 4 if c == "\n" else 3
    for marks, kind in ((".,;:'\"-()", 5), ("!?", 6)):
        kinds[code_points(marks)] = kind
    return kinds


def features(texts: list[str | None]) -> np.ndarray:
    """One row of surface features for each text; all zeros for a text without words."""
    words = find_words(texts)
    pairs, _, pair_offsets = ngrams(words.hashes, words.offsets, 2)
    lengths = (words.ends - words.starts).astype(np.float64)
    kinds = _kinds()[words.codes]
    out, at = [], 0
    for i, text in enumerate(texts):
        a, b = words.offsets[i : i + 2]
        n, size = b - a, len(text or "")
        counts = np.bincount(kinds[at : at + size], minlength=8)
        at += size + 1
        if not n:
            out.append(np.zeros(FEATURES))
            continue
        own = words.hashes[a:b]
        seen = np.unique(pairs[pair_offsets[i] : pair_offsets[i + 1]])
        rates = counts / (size + SHORT_TEXT_CHARS)
        out.append(
            np.array(
                [
                    *np.sqrt(rates[[1, 2, 4, 5, 6, 7]]),
                    rates[0],
                    rates[3],
                    np.sqrt((own[1:] == own[:-1]).sum() / n),
                    len(seen) / max(1, n - 1),
                    (lengths[a:b] <= 3).mean(),
                    lengths[a:b].mean() / 10,
                    lengths[a:b].std() / 10,
                    np.log1p(n) / 10,
                    rates[7] > 0.02,
                    rates[1] > 0.2,
                ]
            )
        )
    return np.array(out).reshape(len(texts), FEATURES)


class QualityModel(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def worth(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -6, 6) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        shift = np.log(KEEP_SCORE / (1 - KEEP_SCORE))
        return 1 / (1 + np.exp(-np.clip(self.worth(x) - self.threshold + shift, -500, 500)))


def _labelled_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``label, features, place`` of every labelled text; ``place`` looks random but depends only on the row.

    Rows with a null id, text or label are left out; an id whose label rows disagree counts
    once for each label. Only the features are shuffled, not the texts.
    """
    marked = labels.select("doc_id", F.col("quality").cast("int").alias("label")).where("doc_id is not null and label in (0, 1)").distinct()
    rows = add_text_columns(
        docs.where("text is not null"),
        [StructField("features", ArrayType(DoubleType()))],
        lambda texts: [features(texts).tolist()],
        keep=["doc_id"],
    )
    return saved(rows.join(marked, "doc_id").select("label", "features", F.xxhash64("doc_id", "features").alias("place")), "quality-features")


def preferences(good: DataFrame, bad: DataFrame) -> DataFrame:
    """Pairs of a good and a bad row: ``better, worse``, the features of both.

    Every row of the larger side meets :data:`MEETINGS` rows of the other one, which are dealt
    evenly: no row is left out, and the pairs grow with the rows and not with their square.
    """
    n_good, n_bad = good.count(), bad.count()
    many, few, n_few, names = (good, bad, n_bad, ["better", "worse"]) if n_good >= n_bad else (bad, good, n_good, ["worse", "better"])
    steps = F.explode(F.sequence(F.lit(0), F.lit(MEETINGS - 1))).alias("step")
    dealt = with_positions(many.select("features", "place"), "place", "features").select(F.col("features").alias(names[0]), "pos", steps)
    other = with_positions(few.select("features", "place"), "place", "features").select(F.col("features").alias(names[1]), (F.col("pos") - 1).alias("met"))
    met = (F.col("pos") + F.col("step") * max(1, n_few // MEETINGS)) % max(1, n_few)
    return dealt.withColumn("met", met).join(other, "met").select("better", "worse")


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn the ranking from ``labels.quality`` of all labelled ``docs``.

    Without texts of both kinds there are no preferences: every text then gets the threshold score.
    """
    rows = _labelled_features(docs, labels)
    each = [F.col("features")[i] for i in range(FEATURES)]
    n, n_bad, *moments = rows.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 0), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    if n_bad in (0, n):
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), 0.0)
    mean, scale = np.array(moments[:FEATURES]), np.array(moments[FEATURES:]) + 1e-3

    centre, width = (F.array(*map(F.lit, x.tolist())) for x in (mean, scale))
    scaled = F.zip_with(F.zip_with("features", centre, lambda x, m: x - m), width, lambda x, s: F.greatest(F.lit(-6.0), F.least(F.lit(6.0), x / s)))
    rows = rows.withColumn("features", scaled)
    pairs = preferences(rows.where("label = 1"), rows.where("label = 0"))
    # half of the pairs are turned round, since the regression expects both outcomes
    won = F.pmod(F.xxhash64("better", "worse"), F.lit(2)).cast("double")
    difference = F.zip_with("better", "worse", lambda x, y: x - y)
    outcomes = pairs.select(won.alias("label"), difference.alias("difference")).select(
        "label", array_to_vector(F.transform("difference", lambda x: x * (2 * F.col("label") - 1))).alias("features")
    )
    fitted = LogisticRegression(fitIntercept=False, standardization=False, regParam=1e-4, maxIter=50, tol=1e-4).fit(outcomes)
    weights = fitted.coefficients.toArray()

    worth = F.aggregate(F.zip_with("features", F.array(*map(F.lit, weights.tolist())), lambda x, w: x * w), F.lit(0.0), lambda total, x: total + x)
    threshold = rows.agg(F.percentile_approx(worth, n_bad / n, QUANTILE_ACCURACY)).first()[0]
    return QualityModel(mean, scale, weights, threshold)


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str], score_col: str = "score") -> DataFrame:
    """The columns ``keep`` of ``docs`` and a score from 0 to 1 of the whole text; higher is better.

    Null and empty texts and texts without words get the score of all-zero features.
    """
    return add_text_columns(
        docs, [StructField(score_col, DoubleType())], lambda texts: [model.score(features(texts))], keep
    )
