"""Language identification with error-correcting output codes.

Every language gets a binary codeword. For each bit a logistic classifier over
hashed character n-grams learns to tell the languages with a 1 from those with a
0. A text goes to the codeword with the smallest loss, where each bit's loss is
weighted by how reliable its classifier was in training; a small lead over the
second codeword marks the answer as ambiguous.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, StringType, StructField

from dumpling.llm.labels import in_random_order
from dumpling.llm.texts import add_text_columns, code_points

TEXTS_PER_LANGUAGE = 1_500
#: Hash buckets for the character n-grams of one to three characters.
BUCKETS = 2_048
#: Up to this many languages the code has every way to split them in two.
EXHAUSTIVE_LANGUAGES = 6
UNDETERMINED = "und"
#: Scores below this are marked ambiguous.
CLEAR_SCORE = 0.6


def codewords(languages: int) -> np.ndarray:
    """One row of bits for each language; any two rows differ in about half of the bits.

    Few languages get the exhaustive code. More get random columns, as many as keep
    codewords far apart, drawn with a fixed seed.
    """
    if languages <= 1:
        return np.ones((languages, 1), dtype=bool)
    if languages <= EXHAUSTIVE_LANGUAGES:
        columns = [(1, *bits) for bits in product((0, 1), repeat=languages - 1) if not all(bits)]
        return np.array(columns, dtype=bool).T
    rng, width = np.random.default_rng(7), int(np.ceil(15 * np.log2(languages)))
    codes = [rng.random((languages, width)) < 0.5 for _ in range(50)]
    apart = [min((c[i] != c[j]).sum() for i in range(languages) for j in range(i)) for c in codes]
    return codes[int(np.argmax(apart))]


def profile(text: str | None) -> np.ndarray | None:
    """Square roots of the shares of hashed character n-grams; None for a text without a letter."""
    if not any(map(str.isalpha, text or "")):
        return None
    codes = code_points(" " + text.lower() + " ").copy()
    codes[(codes < 97) | ((codes > 122) & (codes < 128))] = 32
    codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
    grams, counts = codes * np.uint32(0x9E3779B1), np.zeros(BUCKETS)
    for n in (1, 2, 3):
        if n > 1:
            grams = (grams[:-1] ^ (grams[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + codes[n - 1 :]
        scrambled = (grams ^ (grams >> np.uint32(13))) * np.uint32(0xC2B2AE35)
        counts += np.bincount(scrambled >> np.uint32(21), minlength=BUCKETS)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


class LanguageModel(NamedTuple):
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bit_weight: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float], list[bool]]:
        """Language, score from 0 to 1 and whether the answer is ambiguous, for each text."""
        answers = []
        for text in texts:
            row = profile(text)
            if row is None or not self.languages:
                answers.append((UNDETERMINED, 0.0, True))
                continue
            margin = row @ self.weights[:-1] + self.weights[-1]
            loss = np.logaddexp(0, np.where(self.codes, -margin, margin)) @ self.bit_weight
            share = np.exp(loss.min() - loss)
            best, score = int(loss.argmin()), float(1 / share.sum())
            answers.append((self.languages[best], score, score < CLEAR_SCORE))
        return tuple(map(list, zip(*answers))) if answers else ([], [], [])


def fit_codes(x: np.ndarray, language: np.ndarray, steps: int = 400) -> LanguageModel:
    """Fit one logistic classifier for each bit to the profiles ``x`` and their languages."""
    names = sorted(set(language))
    codes = codewords(len(names))
    if not names:
        return LanguageModel([], codes, np.zeros((BUCKETS + 1, 1)), np.ones(1))
    target = codes[np.searchsorted(names, language)].astype(np.float32)
    x = np.concatenate([x, np.ones((len(x), 1), np.float32)], axis=1)
    weights = np.zeros((x.shape[1], codes.shape[1]), np.float32)
    velocity = np.zeros_like(weights)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        velocity = 0.9 * velocity + x.T @ (target - chance) / len(x) - 1e-5 * weights
        weights += 1.5 * velocity
    right = ((x @ weights > 0) == (target > 0)).mean(0)
    reliability = np.log((right + 0.01) / (1.01 - right)).clip(0.05)
    return LanguageModel(names, codes, weights, reliability / reliability.mean())


def fit_languages(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn the languages in ``docs.lang`` from at most ``per_language`` texts of each.

    Rows with a null language or a text without a letter teach nothing.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    names = [r["lang"] for r in known.select("lang").distinct().collect()]
    chosen = [
        known.where(F.col("lang") == name).select("doc_id", "lang").orderBy(*in_random_order("doc_id")).limit(per_language)
        for name in names
    ]
    if not chosen:
        return fit_codes(np.zeros((0, BUCKETS), np.float32), np.array([], dtype=object))
    ids = chosen[0]
    for more in chosen[1:]:
        ids = ids.union(more)
    rows = add_text_columns(
        known.join(F.broadcast(ids.distinct()), ["doc_id", "lang"]),
        [StructField("profile", BinaryType())],
        lambda texts: [[None if (p := profile(t)) is None else p.tobytes() for t in texts]],
        keep=["lang"],
    ).where("profile is not null")
    found = rows.toPandas()
    x = np.frombuffer(b"".join(found["profile"]), np.float32).reshape(len(found), BUCKETS)
    return fit_codes(x, found["lang"].to_numpy(dtype=object))


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """``keep`` columns with ``lang_pred``, ``score`` and ``ambiguous`` for each whole text.

    Texts that are null or have no letter get ``und`` and score 0.
    """
    fields = [
        StructField("lang_pred", StringType()),
        StructField("score", DoubleType()),
        StructField("ambiguous", BooleanType()),
    ]
    return add_text_columns(docs, fields, model.predict, keep)
