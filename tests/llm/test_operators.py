"""The training-data operators against brute force, exact round trips and held-out labels.

All texts written out here are made up for the tests.
"""

from __future__ import annotations

import collections
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from dumpling.llm import decontamination, jobs, language, licenses, near_duplicates, nearest, perplexity, pieces, quality, toxicity, url_filter
from tests.conftest import data_root

DOCS = "doc_id long, text string"
WORDS = [a + b for a in "ba ke li mo nu pa re si to vu".split() for b in "ld rn st mp".split()]


def words_of(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def random_texts(seed, count, length):
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=length)) for _ in range(count)]


def odd_rows(first_id):
    """Null, empty and wordless texts, a very long word, one text twice and a null id."""
    return [(first_id, None), (first_id + 1, ""), (first_id + 2, "!? ...\n"), (first_id + 3, "x" * 70_000), (first_id + 3, "x" * 70_000), (None, "text without an id")]


def jaccard_links(rows, n=5, least=0.8):
    """Links and classes by comparing every pair of rows."""
    sets = []
    for _, text in rows:
        w = words_of(text)
        sets.append({tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    near = [[j for j, b in enumerate(sets) if j != i and a and b and len(a & b) >= least * len(a | b)] for i, a in enumerate(sets)]
    root = [row[0] for row in rows]
    for _ in rows:
        root = [min([root[i], *[root[j] for j in near[i]]]) for i in range(len(rows))]
    return collections.Counter((row[0], root[i], len(near[i])) for i, row in enumerate(rows))


@pytest.mark.parametrize("block_texts", [1_500, 4])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block_texts):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block_texts)
    texts = random_texts(1, 12, 90)
    rows = [(i, t) for i, t in enumerate(texts)]
    rng = random.Random(2)
    for copy in range(30):
        w = texts[copy % 3].split()
        w[rng.randrange(len(w))] = "changed"
        rows.append((100 + copy, " ".join(w)))
    rows += [(200, texts[0].upper() + "!"), (201, texts[5]), (202, "two words"), (203, "Two, words"), *odd_rows(300)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("bands", F.lit("a column with a clashing name"))
    got = collections.Counter(tuple(r) for r in near_duplicates.near_duplicates(docs).collect())
    assert got == jaccard_links([r for r in rows if r[0] is not None])


def changed_model(folder, settings: bytes) -> str:
    """A copy of the default model with fields added at its end, which override earlier ones."""
    path = folder / "changed.model"
    with open(pieces.default_model(), "rb") as model:
        path.write_bytes(model.read() + settings)
    return str(path)


#: Settings of a model file: its type (2.3) is unigram, or word.
UNIGRAM, WHOLE_WORDS = b"\x12\x02\x18\x01", b"\x12\x02\x18\x03"


@pytest.mark.parametrize("settings", [b"", UNIGRAM])
def test_pieces_equal_the_models_own_encoder(spark, tmp_path, settings):
    texts = ["", " a  b\nc ", "tab\tand▁mark", "ﬁ 😀 \x00 Привет 你好", "\n\n", "x" * 3_000, "-" * 50, "The quick brown fox", *random_texts(3, 50, 30)]
    texts += ["internationalisation of unbelievable misunderstandings", "aaaaaaa bbbbbb ababab 1234567890", "é́ñ 龘龘 naïveté"]
    path = changed_model(tmp_path, settings)
    model = SentencePieceProcessor(model_file=path)
    vocabulary = pieces.read_vocabulary(path)
    assert vocabulary.unigram == bool(settings)
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], DOCS)
    encoded = pieces.encode_texts(docs, vocabulary, ["doc_id"])
    decoded = {r.doc_id: r for r in pieces.decode_texts(encoded, vocabulary).collect()}
    assert decoded[-1].token_ids is None and decoded[-1].text is None
    for i, text in enumerate(texts):
        assert decoded[i].token_ids == model.encode(text)
        assert decoded[i].text == text.replace("▁", " ")


def test_known_words_are_not_encoded_again_beside_other_signs():
    vocabulary = pieces.read_vocabulary(pieces.default_model())
    model = SentencePieceProcessor(model_file=pieces.default_model())
    encoder = pieces.Encoder(vocabulary)
    encoder.encode(["The house — a garden", "—", "\u2603"])
    known = len(encoder.index)
    texts = ["The house\u2603 a garden\u2603", "The\u2603 house a\u2603 garden"]
    assert encoder.encode(texts).to_pylist() == [model.encode(t) for t in texts]
    assert len(encoder.index) == known


@pytest.mark.parametrize(
    ("settings", "reason"),
    [
        (WHOLE_WORDS, "neither"),
        (b"\x1a\x02\x20\x01", "normalizer"),  # 3.4: drops repeated spaces
        (b"\x1a\x02\x18\x00", "normalizer"),  # 3.3: no space before the first word
        (b"\x1a\x03\x12\x01x", "normalizer"),  # 3.2: replaces characters
        (b"\x0a\x05\x0a\x01~\x18\x04", "user-defined"),  # 1: a piece of type 4
    ],
)
def test_models_that_change_texts_are_refused(settings, reason):
    with open(pieces.default_model(), "rb") as model, pytest.raises(ValueError, match=reason):
        pieces.is_unigram(model.read() + settings)


def test_reordered_benchmark_passages_are_found(spark):
    item = " ".join(random_texts(4, 1, 40))
    w = item.split()
    swapped = " ".join([*w[20:], "and", *w[:20]])
    rows = [(1, f"before {item} after"), (2, swapped), (3, " ".join(w[:10])), (4, random_texts(5, 1, 400)[0]), *odd_rows(10)]
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "too short")], "item_id long, text string")
    docs = spark.createDataFrame(rows, DOCS)
    found = {(r.doc_id, r.item_id): (r.n_tiles, r.coverage) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(1, 7): (1, 1.0), (2, 7): (2, 1.0)}
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert decontamination.without_leaks(docs, benchmark).count() == len(rows) - 2


def test_tiles_do_not_overlap():
    # the item's words 0-9 stand twice in the text, so only one copy is marked
    text_at, item_at = np.array([0, 1, 2, 3, 20, 21, 22]), np.array([0, 1, 2, 3, 0, 1, 2])
    assert decontamination.tiles(text_at, item_at, 10, tile=5) == [(0, 0, 8)]


def test_license_notices_are_found_in_place(spark):
    notice = licenses.NOTICES[3][1]
    wrapped = notice.replace("associated ", "associated\n").replace("including ", "including\n")
    rows = [(1, f"One line.\nLicensed under the  APACHE License, version 2.0\nMore."), (2, f"Intro.\n\n{wrapped}\n\nEnd."), (3, "The license plate under the car."), *odd_rows(10)]
    found = licenses.find_licenses(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "Apache-2.0"), (2, "MIT")}
    texts = dict(r for r in rows if r[0])
    place = {r.doc_id: texts[r.doc_id][r.start : r.end] for r in found}
    assert place[1] == "Licensed under the  APACHE License, version 2.0" and place[2].endswith("following conditions")


def test_license_notices_inside_longer_lines_are_found():
    inside = "All articles are free to share. Licensed under CC BY 4.0. Contact us for details."
    long = f"{random_texts(7, 1, 90)[0]} {licenses.NOTICES[3][1]} {random_texts(8, 1, 90)[0]}"
    twice = "Licensed under CC BY 4.0, text. Released under the MIT License, code. And licensed under CC BY 4.0 again."
    texts = ["", inside, long, None, twice, "Licensed under the bridge, cars by the road."]
    found = licenses.scan(texts, licenses.Notices(licenses.NOTICES, licenses.SIMILARITY))
    assert [[r["license"] for r in rows] for rows in found] == [[], ["CC-BY-4.0"], ["MIT"], [], ["CC-BY-4.0", "MIT", "CC-BY-4.0"], []]
    assert inside[found[1][0]["start"] : found[1][0]["end"]] == "Licensed under CC BY 4.0"
    assert long[found[2][0]["start"] : found[2][0]["end"]] == licenses.NOTICES[3][1].rstrip(":")


def test_the_nearest_license_notice_names_the_license():
    gnu = "This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    bsd = next(text for name, text in licenses.NOTICES if name == "BSD-3-Clause" and len(text) > 100)
    texts = {
        gnu.format("General Public License", "2"): "GPL-2.0-or-later",
        gnu.format("General Public License", "3"): "GPL-3.0-or-later",
        gnu.format("Lesser General Public License", "2.1"): "LGPL-2.1-or-later",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0-only",
        "This work is licensed under the GNU General Public License.": "GPL-1.0-or-later",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0-only",
        "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
        bsd.replace("copyright holder", "University").replace("2. ", "\n\n2. ").replace("3. ", "\n\n3. "): "BSD-3-Clause",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.": "ISC",
    }
    known = licenses.Notices(licenses.NOTICES, licenses.SIMILARITY)
    assert [[r["license"] for r in rows] for rows in licenses.scan(list(texts), known)] == [[name] for name in texts.values()]
    for name, text in licenses.NOTICES:
        assert [r["license"] for r in licenses.scan([f"Some words. {text} More words."], known)[0]] == [name]


def test_urls_follow_rules_then_links(spark):
    rows = [
        (1, "http://A.example.NET/en/x?q", "see https://friend.test/"),
        (2, "https://bad.net/p", ""),
        (3, "http://friend.test/#x", ""),
        (4, "ftp://links-to-bad.test", '<a href="http://bad.net/p">x</a>'),
        (5, "no scheme", None),
        (6, None, None),
        (7, "http://net/a://b/c", ""),
        (7, "http://net/a://b/c", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: tuple(r)[1:5] for r in url_filter.judge_urls(pages, jobs.URL_RULES).collect()}
    assert got == {
        1: ("a.example.net", "/en/x", "example.net/en/", "allow"),
        2: ("bad.net", "/p", "net/", "block"),
        3: ("friend.test", "/", None, "allow"),
        4: ("links-to-bad.test", "", None, "block"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("net", "/a://b/c", "net/", "block"),
    }


def backoff_score(words, counts, begun, total, longest):
    """The sum of the words' scores, each by the longest n-gram that occurs twice."""
    padded, score = ["<s>"] * (longest - 1) + words, 0.0
    for end in range(longest, len(padded) + 1):
        for size in range(longest, 0, -1):
            gram = tuple(padded[end - size : end])
            if size == 1 or counts[gram] > 1:
                score += math.log10(0.4 ** (longest - size) * counts[gram] / (total if size == 1 else begun[gram[:-1]]))
                break
    return score


def test_blocked_hosts_without_pages_spread_distrust(spark):
    rows = [
        (1, "http://a.example.net/en/x", "see http://friend.test/ and http://good.example.net/"),
        (2, "http://friend.test/", "see http://unknown.test/"),
        (3, "http://links-to-bad.test/", '<a href="http://never-crawled.net/p">x</a>'),
        (4, "http://links-to-unknown.test/", "see http://unknown.test/"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, jobs.URL_RULES).collect()}
    assert got == {1: "allow", 2: "allow", 3: "block", 4: "allow"}


@pytest.mark.parametrize("rows_together", [100_000, 7])
def test_language_model_scores_equal_counting(spark, monkeypatch, rows_together):
    monkeypatch.setattr(perplexity, "ROWS_TOGETHER", rows_together)
    longest = perplexity.LONGEST
    rows = [*enumerate(random_texts(6, 40, 50)), (50, "again " * 500), (51, " ".join(WORDS)), (52, " ".join(WORDS[5:])), (60, None), (61, "")]
    texts = {i: words_of(t) for i, t in rows}
    counts, begun = collections.Counter(), collections.Counter()
    for t in texts.values():
        padded = ["<s>"] * (longest - 1) + t
        for end in range(longest, len(padded) + 1):
            for size in range(1, longest + 1):
                counts[tuple(padded[end - size : end])] += 1
                begun[tuple(padded[end - size : end - 1])] += 1
    total = sum(map(len, texts.values()))
    for r in perplexity.score_documents(spark.createDataFrame([*rows, (None, "no id")], DOCS)).collect():
        t = texts.pop(r.doc_id)
        assert r.n_words == len(t) and r.log10_prob == pytest.approx(backoff_score(t, counts, begun, total, longest), rel=1e-5)
        assert (r.mean_log10 is None) == (not t)
    assert not texts


def test_common_pairs_in_a_new_order_score_lower(spark):
    # "b c" and "b y" are equally common, but "y" never follows "a b" in another text
    rows = [*enumerate(["a b c", "x b y"] * 10), (100, "a b c"), (101, "a b y")]
    score = {r.doc_id: r.log10_prob for r in perplexity.score_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert score[100] > score[101] + 0.3


def test_texts_with_one_common_pair_are_spread(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "ROWS_TOGETHER", 50)
    docs = spark.createDataFrame([(i, "the the") for i in range(1_000)], DOCS)
    grams, _ = perplexity.spread(perplexity.text_ngrams(docs), perplexity.ngram_gains(docs))
    together = [r["count"] for r in grams.groupBy("gram", "salt").count().collect()]
    assert max(together) < 100


def test_blocks_ask_once_for_each_ngram(spark):
    docs = spark.createDataFrame([(i, "the same few words " * 50) for i in range(500)], DOCS).coalesce(1)
    blocks = perplexity.text_blocks(docs)
    for size in (1, 2, 3):
        asked = perplexity.asked_ngrams(blocks, size, 2)
        moved = asked.agg(F.sum(F.length("grams") + F.length("n") + F.length("followed"))).first()[0]
        assert moved < 1_000, "100,000 words hold few different n-grams"


def test_scores_do_not_depend_on_blocks(spark, monkeypatch):
    docs = spark.createDataFrame([*enumerate(random_texts(7, 60, 40)), (90, None), (91, ""), (3, "a second part")], DOCS)
    scores = []
    for block_words, range_ngrams in ((1_000_000, 2_000_000), (50, 300)):
        monkeypatch.setattr(perplexity, "BLOCK_WORDS", block_words)
        monkeypatch.setattr(perplexity, "RANGE_NGRAMS", range_ngrams)
        scores.append({r.doc_id: (r.n_words, r.log10_prob) for r in perplexity.score_documents(docs).collect()})
    assert scores[0].keys() == scores[1].keys() and len(scores[0]) == 62
    for doc_id, (n_words, log10_prob) in scores[0].items():
        assert scores[1][doc_id] == (n_words, pytest.approx(log10_prob))


def test_nearest_vectors_reach_the_recall(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(3_000, 32))
    vectors[5] = vectors[4]
    odd = [(9_001, None), (9_002, [0.0] * 32), (9_003, [math.nan] * 32), (9_004, [None] * 32), (9_005, [1.0])]
    table = spark.createDataFrame([*enumerate(vectors.tolist()), *odd, (4, vectors[4].tolist())], "vec_id long, embedding array<double>")
    queries = table.where("vec_id % 100 = 4 or vec_id > 9000")
    found = collections.defaultdict(list)
    for r in nearest.nearest_neighbours(table, queries).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.score, r.vec_id))
    assert set(found) == set(range(4, 3_000, 100)) and found[4][0] == (0.0, 5)
    hits = 0
    for i, got in found.items():
        gap = np.sqrt(((vectors - vectors[i]) ** 2).sum(1))
        want = sorted((g, j) for j, g in enumerate(gap.tolist()) if j != i)[:10]
        assert len(got) == 10 and got == sorted(got)
        hits += len({j for _, j in want} & {j for _, j in got})
    assert hits >= 0.9 * 10 * len(found)
    few = nearest.nearest_neighbours(table.where("vec_id < 4"), table.where("vec_id = 0"))
    assert [r.vec_id for r in few.orderBy("rank").collect()] == [j for _, j in sorted((np.linalg.norm(vectors[j] - vectors[0]), j) for j in (1, 2, 3))]
    assert nearest.nearest_neighbours(table.limit(0), queries).count() == 0


def accuracy(scored, labels, label):
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    right = collections.Counter(r[1] for r in rows if r[0] == r[1])
    return [right[v] / max(1, sum(r[1] == v for r in rows)) for v in (0, 1)]


def test_classifiers_hold_on_unseen_documents(spark):
    folder = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    assert min(accuracy(jobs.quality_scores(spark, folder), labels, "quality")) > 0.93
    clean, toxic = accuracy(jobs.toxicity_scores(spark, folder), labels, "toxic")
    assert clean > 0.98 and toxic > 0.85
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = jobs.document_languages(spark, folder).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_quality_is_learned_from_every_labelled_text(spark):
    # texts of known words, more of each kind than a bounded sample would hold; all made up for the test
    n = 24_000
    docs = spark.range(n).selectExpr("id AS doc_id", "CASE WHEN id % 2 = 0 THEN repeat('calm words ', 1 + id DIV 1000) ELSE repeat('BUY!! ', 1 + id DIV 1000) END AS text")
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 = 0 AS int) AS quality")
    model = quality.fit_quality(docs, labels)
    expected = quality.features([r.text for r in docs.orderBy("doc_id").collect()])
    assert model.mean == pytest.approx(expected.mean(0), abs=1e-9)
    worths = np.sort(model.worth(expected))
    assert worths[n // 2 - 1] - 1e-6 <= model.threshold <= worths[n // 2] + 1e-6


def test_toxicity_is_learned_from_every_labelled_text(spark):
    # an abusive word in just as many texts as a lexicon entry needs, among many others; all made up for the test
    n, step = 40_000, 40_000 // toxicity.LEXICON_SUPPORT
    text = f"CASE WHEN id % {step} = 1 THEN concat('word', id, ' zonkbrain') WHEN id % 2 = 1 THEN 'an awful text' ELSE 'a calm text' END"
    docs = spark.range(n).selectExpr("id AS doc_id", f"{text} AS text")
    model = toxicity.fit_toxicity(docs, docs.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS toxic"))
    assert toxicity.word_hash("zonkbrain") in model.lexicon.tolist()


def test_lexicons_equal_plain_counts(spark):
    rng = np.random.default_rng(5)
    # toxic texts use the later of these made-up words more often
    rows = [(" ".join(f"w{int(x):03d}" for x in 300 * rng.random(40) ** (0.2 if i % 4 == 0 else 10)), int(i % 4 == 0), 1 + i % 3 % 2) for i in range(600)]
    before = collections.defaultdict(set)
    for text, label, half in rows:
        words = text.split()
        for first, word in zip(["", *words], words):
            for h in (half, 3):
                before[h, label, word].add(first)
    found = toxicity.learn_lexicons(spark.createDataFrame(rows, "text string, label int, half int"))
    for h, lexicon in enumerate(found, 1):
        counts = {w: (len(before[h, 1, w]), len(before[h, 0, w])) for w in (f"w{i:03d}" for i in range(300))}
        expected = {w for w, (toxic, clean) in counts.items() if toxic >= toxicity.LEXICON_SUPPORT and toxic >= toxicity.LEXICON_RATIO * clean}
        assert expected and {w for w in counts if toxicity.word_hash(w) in set(lexicon.tolist())} == expected


def test_each_labelled_text_takes_part_in_a_preference(spark):
    rows = {k: spark.range(a, b).selectExpr("array(double(id)) AS features", "xxhash64(id) AS place") for k, (a, b) in {"good": (0, 50), "bad": (50, 57)}.items()}
    pairs = quality.preferences(rows["good"], rows["bad"]).collect()
    assert {r.better[0] for r in pairs} == set(range(50)) and {r.worse[0] for r in pairs} == set(range(50, 57))


def test_classifiers_take_odd_and_unlabelled_rows(spark):
    docs = spark.createDataFrame([(*r, None) for r in odd_rows(1)], f"{DOCS}, lang string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = quality.fit_quality(docs, none)
    assert all(abs(r.score - quality.KEEP_SCORE) < 1e-9 for r in quality.score_quality(docs, model, ["doc_id"]).collect())
    assert {r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, none), ["doc_id"]).collect()} == {0.0}
    spoken = language.identify_languages(docs, language.fit_languages(docs), ["doc_id"]).collect()
    assert {r.lang_pred for r in spoken} == {language.UNDETERMINED} and len(spoken) == docs.count()


def test_codewords_are_apart():
    for n in (2, 4, 6, 20):
        codes = language.codewords(n)
        assert min((codes[i] != codes[j]).sum() for i in range(n) for j in range(i)) >= (1 if n == 2 else codes.shape[1] // 4)


def test_stages_judge_rows_with_null_and_repeated_ids(spark, tmp_path):
    a, b, c, d, item = random_texts(9, 5, 60)
    rows = [(None, a), (None, b), (None, f"{c} {item}"), (5, c), (5, d), (7, a), (3, d), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert collections.Counter(map(tuple, kept.collect())) == collections.Counter([r for r in rows if r not in [(None, a), (5, d)]])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert collections.Counter(map(tuple, clean.collect())) == collections.Counter(r for r in rows if item not in (r[1] or ""))


def test_pipeline_keeps_columns_and_decides(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").withColumn("quality", F.lit("kept")).withColumn("set_id", F.lit(1))
    rows = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_mid)
        assert kept.columns == docs.columns
        assert 0.5 * rows < kept.count() < rows
    assert corpus_pipeline.encode(spark, docs, sf_mid).columns == [*docs.columns, "token_ids"]
    assert all(stage(spark, docs.limit(0), sf_mid).count() == 0 for _, stage in corpus_pipeline.STAGES)
