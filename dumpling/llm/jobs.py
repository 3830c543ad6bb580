"""The training-data operators applied to the tables of a data folder.

Every job takes ``(spark, data_dir)`` and works on its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpling.llm import decontamination, labels, language, licenses, mixing, near_duplicates, nearest, perplexity, pieces, quality, toxicity, url_filter
from dumpling.session import table_path

#: Url rules of the crawl: verdict, host and beginning of the path.
URL_RULES: list[url_filter.Rule] = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
TOXIC_SCORE = 0.5


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _with_held_out(docs: DataFrame, buckets: int, bucket: int) -> DataFrame:
    """``docs`` with ``held_out``: whether the id falls into the part kept from training."""
    own = labels.id_bucket("doc_id", buckets) == bucket
    return docs.withColumn("held_out", F.coalesce(own, F.lit(False)))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of each document: ``doc_id, class_id, n_links``."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def token_ids(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of each document and whether they decode to its text: ``doc_id, n_tokens, token_ids, restored``.

    ``model_file`` is a SentencePiece model; without it the one in the folder that
    ``TOKENIZER_DIR`` names is taken. Only the Spark driver reads the file.
    """
    vocabulary = pieces.read_vocabulary(model_file or pieces.default_model())
    docs = _table(spark, data_dir, "documents").select("doc_id", F.md5("text").alias("digest"), "text")
    encoded = pieces.encode_texts(docs, vocabulary, keep=["doc_id", "digest"])
    decoded = pieces.decode_texts(encoded, vocabulary, text_col="decoded")
    return decoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", (F.md5("decoded") == F.col("digest")).alias("restored"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, learned without a quarter of the ids: ``doc_id, held_out, score, predicted``."""
    docs = _with_held_out(_table(spark, data_dir, "documents").select("doc_id", "text"), 4, 2)
    model = quality.fit_quality(docs.where("not held_out"), _training_labels(spark, data_dir, 4, 2))
    scored = quality.score_quality(docs, model, keep=["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= quality.KEEP_SCORE).cast("int"))


def _training_labels(spark: SparkSession, data_dir: str, buckets: int, bucket: int) -> DataFrame:
    return _with_held_out(_table(spark, data_dir, "labels"), buckets, bucket).where("not held_out")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items: ``doc_id, item_id, n_tiles, covered_words, coverage``."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the documents: ``doc_id, license, similarity, start, end``."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned without a quarter of the ids: ``doc_id, held_out, lang_pred, score, ambiguous``."""
    docs = _with_held_out(_table(spark, data_dir, "documents").select("doc_id", "text", "lang"), 4, 2)
    model = language.fit_languages(docs.where("not held_out"))
    return language.identify_languages(docs, model, keep=["doc_id", "held_out"])


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of each page: ``page_id, host, path, rule, verdict, trust, distrust``."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned without a fifth of the ids: ``doc_id, held_out, score, predicted``."""
    docs = _with_held_out(_table(spark, data_dir, "documents").select("doc_id", "text"), 5, 0)
    model = toxicity.fit_toxicity(docs.where("not held_out"), _training_labels(spark, data_dir, 5, 0))
    scored = toxicity.score_toxicity(docs, model, keep=["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backoff score of each document under the corpus's own counts: ``doc_id, n_words, log10_prob, mean_log10``."""
    return perplexity.score_documents(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one: ``query_id, rank, vec_id, score``."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2 and 3 in turn: ``doc_id, size, source_size, target, taken``."""
    docs = _table(spark, data_dir, "documents")
    mixed = mixing.mix_sources(docs, mixing.weights_in_turn(docs, [1, 2, 3]), ["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
