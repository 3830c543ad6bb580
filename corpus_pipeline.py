"""From raw documents to token-ready training text.

``STAGES`` run one after another. Each takes the session, the documents that the
stage before it kept, and the folder of the other tables, and returns the documents
that it keeps with their columns. The last stage adds the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpling.llm import decontamination, jobs, near_duplicates, pieces, quality, toxicity
from dumpling.llm.storage import keyed, saved
from dumpling.llm.texts import free_name
from dumpling.session import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    score = free_name(docs, "toxicity")
    return toxicity.score_toxicity(docs, model, docs.columns, score).where(F.col(score) < jobs.TOXIC_SCORE).drop(score)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that reach the quality threshold."""
    model = quality.fit_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    score = free_name(docs, "quality")
    return quality.score_quality(docs, model, docs.columns, score).where(F.col(score) >= quality.KEEP_SCORE).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates: the one with the least id.

    Each row is a document of its own, also where ids are null or repeated.
    """
    rows, key = keyed(docs, "near-duplicate-rows")
    classes = near_duplicates.near_duplicates(rows.select(F.col(key).alias("doc_id"), "text"))
    linked = saved(classes.where("n_links > 0").select(F.col("doc_id").alias(key), "class_id"), "near-duplicate-classes")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(key).alias("first"))
    first = rows.select(key, "doc_id").join(linked, key).groupBy("class_id").agg(F.min(order).alias("least"))
    extra = linked.join(first.select(F.col("least.first").alias(key)), key, "left_anti").select(key)
    return rows.join(extra, key, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the SentencePiece ids of their texts."""
    vocabulary = pieces.read_vocabulary(pieces.default_model())
    return pieces.encode_texts(docs, vocabulary, docs.columns, free_name(docs, "token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each one's result is written before the next starts."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
