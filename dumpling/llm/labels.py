"""Labelled texts, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: So many labels, of some 40 bytes in memory, fit into every task's machine.
BROADCAST_LABELS = 2_000_000


def id_bucket(doc_id: str, buckets: int) -> Column:
    """The remainder of the CRC-32 of the id's decimal text: a stable split of the documents."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % buckets


def in_random_order(*columns: str) -> list[Column]:
    """A sort key that looks random but depends only on the row, so samples repeat exactly."""
    return [F.xxhash64(*columns), *map(F.col, columns)]


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Texts of all documents with the label value 0 or 1: ``doc_id, text, label``.

    Rows with a null id, text or label are left out; an id whose label rows disagree
    counts once for each label. Up to :data:`BROADCAST_LABELS` labels go to the texts,
    which then stay where they are.
    """
    marked = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)").distinct()
    if labels.count() <= BROADCAST_LABELS:
        marked = F.broadcast(marked)
    return docs.select("doc_id", "text").where("text is not null").join(marked, "doc_id")
