"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: str, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % folds


def sample(docs: DataFrame, labels: DataFrame, label: str, most: int, usable: Column | None = None) -> DataFrame:
    """``text`` and ``label`` of up to ``most`` labelled documents, picked by hash.

    Labels that are null or not ``usable`` do not count.  The sampled ids are
    few enough to broadcast, so the texts of all documents are not shuffled.
    """
    chosen = labels.where(F.col(label).isNotNull() if usable is None else usable & F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
