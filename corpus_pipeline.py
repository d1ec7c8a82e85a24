"""Cleans a corpus for language-model training, from raw documents to packed sequences.

``run`` takes ``documents`` (and the labels beside it) through the stages: toxic
documents go, exact and near copies go, personal data is masked, and what is left
is packed into training sequences.  Each stage is written as Parquet to the
session's shared folder and read again by the next, so a lost executor never
costs more than the stage that runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import exact_dedup, packing, personal_data, simhash_dedup, toxicity
from chainlens.llm.labelled import fold
from chainlens.session import scratch_path

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that score below ``TOXIC_FROM``, with all their columns."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"), fold("doc_id", 4) != 2)
    return docs.where(toxicity.toxicity(docs, model) < TOXIC_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates by SimHash."""
    return simhash_dedup.drop_near_duplicates(docs, shingle_words=3, threshold=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in ``text`` replaced by its kind."""
    masked = docs.withColumn("text", personal_data.redacted(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4096."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
