"""The corpus pipeline: from raw documents to packed training batches.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder), works on
all documents that the step before it kept and returns the documents that stay,
with the same columns; the last returns them packed into batches. ``run`` writes
each step's result, so a step starts from a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import exact_dedup, near_dedup, packing, private_data, quality_classifier
from stockflow.llm.jobs import word_count
from stockflow.llm.written import written


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents of low quality."""
    return quality_classifier.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_equal_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mask_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    return private_data.mask_private(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the documents into padded training batches."""
    return packing.pack(docs.withColumn("n_words", word_count("text")), "doc_id", "n_words")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("personal data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents stored in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
