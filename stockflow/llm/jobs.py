"""Jobs that apply the text operators to stored tables.

Each takes (spark, folder), reads ``<folder>/<table>.parquet`` whole and
returns a DataFrame.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone
from hashlib import sha256
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import (
    byte_pairs, exact_dedup, hard_negatives, license_scan, near_dedup, packing, private_data, quality_classifier, quality_rules, sharding,
    vector_search, web_archive, word_runs,
)
from stockflow.llm.written import written
from stockflow.plans.workspace import checkpoint_root

SHARDS = 16
RANK_FILE = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_count(text: str) -> Column:
    """Words of a text between white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("long")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document into one of 16 shards of nearly equal bytes.

    A document's size is its UTF-8 bytes plus one for the separator; a null
    text has none of its own. ``slot`` is the place in the shard. The slot map of
    each ``folder`` is kept in the shared folder, so a later run moves few rows.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    maps = f"{checkpoint_root(spark)}/slot-maps/{sha256(folder.encode()).hexdigest()[:16]}"
    rows = sharding.shard_rows(written(sizes, "sizes"), "doc_id", "size", SHARDS, maps)
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def document_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into padded batches of at most 16,384 words."""
    rows = _table(spark, folder, "documents").select("doc_id", "lang", "source", word_count("text").alias("n_words"))
    return packing.pack(rows, "doc_id", "n_words")


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents of equal text, ignoring the case of A-Z; the one with the largest id stays."""
    rows = exact_dedup.equal_texts(_table(spark, folder, "documents"))
    return rows.select("doc_id", F.col("keep_key").alias("keep_id"), "group_size", "kept", "text_sha256")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose three-word sequences agree to 85 percent or more; the smallest id stays."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), width=3, percent=85)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into byte-pair tokens and back; digests of the ids and of the decoded bytes.

    The rank file lies in the folder named by the environment variable TOKENIZER_DIR.
    """
    ranks = (Path(os.environ["TOKENIZER_DIR"]) / RANK_FILE).read_bytes()
    return byte_pairs.token_digests(_table(spark, folder, "documents"), ranks)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and wording in every document; the score is the share of words that belong to them."""
    found = license_scan.scan_licenses(_table(spark, folder, "documents"))

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(places)), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        labels(F.col("phrases.label")).alias("base_labels"),
        labels(F.concat("phrases.label", "templates.label")).alias("labels"),
        F.when(F.col("n_words") > 0, F.col("covered") / F.col("n_words")).otherwise(0.0).alias("score"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all the others."""
    return vector_search.top_matches(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read them back through the capture index."""
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return web_archive.archived(_table(spark, folder, "pages"), now).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the plain finds, and all spans."""
    docs = _table(spark, folder, "documents")
    spans = private_data.find_private(docs)
    rank = F.array_position(F.array(*map(F.lit, private_data.ALL_KINDS)), F.col("kind"))
    plain = ~F.col("learned") & F.col("kind").isin(*private_data.KINDS)
    entry = F.struct(rank.alias("rank"), "start", "end", "kind")

    def listed(entries: Column) -> Column:
        return F.array_join(F.transform(F.sort_array(entries), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.count_if((F.col("kind") == k) & ~F.col("learned")).alias(f"n_{k}") for k in private_data.KINDS]
    found = spans.groupBy("doc_id").agg(
        *counts, listed(F.collect_list(F.when(plain, entry))).alias("base"), listed(F.collect_list(entry)).alias("spans")
    )
    zero = [F.coalesce(f"n_{k}", F.lit(0)).alias(f"n_{k}") for k in private_data.KINDS]
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", *zero, F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rate every document with a classifier trained on the collection itself."""
    docs = _table(spark, folder, "documents")
    rated = docs.select("doc_id", quality_classifier.quality_scorer(docs).alias("quality"))
    return rated.withColumn("kept", F.col("quality") >= quality_classifier.LEAST_QUALITY)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Hold every document to the quality rules of its language and source."""
    found = quality_rules.quality_rules(_table(spark, folder, "documents"))
    return found.withColumn("broken", F.array_join("broken", ","))


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth of the labelled ``vectors``."""
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The runs of repeated words in every document: how many, the one of most repeats, and digests of all.

    Of runs with equally many repeats the earliest counts, then the one of the shortest period.
    """
    found = word_runs.word_runs(docs)
    most = F.aggregate(
        "runs", F.get("runs", F.lit(0)), lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a)
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", "n_words", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(F.expr("(1000 * most.length) div most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
