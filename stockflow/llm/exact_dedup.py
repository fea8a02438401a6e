"""Exact duplicates by recipes of content-defined chunks.

A text is cut where its own content says so, so equal passages give equal
chunks wherever they stand. Distinct chunks get identifiers, verified by
SHA-256. A document becomes the ordered list of its chunk identifiers, and
documents are equal when these lists are. Texts are read once and never move
between tasks, however long they are; only digests do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.written import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A chunk ends after a word's d, g, l or t at the earliest such place past 1,024 characters, and at 8,192 anywhere.
CHUNK_PATTERN = r"(?s).{1024,8191}?(?<=[dglt][^a-z0-9])|.{1,8192}"


def normalised(text: str | Column) -> Column:
    """A text with A-Z in lower case and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def recipes(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, DataFrame]:
    """Each document's list of chunk identifiers, and the table of distinct chunks.

    The first table has ``row``, ``key``, ``text_sha256`` (of the whole
    normalised text) and ``recipe``; an empty text has an empty recipe. The
    second has ``digest`` and ``chunk``, its identifier.
    """
    chunks = F.regexp_extract_all("_text", F.lit(CHUNK_PATTERN), F.lit(0))
    digests = F.transform(chunks, lambda c: F.unhex(F.sha2(c, 256)))
    hashed = written(
        docs.select(F.col(key).alias("key"), normalised(text).alias("_text")).select(
            F.monotonically_increasing_id().alias("row"), "key", F.sha2("_text", 256).alias("text_sha256"), digests.alias("digests")
        ),
        "digests",
    )
    parts = hashed.select("row", F.posexplode("digests").alias("place", "digest"))
    chunk_ids = written(
        parts.select("digest").distinct().select("digest", F.monotonically_increasing_id().alias("chunk")), "chunks"
    )
    lists = (
        parts.join(chunk_ids, "digest")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("place", "chunk"))).alias("parts"))
        .select("row", F.col("parts.chunk").alias("recipe"))
    )
    rows = hashed.select("row", "key", "text_sha256").join(lists, "row", "left")
    return rows.withColumn("recipe", F.coalesce("recipe", F.array().cast("array<bigint>"))), chunk_ids


def equal_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Texts are equal when identical after lower-casing A-Z. Returns ``key``,
    ``keep_key`` (the group's greatest key, whose row stays), ``group_size``,
    ``kept`` and ``text_sha256``. Null texts equal empty ones. If the greatest
    key is repeated within a group, one of its rows stays. Rows with a null key
    stay only in groups that have no other key, one row in each.
    """
    rows, _ = recipes(docs, key, text)
    rows = written(rows, "recipes")
    groups = rows.groupBy("recipe").agg(
        F.max("key").alias("keep_key"),
        F.count("*").alias("group_size"),
        F.max(F.struct("key", "row")).alias("last"),
    )
    groups = groups.select("recipe", "keep_key", "group_size", F.col("last.row").alias("keep_row"))
    return rows.join(groups, "recipe").select(
        F.col("key").alias(key), "keep_key", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )


def drop_equal_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the greatest key.

    Rows that repeat both key and text leave one row. The texts stay in place
    while the dropped rows are few enough to broadcast.
    """
    marked = written(equal_texts(docs, key, text), "equal-texts")
    copies = marked.groupBy(F.col(key).alias("__key"), F.col("text_sha256").alias("__digest")).agg(
        F.count("*").alias("n"), F.max("kept").alias("kept")
    )
    rest = docs.withColumn("__sha256", F.sha2(normalised(text), 256))
    dropped = copies.where(~F.col("kept"))
    rest = rest.join(dropped, F.col(key).eqNullSafe(F.col("__key")) & (F.col("__sha256") == F.col("__digest")), "left_anti")
    if not copies.where(F.col("kept") & (F.col("n") > 1)).isEmpty():
        rest = rest.dropDuplicates([key, "__sha256"])
    return rest.drop("__sha256")
