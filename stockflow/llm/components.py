"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.written import written


def _linked_to_least(links: DataFrame) -> DataFrame:
    """Links (node, near) with the least node among ``node`` and all its ``near``."""
    least = links.groupBy("node").agg(F.min("near").alias("least"))
    return links.join(least, "node").withColumn("least", F.least("least", "node"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every greater neighbour of a node to the least one in the node's reach."""
    both = links.union(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
    stars = _linked_to_least(both).where(F.col("near") > F.col("node"))
    return stars.select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    stars = _linked_to_least(links)
    ends = F.explode(F.array("node", "near")).alias("node")
    return stars.select(ends, F.col("least").alias("near")).where(F.col("node") != F.col("near")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The least node that each linked node can reach, as (``node``, ``component``).

    Links have no direction; links of a node to itself and links with null ends
    are left out, so nodes that have no others don't appear. Each round is written,
    and rounds end when one changes nothing.
    """
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"))
    links = written(links.where((F.col("node") != F.col("near"))).distinct(), "links")
    before, now = None, _fingerprint(links)
    while now != before and now[0]:
        links = written(_small_star(_large_star(links)), "links")
        before, now = now, _fingerprint(links)
    least = links.select("near").distinct().select(F.col("near").alias("node"), F.col("near").alias("component"))
    return links.withColumnRenamed("near", "component").union(least)
