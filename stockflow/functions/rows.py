"""Removing repeated rows from large tables in which few rows repeat."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def deal(rows: DataFrame, *keys: str) -> DataFrame:
    """Bring rows with equal keys together, in as many partitions as Spark's setting for shuffles says.

    Without a number, Spark joins small partitions up to a size on disk at which
    narrow rows, well compressed, take gigabytes of memory once they are hashed.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def distinct_rows(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row of each group equal in ``keys`` (by default in all columns).

    Rows are first dealt out by the keys. Spark would otherwise look for repeats in
    every input split before the shuffle and again after it. Where few rows repeat,
    the first search removes next to nothing, but holds a whole split in memory, which
    for well compressed files is many times the split's size on disk.
    """
    by = list(keys) or rows.columns
    return deal(rows, *by).dropDuplicates(by)
