"""Training batches of similar length.

Sequences of a batch are padded to a common length. The lengths of all rows
form one histogram, from which dynamic programming finds the bucket
boundaries with the least padding. Within its bucket, a row joins a batch that
holds as many padded sequences as the token budget allows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.written import written

#: Lengths up to this are counted one by one; longer ones in steps of at most 1/128 of themselves.
EXACT_LENGTHS = 256
#: Tasks that can share one bucket.
SPREAD = 256


def length_step(length: str | Column) -> Column:
    """The histogram step of a length: about 3,000 steps cover every possible length."""
    n = F.col(length) if isinstance(length, str) else length
    width = F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(n, F.lit(EXACT_LENGTHS)))) - 7)
    return F.when(n <= EXACT_LENGTHS, n).otherwise((F.ceil(n / width) * width).cast("long"))


def choose_boundaries(longest: Sequence[int], counts: Sequence[int], buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets that minimise the padding over a histogram.

    ``longest`` holds each step's greatest length in ascending order and
    ``counts`` its rows. The last boundary is the greatest length of all.
    """
    top, upto = np.asarray(longest, dtype=np.float64), np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    if not len(top):
        return []
    cost = np.concatenate([[0.0], np.full(len(top), np.inf)])
    choices = []
    for _ in range(min(buckets, len(top))):
        following, choice = np.full(len(top) + 1, np.inf), np.zeros(len(top) + 1, dtype=np.int64)
        for end in range(1, len(top) + 1):
            padded = cost[:end] + top[end - 1] * (upto[end] - upto[:end])
            choice[end] = padded.argmin()
            following[end] = padded[choice[end]]
        cost = following
        choices.append(choice)
    boundaries, end = [], len(top)
    for choice in reversed(choices):
        boundaries.append(int(top[end - 1]))
        end = int(choice[end])
    return boundaries[::-1]


def pack(rows: DataFrame, key: str, length: str, token_budget: int = 16_384, buckets: int = 12) -> DataFrame:
    """Assign every row to a padded batch; all columns of ``rows`` stay.

    Adds ``bucket`` (from 0), ``padded_length``, ``batch`` (within the bucket,
    from 0) and ``batch_row``. Every batch but the last of a bucket is full:
    ``token_budget`` // ``padded_length`` rows, or one row if a single sequence
    exceeds the budget. Null lengths count as 0. Repeated keys are packed as
    separate rows. A bucket is numbered by many tasks at once, so one that
    holds most rows is no bottleneck.
    Columns of ``rows`` that have the name of an added one are replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop("bucket", "padded_length", "batch", "batch_row").withColumn(length, F.coalesce(F.col(length), F.lit(0)).cast("long")).withColumn(
        "__part", F.pmod(F.xxhash64(key), F.lit(SPREAD)).cast("int")
    )
    lengths = written(rows.select(length, "__part"), "lengths")
    steps = (
        lengths.groupBy(length_step(length).alias("step"))
        .agg(F.max(length).alias("longest"), F.count("*").alias("n"))
        .orderBy("longest")
        .collect()
    )
    boundaries = choose_boundaries([s.longest for s in steps], [s.n for s in steps], buckets) or [0]

    def bucketed(df: DataFrame) -> DataFrame:
        bucket = F.lit(0)
        for i, boundary in enumerate(boundaries[:-1], start=1):
            bucket = F.when(F.col(length) > boundary, i).otherwise(bucket)
        return df.withColumn("bucket", bucket)

    earlier = Window.partitionBy("bucket").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        bucketed(lengths).groupBy("bucket", "__part").count()
        .select("bucket", "__part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__start"))
    )
    sizes = spark.createDataFrame(
        [(i, b, max(1, token_budget // max(b, 1))) for i, b in enumerate(boundaries)],
        "bucket int, padded_length long, __capacity long",
    )
    in_part = Window.partitionBy("bucket", "__part").orderBy(length, key)
    place = F.col("__start") + F.row_number().over(in_part) - 1
    return (
        bucketed(rows)
        .join(F.broadcast(starts), ["bucket", "__part"])  # at most buckets x SPREAD rows
        .join(F.broadcast(sizes), "bucket")
        .withColumn("__place", place)
        .withColumn("batch", F.floor(F.col("__place") / F.col("__capacity")).cast("long"))
        .withColumn("batch_row", (F.col("__place") % F.col("__capacity")).cast("int"))
        .drop("__part", "__start", "__capacity", "__place")
    )
