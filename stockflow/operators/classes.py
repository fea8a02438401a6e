"""A/B/C classes by cumulative share of adjusted profit, and stockout rankings.

The cumulative share needs one global order (adjusted profit descending,
ties by inventory_id). A single window without a partition key would pull
every position into one task, so the running sum is computed in three
steps instead:

1. range-partition the rows on the sort key into buckets (Spark samples the
   key, so ties on profit are split by inventory_id) and fix the buckets by
   materializing them;
2. total each bucket (one row per bucket) and turn the totals into
   offsets with a window over those few rows;
3. run the sum inside each bucket and add the bucket's offset.

Amounts are summed as decimals, so the sums do not depend on the number of
buckets or the order of addition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import safe_divide

ID = "inventory_id"

DEFAULT_CUTS = (0.7, 0.9)
_AMOUNT = "decimal(38,6)"


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def cumulative_share(
    rows: DataFrame,
    value: str,
    buckets: int | None = None,
    materialize: Callable[[DataFrame], DataFrame] = _checkpoint,
) -> DataFrame:
    """Add cum_perc: the share of ``value`` summed over all rows ranked at or above.

    Rows rank by ``value`` descending, then inventory_id ascending. The
    result is NULL when the grand total is 0.
    """
    spark = rows.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(value).desc(), F.col(ID).asc()]
    ranked = materialize(
        rows.repartitionByRange(max(n, 1), *order).withColumn("_bucket", F.spark_partition_id())
    )
    amount = F.col(value).cast(_AMOUNT)
    totals = ranked.groupBy("_bucket").agg(F.sum(amount).alias("_bucket_total"))
    everything = Window.partitionBy().orderBy("_bucket")
    offsets = totals.select(
        "_bucket",
        F.coalesce(
            F.sum("_bucket_total").over(everything.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast(_AMOUNT),
        ).alias("_offset"),
        F.sum("_bucket_total").over(Window.partitionBy()).alias("_grand_total"),
    )
    within = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.sum(amount).over(within) + F.col("_offset")
    # One row per bucket: the offsets table is bounded by the bucket count.
    return (
        ranked.join(F.broadcast(offsets), "_bucket")
        .withColumn("cum_perc", safe_divide(running, F.col("_grand_total")))
        .drop("_bucket", "_offset", "_grand_total")
    )


def abc_classify(
    loss: DataFrame,
    cuts: tuple[float, float] = DEFAULT_CUTS,
    buckets: int | None = None,
    materialize: Callable[[DataFrame], DataFrame] = _checkpoint,
) -> DataFrame:
    """Label each position A, B or C by cumulative share of adjusted profit.

    A up to the first cut (0.7), B up to the second (0.9), C above. A
    position above 70% on its own is therefore not A. The label is NULL when
    total adjusted profit is 0.
    """
    a_cut, b_cut = cuts
    share = cumulative_share(loss, "adjusted_profit", buckets, materialize)
    cum = F.col("cum_perc")
    label = F.when(cum <= a_cut, "A").when(cum <= b_cut, "B").when(cum > b_cut, "C")
    return share.select(
        ID, "profit", "avg_profit", "sum_days_no_stock", "adjusted_profit", "out_of_stock_loss", "cum_perc",
        label.alias("label"),
    )


def stockout_ranking(counts: DataFrame, abc: DataFrame) -> DataFrame:
    """Positions with stockouts, by event count then loss (both descending)."""
    return (
        counts.join(abc.select(ID, "label", "out_of_stock_loss"), ID, "left")
        .select(ID, "label", "out_of_stock_loss", "num_stockouts")
        .orderBy(F.col("num_stockouts").desc(), F.col("out_of_stock_loss").desc_nulls_last(), F.col(ID).asc())
    )


def class_shares(abc: DataFrame) -> DataFrame:
    """Each class's share of labelled positions and of adjusted profit."""
    per_label = (
        abc.where(F.col("label").isNotNull())
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("positions"), F.sum("adjusted_profit").alias("_profit"))
    )
    # At most three labels: the totals window spans three rows.
    everything = Window.partitionBy()
    return per_label.select(
        "label",
        "positions",
        safe_divide(F.col("positions"), F.sum("positions").over(everything)).alias("position_share"),
        safe_divide(F.col("_profit"), F.sum("_profit").over(everything)).alias("profit_share"),
    )
