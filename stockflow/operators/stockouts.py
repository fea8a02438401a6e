"""Stockout episodes: how long each stockout lasted, and what it adds up to.

An episode runs from a stockout day to the first receipt on or after it.
The lookup is a forward as-of, computed with one window per position over
stockouts and receipts sorted by date descending (receipts first on a
shared day), carrying the earliest receipt date seen so far. A frame that
ends at "unbounded following" would be recomputed for every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.ledger import Period

ID = "inventory_id"

OPEN_ENDED_MODES = ("drop", "period_end")


def next_receipts(events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each stockout event with the earliest receiving date on or after it (or NULL)."""
    receipts = (
        purchases.where(F.col("receiving_date").isNotNull())
        .select(ID, F.col("receiving_date").alias("date"))
        .distinct()
        .select(ID, "date", F.lit(0).alias("kind"))
    )
    stockouts = events.select(ID, "date", F.lit(1).alias("kind"))
    later_first = (
        Window.partitionBy(ID)
        .orderBy(F.col("date").desc(), F.col("kind").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    nearest = F.min(F.when(F.col("kind") == 0, F.col("date"))).over(later_first)
    return (
        receipts.unionByName(stockouts)
        .select(ID, "date", "kind", nearest.alias("next_receiving_date"))
        .where(F.col("kind") == 1)
        .drop("kind")
    )


def stockout_episodes(
    events: DataFrame,
    purchases: DataFrame,
    ids: DataFrame,
    period: Period | None = None,
    open_ended: str = "drop",
    clip: bool = False,
) -> DataFrame:
    """Stockout episodes, plus one filler row per position without an episode.

    ``ids`` lists the positions to report (inventory_id). Defaults: a
    stockout with no later receipt is dropped, and episodes are not cut at
    the period end. ``open_ended="period_end"`` lets such a stockout run to
    the period end instead; ``clip=True`` drops stockouts after the period
    end and counts days only up to it. Filler rows are (NULL, NULL, 0).
    """
    if open_ended not in OPEN_ENDED_MODES:
        raise ValueError(f"open_ended must be one of {OPEN_ENDED_MODES}")
    if (open_ended == "period_end" or clip) and (period is None or period.end_date is None):
        raise ValueError("this mode needs the period end date")
    episodes = next_receipts(events, purchases)
    end = F.lit(period.end_date) if period is not None else None
    if clip:
        episodes = episodes.where(F.col("date") <= end)
    if open_ended == "period_end":
        episodes = episodes.withColumn("next_receiving_date", F.coalesce("next_receiving_date", end))
    else:
        episodes = episodes.where(F.col("next_receiving_date").isNotNull())
    until = F.least(F.col("next_receiving_date"), end) if clip else F.col("next_receiving_date")
    episodes = episodes.withColumn("days_no_stock", F.datediff(until, F.col("date")))
    return ids.select(ID).distinct().join(episodes, ID, "left").select(
        ID, "date", "next_receiving_date", F.coalesce("days_no_stock", F.lit(0)).alias("days_no_stock")
    )


def stockout_days(episodes: DataFrame) -> DataFrame:
    """Total days without stock per position (Z): inventory_id, sum_days_no_stock."""
    return episodes.groupBy(ID).agg(F.sum(F.col("days_no_stock").cast("long")).alias("sum_days_no_stock"))


def matched_late_episodes(late: DataFrame, episodes: DataFrame) -> DataFrame:
    """Late arrivals joined to the episode they ended (same start and end dates)."""
    ep = episodes.where(F.col("date").isNotNull()).select(
        ID, F.col("date").alias("prev_date"), F.col("next_receiving_date").alias("date"), "days_no_stock"
    )
    return late.join(ep, [ID, "prev_date", "date"], "inner")


def late_arrival_days(late: DataFrame, episodes: DataFrame) -> DataFrame:
    """Days without stock in episodes that ended with a late arrival, per position."""
    return (
        matched_late_episodes(late, episodes)
        .groupBy(ID)
        .agg(F.sum(F.col("days_no_stock").cast("long")).alias("total_days_no_stock"))
    )
