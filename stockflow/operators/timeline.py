"""Event sequences per position: receipts, orders and stockouts, and as-of lookups.

Both lookups here are written as a union of two event streams and one
window per position, never as an inequality join. An inequality join pairs
every order with every earlier ledger row of its position, which grows with
the square of the history; the window reads each row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ID = "inventory_id"

RECEIVING_DAY = "Receiving_Day"
PURCHASE_DAY = "Purchase_Day"
STOCKOUT_DAY = "StockOut_Day"


def replenishment_timeline(events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Receipt, order and stockout days of each position, each with its predecessor.

    ``events`` are stockout events (inventory_id, date). On one day a
    receipt (rank 1) comes before an order (rank 2), which comes before a
    stockout (rank 3); receipts of one day are ordered by order date. Equal
    events collapse. Only receipts carry po_date.
    """
    receipts = purchases.where(F.col("receiving_date").isNotNull()).select(
        ID, "po_date", F.lit(RECEIVING_DAY).alias("day_type"), F.col("receiving_date").alias("date"),
        F.lit(1).alias("rank"),
    )
    orders = purchases.select(
        ID, F.lit(None).cast("date").alias("po_date"), F.lit(PURCHASE_DAY).alias("day_type"),
        F.col("po_date").alias("date"), F.lit(2).alias("rank"),
    )
    stockouts = events.select(
        ID, F.lit(None).cast("date").alias("po_date"), F.lit(STOCKOUT_DAY).alias("day_type"), "date",
        F.lit(3).alias("rank"),
    )
    timeline = receipts.unionByName(orders).unionByName(stockouts).distinct()
    order = Window.partitionBy(ID).orderBy("date", "rank", F.col("po_date").asc_nulls_first())
    return timeline.select(
        ID,
        "po_date",
        "day_type",
        "date",
        F.lag("day_type").over(order).alias("prev_day_type"),
        F.lag("date").over(order).alias("prev_date"),
    )


def late_arrivals(timeline: DataFrame) -> DataFrame:
    """Receipts whose preceding event is a stockout: the order came too late."""
    return timeline.where((F.col("day_type") == RECEIVING_DAY) & (F.col("prev_day_type") == STOCKOUT_DAY))


def stock_on_order_date(ledger: DataFrame, purchases: DataFrame) -> DataFrame:
    """Stock of each position on each distinct order date (backward as-of).

    For every distinct (inventory_id, po_date), the latest ledger row dated
    on or before po_date. Order dates with no earlier ledger row are dropped.
    Ledger rows sort before order dates on the same day, and the last ledger
    date and balance are carried forward over the position's events.
    """
    book = ledger.select(
        ID, "date", F.lit(None).cast("date").alias("po_date"), F.col("date").alias("ledger_date"),
        F.col("current_stock"), F.lit(0).alias("kind"),
    )
    asks = purchases.select(ID, F.col("po_date").alias("date"), "po_date").distinct().select(
        ID, "date", "po_date", F.lit(None).cast("date").alias("ledger_date"),
        F.lit(None).cast("long").alias("current_stock"), F.lit(1).alias("kind"),
    )
    so_far = (
        Window.partitionBy(ID).orderBy("date", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest = F.when(F.col("kind") == 0, F.struct("ledger_date", "current_stock"))
    carried = book.unionByName(asks).select(
        ID, "kind", "po_date", F.last(latest, ignorenulls=True).over(so_far).alias("hit")
    )
    return carried.where((F.col("kind") == 1) & F.col("hit").isNotNull()).select(
        ID,
        F.col("hit.ledger_date").alias("date"),
        "po_date",
        F.col("hit.current_stock").alias("current_stock"),
    )
