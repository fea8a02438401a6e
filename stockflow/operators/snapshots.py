"""Stock on calendar days: daily series, snapshots, reconciliation and order coverage.

These operators read the every-line ledger (see ``ledger.exact_ledger``),
which conserves units: the last balance equals opening stock plus
receipts minus sales.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import safe_divide
from stockflow.operators.ledger import Period

ID = "inventory_id"


def stock_spans(ledger: DataFrame, period: Period) -> DataFrame:
    """The stretches of the period over which each position's end-of-day stock stays the same.

    Each ledger row holds until the day before the position's next ledger row (cut
    to the period); ledger rows after the period end are ignored. Days before a
    position's first ledger row are in no span. Columns: inventory_id, first_day,
    last_day, days, stock.
    """
    start, end = F.lit(period.start_date), F.lit(period.end_date)
    following = Window.partitionBy(ID).orderBy("date")
    spans = ledger.where(F.col("date") <= end).select(
        ID,
        F.greatest(F.col("date"), start).alias("first_day"),
        F.least(F.coalesce(F.date_sub(F.lead("date").over(following), 1), end), end).alias("last_day"),
        F.col("current_stock").alias("stock"),
    )
    return spans.where(F.col("first_day") <= F.col("last_day")).withColumn("days", F.datediff("last_day", "first_day") + 1)


def daily_stock(ledger: DataFrame, period: Period) -> DataFrame:
    """End-of-day stock of every position on every day of the period."""
    return stock_spans(ledger, period).select(ID, F.explode(F.sequence("first_day", "last_day")).alias("date"), "stock")


def latest_balance(ledger: DataFrame, as_of: date) -> DataFrame:
    """Balance of the latest ledger row on or before a date: inventory_id, onhand."""
    return (
        ledger.where(F.col("date") <= F.lit(as_of))
        .groupBy(ID)
        .agg(F.max_by("current_stock", "date").alias("onhand"))
    )


def stock_snapshot(ledger: DataFrame, opening: DataFrame, as_of: date) -> DataFrame:
    """Stock of each opening position on ``as_of``, in the closing snapshot's layout."""
    described = opening.select(ID, "item", "store", "brand", "price")
    return latest_balance(ledger, as_of).join(described, ID, "inner").select(
        ID, "item", "store", "brand", "onhand", "price", F.lit(as_of).alias("end_date")
    )


def snapshot_mismatches(left: DataFrame, right: DataFrame) -> DataFrame:
    """Positions listed in only one of the opening (left) and closing (right) snapshots."""
    a = left.select(ID).distinct().withColumn("_in_left", F.lit(True))
    b = right.select(ID).distinct().withColumn("_in_right", F.lit(True))
    return (
        a.join(b, ID, "full_outer")
        .where(F.col("_in_left").isNull() | F.col("_in_right").isNull())
        .select(
            ID,
            F.when(F.col("_in_right").isNull(), "missing_in_closing").otherwise("missing_in_opening").alias("issue"),
        )
    )


def snapshot_reconciliation(ledger: DataFrame, opening: DataFrame, closing: DataFrame) -> DataFrame:
    """Counted closing stock against the stock implied by the movements.

    computed_onhand is the balance of the latest ledger row on or before the
    closing row's end_date, for positions of the opening snapshot. Only
    exceptions are returned: a non-zero difference or no computed stock.
    Shrinkage shows as a negative difference.
    """
    counted = closing.select(ID, "end_date", F.col("onhand").alias("counted_onhand"))
    known = ledger.join(opening.select(ID), ID, "left_semi")
    computed = (
        counted.select(ID, "end_date")
        .distinct()
        .join(known, ID, "inner")
        .where(F.col("date") <= F.col("end_date"))
        .groupBy(ID, "end_date")
        .agg(F.max_by("current_stock", "date").alias("computed_onhand"))
    )
    diff = F.col("counted_onhand").cast("long") - F.col("computed_onhand")
    return (
        counted.join(computed, [ID, "end_date"], "left")
        .select(ID, "computed_onhand", "counted_onhand", diff.alias("difference"))
        .where(F.col("computed_onhand").isNull() | F.coalesce(F.col("difference") != 0, F.lit(True)))
    )


def open_lines(purchases: DataFrame, day) -> DataFrame:
    """Purchase lines open on a day: ordered on or before it, not received before it."""
    d = F.lit(day) if isinstance(day, date) else day
    return purchases.where(
        (F.col("po_date") <= d) & (F.col("receiving_date").isNull() | (F.col("receiving_date") >= d))
    )


def reorder_candidates(snapshot: DataFrame, policy: DataFrame, purchases: DataFrame, as_of: date) -> DataFrame:
    """Positions at or below their reorder level on ``as_of`` with no open order, per vendor."""
    busy = open_lines(purchases, as_of).select(ID)
    return (
        snapshot.select(ID, "item", "store", "onhand")
        .join(policy, ["item", "store"], "inner")
        .where(F.col("onhand") <= F.col("reorder_level"))
        .join(busy, ID, "left_anti")
        .select(ID, "vendor_number", "onhand", "reorder_level", "order_quantity")
    )


def days_awaiting_delivery(spans: DataFrame, purchases: DataFrame) -> DataFrame:
    """Days at zero stock on which the position had at least one order open.

    An order is open from po_date through receiving_date (for ever if not
    received). Orders and empty ``spans`` both add 1 on their first day and take it
    off after their last. Between two such days nothing changes, so a running sum
    over them is enough to count the days on which both are above zero.
    """
    orders = purchases.where(F.col("receiving_date").isNull() | (F.col("receiving_date") >= F.col("po_date")))
    empty = spans.where(F.col("stock") == 0)

    def steps(rows: DataFrame, first: str, last: str, column: str) -> DataFrame:
        begun = rows.select(ID, F.col(first).alias("date"), F.lit(1).alias(column))
        ended = rows.where(F.col(last).isNotNull()).select(ID, F.date_add(last, 1).alias("date"), F.lit(-1).alias(column))
        return begun.unionByName(ended)

    changes = steps(orders, "po_date", "receiving_date", "open").unionByName(
        steps(empty, "first_day", "last_day", "empty"), allowMissingColumns=True
    ).groupBy(ID, "date").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("open", "empty")))
    in_order = Window.partitionBy(ID).orderBy("date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    between = changes.select(
        ID, F.datediff(F.lead("date").over(in_order), "date").alias("days"),
        *(F.sum(c).over(so_far).alias(c) for c in ("open", "empty")),
    )
    return between.where((F.col("open") > 0) & (F.col("empty") > 0)).groupBy(ID).agg(F.sum("days").alias("days"))


def orders_at_zero_stock(on_order: DataFrame) -> DataFrame:
    """Number of order dates on which the position had nothing on hand."""
    return on_order.groupBy(ID).agg(F.count_if(F.col("current_stock") == 0).alias("orders"))


def days_of_cover(closing: DataFrame, items: DataFrame) -> DataFrame:
    """Days the closing stock lasts at planned mean demand, and the day it runs out."""
    mean = F.col("mean_demand")
    days = F.when(mean.isNotNull() & (mean != 0), F.floor(F.col("onhand") / mean)).cast("long")
    return (
        closing.join(items.select("item", "mean_demand"), "item", "left")
        .select(ID, "end_date", days.alias("days_of_cover"))
        .select(ID, "days_of_cover", F.date_add("end_date", F.col("days_of_cover").cast("int")).alias(
            "expected_stockout_date"
        ))
    )


def stock_valuation(closing: DataFrame) -> DataFrame:
    """Counted closing stock per store: positions, units, value at cost, empty shelves."""
    return closing.groupBy("store").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum(F.col("onhand").cast("long")).alias("units"),
        F.sum(F.col("onhand") * F.col("price")).alias("stock_value"),
        F.count_if(F.col("onhand") == 0).alias("zero_positions"),
    )


def stock_valuation_by_brand(closing: DataFrame, stockouts: DataFrame) -> DataFrame:
    """Counted closing stock per brand and store, and the part of it in positions that had run out before.

    ``stockouts`` holds the number of stockouts per position.
    """
    value, had = F.col("onhand") * F.col("price"), F.col("num_stockouts").isNotNull()
    return closing.join(stockouts, ID, "left").groupBy("brand", "store").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum(F.col("onhand").cast("long")).alias("units"),
        F.sum(value).alias("stock_value"),
        F.count_if(had).alias("stockout_positions"),
        F.sum(F.when(had, value).otherwise(0.0)).alias("stockout_value"),
        F.coalesce(F.sum("num_stockouts"), F.lit(0)).alias("stockouts"),
    )


def lines_on_order(purchases: DataFrame, end_date: date) -> DataFrame:
    """Lines ordered by ``end_date`` and not received by then."""
    d = F.lit(end_date)
    return purchases.where((F.col("po_date") <= d) & (F.col("receiving_date").isNull() | (F.col("receiving_date") > d)))


def open_orders_at(purchases: DataFrame, end_date: date) -> DataFrame:
    """Lines ordered by ``end_date`` and not received by then, per position."""
    return lines_on_order(purchases, end_date).groupBy(ID).agg(
        F.count(F.lit(1)).alias("open_lines"),
        F.sum(F.col("quantity").cast("long")).alias("open_quantity"),
        F.sum("pay_amount").alias("open_value"),
    )


def inventory_turnover(spans: DataFrame, day_sales: DataFrame, period: Period) -> DataFrame:
    """Units sold in the period over average end-of-day stock, per position."""
    stock = spans.groupBy(ID).agg((F.sum(F.col("stock") * F.col("days")) / F.sum("days")).alias("avg_stock"))
    sold = (
        day_sales.where(F.col("sales_date").between(F.lit(period.start_date), F.lit(period.end_date)))
        .groupBy(ID)
        .agg(F.sum("units").alias("units_sold"))
    )
    return stock.join(sold, ID, "left").select(
        ID,
        F.coalesce(F.col("units_sold"), F.lit(0).cast("long")).alias("units_sold"),
        "avg_stock",
        safe_divide(F.coalesce(F.col("units_sold"), F.lit(0)), F.col("avg_stock")).alias("turnover"),
    )


def days_since_last_receipt(closing: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per counted position at its closing date: the last receipt on or before it and the days since.

    Receipts after the closing date do not count. A position never received
    has NULL for both. Columns: inventory_id, store, end_date, onhand,
    last_receipt_date, days_since_last_receipt.
    """
    counted = closing.select("inventory_id", "store", "end_date", "onhand")
    # One row per position and receiving day, so a position with many lines joins at most one row per day.
    receipts = purchases.where(F.col("receiving_date").isNotNull()).select("inventory_id", "receiving_date").distinct()
    last = (
        counted.select("inventory_id", "end_date")
        .join(receipts, "inventory_id")
        .where(F.col("receiving_date") <= F.col("end_date"))
        .groupBy("inventory_id", "end_date")
        .agg(F.max("receiving_date").alias("last_receipt_date"))
    )
    return counted.join(last, ["inventory_id", "end_date"], "left").select(
        "inventory_id",
        "store",
        "end_date",
        "onhand",
        "last_receipt_date",
        F.datediff("end_date", "last_receipt_date").alias("days_since_last_receipt"),
    )
