"""Stock movements and the end-of-day stock ledger.

A movement is a signed quantity on a day: opening stock on the start date,
received units on the receiving date, sold units negated on the sales date.
The ledger nets a position's movements per day and carries a running
balance.

Two counting rules exist side by side:

* **set** (the default of the analysis): movements are the distinct triples
  (inventory_id, quantity, date), so equal movements of one day collapse even
  across sources. Two equal sales on one day lower stock once.
* **exact**: every distinct line counts; only re-sent copies of a line (equal
  in all its columns) count once. Use it for transaction-level data.

Both ledgers have rows on the same (inventory_id, date) pairs, so they are
computed in one pass over each position's movements in order of days. Sales are first reduced to one row per position and day
(``daily_sales``), which is the only place the raw till lines are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import deal, distinct_rows

ID = "inventory_id"


def daily_sales(sales: DataFrame) -> DataFrame:
    """Sales lines reduced to one row per position and sales day.

    Exact repeats of a line count once. Columns: inventory_id, sales_date,
    lines, units, quantities (the day's distinct line quantities, for the set
    rule), squared_units (sum of squared line quantities) and revenue (sum of
    sales_total as recorded).
    """
    lines = distinct_rows(sales)
    q = F.col("sales_quantity").cast("long")
    return lines.groupBy(ID, "sales_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(q).alias("units"),
        F.collect_set(q).alias("quantities"),
        F.sum(q * q).alias("squared_units"),
        F.sum("sales_total").alias("revenue"),
    )


def stock_movements(opening: DataFrame, purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Distinct signed movements (inventory_id, date, quantity).

    Opening stock on start_date (an opening of 0 is still a movement),
    receipts on receiving_date (lines not yet received give none; receipts
    after the period are kept) and sales negated on sales_date.
    """
    q = F.col("quantity").cast("long")
    return (
        opening.select(ID, F.col("start_date").alias("date"), F.col("onhand").alias("quantity"))
        .unionByName(
            purchases.where(F.col("receiving_date").isNotNull()).select(
                ID, F.col("receiving_date").alias("date"), "quantity"
            )
        )
        .unionByName(
            sales.select(ID, F.col("sales_date").alias("date"), (-F.col("sales_quantity")).alias("quantity"))
        )
        .select(ID, "date", q.alias("quantity"))
        .distinct()
    )


def ledger_table(opening: DataFrame, purchases: DataFrame, day_sales: DataFrame) -> DataFrame:
    """Both ledgers side by side, one row per position and day with a movement.

    ``purchases`` must already hold each distinct line once; ``day_sales`` is
    the output of :func:`daily_sales`. Columns: inventory_id, date,
    quantity and current_stock (set rule), exact_quantity and exact_stock
    (every line counts).
    """
    inflow = opening.select(ID, F.col("start_date").alias("date"), F.col("onhand").cast("long").alias("q")).unionByName(
        purchases.where(F.col("receiving_date").isNotNull()).select(
            ID, F.col("receiving_date").alias("date"), F.col("quantity").cast("long").alias("q")
        )
    )
    # One row per distinct quantity for the set rule; the first of them also carries the day's total.
    outflow = day_sales.select(ID, F.col("sales_date").alias("date"), F.posexplode("quantities").alias("_place", "_q"), "units").select(
        ID, "date", (-F.col("_q")).alias("q"), F.when(F.col("_place") == 0, -F.col("units")).alias("total")
    )
    # All windows below share one shuffle by position and one sort, and hold no table of keys in memory.
    moves = deal(inflow.withColumn("total", F.col("q")).unionByName(outflow), ID)
    by_quantity, day = Window.partitionBy(ID, "date").orderBy("q"), Window.partitionBy(ID, "date")
    through_day = Window.partitionBy(ID).orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    once = moves.select(
        ID, "date", "total",
        F.when(~F.col("q").eqNullSafe(F.lag("q").over(by_quantity)), F.col("q")).alias("q"),
        F.row_number().over(by_quantity).alias("_place"),
    )
    return once.select(
        ID,
        "date",
        F.sum("q").over(day).alias("quantity"),
        F.sum("q").over(through_day).alias("current_stock"),
        F.sum("total").over(day).alias("exact_quantity"),
        F.sum("total").over(through_day).alias("exact_stock"),
        "_place",
    ).where(F.col("_place") == 1).drop("_place")


def set_ledger(ledger: DataFrame) -> DataFrame:
    """The set-rule ledger: inventory_id, date, quantity, current_stock."""
    return ledger.select(ID, "date", "quantity", "current_stock")


def exact_ledger(ledger: DataFrame) -> DataFrame:
    """The every-line ledger: inventory_id, date, quantity, current_stock."""
    return ledger.select(
        ID, "date", F.col("exact_quantity").alias("quantity"), F.col("exact_stock").alias("current_stock")
    )


def stock_ledger(opening: DataFrame, purchases: DataFrame, sales: DataFrame, dedupe: bool = True) -> DataFrame:
    """End-of-day stock on every date a position moved.

    ``dedupe=True`` applies the set rule; ``dedupe=False`` counts every
    distinct line. Stock may go negative; that is kept.
    """
    table = ledger_table(opening, distinct_rows(purchases), daily_sales(sales))
    return set_ledger(table) if dedupe else exact_ledger(table)


@dataclass(frozen=True)
class Period:
    """The analysis period: first and last day, and its length in days."""

    start_date: date | None
    end_date: date | None
    total_days: int | None


def analysis_period(opening: DataFrame, closing: DataFrame) -> DataFrame:
    """One row: earliest opening date, latest closing date, days inclusive.

    NULL dates are ignored; a missing bound leaves total_days NULL.
    """
    bounds = (
        opening.select(F.col("start_date"), F.lit(None).cast("date").alias("end_date"))
        .unionByName(closing.select(F.lit(None).cast("date").alias("start_date"), F.col("end_date")))
        .agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"))
    )
    return bounds.select(
        "start_date",
        "end_date",
        (F.datediff("end_date", "start_date") + 1).cast("int").alias("total_days"),
    )


def period_bounds(period: DataFrame) -> Period:
    """Fetch the one-row period as constants, so later plans fold them in."""
    row = period.first()
    if row is None:
        return Period(None, None, None)
    return Period(row["start_date"], row["end_date"], row["total_days"])


def stockout_events(ledger: DataFrame, stock_col: str = "current_stock") -> DataFrame:
    """Ledger dates that close at exactly zero stock (negative is not a stockout)."""
    return ledger.where(F.col(stock_col) == 0).select(ID, "date")


def stockout_counts(events: DataFrame) -> DataFrame:
    """Number of stockout events per position: inventory_id, num_stockouts."""
    return events.groupBy(ID).agg(F.count(F.lit(1)).alias("num_stockouts"))


def positions(opening: DataFrame, purchases: DataFrame, with_store: bool = True) -> DataFrame:
    """Distinct positions seen in opening stock or purchase orders."""
    cols = [ID, "store"] if with_store else [ID]
    return opening.select(*cols).unionByName(purchases.select(*cols)).distinct()


def position_history(table: DataFrame, ids: Iterable[str]) -> DataFrame:
    """Rows of the chosen positions, matched exactly; an empty list gives none."""
    wanted = list(ids)
    if not wanted:
        return table.where(F.lit(False))
    return table.where(F.col(ID).isin(wanted))
