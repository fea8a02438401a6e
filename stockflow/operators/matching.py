"""Matching units of supply to units of demand in a fixed order, and deliveries to orders.

Two queues are matched by laying their units out on one line: every row of a
queue covers the stretch from the sum of the rows before it to its own end. Where
stretches of the two sides overlap, units meet. All ends of both sides, sorted
once, cut the line into pieces that belong to one row on each side, so there
is no range join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import distinct_rows, exact_sum, month_start, safe_divide

ID = "inventory_id"
ORDER_ITEM = ["vendor_number", "po_number", ID]


def match_in_order(
    supply: DataFrame, supply_order: Sequence, demand: DataFrame, demand_order: Sequence, by: Sequence[str]
) -> DataFrame:
    """Give the units of ``supply`` to ``demand``, first to first, within each group ``by``.

    Both sides have a column ``units``; rows without any are left out. Each order
    must tell the rows of a group apart. Returns one row per pair that
    exchanges units: ``by``, ``supply`` and ``demand`` (the other columns of both
    sides) and ``units``. ``demand`` is null for units left over, ``supply`` for
    units not served.

    A group is matched in one task, so its rows should be few beside the table's;
    sum equal rows first.
    """

    def laid_out(rows: DataFrame, order: Sequence, name: str) -> DataFrame:
        up_to_row = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        columns = F.struct(*(c for c in rows.columns if c not in by))
        return rows.where(F.col("units") > 0).select(*by, F.sum("units").over(up_to_row).alias("_end"), columns.alias(name))

    ends = laid_out(supply, supply_order, "supply").unionByName(laid_out(demand, demand_order, "demand"), allowMissingColumns=True)
    pieces = ends.groupBy(*by, "_end").agg(*(F.any_value(side, F.lit(True)).alias(side) for side in ("supply", "demand")))
    # From the far end back, the last row seen on each side is the one that covers the piece.
    back = Window.partitionBy(*by).orderBy(F.desc("_end"))
    seen = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return pieces.select(
        *by,
        *(F.last(side, ignorenulls=True).over(seen).alias(side) for side in ("supply", "demand")),
        (F.col("_end") - F.coalesce(F.lead("_end").over(back), F.lit(0))).alias("units"),
    )


def lots_to_sales(opening: DataFrame, purchases: DataFrame, sales: DataFrame, end) -> DataFrame:
    """Units sold per position and month, matched to the purchase lots they came from, oldest first.

    Opening stock is the first lot. Lots received up to ``end`` follow by receiving
    date, cheaper ones first on one day. Purchase lines equal in all columns count
    once; ``sales`` must hold each distinct line once. Quantities below 1 don't
    count. Each unit is used once, even if its lot came after the sale. Returns the pairs of :func:`match_in_order`: ``supply`` has
    received (null for opening stock) and unit_cost, ``demand`` month and revenue.
    """
    first = opening.distinct().select(
        ID, F.lit(None).cast("date").alias("received"), F.col("price").alias("unit_cost"), F.col("onhand").cast("long").alias("units"))
    bought = distinct_rows(purchases).where(F.col("receiving_date") <= F.lit(end)).select(
        ID, F.col("receiving_date").alias("received"), F.col("purchase_price").alias("unit_cost"), F.col("quantity").cast("long").alias("units"))
    lots = first.unionByName(bought).where(F.col("units") > 0).groupBy(ID, "received", "unit_cost").agg(F.sum("units").alias("units"))
    months = sales.where(F.col("sales_quantity") > 0).groupBy(ID, month_start(F.col("sales_date")).alias("month")).agg(
        exact_sum(F.col("sales_total")).alias("revenue"), F.sum(F.col("sales_quantity").cast("long")).alias("units"))
    return match_in_order(lots, [F.asc_nulls_first("received"), "unit_cost"], months, ["month"], [ID])


def gross_profit_by_month(matched: DataFrame) -> DataFrame:
    """Gross profit per position and month from :func:`lots_to_sales`; units sold beyond all lots cost nothing."""
    cost = exact_sum(F.col("units") * F.coalesce("supply.unit_cost", F.lit(0.0)))
    return matched.where(F.col("demand").isNotNull()).groupBy(ID, F.col("demand.month").alias("month")).agg(
        F.sum("units").alias("units"),
        F.max("demand.revenue").alias("revenue"),
        cost.alias("cost_of_sales"),
        F.sum(F.when(F.col("supply").isNull(), F.col("units")).otherwise(0)).alias("uncosted_units"),
    ).withColumn("gross_profit", F.col("revenue") - F.col("cost_of_sales"))


def lots_left(matched: DataFrame) -> DataFrame:
    """Units of each lot that no sale used, with their cost: inventory_id, received, unit_cost, units, cost."""
    left = matched.where(F.col("demand").isNull()).select(ID, "supply.received", "supply.unit_cost", "units")
    return left.withColumn("cost", F.col("units") * F.col("unit_cost"))


def delivery_matching(purchases: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Order items with the units that arrived, and what was paid for units that didn't.

    An order item is the lines of one vendor, order number and position; a delivery
    belongs to it when all three are equal. Lines equal in all columns count once in
    both tables. Besides, ``received`` tells whether any line has a receiving date.
    """
    items = distinct_rows(purchases).groupBy(*ORDER_ITEM).agg(
        F.sum(F.col("quantity").cast("long")).alias("ordered"),
        F.coalesce(exact_sum(F.when(F.col("pay_date").isNotNull(), F.col("pay_amount"))), F.lit(0.0)).alias("paid"),
        F.max(F.col("receiving_date").isNotNull()).alias("received"),
    )
    arrived = distinct_rows(deliveries).where(F.col("po_number").isNotNull()).groupBy(*ORDER_ITEM).agg(
        F.sum(F.col("quantity").cast("long")).alias("delivered"),
        F.min("delivery_date").alias("first_delivery"),
        F.max("delivery_date").alias("last_delivery"),
    )
    missing = F.greatest(F.col("ordered") - F.col("delivered"), F.lit(0))
    return (
        items.join(arrived, ORDER_ITEM, "left")
        .withColumn("delivered", F.coalesce("delivered", F.lit(0)))
        .withColumn("missing", missing)
        .select(
            *ORDER_ITEM, "ordered", "delivered", "first_delivery", "last_delivery", "missing", "paid",
            safe_divide(F.col("paid") * F.col("missing"), F.col("ordered")).alias("paid_not_delivered"), "received",
        )
    )


def deliveries_without_order(purchases: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Deliveries, each once, whose vendor, order number and position match no order line."""
    return distinct_rows(deliveries).join(purchases.select(*ORDER_ITEM).distinct(), ORDER_ITEM, "left_anti")


def vendor_fill_rate(matched: DataFrame) -> DataFrame:
    """Per vendor, over the order items received at least in part: the shares of units and of items that arrived in full.

    Units delivered in excess on one item don't make up for those missing on another.
    """
    totals = matched.where("received").groupBy("vendor_number").agg(
        F.count("*").alias("order_items"),
        F.sum("ordered").alias("ordered_units"),
        F.sum(F.col("ordered") - F.col("missing")).alias("filled_units"),
        F.count_if(F.col("missing") == 0).alias("_complete"),
    )
    return totals.select(
        "vendor_number", "order_items", "ordered_units", "filled_units",
        safe_divide(F.col("filled_units"), F.col("ordered_units")).alias("fill_rate"),
        safe_divide(F.col("_complete"), F.col("order_items")).alias("complete_share"),
    )
