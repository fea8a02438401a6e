"""Revenue, cost, profit and the profit lost while out of stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions import safe_divide
from stockflow.operators.ledger import Period

ID = "inventory_id"


def sales_summary(day_sales: DataFrame) -> DataFrame:
    """Units sold (U) and revenue per position, from the per-day sales table.

    Revenue is the sum of sales_total as recorded, never recomputed from
    the rounded shelf price.
    """
    return day_sales.groupBy(ID).agg(
        F.sum("units").alias("total_sales_quantity"),
        F.sum("revenue").alias("revenue"),
    )


def average_cost(opening: DataFrame, purchases: DataFrame, weighted: bool = False) -> DataFrame:
    """Average unit cost per position over its purchase lots and opening stock.

    Default: the plain mean price over distinct (inventory_id, quantity,
    price) lots, so quantity is ignored and equal lots count once; columns
    sum_purchase_price, total_purchase_quantity, avg_cost.
    ``weighted=True``: every purchase line and non-zero opening stock
    weighted by quantity; columns total_cost, total_quantity, avg_cost.
    ``purchases`` must hold each distinct line once.
    """
    lots = purchases.select(ID, F.col("quantity").cast("long").alias("quantity"),
                            F.col("purchase_price").alias("price"))
    stock = opening.where(F.col("onhand") != 0).select(
        ID, F.col("onhand").cast("long").alias("quantity"), "price"
    )
    lots = lots.unionByName(stock)
    if not weighted:
        return lots.distinct().groupBy(ID).agg(
            F.sum("price").alias("sum_purchase_price"),
            F.sum("quantity").alias("total_purchase_quantity"),
            F.avg("price").alias("avg_cost"),
        )
    totals = lots.groupBy(ID).agg(
        F.sum(F.col("quantity") * F.col("price")).alias("total_cost"),
        F.sum("quantity").alias("total_quantity"),
    )
    return totals.select(ID, "total_cost", "total_quantity",
                         safe_divide(F.col("total_cost"), F.col("total_quantity")).alias("avg_cost"))


def position_profit(summary: DataFrame, cost: DataFrame) -> DataFrame:
    """Profit = revenue - avg_cost * units sold, for positions with sales and a cost."""
    return summary.join(cost.select(ID, "avg_cost"), ID, "inner").select(
        ID, (F.col("revenue") - F.col("avg_cost") * F.col("total_sales_quantity")).alias("profit")
    )


def stockout_loss(profit: DataFrame, days: DataFrame, period: Period) -> DataFrame:
    """Profit per in-stock day, the loss over stockout days, and adjusted profit.

    With N the period length, Z the stockout days and D = N - Z:
    avg_profit = profit / D (0 when D = 0; a negative D is used as is),
    out_of_stock_loss = avg_profit * Z, adjusted_profit = profit + loss.
    """
    n = F.lit(period.total_days).cast("long")
    d = n - F.col("sum_days_no_stock")
    avg = F.when(d == 0, F.lit(0.0)).otherwise(safe_divide(F.col("profit"), d))
    joined = profit.join(days, ID, "inner").withColumn("avg_profit", avg)
    loss = F.col("avg_profit") * F.col("sum_days_no_stock")
    return joined.select(
        ID,
        "profit",
        "avg_profit",
        "sum_days_no_stock",
        (F.col("profit") + loss).alias("adjusted_profit"),
        loss.alias("out_of_stock_loss"),
    )


def profit_totals(loss: DataFrame) -> DataFrame:
    """One row: total profit, total adjusted profit, and loss as % of actual profit."""
    totals = loss.agg(
        F.sum("profit").alias("total_profit"), F.sum("adjusted_profit").alias("total_adjusted_profit")
    )
    return totals.select(
        "total_profit",
        "total_adjusted_profit",
        safe_divide((F.col("total_adjusted_profit") - F.col("total_profit")) * 100, F.col("total_profit")).alias(
            "loss_pct"
        ),
    )


def brand_stockout_loss(loss: DataFrame, opening: DataFrame) -> DataFrame:
    """Profit, stockout loss and adjusted profit per brand of the opening snapshot."""
    brands = opening.select(ID, "brand")
    return (
        loss.join(brands, ID, "left")
        .groupBy("brand")
        .agg(
            F.count(F.lit(1)).alias("positions"),
            F.sum("profit").alias("profit"),
            F.sum("out_of_stock_loss").alias("out_of_stock_loss"),
            F.sum("adjusted_profit").alias("adjusted_profit"),
        )
    )
