"""Whether the tables fit together: rows without a match drop out of profit, classes and scorecards."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.operators.matching import ORDER_ITEM
from stockflow.sources.tables import StockTables

ID = "inventory_id"

CHECKS = (
    "sales_position", "orders_position", "demand_position", "sales_details", "orders_details", "orders_vendor", "deliveries_order",
    "stock_negative", "sales_demand",
)


def _with_match(rows: DataFrame, known: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with ``matched``, true where all ``keys`` are equal to those of a row of ``known``."""
    found = known.select(*keys).dropna().distinct().withColumn("matched", F.lit(True))
    return rows.join(found, list(keys), "left").withColumn("matched", F.coalesce("matched", F.lit(False)))


def audited_rows(t: StockTables, eligible: DataFrame, spans: DataFrame, day_sales: DataFrame) -> DataFrame:
    """Every row that a check looks at: check, ``passed``, ``weight`` (the table rows it stands for) and the row as JSON.

    Values compare exactly and null matches nothing, but a null brand passes. Details
    are checked only where the position is known. ``spans`` are the stretches of
    equal stock and ``day_sales`` the units sold by position and day.
    """

    def check(name: str, rows: DataFrame, passed: Column, weight: Column | None = None) -> DataFrame:
        columns = F.to_json(F.struct(*(c for c in rows.columns if not c.startswith("_") and c != "matched")))
        return rows.select(F.lit(name).alias("check"), F.coalesce(passed, F.lit(False)).alias("passed"), (F.lit(1) if weight is None else weight).cast("long").alias("weight"), columns.alias("row"))

    details = t.opening.groupBy(ID).agg(*(F.min(c).alias(f"_{c}") for c in ("item", "store", "brand")))
    agree = (F.col("item") == F.col("_item")) & (F.col("store") == F.col("_store")) & (F.col("brand").isNull() | (F.col("brand") == F.col("_brand")))
    demand = t.demand.groupBy(ID, F.col("demand_date").alias("sales_date")).agg(F.max("quantity").alias("demand"))
    matched = F.col("matched")
    return reduce(DataFrame.unionByName, [
        check("sales_position", _with_match(t.sales, t.opening, [ID]), matched),
        check("orders_position", _with_match(t.purchases, t.opening, [ID]), matched),
        check("demand_position", _with_match(t.demand, t.opening, [ID]), matched),
        check("sales_details", t.sales.join(details, ID), agree),
        check("orders_details", t.purchases.join(details, ID), agree),
        check("orders_vendor", _with_match(t.purchases, eligible, ["item", "store", "vendor_number"]), matched),
        check("deliveries_order", _with_match(t.deliveries, t.purchases, ORDER_ITEM), matched),
        check("stock_negative", spans, F.col("stock") >= 0, F.col("days")),
        check("sales_demand", day_sales.select(ID, "sales_date", "units").join(demand, [ID, "sales_date"], "left"), F.col("units") <= F.coalesce("demand", F.lit(0))),
    ])


def audit_totals(rows: DataFrame) -> DataFrame:
    """Rows tested and failed, one row per check, also where nothing was tested."""
    names = rows.sparkSession.createDataFrame([(c,) for c in CHECKS], "check string")
    totals = rows.groupBy("check").agg(F.sum("weight").alias("tested"), F.sum(F.when(F.col("passed"), 0).otherwise(F.col("weight"))).alias("failed"))
    return names.join(totals, "check", "left").select("check", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("tested", "failed")))
