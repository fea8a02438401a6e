"""What customers bought instead when a position was out of stock."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import round_half_up, safe_divide
from stockflow.operators.ledger import Period

ID = "inventory_id"


def running_group_sales(sold: DataFrame, groups: DataFrame, period: Period) -> DataFrame:
    """Units each store sold of each brand up to every day: store, brand, date, running_units.

    The first row of a group is the day before the period, with 0 units.
    """
    first = F.lit(period.start_date - timedelta(days=1))
    calendar = groups.distinct().withColumn("date", F.explode(F.sequence(first, F.lit(period.end_date))))
    by_day = sold.groupBy("store", "brand", "date").agg(F.sum("units").alias("units"))
    so_far = Window.partitionBy("store", "brand").orderBy("date")
    return calendar.join(by_day, ["store", "brand", "date"], "left").select(
        "store", "brand", "date", F.coalesce(F.sum("units").over(so_far), F.lit(0)).alias("running_units")
    )


def stockout_substitution(spans: DataFrame, day_sales: DataFrame, opening: DataFrame, period: Period) -> DataFrame:
    """Extra units that other items of the same brand and store sold while a position was out of stock.

    A position is out on a day if the day before closed at 0 or less, and in stock
    if it closed above 0. What the others sell on its days in stock tells what they
    would have sold anyway. Positions are never paired: what a brand sold over a
    stretch of days is the difference of two running totals, and a position's own
    sales are taken off. Columns: inventory_id, days_out, days_in, others_out,
    others_in, own_in, moved_units and moved_share, the part of the position's usual
    sales that moved; null without days or sales to compare with.
    """
    sides = {"out": F.col("out"), "in": ~F.col("out")}
    places = opening.groupBy(ID).agg(F.min(F.struct("store", "brand")).alias("_place")).select(ID, "_place.*")
    in_period = F.col("date").between(F.lit(period.start_date), F.lit(period.end_date))
    sold = day_sales.withColumnRenamed("sales_date", "date").where(in_period).select(ID, "date", "units").join(places, ID)
    running = running_group_sales(sold, places.select("store", "brand"), period)

    # The days a span decides on begin the day after its first and end the day after its last.
    until = F.least(F.date_add("last_day", 1), F.lit(period.end_date))
    ends = F.array(F.struct(until.alias("date"), F.lit(1).alias("sign")), F.struct(F.col("first_day").alias("date"), F.lit(-1).alias("sign")))
    cuts = spans.select(ID, (F.col("stock") <= 0).alias("out"), F.inline(ends)).join(places, ID).join(running, ["store", "brand", "date"])
    days = F.col("sign") * F.datediff("date", F.lit(period.start_date)).cast("long")
    units = F.col("sign") * F.col("running_units")
    all_sales = cuts.groupBy(ID).agg(
        *(F.sum(F.when(when, value).otherwise(0)).alias(name + side) for side, when in sides.items() for name, value in (("days_", days), ("all_", units)))
    )

    none = F.lit(None)
    states = spans.select(ID, F.date_add("first_day", 1).alias("date"), (F.col("stock") <= 0).alias("out"), none.cast("long").alias("units"))
    sales = sold.select(ID, "date", none.cast("boolean").alias("out"), "units")
    state = F.last("out", ignorenulls=True).over(Window.partitionBy(ID).orderBy("date"))
    own_sales = states.unionByName(sales).withColumn("out", state).groupBy(ID).agg(
        *(F.coalesce(F.sum(F.when(when, F.col("units"))), F.lit(0)).alias("own_" + side) for side, when in sides.items())
    )

    usual = safe_divide(F.col("days_out"), F.col("days_in"))
    moved = F.col("others_out") - F.col("others_in") * usual
    return (
        all_sales.where(F.col("days_out") > 0).join(own_sales, ID)
        .withColumns({f"others_{side}": F.col(f"all_{side}") - F.col(f"own_{side}") for side in sides})
        .select(
            ID, "days_out", "days_in", "others_out", "others_in", "own_in",
            round_half_up(moved, 6).alias("moved_units"), round_half_up(safe_divide(moved, F.col("own_in") * usual), 6).alias("moved_share"),
        )
    )
