"""Order audit table and the class and store scorecards built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions import exact_ratio, exact_sum, round_half_up, safe_divide
from stockflow.functions.text import clean_vendor_name
from stockflow.operators.stockouts import matched_late_episodes

ID = "inventory_id"

VENDOR_MATCHES = ("position", "order")

BEHAVIOUR_COUNTS = (
    "at_or_above",
    "at_or_above_with_stockout",
    "at_or_above_no_stockout",
    "below",
    "below_with_stockout",
    "order_after_stockout",
    "below_no_stockout",
)


def order_details(
    on_order: DataFrame,
    late: DataFrame,
    rop: DataFrame,
    counts: DataFrame,
    abc: DataFrame,
    purchases: DataFrame,
    vendor_match: str = "position",
) -> DataFrame:
    """Audit row for each order date of each position.

    Starts from the stock on each order date; a late arrival of that order
    date sets stockout_date and receiving_date_after_stockout. Reorder
    point, stockout count (NULL, not 0, when there were none), class and
    loss are attached by position. Vendor details are the distinct (store,
    brand, vendor_name, vendor_number) of the position's purchase lines
    (``vendor_match="position"``, which repeats each row once per vendor
    the position ever used) or of the lines of that order date
    (``vendor_match="order"``).
    """
    if vendor_match not in VENDOR_MATCHES:
        raise ValueError(f"vendor_match must be one of {VENDOR_MATCHES}")
    keys = [ID] if vendor_match == "position" else [ID, "po_date"]
    vendors = purchases.select(
        *keys, "store", "brand", clean_vendor_name(F.col("vendor_name")).alias("vendor_name"), "vendor_number"
    ).distinct()
    arrivals = late.select(
        ID, "po_date", F.col("prev_date").alias("stockout_date"),
        F.col("date").alias("receiving_date_after_stockout"),
    )
    details = (
        on_order.select(ID, "po_date", "current_stock")
        .join(arrivals, [ID, "po_date"], "left")
        .join(rop.select(ID, "reorder_point"), ID, "left")
        .join(counts.select(ID, "num_stockouts"), ID, "left")
        .join(abc.select(ID, "label", "out_of_stock_loss"), ID, "left")
        .join(vendors, keys, "left")
    )
    return details.select(
        ID, "label", "po_date", "stockout_date", "receiving_date_after_stockout", "current_stock",
        "reorder_point", "num_stockouts", "out_of_stock_loss", "store", "brand", "vendor_name",
        "vendor_number",
    )


def reorder_behaviour(details: DataFrame, by: str = "label") -> DataFrame:
    """Seven counts of labelled order rows by stock against the reorder point.

    A row is at or above (stock >= ROP) or below; "with stockout" means the
    order's receipt ended a stockout. Below-ROP rows without a stockout
    split into orders placed at zero stock and the rest. A NULL ROP counts
    nowhere.
    """
    stock, rop = F.col("current_stock"), F.col("reorder_point")
    above, below = stock >= rop, stock < rop
    late = F.col("stockout_date").isNotNull()
    conditions = (
        above,
        above & late,
        above & ~late,
        below,
        below & late,
        below & ~late & (stock == 0),
        below & ~late & (stock != 0),
    )
    return (
        details.where(F.col("label").isNotNull())
        .groupBy(by)
        .agg(*[F.count_if(c).alias(name) for name, c in zip(BEHAVIOUR_COUNTS, conditions)])
    )


def late_arrival_loss(
    late_days: DataFrame, abc: DataFrame, by: str = "label", stores: DataFrame | None = None
) -> DataFrame:
    """Profit, late-arrival loss and total stockout loss per class or store.

    late-arrival loss of a position = avg_profit * its late-arrival episode
    days (0 if none). Every classified position counts; by store, a
    position is matched to its stores through ``stores`` (inventory_id,
    store) and counts under each. Values are unrounded.
    """
    rows = abc.join(late_days, ID, "left").withColumn(
        "_late_loss", F.coalesce(F.col("avg_profit") * F.col("total_days_no_stock"), F.lit(0.0))
    )
    if by == "store":
        if stores is None:
            raise ValueError("grouping by store needs the position-to-store table")
        rows = rows.join(stores.select(ID, "store").distinct(), ID, "inner")
    return rows.groupBy(by).agg(
        exact_sum(F.col("profit")).alias("profit"),
        exact_sum(F.col("_late_loss")).alias("late_arrival_loss"),
        exact_sum(F.col("out_of_stock_loss")).alias("total_loss"),
    )


def class_report(late_loss: DataFrame, behaviour: DataFrame) -> DataFrame:
    """Class scorecard: money at 0 places, shares of profit (in %) at 2."""
    return late_loss.join(behaviour, "label", "inner").select(
        "label",
        round_half_up(F.col("profit"), 0).alias("total_profit"),
        round_half_up(F.col("late_arrival_loss"), 0).alias("late_arrival_loss"),
        round_half_up(safe_divide(F.col("late_arrival_loss") * 100, F.col("profit")), 2).alias(
            "late_arrival_loss_pct"
        ),
        round_half_up(F.col("total_loss"), 0).alias("total_loss"),
        round_half_up(safe_divide(F.col("total_loss") * 100, F.col("profit")), 2).alias("total_loss_pct"),
        *BEHAVIOUR_COUNTS,
    )


def store_report(late_loss: DataFrame, behaviour: DataFrame) -> DataFrame:
    """Store scorecard at 2 places, with shares of orders at or above and below ROP."""
    placed = F.col("at_or_above") + F.col("below")
    return late_loss.join(behaviour, "store", "inner").select(
        "store",
        round_half_up(F.col("profit"), 2).alias("profit"),
        round_half_up(F.col("late_arrival_loss"), 2).alias("late_arrival_loss"),
        round_half_up(safe_divide(F.col("late_arrival_loss") * 100, F.col("profit")), 2).alias(
            "late_arrival_loss_pct"
        ),
        "at_or_above",
        round_half_up(exact_ratio(F.col("at_or_above"), placed), 2).alias("at_or_above_share"),
        "at_or_above_with_stockout",
        "at_or_above_no_stockout",
        "below",
        round_half_up(exact_ratio(F.col("below"), placed), 2).alias("below_share"),
        "below_with_stockout",
        "order_after_stockout",
        "below_no_stockout",
    )


def reorder_rates(behaviour: DataFrame, by: str = "label") -> DataFrame:
    """Share of orders below ROP and the outcome shares, as unrounded fractions."""
    below = F.col("below")
    return behaviour.select(
        by,
        exact_ratio(below, F.col("at_or_above") + below).alias("below_share"),
        exact_ratio(F.col("below_with_stockout"), below).alias("below_stockout_rate"),
        exact_ratio(F.col("order_after_stockout"), below).alias("after_stockout_rate"),
        exact_ratio(F.col("below_no_stockout"), below).alias("below_no_stockout_rate"),
        exact_ratio(F.col("at_or_above_with_stockout"), F.col("at_or_above")).alias("above_stockout_rate"),
    )


def loss_attribution(details: DataFrame, episodes: DataFrame, loss: DataFrame) -> DataFrame:
    """Share of all stockout loss in late-arrival episodes ordered below ROP.

    An episode is attributed when an audit row of its position has the
    episode's start as stockout_date, its end as the receipt after the
    stockout, and stock below the reorder point. Each episode counts once.
    """
    below = details.where(F.col("current_stock") < F.col("reorder_point")).select(
        ID,
        F.col("stockout_date").alias("date"),
        F.col("receiving_date_after_stockout").alias("next_receiving_date"),
    )
    attributed = (
        episodes.where(F.col("date").isNotNull())
        .join(below, [ID, "date", "next_receiving_date"], "left_semi")
        .join(loss.select(ID, "avg_profit"), ID, "inner")
        .select((F.col("avg_profit") * F.col("days_no_stock")).alias("_below"), F.lit(None).cast("double").alias("_all"))
    )
    everything = loss.select(F.lit(None).cast("double").alias("_below"), F.col("out_of_stock_loss").alias("_all"))
    sums = attributed.unionByName(everything).agg(
        F.coalesce(F.sum("_below"), F.lit(0.0)).alias("below_rop_loss"),
        F.coalesce(F.sum("_all"), F.lit(0.0)).alias("total_loss"),
    )
    return sums.select(
        "below_rop_loss", "total_loss", safe_divide(F.col("below_rop_loss"), F.col("total_loss")).alias("share")
    )


def vendor_stockout_loss(late: DataFrame, episodes: DataFrame, loss: DataFrame, purchases: DataFrame) -> DataFrame:
    """Late-arrival stockout loss charged in full to each vendor of the late order."""
    matched = matched_late_episodes(late, episodes).join(loss.select(ID, "avg_profit"), ID, "left")
    matched = matched.select(
        ID, "po_date", "date",
        (F.coalesce(F.col("avg_profit"), F.lit(0.0)) * F.col("days_no_stock")).alias("_loss"),
    )
    vendors = purchases.select(
        ID, "po_date", F.col("receiving_date").alias("date"), "vendor_number"
    ).distinct()
    return (
        matched.join(vendors, [ID, "po_date", "date"], "inner")
        .groupBy("vendor_number")
        .agg(F.count(F.lit(1)).alias("late_arrivals"), F.sum("_loss").alias("late_arrival_loss"))
    )
