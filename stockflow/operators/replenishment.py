"""Lead time and demand statistics, safety stock and reorder points.

Means and variances come from one pass of integer sums per key (count, sum,
sum of squares), so no statistic needs a second pass joined back to its own
group. Both are divided exactly once at the end.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions import exact_ratio, moment_variance, round_half_up, safe_divide
from stockflow.operators.ledger import Period

ID = "inventory_id"

# Service factors (z) per class, for about 95%, 90% and 85% service levels.
SERVICE_FACTORS = {"A": 1.65, "B": 1.28, "C": 1.04}


def lead_times(purchases: DataFrame) -> DataFrame:
    """Received purchase lines with lead_time = receiving_date - po_date in days."""
    return purchases.where(F.col("receiving_date").isNotNull()).withColumn(
        "lead_time", F.datediff("receiving_date", "po_date")
    )


def lead_time_moments(lines: DataFrame, by: str | Column) -> DataFrame:
    """Count, sum and sum of squares of lead_time per key."""
    lt = F.col("lead_time").cast("long")
    return lines.groupBy(by).agg(
        F.count("lead_time").alias("_n"), F.sum(lt).alias("_s1"), F.sum(lt * lt).alias("_s2")
    )


def lead_time_stats(purchases: DataFrame, by: str = ID) -> DataFrame:
    """Mean and population variance of lead time per key (received lines only)."""
    m = lead_time_moments(lead_times(purchases), by)
    return m.select(
        by,
        exact_ratio(F.col("_s1"), F.col("_n")).alias("avg_lead_time"),
        moment_variance(F.col("_n"), F.col("_s1"), F.col("_s2")).alias("lt_variance"),
    )


def demand_stats(day_sales: DataFrame, days: DataFrame, period: Period) -> DataFrame:
    """Mean and variance of daily demand over in-stock days, zero-sale days included.

    With U units sold, S the sum of squared line quantities, and D = N - Z
    in-stock days: avg_demand = U / D and d_variance = S / D - avg^2,
    formed as (S*D - U^2) / D^2. Both are 0 when D = 0. The variance can be
    negative when a position has more sales lines than in-stock days.
    """
    per_id = day_sales.groupBy(ID).agg(
        F.sum("units").alias("_u"), F.sum("squared_units").alias("_s")
    )
    d = (F.lit(period.total_days).cast("long") - F.col("sum_days_no_stock")).cast("decimal(38,0)")
    u = F.col("_u").cast("decimal(38,0)")
    s = F.col("_s").cast("decimal(38,0)")
    zero = d == 0
    return per_id.join(days, ID, "inner").select(
        ID,
        F.when(zero, F.lit(0.0)).otherwise(safe_divide(u, d)).alias("avg_demand"),
        F.when(zero, F.lit(0.0)).otherwise(safe_divide(s * d - u * u, d * d)).alias("d_variance"),
    )


def service_factor(label: Column, factors: Mapping[str, float]) -> Column:
    """The service factor of a class, NULL for a class without one."""
    expr = None
    for name, z in factors.items():
        expr = F.when(label == name, F.lit(z)) if expr is None else expr.when(label == name, F.lit(z))
    return expr


def safety_stock(
    lead: DataFrame, demand: DataFrame, abc: DataFrame, factors: Mapping[str, float] = SERVICE_FACTORS
) -> DataFrame:
    """Safety stock and reorder point of each classified position.

    safety_stock = z * sqrt(avg_lead_time * d_variance + avg_demand^2 *
    lt_variance), from unrounded statistics, rounded to 0 places; z by class.
    It is NULL for an unlabelled position or a negative root argument (a
    NaN here would compare as larger than any stock). The four statistics
    are reported at 2 places, and reorder_point = rounded avg_demand *
    rounded avg_lead_time + safety_stock, not rounded again.
    """
    joined = lead.join(demand, ID, "inner").join(abc.select(ID, "label"), ID, "inner")
    arg = F.col("avg_lead_time") * F.col("d_variance") + F.col("avg_demand") * F.col("avg_demand") * F.col(
        "lt_variance"
    )
    ss = F.when(arg >= 0, round_half_up(service_factor(F.col("label"), factors) * F.sqrt(arg), 0))
    out = joined.select(
        ID,
        round_half_up(F.col("avg_lead_time"), 2).alias("avg_lead_time"),
        round_half_up(F.col("avg_demand"), 2).alias("avg_demand"),
        round_half_up(F.col("lt_variance"), 2).alias("lt_variance"),
        round_half_up(F.col("d_variance"), 2).alias("d_variance"),
        "label",
        ss.alias("safety_stock"),
    )
    return out.withColumn("reorder_point", reorder_point_expr())


def reorder_point_expr() -> Column:
    """avg_demand * avg_lead_time + safety_stock over the rounded columns."""
    return F.col("avg_demand") * F.col("avg_lead_time") + F.col("safety_stock")


def reorder_point(safety: DataFrame) -> DataFrame:
    """inventory_id and reorder_point from a safety-stock table."""
    return safety.select(ID, reorder_point_expr().alias("reorder_point"))
