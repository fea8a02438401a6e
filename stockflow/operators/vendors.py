"""Vendor scorecards: delivery reliability, payment terms, lead-time percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions import exact_ratio, moment_variance, round_half_up, safe_divide
from stockflow.operators.replenishment import lead_time_moments, lead_times
from stockflow.functions.text import clean_vendor_name


def vendor_reliability(purchases: DataFrame) -> DataFrame:
    """Mean lead time, its population deviation, and their ratio per vendor name.

    The vendor is the name trimmed and upper-cased, so spelling variants of
    case and surrounding blanks merge; lines without a name are left out.
    Mean at 0 places, deviation at 1, coefficient of variation at 2 from
    the unrounded values (NULL when the mean is 0).
    """
    lines = lead_times(purchases).where(F.col("vendor_name").isNotNull())
    lines = lines.withColumn("vendor_name", clean_vendor_name(F.col("vendor_name")))
    m = lead_time_moments(lines, "vendor_name")
    mean = exact_ratio(F.col("_s1"), F.col("_n"))
    dev = F.sqrt(moment_variance(F.col("_n"), F.col("_s1"), F.col("_s2")))
    return m.select(
        "vendor_name",
        round_half_up(mean, 0).alias("avg_lead_time"),
        round_half_up(dev, 1).alias("lead_time_stddev"),
        round_half_up(safe_divide(dev, mean), 2).alias("coefficient_of_variation"),
    )


def vendor_payment_terms(purchases: DataFrame) -> DataFrame:
    """Order lines, mean days to invoice and to payment, and unpaid share per vendor."""
    to_invoice = F.datediff("invoice_date", "po_date").cast("long")
    to_pay = F.datediff("pay_date", "po_date").cast("long")
    return (
        purchases.groupBy("vendor_number")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(to_invoice).alias("_inv"),
            F.count(to_invoice).alias("_n_inv"),
            F.sum(to_pay).alias("_pay"),
            F.count(to_pay).alias("_n_pay"),
            F.count_if(F.col("pay_date").isNull()).alias("_unpaid"),
        )
        .select(
            "vendor_number",
            "lines",
            exact_ratio(F.col("_inv"), F.col("_n_inv")).alias("avg_days_to_invoice"),
            exact_ratio(F.col("_pay"), F.col("_n_pay")).alias("avg_days_to_pay"),
            exact_ratio(F.col("_unpaid"), F.col("lines")).alias("unpaid_share"),
        )
    )


def lead_time_quantiles(purchases: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 95th percentile of lead time per vendor.

    ``percentile_approx`` keeps a bounded sketch per vendor (relative rank
    error about 1/accuracy), so a vendor with billions of lines still
    aggregates in fixed memory. The line count is exact.
    """
    lt = F.col("lead_time")
    q = F.percentile_approx(lt, [0.5, 0.9, 0.95], accuracy)
    return (
        lead_times(purchases)
        .groupBy("vendor_number")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select(
            "vendor_number",
            "lines",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p95"),
        )
    )


def vendor_lead_time_trend(purchases: DataFrame) -> DataFrame:
    """Per vendor number and calendar month of ordering: received lines, mean lead time and its spread.

    Distinct received lines only. The spread is the population standard
    deviation, from exact integer moments, so months compare on one scale.
    """
    lines = lead_times(purchases.dropDuplicates()).withColumn("month", F.trunc("po_date", "month"))
    lt = F.col("lead_time").cast("long")
    m = lines.groupBy("vendor_number", "month").agg(
        F.count("lead_time").alias("_n"), F.sum(lt).alias("_s1"), F.sum(lt * lt).alias("_s2")
    )
    return m.select(
        "vendor_number",
        "month",
        F.col("_n").alias("received_lines"),
        exact_ratio(F.col("_s1"), F.col("_n")).alias("avg_lead_time"),
        F.sqrt(moment_variance(F.col("_n"), F.col("_s1"), F.col("_s2"))).alias("lead_time_stddev"),
    )
