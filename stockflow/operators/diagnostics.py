"""Distribution tables behind the usual inventory charts.

Histograms of prices, markups and order ratios, lead-time densities per
vendor and store, and the share of days each item spent at zero stock.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.functions import round_half_even, safe_divide
from stockflow.operators.replenishment import lead_times

ID = "inventory_id"

DEFAULT_BINS = 20
# Lead-time grid for densities: 0 to 30 days in half days.
DEFAULT_GRID = tuple(i / 2 for i in range(61))

HISTOGRAM_SCHEMA = T.StructType(
    [
        T.StructField("bin", T.IntegerType(), False),
        T.StructField("low", T.DoubleType(), True),
        T.StructField("high", T.DoubleType(), True),
        T.StructField("count", T.LongType(), False),
    ]
)


def histogram(df: DataFrame, column: str, bins: int = DEFAULT_BINS) -> DataFrame:
    """Equal-width histogram of a numeric column; NULLs are ignored.

    Bin k (1..bins) covers [lo + (k-1)w, lo + kw) with w = (hi - lo) / bins,
    and the maximum falls in the last bin. Empty bins are listed with count
    0. A constant column gives one bin with low = high; no values give no
    rows. The minimum and maximum are fetched first as two constants.
    """
    if bins < 1:
        raise ValueError("bins must be a positive integer")
    spark = df.sparkSession
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    lo, hi = values.agg(F.min("v"), F.max("v")).first()
    if lo is None:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    n_bins = 1 if lo == hi else bins
    width = (hi - lo) / n_bins
    edges = spark.range(1, n_bins + 1).select(F.col("id").cast("int").alias("bin"))
    low = F.lit(lo) + (F.col("bin") - 1) * F.lit(width)
    high = F.lit(lo) + F.col("bin") * F.lit(width)
    edges = edges.select("bin", low.alias("low"), high.alias("high"))
    if n_bins == 1:
        edges = edges.select("bin", "low", F.lit(hi).alias("high"))
        counts = values.agg(F.count(F.lit(1)).alias("count")).select(F.lit(1).alias("bin"), "count")
    else:
        guess = F.least(F.greatest(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(1)),
                        F.lit(n_bins))
        # Nudge by one bin where floating-point division disagrees with the edges.
        k = F.col("_k")
        k_low = F.lit(lo) + (k - 1) * F.lit(width)
        k_high = F.lit(lo) + k * F.lit(width)
        fixed = (
            F.when((F.col("v") < k_low) & (k > 1), k - 1)
            .when((F.col("v") >= k_high) & (k < n_bins), k + 1)
            .otherwise(k)
        )
        counts = values.withColumn("_k", guess).groupBy(fixed.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return edges.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"), "low", "high",
        F.coalesce(F.col("count"), F.lit(0).cast("long")).alias("count"),
    ).orderBy("bin")


def item_price_pairs(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Every distinct (item, purchase_price, sales_price) seen for an item.

    Each side is reduced to its distinct prices per item before the join,
    so the join emits exactly the output pairs and nothing more.
    """
    bought = purchases.where(F.col("purchase_price").isNotNull()).select("item", "purchase_price").distinct()
    sold = sales.where(F.col("sales_price").isNotNull()).select("item", "sales_price").distinct()
    return bought.join(sold, "item", "inner").select("item", "purchase_price", "sales_price")


def item_margins(pairs: DataFrame) -> DataFrame:
    """Markup on cost in percent; NULL when the buying price is 0."""
    return pairs.withColumn(
        "margin_pct",
        safe_divide(F.lit(100.0) * (F.col("sales_price") - F.col("purchase_price")), F.col("purchase_price")),
    )


def lead_time_density(purchases: DataFrame, grid: Sequence[float] = DEFAULT_GRID) -> DataFrame:
    """Gaussian kernel density of lead time per vendor and store.

    Bandwidth h = s * n^(-1/5) with s the sample deviation; each curve is
    scaled by the store's share of the vendor's received lines. Groups with
    fewer than two lines or no spread are skipped. Lead times are integer
    days, so lines are first counted per distinct lead time; the grid is a
    short parameter list expanded in place.
    """
    lines = lead_times(purchases)
    counts = lines.groupBy("vendor_number", "store", "lead_time").agg(F.count(F.lit(1)).alias("_c"))
    lt = F.col("lead_time").cast("double")
    groups = counts.groupBy("vendor_number", "store").agg(
        F.sum("_c").alias("_n"),
        F.sum(F.col("_c") * lt).alias("_s1"),
        F.sum(F.col("_c") * lt * lt).alias("_s2"),
    )
    vendor_lines = groups.groupBy("vendor_number").agg(F.sum("_n").alias("_vendor_n"))
    n = F.col("_n").cast("double")
    sd = F.sqrt(safe_divide(n * F.col("_s2") - F.col("_s1") * F.col("_s1"), n * (n - 1)))
    kept = (
        groups.join(vendor_lines, "vendor_number", "inner")
        .select("vendor_number", "store", "_n", "_vendor_n", sd.alias("_sd"))
        .where((F.col("_n") >= 2) & (F.col("_sd") > 0))
        .withColumn("_h", F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    )
    points = F.array(*[F.lit(float(x)) for x in grid])
    z = (F.col("x") - F.col("lead_time")) / F.col("_h")
    phi = F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    terms = counts.join(kept, ["vendor_number", "store"], "inner").select(
        "vendor_number", "store", "lead_time", "_c", "_n", "_vendor_n", "_h", F.explode(points).alias("x")
    )
    summed = terms.groupBy("vendor_number", "store", "x").agg(
        F.sum(F.col("_c") * phi).alias("_k"),
        F.first("_n").alias("_n"),
        F.first("_vendor_n").alias("_vendor_n"),
        F.first("_h").alias("_h"),
    )
    share = F.col("_n") / F.col("_vendor_n")
    density = share * F.col("_k") / (F.col("_n") * F.col("_h"))
    return summed.select("vendor_number", "store", F.col("x").alias("lead_time"), density.alias("density"))


def order_ratio(purchases: DataFrame, policy: DataFrame, on_order: DataFrame, period) -> DataFrame:
    """End-of-day stock on the order date over the vendor's reorder level, per line.

    ``on_order`` holds the stock on each order date. Rounded to 2 places half to even; NULL outside the period, when stock or
    level is missing, or when the level is 0.
    """
    inside = F.col("po_date").between(F.lit(period.start_date), F.lit(period.end_date))
    stock = on_order.where(inside).select(ID, "po_date", F.col("current_stock").alias("stock"))
    rows = (
        purchases.select(ID, "item", "store", "vendor_number", "po_number", "po_date")
        .join(policy.select("item", "store", "vendor_number", "reorder_level"), ["item", "store", "vendor_number"],
              "left")
        .join(stock, [ID, "po_date"], "left")
    )
    ratio = F.when(inside, round_half_even(safe_divide(F.col("stock"), F.col("reorder_level")), 2))
    return rows.select(ID, "vendor_number", "po_number", "po_date", "reorder_level", "stock",
                       ratio.alias("order_ratio"))


def zero_stock_share(spans: DataFrame, opening: DataFrame) -> DataFrame:
    """Fraction of days each item closed at zero stock in each store."""
    per_id = spans.groupBy(ID).agg(
        F.sum(F.when(F.col("stock") == 0, F.col("days")).otherwise(0)).alias("_zero"), F.sum("days").alias("_days")
    )
    return (
        per_id.join(opening.select(ID, "item", "store"), ID, "inner")
        .groupBy("item", "store")
        .agg(safe_divide(F.sum("_zero"), F.sum("_days")).alias("zero_share"))
    )


def zero_stock_matrix(shares: DataFrame, stores: Sequence[int] | None = None) -> DataFrame:
    """Item-by-store matrix of zero-stock shares, one column ``store_<n>`` per store.

    Stores are a short fixed list; when not given they are read from the
    shares (one small distinct). NULL where a store does not carry the item.
    """
    if stores is None:
        stores = sorted(r["store"] for r in shares.select("store").distinct().collect() if r["store"] is not None)
    wide = shares.groupBy("item").pivot("store", list(stores)).agg(F.first("zero_share"))
    return wide.select("item", *[F.col(f"`{s}`").alias(f"store_{s}") for s in stores])
