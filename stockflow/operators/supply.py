"""The supply network: which vendor can supply which item to which store, and on what terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reorder level and order quantity, as multiples of expected demand over
# the planned lead time.
LEVEL_MULTIPLIER = 1.7
QUANTITY_MULTIPLIER = 1.5


def eligible_vendors(items: DataFrame, vendor_brands: DataFrame, vendor_stores: DataFrame) -> DataFrame:
    """Distinct (item, store, vendor_number) where the vendor carries the item's brand and serves the store."""
    return (
        items.where(F.col("brand").isNotNull())
        .select("item", "brand")
        .join(vendor_brands.select("vendor_number", "brand"), "brand", "inner")
        .join(vendor_stores.select("vendor_number", "store"), "vendor_number", "inner")
        .select("item", "store", "vendor_number")
        .distinct()
    )


def position_id(item, store):
    """Composite position id: item, underscore, store number without padding."""
    return F.concat_ws("_", item, store.cast("string"))


def assortment(eligible: DataFrame) -> DataFrame:
    """Positions at least one vendor can supply, with their composite id."""
    pairs = eligible.select("item", "store").distinct()
    return pairs.select(position_id(F.col("item"), F.col("store")).alias("inventory_id"), "item", "store")


def reorder_policy(
    eligible: DataFrame,
    items: DataFrame,
    vendor_stores: DataFrame,
    level_multiplier: float = LEVEL_MULTIPLIER,
    quantity_multiplier: float = QUANTITY_MULTIPLIER,
) -> DataFrame:
    """Reorder level and order quantity per item, store and eligible vendor.

    With p the vendor's planned lead time to the store and m the item's mean
    daily demand: reorder_level = floor((p * m) * level multiplier) and
    order_quantity = floor((p * m) * quantity multiplier), in that order.
    """
    lead = vendor_stores.select("vendor_number", "store", "planned_lead_time").dropDuplicates(
        ["vendor_number", "store"]
    )
    expected = F.col("planned_lead_time").cast("double") * F.col("mean_demand")
    return (
        eligible.join(lead, ["vendor_number", "store"], "inner")
        .join(items.select("item", "mean_demand"), "item", "inner")
        .select(
            "item",
            "store",
            "vendor_number",
            F.floor(expected * F.lit(level_multiplier)).cast("long").alias("reorder_level"),
            F.floor(expected * F.lit(quantity_multiplier)).cast("long").alias("order_quantity"),
        )
    )
