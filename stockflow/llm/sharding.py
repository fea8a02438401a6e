"""Balanced shards through fixed virtual slots.

Every row hashes into one of a fixed number of slots. Only whole slots move
between shards, so a small slot-to-shard map describes the layout of any
amount of data. The bytes of each slot are summed, and rebalancing edits the
map with few moves until the shards hold almost equal bytes. Maps are stored
by version, so readers can go on with the layout they started with.

Rows are spread by their key alone: repeated keys share a slot, and rows whose
key is null share the slot of null.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.plans.incremental import list_names
from stockflow.plans.workspace import path_exists

SLOTS = 4096


def slot_of(key: str | Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a row, from 0 to ``slots`` - 1."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def even_map(shards: int, slots: int = SLOTS) -> np.ndarray:
    """The first map of a layout: slots dealt in turn; entry i is the shard of slot i."""
    return np.arange(slots) % shards


def rebalance(owners: np.ndarray, slot_bytes: np.ndarray, shards: int) -> np.ndarray:
    """Edit a slot map until no exchange between the fullest and emptiest shard evens them out.

    Each step moves one slot from the fullest shard to the emptiest, or swaps
    two, choosing what comes nearest to halving their difference. A map of
    fewer shards may be passed: the added shards start empty.
    """
    owners = owners.copy()
    loads = np.bincount(owners, weights=slot_bytes, minlength=shards).astype(np.int64)
    while True:
        full, empty = int(loads.argmax()), int(loads.argmin())
        gap = loads[full] - loads[empty]
        out, back = np.flatnonzero(owners == full), np.flatnonzero(owners == empty)
        moved = slot_bytes[out][:, None] - np.append(slot_bytes[back], 0)[None, :]
        best = int(np.abs(2 * moved - gap).argmin())
        i, j = divmod(best, len(back) + 1)
        if not 0 < moved[i, j] < gap:
            return owners
        owners[out[i]] = empty
        if j < len(back):
            owners[back[j]] = full
        loads[full] -= moved[i, j]
        loads[empty] += moved[i, j]


def save_map(spark: SparkSession, folder: str, version: int, owners: np.ndarray) -> None:
    """Store a map as version ``version`` below ``folder``; a finished version is never altered."""
    rows = [(slot, int(shard)) for slot, shard in enumerate(owners)]
    spark.createDataFrame(rows, "slot int, shard int").coalesce(1).write.mode("overwrite").parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> np.ndarray:
    """The map stored as ``version``."""
    rows = spark.read.schema("slot int, shard int").parquet(f"{folder}/version={version}").collect()
    owners = np.zeros(len(rows), dtype=np.int64)
    for slot, shard in rows:
        owners[slot] = shard
    return owners


def stored_version(spark: SparkSession, folder: str) -> int:
    """The newest version stored below ``folder``; 0 before the first."""
    names = list_names(spark, folder)
    return max((int(n.removeprefix("version=")) for n in names if path_exists(spark, f"{folder}/{n}/_SUCCESS")), default=0)


def shard_rows(rows: DataFrame, key: str, size: str, shards: int, folder: str, slots: int = SLOTS) -> DataFrame:
    """Deal ``rows`` into ``shards`` shards of almost equal total ``size``.

    ``rows`` should be narrow or written, as it is read twice. Adds
    ``virtual_slot``, ``shard`` and ``place``, the row's position in its shard,
    gapless from 0. The newest map stored below ``folder`` is edited where the
    bytes have shifted or ``shards`` has grown, and stored as the next version; the
    first one deals the slots in turn. So later calls move few rows. Shards can't
    become fewer. Only the totals of the slots reach the driver: ``slots`` rows,
    whatever the size of the data. Null sizes count 0. Columns of ``rows`` that
    have the name of an added one are replaced. An empty table gives an empty one.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "place", "first_place").withColumn("virtual_slot", slot_of(key, slots))
    totals = rows.groupBy("virtual_slot").agg(F.sum(F.coalesce(size, F.lit(0))).alias("bytes"), F.count("*").alias("n"))
    slot_bytes, slot_rows = np.zeros(slots, dtype=np.int64), np.zeros(slots, dtype=np.int64)
    for slot, n_bytes, n in totals.collect():
        slot_bytes[slot], slot_rows[slot] = n_bytes, n

    version = stored_version(spark, folder)
    if not version:
        version = 1
        save_map(spark, folder, version, even_map(shards, slots))
    stored = load_map(spark, folder, version)
    if len(stored) != slots or stored.max() >= shards:
        raise ValueError(f"the map in {folder} has {len(stored)} slots and {stored.max() + 1} shards")
    owners = rebalance(stored, slot_bytes, shards)
    if (owners != stored).any():
        save_map(spark, folder, version + 1, owners)

    order = np.argsort(owners, kind="stable")
    before = np.cumsum(slot_rows[order]) - slot_rows[order]
    starts = before - before[np.searchsorted(owners[order], owners[order])]
    layout = spark.createDataFrame(
        [(int(s), int(owners[s]), int(start)) for s, start in zip(order, starts)],
        "virtual_slot int, shard int, first_place long",
    )
    in_slot = Window.partitionBy("virtual_slot").orderBy(key, size)
    return (
        rows.withColumn("place", F.row_number().over(in_slot).cast("long") - 1)
        .join(F.broadcast(layout), "virtual_slot")
        .withColumn("place", F.col("place") + F.col("first_place"))
        .drop("first_place")
    )
