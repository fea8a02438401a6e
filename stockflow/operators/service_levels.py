"""The reorder points that a wanted service level would have needed.

Orders wait for each other, so a higher reorder point can lose more sales than a
lower one, and no halving search finds the lowest that is good enough. All are
tried from 0 upward instead, many at once.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from stockflow.operators.planning import ID, replayed

#: Share of demand, in percent, that a position of each class may lose.
MAY_LOSE = {"A": 5, "B": 10, "C": 15}

#: Reorder points replayed side by side.
AT_ONCE = 512


def lowest_reorder_point(demand: np.ndarray, onhand: int, quantity: int, lead_time: int, may_lose: int, at_once: int = AT_ONCE) -> int | None:
    """The lowest reorder point from 0 whose replay of ``demand`` (units per day) loses at most ``may_lose`` units.

    None if there is none. The days run as in :func:`planning.replayed`.
    """
    first: int | None = 0
    while first is not None:
        points = first + np.arange(at_once)
        stock, due = np.full(at_once, max(onhand, 0)), np.full(at_once, -1)
        lost = np.zeros(at_once, dtype=np.int64)
        first = None
        for day, wanted in enumerate(demand):
            lost += np.maximum(wanted - stock, 0)
            stock = np.maximum(stock - wanted, 0)
            free, arrived = due < day, due == day
            order = free & (stock <= points)
            # Up to the lowest stock at which the last point didn't order, higher points change nothing.
            if free[-1] and not order[-1]:
                first = int(stock[-1]) if first is None else min(first, int(stock[-1]))
            due = np.where(order, day + lead_time, due)
            stock += quantity * arrived
        good = np.flatnonzero(lost <= may_lose)
        if good.size:
            return int(points[good[0]])
    return None


@F.pandas_udf(LongType())
def _lowest_reorder_points(
    days: pd.Series, units: pd.Series, n_days: pd.Series, onhand: pd.Series, quantity: pd.Series, lead_time: pd.Series, may_lose: pd.Series
) -> pd.Series:
    def of_position(days, units, n_days, onhand, quantity, lead_time, may_lose):
        if may_lose < 0:
            return None
        demand = np.zeros(n_days, dtype=np.int64)
        demand[days] = units
        return lowest_reorder_point(demand, onhand, quantity, lead_time, may_lose)

    return pd.Series(map(of_position, days, units, n_days, onhand, quantity, lead_time, may_lose), dtype="Int64")


def required_reorder_points(inputs: DataFrame, n_days: int, may_lose: Mapping[str, int] = MAY_LOSE) -> DataFrame:
    """The lowest reorder point that would have met each position's service level, beside the recommended one.

    ``inputs`` comes from :func:`planning.replay_inputs`. ``lowest_lost_units`` is the
    least that any reorder point loses: nothing brings units sooner than ordering
    whenever no order is open. If even that loses too much, the required point is
    null and no search is made.
    """
    percent = F.create_map(*(F.lit(x) for pair in may_lose.items() for x in pair))
    allowed = F.floor(F.col("demand") * F.try_element_at(percent, F.col("label")) / 100)
    always = replayed(F.col("days"), F.col("onhand"), F.lit(float("inf")), F.col("quantity"), F.col("avg_lead_time"), n_days)
    # A search takes long for its few bytes, so its partitions are not to be merged by size.
    partitions = int(inputs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = inputs.repartition(partitions, ID).withColumn("lowest_lost_units", always["lost"])
    search = F.when(F.col("lowest_lost_units") <= allowed, allowed).otherwise(-1)
    required = _lowest_reorder_points("days.day", "days.units", F.lit(n_days), "onhand", "quantity", "avg_lead_time", search)
    return rows.select(ID, "label", "reorder_point", required.alias("required_reorder_point"), "lowest_lost_units")
