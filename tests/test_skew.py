"""A hot position: one position-day holds a third of all till lines, with copies.

The ledger stays exact, and the daily reduction aggregates map-side before the
shuffle on (position, day), so the hot key sends one partial row per map task.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pandas as pd

from stockflow.functions import distinct_rows
from stockflow.operators import ledger as led


def _made_up_sales(spark):
    """Made-up till lines: 'HOT_1' sells 3000 single units on one day, the rest spread out."""
    start = date(2025, 1, 1)
    rows = []
    for i in range(3000):
        rows.append(("HOT_1", "HOT", 1, 1, 1, 1.0, 1.0, start, datetime(2025, 1, 1, 9, tzinfo=timezone.utc) + timedelta(seconds=i)))
    for i in range(6000):
        day = start + timedelta(days=i % 60)
        rows.append((f"P{i % 50}_1", f"P{i % 50}", 1, 1, 1 + i % 3, 2.0, 2.0 * (1 + i % 3), day,
                     datetime(day.year, day.month, day.day, 12, tzinfo=timezone.utc) + timedelta(seconds=i)))
    rows += rows[:500]  # exact copies of hot lines
    schema = (
        "inventory_id string, item string, store int, brand int, sales_quantity int, sales_price double, "
        "sales_total double, sales_date date, recorded_at timestamp"
    )
    return spark.createDataFrame(rows, schema).repartition(16)


def test_hot_position_ledger_is_exact(spark):
    sales = _made_up_sales(spark)
    opening = spark.createDataFrame(
        [("HOT_1", "HOT", 1, 1, 5000, 1.0, date(2025, 1, 1))] + [(f"P{k}_1", f"P{k}", 1, 1, 100, 1.0, date(2025, 1, 1)) for k in range(50)],
        "inventory_id string, item string, store int, brand int, onhand int, price double, start_date date",
    )
    purchases = spark.createDataFrame(
        [], "inventory_id string, item string, store int, brand int, vendor_number int, vendor_name string, "
        "po_number bigint, po_date date, receiving_date date, invoice_date date, pay_date date, "
        "purchase_price double, quantity int, pay_amount double",
    )
    got = sorted(tuple(r) for r in led.stock_ledger(opening, purchases, sales, dedupe=False).collect())
    lines = sales.toPandas().drop_duplicates()
    moves = pd.concat(
        [
            opening.toPandas().rename(columns={"start_date": "date", "onhand": "q"})[["inventory_id", "date", "q"]],
            lines.assign(q=-lines["sales_quantity"]).rename(columns={"sales_date": "date"})[["inventory_id", "date", "q"]],
        ]
    )
    daily = moves.groupby(["inventory_id", "date"], as_index=False)["q"].sum().sort_values(["inventory_id", "date"])
    daily["stock"] = daily.groupby("inventory_id")["q"].cumsum()
    expected = sorted((r.inventory_id, r.date, int(r.q), int(r.stock)) for r in daily.itertuples())
    assert got == expected
    hot = [r for r in got if r[0] == "HOT_1"]
    assert hot[-1][3] == 5000 - 3000


def test_daily_reduction_aggregates_before_the_key_shuffle(spark):
    plan = led.daily_sales(_made_up_sales(spark))._jdf.queryExecution().executedPlan().toString()
    key_shuffle = plan.index("hashpartitioning(inventory_id")
    # Below the key shuffle in the printed tree: a partial aggregate of the same keys.
    assert "partial_sum" in plan[key_shuffle:]


def test_few_repeats_are_looked_for_after_the_shuffle_only(spark):
    """No task holds the distinct rows of an input split, and one row of each group stays."""
    rows = spark.createDataFrame([(1, "a", 0.0), (1, "a", -0.0), (1, "b", None), (1, "b", None), (2, "a", 1.0)], "k int, s string, x double")
    lines = distinct_rows(rows)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange"):]
    assert sorted((r.k, r.s) for r in lines.collect()) == [(1, "a"), (1, "b"), (2, "a")]
    assert distinct_rows(rows, ["k"]).count() == 2


def test_ledger_is_dealt_out_by_position_once(spark):
    """The days and both running sums of a position need one shuffle."""
    days = spark.createDataFrame([], "inventory_id string, sales_date date, quantities array<long>, units long")
    opening = spark.createDataFrame([], "inventory_id string, onhand int, start_date date")
    purchases = spark.createDataFrame([], "inventory_id string, quantity int, receiving_date date")
    plan = led.ledger_table(opening, purchases, days)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
