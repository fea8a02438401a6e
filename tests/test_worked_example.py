"""Every step of the analysis on five positions over ten days, with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from compare import diff_rows
from stockflow.operators import ledger as led
from stockflow.plans import jobs
from stockflow.plans.analysis import PERIOD
from stockflow.sources.tables import SCHEMAS


def d(day: int) -> date:
    return date(2025, 1, day)


BRANDS = {"A": 1, "B": 2, "C": 3}

#: Position, units and unit cost at the start, units at the end, shelf price, sales (day, units).
POSITIONS = [
    ("A_1", 10, 5.0, 20, 10.0, [(2, 4), (3, 6), (6, 5), (8, 5)]),
    ("B_1", 6, 10.0, 0, 12.0, [(2, 6), (9, 8)]),
    ("A_2", 0, 5.0, 6, 10.0, [(4, 3), (4, 3)]),
    ("B_2", 30, 10.0, 23, 12.0, [(5, 7)]),
    ("C_2", 4, 20.0, 5, 25.0, []),
]
#: Position, vendor, days of order and receipt, units and unit price.
ORDERS = [
    ("A_1", 1, 2, 5, 20, 5.0), ("A_1", 2, 6, 7, 10, 8.0), ("B_1", 1, 4, 7, 8, 10.0), ("A_2", 2, 1, 3, 12, 6.0),
    ("B_2", 1, 9, 12, 5, 10.0), ("C_2", 2, 3, 4, 1, 20.0),
]
#: Position, day and units asked for.
DEMAND = [("A_1", 2, 4), ("A_1", 3, 9), ("A_1", 4, 2), ("B_1", 2, 6), ("B_1", 7, 1), ("B_1", 9, 9)]


def write_tables(spark, path: str) -> None:
    where = {p[0]: (p[0][0], int(p[0][2:]), BRANDS[p[0][0]]) for p in POSITIONS}
    tables = {
        "stock_opening": [(i, *where[i], onhand, cost, d(1)) for i, onhand, cost, *_ in POSITIONS],
        "stock_closing": [(i, *where[i], left, cost, d(10)) for i, _, cost, left, *_ in POSITIONS],
        "purchase_orders": [
            (i, *where[i], vendor, f" vendor {vendor}", n, d(ordered), d(received), None, None, price, units, units * price)
            for n, (i, vendor, ordered, received, units, price) in enumerate(ORDERS)
        ],
        "store_sales": [
            (i, *where[i], units, price, units * price, d(day), datetime(2025, 1, day, n, tzinfo=timezone.utc))
            for i, _, _, _, price, sold in POSITIONS for n, (day, units) in enumerate(sold)
        ],
        "daily_demand": [(i, d(day), units) for i, day, units in DEMAND],
        "item_catalog": [("A", 1, 10.0, 2.0, None), ("B", 2, 12.0, 0.5, None), ("C", 3, 25.0, 1.0, None)],
        "vendor_stores": [(1, 1, 3), (2, 1, 2), (2, 2, 4)],
        "vendor_brands": [(1, 1), (1, 2), (2, 1), (2, 3)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("worked-example"))
    write_tables(spark, path)
    return path


LOSS = [("A_1", 80, 10, 2, 100, 20), ("B_1", 28, 5.6, 5, 56, 28), ("A_2", 24, 3, 2, 30, 6), ("B_2", 14, 1.4, 0, 14, 0)]
CLASSES = [(*row, share, label) for row, share, label in zip(LOSS, (0.5, 0.78, 0.93, 1.0), "ABCC")]
TOTALS = [(146, 200, 100 * 54 / 146)]
V1, V2 = ("VENDOR 1", 1), ("VENDOR 2", 2)
A1_LATE = ("A_1", "A", d(2), d(3), d(5), 6, 12, 1, 20, 1, 1)
A1_NEXT = ("A_1", "A", d(6), None, None, 15, 12, 1, 20, 1, 1)
OTHER_DETAILS = [
    ("B_1", "B", d(4), None, None, 0, 16.4, 2, 28, 1, 2, *V1), ("A_2", "C", d(1), d(1), d(3), 0, 3.5, 1, 6, 2, 1, *V2),
    ("B_2", "C", d(9), None, None, 23, 6.1, None, 0, 2, 2, *V1), ("C_2", None, d(3), None, None, 4, None, None, None, 2, 3, *V2),
]
COUNTS = {"A": (2, 0, 2, 2, 2, 0, 0), "B": (0, 0, 0, 1, 0, 1, 0), "C": (1, 0, 1, 1, 1, 0, 0)}

EXPECTED = {
    "stock_ledger": [
        *(("A_1", d(day), q, s) for day, q, s in [(1, 10, 10), (2, -4, 6), (3, -6, 0), (5, 20, 20), (6, -5, 15), (7, 10, 25), (8, -5, 20)]),
        *(("B_1", d(day), q, s) for day, q, s in [(1, 6, 6), (2, -6, 0), (7, 8, 8), (9, -8, 0)]),
        *(("A_2", d(day), q, s) for day, q, s in [(1, 0, 0), (3, 12, 12), (4, -3, 9)]),
        *(("B_2", d(day), q, s) for day, q, s in [(1, 30, 30), (5, -7, 23), (12, 5, 28)]),
        ("C_2", d(1), 4, 4), ("C_2", d(4), 1, 5),
    ],
    "position_history": [("B_1", d(1), 6, 6), ("B_1", d(2), -6, 0), ("B_1", d(7), 8, 8), ("B_1", d(9), -8, 0)],
    "position_profit": [row[:2] for row in LOSS],
    "stockout_loss": LOSS,
    "profit_totals": TOTALS,
    "full_stock_analysis": TOTALS,
    "abc_classify": CLASSES,
    "stockout_profit_abc": CLASSES,
    "stockout_ranking": [("B_1", "B", 28, 2), ("A_1", "A", 20, 1), ("A_2", "C", 6, 1)],
    "class_shares": [("A", 1, 0.25, 0.5), ("B", 1, 0.25, 0.28), ("C", 2, 0.5, 0.22)],
    "brand_stockout_loss": [(1, 2, 104, 26, 130), (2, 2, 42, 28, 70)],
    "safety_stock_reorder_points": [
        ("A_1", 2, 2.5, 1, 6.5, "A", 7, 12), ("B_1", 3, 2.8, 0, 12.16, "B", 8, 16.4), ("A_2", 2, 0.75, 0, 1.69, "C", 2, 3.5),
        ("B_2", 3, 0.7, 0, 4.41, "C", 4, 6.1),
    ],
    "order_details": [(*order, *vendor) for order in (A1_LATE, A1_NEXT) for vendor in (V1, V2)] + OTHER_DETAILS,
    "order_details_by_order": [(*A1_LATE, *V1), (*A1_NEXT, *V2), *OTHER_DETAILS],
    "reorder_behaviour_by_class": [(label, *counts) for label, counts in COUNTS.items()],
    "reorder_behaviour_by_store": [(1, 2, 0, 2, 3, 2, 1, 0), (2, 1, 0, 1, 1, 1, 0, 0)],
    "late_arrival_loss_by_class": [("A", 80, 20, 20), ("B", 28, 0, 28), ("C", 38, 6, 6)],
    "late_arrival_loss_by_store": [(1, 108, 20, 48), (2, 38, 6, 6)],
    "class_scorecard": [
        ("A", 80, 20, 25, 20, 25, *COUNTS["A"]), ("B", 28, 0, 0, 28, 100, *COUNTS["B"]), ("C", 38, 6, 15.79, 6, 15.79, *COUNTS["C"])
    ],
    "store_scorecard": [(1, 108, 20, 18.52, 2, 0.4, 0, 2, 3, 0.6, 2, 1, 0), (2, 38, 6, 15.79, 1, 0.5, 0, 1, 1, 0.5, 1, 0, 0)],
    "reorder_rates": [("A", 0.5, 1, 0, 0, 0), ("B", 1, 0, 1, 0, None), ("C", 0.5, 1, 0, 0, 0)],
    "loss_attribution": [(26, 54, 26 / 54)],
    "vendor_stockout_loss": [(1, 1, 20), (2, 1, 6)],
    "days_awaiting_delivery": [("A_1", 2), ("A_2", 2), ("B_1", 3)],
    "distinct_items_sold_by_store_month": [(1, d(1), 6, 2), (2, d(1), 3, 2)],
    "fulfil_demand": [
        ("A_1", d(2), 4, 4, 0, 6, 40), ("A_1", d(3), 9, 6, 3, 0, 60), ("A_1", d(4), 2, 0, 2, 0, 0), ("A_1", d(5), 0, 0, 0, 20, 0),
        ("A_1", d(7), 0, 0, 0, 30, 0), ("A_2", d(3), 0, 0, 0, 12, 0), ("B_1", d(2), 6, 6, 0, 0, 72), ("B_1", d(7), 1, 0, 1, 8, 0),
        ("B_1", d(9), 9, 8, 1, 0, 96), ("B_2", d(12), 0, 0, 0, 35, 0), ("C_2", d(4), 0, 0, 0, 5, 0),
    ],
    "lost_sales_by_store": [(1, 31, 7, 74, 7 / 31), (2, 0, 0, 0, None)],
    "lead_time_quantiles": [(1, 3, 3, 3, 3), (2, 3, 1, 2, 2)],
    "order_ratio": [
        ("A_1", 1, 0, d(2), 10, 6, 0.6), ("A_1", 2, 1, d(6), 6, 15, 2.5), ("B_1", 1, 2, d(4), 2, 0, 0), ("A_2", 2, 3, d(1), 13, 0, 0),
        ("B_2", 1, 4, d(9), None, 23, None), ("C_2", 2, 5, d(3), 6, 4, 0.67),
    ],
    "zero_stock_matrix": [("A", 0.2, 0.2), ("B", 0.7, 0), ("C", None, 0)],
    "inventory_turnover": [
        ("A_1", 20, 13.6, 20 / 13.6), ("B_1", 14, 2.2, 14 / 2.2), ("A_2", 6, 5.4, 6 / 5.4), ("B_2", 7, 25.8, 7 / 25.8), ("C_2", 0, 4.7, 0)
    ],
    "vendor_reliability": [("VENDOR 1", 3, 0, 0), ("VENDOR 2", 1, 0.5, 0.35)],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_worked_example(spark, folder, name):
    found = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    problems = diff_rows(found, [tuple(r) for r in EXPECTED[name]], ordered=name == "stockout_ranking")
    assert not problems, problems


THIRD = 80 / 3  # of the margins' range
WITH_OPTIONS = [
    ("margin_histogram", {"bins": 3}, [(1, 20, 20 + THIRD, 2), (2, 20 + THIRD, 20 + 2 * THIRD, 1), (3, 20 + 2 * THIRD, 100, 1)]),
    ("order_ratio_histogram", {"bins": 2}, [(1, 0, 1.25, 4), (2, 1.25, 2.5, 1)]),
    ("purchase_price_histogram", {"bins": 3}, [(1, 5, 10, 3), (2, 10, 15, 2), (3, 15, 20, 1)]),
    ("sales_price_histogram", {"bins": 4}, [(1, 10, 10.5, 6), (2, 10.5, 11, 0), (3, 11, 11.5, 0), (4, 11.5, 12, 3)]),
    ("reorder_candidates", {"as_of": d(10)}, [("A_2", 2, 6, 13, 12), ("B_1", 1, 0, 2, 2), ("C_2", 2, 5, 6, 6)]),
    # Lead times of 1 and 2 days: bandwidth 0.7071 * 2^-0.2 = 0.6156; two of the vendor's three lines.
    ("lead_time_density", {"grid": [1.0, 2.0]}, [(2, 2, 1, 0.273765), (2, 2, 2, 0.273765)]),
]


@pytest.mark.parametrize("name, options, want", WITH_OPTIONS)
def test_worked_example_with_options(spark, folder, name, options, want):
    problems = diff_rows([tuple(r) for r in getattr(jobs, name)(spark, folder, **options).collect()], want)
    assert not problems, problems


def test_equal_movements_of_different_sources_count_once(spark):
    """Made-up case: five units returned by a customer and five received on one day."""
    opening = spark.createDataFrame([("X_1", "X", 1, 1, 0, 1.0, d(1))], SCHEMAS["stock_opening"])
    orders = spark.createDataFrame([("X_1", "X", 1, 1, 1, "V", 1, d(1), d(2), None, None, 1.0, 5, 5.0)], SCHEMAS["purchase_orders"])
    sales = spark.createDataFrame([("X_1", "X", 1, 1, -5, 1.0, -5.0, d(2), datetime(2025, 1, 2))], SCHEMAS["store_sales"])
    assert [r.current_stock for r in led.stock_ledger(opening, orders, sales).orderBy("date").collect()] == [0, 5]
    assert [r.current_stock for r in led.stock_ledger(opening, orders, sales, dedupe=False).orderBy("date").collect()] == [0, 10]


def test_total_profits_are_written(spark, folder):
    jobs.stockout_profit_abc(spark, folder)
    kept = jobs.open_analysis(spark, folder, PERIOD).workspace.location("profit_totals", PERIOD)
    assert not diff_rows([tuple(r) for r in spark.read.parquet(kept).collect()], TOTALS)
