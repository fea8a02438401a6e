"""Tables kept by daily merges: stop and resume, replay, late lines, extracts."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from compare import diff_rows
from pyspark.sql import functions as F

from stockflow.operators import ledger as led
from stockflow.plans import incremental as inc
from stockflow.sources.tables import SCHEMAS

D = date


def _sales(spark, rows):
    """Till lines (inventory_id, sales_quantity, sales_total, sales_date, recorded_at)."""
    full = [(i, "SKU-1", 1, 1, q, 1.0, t, d, r) for i, q, t, d, r in rows]
    return spark.createDataFrame(full, SCHEMAS["store_sales"])


def _orders(spark, rows):
    """Order lines (inventory_id, po_number, quantity, receiving_date)."""
    full = [
        (i, "SKU-1", 1, 1, 7, "VENDOR", po, D(2025, 3, 3), rd, None, None, 2.0, q, 2.0 * q)
        for i, po, q, rd in rows
    ]
    return spark.createDataFrame(full, SCHEMAS["purchase_orders"])


def _opening(spark, rows):
    full = [(i, "SKU-1", 1, 1, n, 2.0, D(2025, 3, 3)) for i, n in rows]
    return spark.createDataFrame(full, SCHEMAS["stock_opening"])


def _small_tables(spark):
    opening = _opening(spark, [("A_1", 5), ("B_1", 0)])
    orders = _orders(spark, [("A_1", 1, 4, D(2025, 3, 5)), ("A_1", 1, 4, D(2025, 3, 5)), ("B_1", 2, 3, None)])
    sales = _sales(
        spark,
        [
            ("A_1", 2, 4.0, D(2025, 3, 4), datetime(2025, 3, 5, 1)),
            # Two equal halves of one day, from two till batches: both count.
            ("A_1", 1, 2.0, D(2025, 3, 6), datetime(2025, 3, 7, 1)),
            ("A_1", 1, 2.0, D(2025, 3, 6), datetime(2025, 3, 7, 2)),
            # An exact re-sent copy counts once.
            ("A_1", 1, 2.0, D(2025, 3, 6), datetime(2025, 3, 7, 2)),
            # A line that arrives 20 days late changes a past day.
            ("A_1", 3, 6.0, D(2025, 3, 4), datetime(2025, 3, 24, 1)),
        ],
    )
    return opening, orders, sales


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_ledger_merge_resumes_and_matches_exact_ledger(spark, tmp_path):
    opening, orders, sales = _small_tables(spark)
    expected = _rows(led.stock_ledger(opening, orders, sales, dedupe=False))
    changes = inc.ledger_batches(orders, sales)
    table = inc.ledger_table(spark, str(tmp_path / "ledger"), opening)
    # Stop after the first merge of one-batch runs, as a lost job would.
    table.apply(changes, batches_per_merge=1, max_merges=1)
    assert table.applied_through() == D(2025, 3, 5)
    resumed = inc.ledger_table(spark, str(tmp_path / "ledger"), opening)
    result = resumed.apply(changes, batches_per_merge=1)
    assert not diff_rows(_rows(result), expected)
    assert resumed.applied_through() == D(2025, 3, 24)
    # Replaying every batch leaves the table as it is.
    again = resumed.apply(changes, batches_per_merge=1)
    assert not diff_rows(_rows(again), expected)
    # The late line lowers the stock of 4 March by 3, and every later balance with it.
    by_day = {(r[0], r[1]): r[3] for r in _rows(result)}
    assert by_day[("A_1", D(2025, 3, 4))] == 5 - 2 - 3
    assert by_day[("A_1", D(2025, 3, 6))] == 5 - 5 + 4 - 2
    assert by_day[("B_1", D(2025, 3, 3))] == 0


def test_daily_sales_merge_counts_distinct_lines_once(spark, tmp_path):
    _, _, sales = _small_tables(spark)
    table = inc.daily_sales_table(spark, str(tmp_path / "sales"))
    changes = inc.sales_batches(sales)
    table.apply(changes, batches_per_merge=1, max_merges=2)
    result = _rows(table.apply(changes, batches_per_merge=1))
    assert sorted(result) == [
        ("A_1", D(2025, 3, 4), 2, 5, 10.0),
        ("A_1", D(2025, 3, 6), 2, 2, 4.0),
    ]


def _extracts_from(orders, days):
    """Whole extracts as of each day: later dates not yet known."""
    out = None
    for day in days:
        cut = F.lit(day)
        snap = orders.where(F.col("po_date") <= cut).select(
            F.lit(day).alias("extract_day"),
            *[
                F.when(F.col(c) <= cut, F.col(c)).alias(c) if c in inc.ORDER_LINE_DATES else F.col(c)
                for c in orders.columns
            ],
        )
        out = snap if out is None else out.unionByName(snap)
    return out


def test_order_line_upsert_fills_dates_and_keeps_split_lines(spark, tmp_path):
    rows = [
        # Made-up order lines: two distinct lines of one order share all placed columns.
        ("A_1", 1, 4, D(2025, 3, 5)),
        ("A_1", 1, 4, D(2025, 3, 9)),
        ("A_1", 1, 4, D(2025, 3, 9)),
        ("B_1", 2, 3, None),
    ]
    full = [
        (i, "SKU-1", 1, 1, 7, None, po, D(2025, 3, 3), rd, D(2025, 3, 4), None, 2.0, q, 8.0)
        for i, po, q, rd in rows
    ]
    orders = spark.createDataFrame(full, SCHEMAS["purchase_orders"])
    extracts = _extracts_from(orders, [D(2025, 3, 3), D(2025, 3, 6), D(2025, 3, 12)])
    table = inc.order_line_table(spark, str(tmp_path / "orders"))
    table.apply(extracts.withColumnRenamed("extract_day", inc.BATCH), batches_per_merge=1, max_merges=2)
    result = table.apply(extracts.withColumnRenamed("extract_day", inc.BATCH), batches_per_merge=1)
    got = sorted((r["inventory_id"], r["receiving_date"], r["invoice_date"]) for r in result.collect())
    assert got == [
        ("A_1", D(2025, 3, 5), D(2025, 3, 4)),
        ("A_1", D(2025, 3, 9), D(2025, 3, 4)),
        ("B_1", None, D(2025, 3, 4)),
    ]


def test_dates_stay_on_their_own_order_line(spark, tmp_path):
    """Two made-up lines share all placed columns; one was paid, the other never."""
    def extract(day, paid):
        rows = [
            (day, "A_1", "SKU-1", 1, 1, 7, None, 1, D(2025, 3, 3), received, None, pay, 2.0, 4, 8.0)
            for received, pay in paid
        ]
        schema = "batch date, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["purchase_orders"])
        return spark.createDataFrame(rows, schema)

    first = extract(D(2025, 3, 4), [(None, D(2025, 3, 4)), (None, None)])
    second = extract(D(2025, 3, 9), [(D(2025, 3, 8), D(2025, 3, 4)), (D(2025, 3, 6), None)])
    result = inc.order_line_table(spark, str(tmp_path / "orders")).apply(first.union(second), batches_per_merge=1)
    assert {(r.receiving_date, r.pay_date) for r in result.collect()} == {(D(2025, 3, 8), D(2025, 3, 4)), (D(2025, 3, 6), None)}


def test_old_and_new_order_lines_share_one_shuffle(spark):
    """Made-up lines; those that the newer extract lacks stay, with their numbers."""
    first = _orders(spark, [("A_1", 1, 4, None), ("B_1", 2, 3, D(2025, 3, 9)), ("B_1", 2, 3, D(2025, 3, 6))])
    second = _orders(spark, [("A_1", 1, 4, D(2025, 3, 8)), ("A_1", 1, 4, D(2025, 3, 8)), ("C_1", 3, 1, None)])
    kept = inc.order_line_fold(None, first)
    merged = inc.order_line_fold(spark.createDataFrame(kept.collect(), kept.schema), second)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r.inventory_id, r.line_seq, r.receiving_date) for r in merged.collect()) == [
        ("A_1", 1, D(2025, 3, 8)), ("B_1", 1, D(2025, 3, 6)), ("B_1", 2, D(2025, 3, 9)), ("C_1", 1, None),
    ]


def test_month_folders_rewrite_only_changed_and_later_months(spark, tmp_path):
    """Made-up movements over three months; late lines land in earlier months."""
    schema = "batch int, inventory_id string, date date, quantity bigint"
    start = spark.createDataFrame(
        [("P", date(2025, 1, 1), 10), ("Q", date(2025, 1, 1), 4)], "inventory_id string, date date, quantity bigint"
    )
    batches = [
        [(1, "P", date(2025, 1, 5), -2), (1, "Q", date(2025, 1, 9), -1)],
        [(2, "P", date(2025, 3, 10), -3)],
        [(3, "P", date(2025, 2, 3), -1), (3, "Q", date(2025, 2, 20), 5)],
        [(4, "Q", date(2025, 3, 2), -8)],
    ]
    root = str(tmp_path / "ledger")
    table = inc.MergedTable(spark, root, inc.ledger_fold, initial=start, month_of="date", running=True)
    seen = []
    manifests = []
    for rows in batches:
        seen.extend(rows)
        table.apply(spark.createDataFrame(seen, schema), batches_per_merge=1)
        manifests.append(table._months(table.applied_through()))
        expected = inc.ledger_fold(None, start.unionByName(spark.createDataFrame(seen, schema).drop("batch")))
        assert sorted(_rows(table.current())) == sorted(_rows(expected))
    # The last merge only touched March: January and February keep their folders.
    assert manifests[3]["2025-01-01"] == manifests[2]["2025-01-01"]
    assert manifests[3]["2025-02-01"] == manifests[2]["2025-02-01"]
    assert manifests[3]["2025-03-01"] != manifests[2]["2025-03-01"]
    # The late February lines rewrote February and March, not January.
    assert manifests[2]["2025-01-01"] == manifests[1]["2025-01-01"]


def test_merge_starts_from_stored_balances(spark, tmp_path, monkeypatch):
    """Made-up movements; a merge in April opens March's balances and April, and no other month."""
    schema = "batch int, inventory_id string, date date, quantity bigint"
    rows = [(1, "P", D(2025, 1, 5), 10), (1, "Q", D(2025, 1, 9), 4), (1, "P", D(2025, 3, 1), -3), (1, "P", D(2025, 4, 2), -1)]
    later = [(2, "P", D(2025, 4, 1), -2), (2, "Q", D(2025, 4, 7), -4)]
    table = inc.MergedTable(spark, str(tmp_path / "ledger"), inc.ledger_fold, month_of="date", running=True)
    table.apply(spark.createDataFrame(rows, schema))
    opened = []
    read = type(spark.read).parquet
    with monkeypatch.context() as watch:
        watch.setattr(type(spark.read), "parquet", lambda reader, *paths: opened.extend(paths) or read(reader, *paths))
        table._merge_months(spark.createDataFrame(later, schema).drop("batch"), 1, 2)
    months = {path.removeprefix(f"{tmp_path}/ledger/") for path in opened}
    assert months == {
        "versions/through=1/month_part=2025-04-01", "balances/through=1/month_part=2025-03-01", "versions/through=2",
    }
    assert {(r.inventory_id, r.date, r.current_stock) for r in table.current().collect() if r.date >= D(2025, 4, 1)} == {
        ("P", D(2025, 4, 1), 5), ("P", D(2025, 4, 2), 4), ("Q", D(2025, 4, 7), 0),
    }


def test_lines_that_join_a_merged_day_are_added(spark, tmp_path):
    """A second run on the same day, and a third on a later one, merge only the new lines."""
    opening, orders, _ = _small_tables(spark)
    root, day = str(tmp_path / "ledger"), D(2025, 3, 7)
    lines = [
        ("A_1", 1, 2.0, day, datetime(2025, 3, 7, 9)),
        ("A_1", 2, 4.0, day, datetime(2025, 3, 7, 18)),
        ("A_1", 1, 2.0, D(2025, 3, 4), datetime(2025, 3, 7, 19)),
        ("B_1", 1, 2.0, day, datetime(2025, 3, 9, 8)),
    ]
    for n in (1, 2, 3, 4, 4):
        sales = _sales(spark, lines[:n])
        result = inc.ledger_table(spark, root, opening).apply(inc.ledger_batches(orders, sales))
        assert not diff_rows(_rows(result), _rows(led.stock_ledger(opening, orders, sales, dedupe=False)))
        totals = inc.daily_sales_table(spark, str(tmp_path / "sales")).apply(inc.sales_batches(sales))
        assert sum(r["lines"] for r in totals.collect()) == n


@pytest.mark.parametrize("stopped", ["before the marker has content", "before the marker has its name"])
def test_stop_while_writing_a_marker(spark, tmp_path, monkeypatch, stopped):
    """A merge and then a correction are cut short at their marker; the next run gives the whole table."""
    day = D(2025, 3, 7)
    lines = [("A_1", n, float(n), D(2025, 3, n), datetime(2025, 3, n, 9)) for n in range(1, 8)]
    late = ("A_1", 9, 9.0, D(2025, 3, 2), datetime(2025, 3, 2, 20))  # joins a day merged before

    def run(rows):
        return inc.daily_sales_table(spark, str(tmp_path / "sales")).apply(inc.sales_batches(_sales(spark, rows)), batches_per_merge=2)

    def cut_short(spark, path, text=""):
        folder, _, name = path.rpartition("/")
        cut = path if "content" in stopped else f"{folder}/.{name}.1"
        inc._write_text(*inc._fs(spark, cut), "" if "content" in stopped else text)
        raise InterruptedError

    run(lines[:4])
    for rows in (lines, [*lines, late]):
        with monkeypatch.context() as stop:
            stop.setattr(inc, "mark_done", cut_short)
            with pytest.raises(InterruptedError):
                run(rows)
        want = {}
        for _, units, _, sold, _ in rows:
            want[sold] = want.get(sold, 0) + units
        assert {r.sales_date: r.units for r in run(rows).collect()} == want
    assert inc.daily_sales_table(spark, str(tmp_path / "sales")).applied_through() == day
