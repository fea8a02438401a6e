"""Streaming jobs over small made-up till files: restart without double counting,
store-days closed after the grace period with late lines set aside, and stockout
alerts that a late line clears."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stockflow.streaming import till_feed as tf

SALES_ARROW = pa.schema(
    [
        ("inventory_id", pa.string()),
        ("item", pa.string()),
        ("store", pa.int32()),
        ("brand", pa.int32()),
        ("sales_quantity", pa.int32()),
        ("sales_price", pa.float64()),
        ("sales_total", pa.float64()),
        ("sales_date", pa.date32()),
        ("recorded_at", pa.timestamp("us", tz="UTC")),
    ]
)


def _line(pid: str, store: int, qty: int, day: date, recorded: datetime) -> dict:
    return {
        "inventory_id": pid, "item": pid.split("_")[0], "store": store, "brand": 1,
        "sales_quantity": qty, "sales_price": 2.0, "sales_total": 2.0 * qty,
        "sales_date": day, "recorded_at": recorded,
    }


def _write_file(folder, name: str, lines: list[dict]) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(lines, schema=SALES_ARROW), folder / f"{name}.parquet")


def _at(day: date, hour: int) -> datetime:
    return datetime(day.year, day.month, day.day, hour, tzinfo=timezone.utc)


D0 = date(2025, 3, 1)


def test_lines_of_a_day_are_logged_in_few_files(spark, tmp_path):
    """Reading the log opens every file of a day, so their number must not grow with that of tasks times days."""
    days = [D0 + timedelta(n) for n in range(8)]
    for name in ("f1", "f2"):  # the second file brings the first one's lines again and one more a day
        lines = [_line(f"A_{i}", 1, 1, d, _at(d, 10)) for d in days for i in range(40 + (name == "f2"))]
        _write_file(tmp_path / "feed", name, lines)
    root = tmp_path / "job"
    tf.run_position_sales(tf.read_till_feed(spark, str(tmp_path / "feed"), 1), str(root)).awaitTermination()
    assert tf.position_sales_result(spark, str(root)).agg({"units": "sum"}).first()[0] == 8 * 41
    for batch in (0, 1):
        assert len(list((root / "position_sales_lines" / f"batch_id={batch}").rglob("*.parquet"))) <= 8


def test_position_sales_restart_counts_each_line_once(spark, tmp_path):
    feed, root = tmp_path / "feed", str(tmp_path / "job")
    first = [_line("A_1", 1, 2, D0, _at(D0, 10)), _line("A_1", 1, 3, D0, _at(D0, 11))]
    second = [_line("A_1", 1, 1, D0 + timedelta(1), _at(D0 + timedelta(1), 9))] * 2  # an exact copy
    _write_file(feed, "f1", first)
    _write_file(feed, "f2", second)
    tf.run_position_sales(tf.read_till_feed(spark, str(feed), 1), root).awaitTermination()
    assert tf.compact_position_sales(spark, root) is not None
    third = [_line("A_1", 1, 4, D0, _at(D0 + timedelta(2), 8)), _line("B_1", 1, 5, D0, _at(D0 + timedelta(2), 9))]
    _write_file(feed, "f3", third)
    tf.run_position_sales(tf.read_till_feed(spark, str(feed), 1), root).awaitTermination()
    got = {(r[0], r[1]): (r[2], r[3]) for r in tf.position_sales_result(spark, root).collect()}
    assert got == {("A_1", D0): (9, 18.0), ("A_1", D0 + timedelta(1)): (1, 2.0), ("B_1", D0): (5, 10.0)}


def test_totals_are_compacted_while_the_stream_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tf, "COMPACT_EVERY", 2)
    feed, root = tmp_path / "feed", str(tmp_path / "totals")
    for n in range(5):
        _write_file(feed, f"f{n}", [_line("A_1", 1, n + 1, D0, _at(D0, n + 1))])
    tf.run_position_sales(tf.read_till_feed(spark, str(feed), 1), root).awaitTermination()
    assert tf._compacted_through(spark, root) == 2  # the newest micro-batch committed when the fourth was written
    assert [r.units for r in tf.position_sales_result(spark, root).collect()] == [15]


def test_store_days_close_after_grace_and_late_lines_are_set_aside(spark, tmp_path):
    feed, root = tmp_path / "feed", str(tmp_path / "job")
    deadline = datetime(2025, 3, 9, tzinfo=timezone.utc)  # 00:00 UTC of D0 + 8 days
    _write_file(feed, "f1", [_line("A_1", 1, 2, D0, _at(D0, 10)), _line("A_1", 2, 1, D0, _at(D0, 12))])
    _write_file(feed, "f2", [_line("A_1", 1, 3, D0, deadline - timedelta(microseconds=1))])
    _write_file(feed, "f3", [_line("A_1", 1, 7, D0, deadline), _line("A_1", 1, 1, date(2025, 3, 20), _at(date(2025, 3, 20), 9))])
    tf.run_daily_store_sales(tf.read_till_feed(spark, str(feed), 1), root).awaitTermination()
    closed = {(r["store"], r["sales_date"]): tuple(r)[2:] for r in tf.closed_store_days(spark, root).collect()}
    assert closed == {(1, D0): (2, 5, 10.0), (2, D0): (1, 1, 2.0)}
    late = [(r["store"], r["sales_quantity"]) for r in tf.late_lines(spark, root).collect()]
    assert late == [(1, 7)]
    result = {(r[0], r[1]): tuple(r)[2:] for r in tf.daily_store_sales_result(spark, root).collect()}
    assert result == {**closed, (1, date(2025, 3, 20)): (1, 1, 2.0)}


def test_stockout_alert_cleared_by_late_line(spark, tmp_path):
    feed, root = tmp_path / "feed", str(tmp_path / "job")
    opening = spark.createDataFrame(
        [("A_1", D0, 5)], "inventory_id string, start_date date, onhand int"
    )
    purchases = spark.createDataFrame(
        [], "inventory_id string, receiving_date date, quantity int, po_date date"
    )
    day2 = D0 + timedelta(2)
    _write_file(feed, "f1", [_line("A_1", 1, 5, day2, _at(day2, 18))])
    tf.run_stockout_alerts(tf.read_till_feed(spark, str(feed), 1), opening, purchases, root).awaitTermination()
    assert [tuple(r) for r in tf.stockout_alerts_result(spark, root, opening, purchases).collect()] == [("A_1", day2)]
    day1 = D0 + timedelta(1)
    _write_file(feed, "f2", [_line("A_1", 1, 1, day1, _at(day2, 20))])
    tf.run_stockout_alerts(tf.read_till_feed(spark, str(feed), 1), opening, purchases, root).awaitTermination()
    assert tf.stockout_alerts_result(spark, root, opening, purchases).count() == 0
    log = sorted((r["batch_id"], r["raised"]) for r in spark.read.parquet(f"{root}/alert_log").collect())
    assert [raised for _, raised in log] == [True, False]


def test_lines_far_out_of_order_count_in_every_stream(spark, tmp_path):
    """A line that comes long after later ones, and a copy of it, count exactly once."""
    feed = tmp_path / "feed"
    late = _line("A_1", 1, 4, D0, _at(D0, 10))
    _write_file(feed, "f1", [_line("A_1", 1, 1, D0, _at(D0 + timedelta(20), 12)), _line("A_1", 1, 1, D0, _at(D0, 20))])
    _write_file(feed, "f2", [late])
    _write_file(feed, "f3", [late, late])
    opening = spark.createDataFrame([("A_1", D0, 6)], "inventory_id string, start_date date, onhand int")
    purchases = spark.createDataFrame([], "inventory_id string, receiving_date date, quantity int, po_date date")
    lines = tf.read_till_feed(spark, str(feed), 1)
    roots = [str(tmp_path / name) for name in "abc"]
    tf.run_position_sales(lines, roots[0]).awaitTermination()
    tf.run_daily_store_sales(lines, roots[1]).awaitTermination()
    tf.run_stockout_alerts(lines, opening, purchases, roots[2]).awaitTermination()
    assert [tuple(r) for r in tf.position_sales_result(spark, roots[0]).collect()] == [("A_1", D0, 6, 12.0)]
    assert [tuple(r) for r in tf.closed_store_days(spark, roots[1]).collect()] == [(1, D0, 2, 5, 10.0)]
    assert tf.late_lines(spark, roots[1]).count() == 1
    assert [tuple(r) for r in tf.stockout_alerts_result(spark, roots[2], opening, purchases).collect()] == [("A_1", D0)]


def test_alerts_are_complete_after_a_stop_before_the_log(spark, tmp_path, monkeypatch):
    feed, root = tmp_path / "feed", str(tmp_path / "job")
    _write_file(feed, "f1", [_line("A_1", 1, 5, D0, _at(D0, 18))])
    opening = spark.createDataFrame([("A_1", D0, 5)], "inventory_id string, start_date date, onhand int")
    purchases = spark.createDataFrame([], "inventory_id string, receiving_date date, quantity int, po_date date")

    def run():
        tf.run_stockout_alerts(tf.read_till_feed(spark, str(feed), 1), opening, purchases, root).awaitTermination()

    with monkeypatch.context() as stopped, pytest.raises(Exception, match="stopped here"):
        def stop(ledger):
            raise RuntimeError("stopped here")

        stopped.setattr(tf, "_zero_days", stop)
        run()
    run()
    assert [tuple(r)[:3] for r in spark.read.parquet(f"{root}/alert_log").collect()] == [("A_1", D0, True)]
