"""Lots, deliveries, projections, transfers and replays against plain loops over the same tables."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from compare import diff_rows, duckdb_rows
from stockflow.plans import jobs, planning_sql

FOLDERS = ["sf0.01", "odd"]


def rows_of(folder: str, table: str) -> list[dict]:
    """The distinct rows of a stored table."""
    return [dict(r) for r in {tuple(r.items()): None for r in pq.read_table(f"{folder}/{table}.parquet").to_pylist()}]


def half_up(value: float, places: int = 0) -> float:
    return float(Decimal(repr(value)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


def period(folder: str):
    start = min(r["start_date"] for r in rows_of(folder, "stock_opening"))
    return start, max(r["end_date"] for r in rows_of(folder, "stock_closing"))


def forecast(spark, folder: str) -> dict:
    return {(r.inventory_id, r.forecast_date): r.forecast_quantity for r in jobs.demand_forecast(spark, folder).collect()}


def same(df, want: list[tuple], abs_tol: float = 1e-6) -> None:
    problems = diff_rows([tuple(r) for r in df.collect()], want, abs_tol=abs_tol)
    assert not problems, problems


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_lots_are_used_up_oldest_first(spark, data_root, name):
    folder = f"{data_root}/{name}"
    _, end = period(folder)
    lots, want = defaultdict(list), defaultdict(lambda: [0, 0.0, 0.0, 0])
    for r in sorted(rows_of(folder, "stock_opening"), key=lambda r: r["price"]):
        lots[r["inventory_id"]].append([r["onhand"], r["price"]])
    bought = [r for r in rows_of(folder, "purchase_orders") if r["receiving_date"] and r["receiving_date"] <= end]
    for r in sorted(bought, key=lambda r: (r["receiving_date"], r["purchase_price"])):
        lots[r["inventory_id"]].append([r["quantity"], r["purchase_price"]])
    for r in sorted(rows_of(folder, "store_sales"), key=lambda r: r["sales_date"]):
        month, left, own = want[r["inventory_id"], r["sales_date"].replace(day=1)], r["sales_quantity"], lots[r["inventory_id"]]
        month[0] += left
        month[1] += r["sales_total"]
        while left and own:
            used = min(left, max(own[0][0], 0))
            month[2] += used * own[0][1]
            own[0][0] -= used
            left -= used
            if own[0][0] <= 0:
                own.pop(0)
        month[3] += left
    found = jobs.fifo_gross_profit(spark, folder)
    same(found, [(*key, n, revenue, cost, uncosted, revenue - cost) for key, (n, revenue, cost, uncosted) in want.items()], 1e-4)
    a = jobs.open_analysis(spark, folder, jobs.PERIOD)
    left = spark.read.parquet(a.workspace.location("lots_left", jobs.PERIOD)).groupBy("inventory_id").sum("units", "cost").collect()
    over = {i: (sum(n for n, _ in own), sum(n * p for n, p in own)) for i, own in lots.items() if any(n > 0 for n, _ in own)}
    assert {r[0]: r[1] for r in left} == {i: n for i, (n, _) in over.items()}
    assert all(math.isclose(r[2], over[r[0]][1], rel_tol=1e-9) for r in left)


@pytest.mark.parametrize("name", FOLDERS)
@pytest.mark.parametrize("job", sorted(planning_sql.ALL))
def test_deliveries(spark, data_root, job, name):
    folder = f"{data_root}/{name}"
    found = getattr(jobs, job)(spark, folder)
    columns, want = duckdb_rows(folder, planning_sql.ALL[job])
    assert found.columns == columns
    same(found, want)


@pytest.mark.parametrize("name", FOLDERS)
def test_every_delivery_is_in_one_table(spark, data_root, name):
    folder = f"{data_root}/{name}"
    matched = sum(r.delivered for r in jobs.delivery_matching(spark, folder).collect())
    names = (jobs.ORDERS, jobs.DELIVERIES)
    a = jobs.open_analysis(spark, folder, names)
    rest = spark.read.parquet(a.workspace.location("deliveries_without_order", names)).collect()
    assert rest and matched + sum(r.quantity for r in rest) == sum(r["quantity"] for r in rows_of(folder, "deliveries"))


@pytest.mark.parametrize("name", FOLDERS)
def test_projection_and_transfers(spark, data_root, name):
    folder = f"{data_root}/{name}"
    _, end = period(folder)
    days = [end + timedelta(days=i) for i in range(1, 29)]
    expected, arrivals = forecast(spark, folder), defaultdict(int)
    planned = {(r["vendor_number"], r["store"]): r["planned_lead_time"] for r in rows_of(folder, "vendor_stores")}
    for r in rows_of(folder, "purchase_orders"):
        if r["po_date"] <= end and (r["receiving_date"] is None or r["receiving_date"] > end):
            lead = planned.get((r["vendor_number"], r["store"]))
            day = r["receiving_date"] or (lead is not None and max(r["po_date"] + timedelta(days=lead), days[0]))
            arrivals[r["inventory_id"], day] += r["quantity"]
    want, by_item = [], defaultdict(lambda: ([], []))
    for r in rows_of(folder, "stock_closing"):
        key, stock, need, spare = r["inventory_id"], float(max(r["onhand"], 0)), 0.0, math.inf
        for i, day in enumerate(days):
            asked = expected.get((key, day), 0.0)
            served = min(stock, asked)
            stock -= served
            if i < 7:
                need, spare = need + asked - served, min(spare, stock)
            stock += arrivals[key, day]
            want.append((key, day, asked, round(asked - served, 2), arrivals[key, day], round(stock, 2)))
        givers, receivers = by_item[r["item"]]
        givers.append([-math.floor(round(spare, 2)), key])
        receivers.append([-math.ceil(round(need, 2)), key])
    same(jobs.stock_projection(spark, folder), want, abs_tol=0.0100001)  # half cents fall on either side

    moves = []
    for item, sides in by_item.items():
        givers, receivers = (sorted(x for x in side if x[0] < 0) for side in sides)
        while givers and receivers:
            units = min(-givers[0][0], -receivers[0][0])
            moves.append((givers[0][1], receivers[0][1], item, units))
            for side in (givers, receivers):
                side[0][0] += units
                if not side[0][0]:
                    side.pop(0)
    same(jobs.store_transfer_plan(spark, folder), moves)
    assert moves


@pytest.mark.parametrize("name", FOLDERS)
def test_forecast_safety_stock(spark, data_root, name):
    folder = f"{data_root}/{name}"
    _, end = period(folder)
    a = jobs.open_analysis(spark, folder, jobs.PERIOD)
    lead = {r.inventory_id: r for r in a.lead.collect()}
    expected, by_id = forecast(spark, folder), defaultdict(list)
    for (key, _), value in expected.items():
        by_id[key].append(value)
    demand = {(r["inventory_id"], r["demand_date"]): r["quantity"] for r in rows_of(folder, "daily_demand")}
    held_out = [end - timedelta(days=i) for i in range(28)]
    t = a.tables
    known = jobs.load_tables(spark, folder, (jobs.DEMAND,)).demand.where(f"demand_date < DATE'{held_out[-1]}'")
    sold = t.sales.where(f"sales_date < DATE'{held_out[-1]}'")
    # The earlier days alone; a position without demand on the last of them can't move the end of the period here.
    past = {(r.inventory_id, r.forecast_date): r.forecast_quantity for r in jobs.fc.demand_forecast(known, sold, t.opening).collect()}
    assert {d for _, d in past} == set(held_out)
    want = []
    for r in a.safety.collect():
        key, own = r.inventory_id, lead[r.inventory_id]
        mean = sum(by_id[key]) / 28 if by_id[key] else 0.0
        error = sum((demand.get((key, d), 0) - past.get((key, d), 0.0)) ** 2 for d in held_out) / 28
        z = {"A": 1.65, "B": 1.28, "C": 1.04}.get(r.label)
        safety = z and half_up(z * math.sqrt(own.avg_lead_time * error + mean**2 * own.lt_variance))
        rounded = [half_up(x, 2) for x in (own.avg_lead_time, mean, own.lt_variance, error)]
        want.append((key, *rounded, r.label, safety, None if safety is None else rounded[1] * rounded[0] + safety))
    same(jobs.forecast_safety_stock(spark, folder), want)


@pytest.mark.parametrize("name", FOLDERS)
def test_replay_of_reorder_points(spark, data_root, name):
    folder = f"{data_root}/{name}"
    start, end = period(folder)
    n_days = (end - start).days + 1
    demand = {(r["inventory_id"], r["demand_date"]): r["quantity"] for r in rows_of(folder, "daily_demand")}
    onhand = {r["inventory_id"]: r["onhand"] for r in rows_of(folder, "stock_opening")}
    usual = defaultdict(list)
    for r in rows_of(folder, "purchase_orders"):
        usual[r["inventory_id"]].append(r["quantity"])
    lost_then = defaultdict(int)
    for r in jobs.fulfil_demand(spark, folder).collect():
        lost_then[r.inventory_id] += r.lost
    stock_then = {r.inventory_id: r.avg_stock for r in jobs.inventory_turnover(spark, folder).collect()}
    want = []
    for r in jobs.safety_stock_reorder_points(spark, folder).collect():
        key = r.inventory_id
        if r.reorder_point is None or key not in onhand:
            continue
        q = max(1, int(half_up(sum(usual[key]) / len(usual[key]))))
        lead, stock, due = max(1, int(half_up(r.avg_lead_time))), max(0, onhand[key]), None
        asked = lost = orders = total = 0
        for i in range(n_days):
            wanted = demand.get((key, start + timedelta(days=i)), 0)
            asked, lost, stock = asked + wanted, lost + max(0, wanted - stock), max(0, stock - wanted)
            if stock <= r.reorder_point and due is None:
                orders, due = orders + 1, i + lead
            elif due == i:
                stock, due = stock + q, None
            total += stock
        want.append((key, asked, lost, orders, total / n_days, lost_then[key], stock_then.get(key)))
    assert want
    same(jobs.reorder_point_replay(spark, folder), want)


@pytest.mark.parametrize("name", FOLDERS)
def test_purchase_plan(spark, data_root, name):
    folder = f"{data_root}/{name}"
    _, end = period(folder)
    days = [end + timedelta(days=i) for i in range(1, 29)]
    expected, arrivals = forecast(spark, folder), defaultdict(lambda: defaultdict(int))
    planned = {(r["vendor_number"], r["store"]): r["planned_lead_time"] for r in rows_of(folder, "vendor_stores")}
    for r in rows_of(folder, "purchase_orders"):
        if r["po_date"] <= end and (r["receiving_date"] is None or r["receiving_date"] > end):
            lead = planned.get((r["vendor_number"], r["store"]))
            if r["receiving_date"] or lead is not None:
                arrivals[r["inventory_id"]][r["receiving_date"] or max(r["po_date"] + timedelta(days=lead), days[0])] += r["quantity"]
    vendors = defaultdict(list)
    for r in jobs.reorder_policy(spark, folder).collect():
        vendors[r.item, r.store].append((planned[r.vendor_number, r.store], r.vendor_number, r.order_quantity))
    points = {r.inventory_id: r.reorder_point for r in jobs.safety_stock_reorder_points(spark, folder).collect()}
    want = []
    for r in rows_of(folder, "stock_closing"):
        key, point = r["inventory_id"], points.get(r["inventory_id"])
        if point is None or not vendors[r["item"], r["store"]]:
            continue
        lead, vendor, quantity = min(vendors[r["item"], r["store"]])
        stock, due, quantity = float(max(0, r["onhand"])), None, max(1, quantity)
        for day in days:
            stock = max(0.0, stock - expected.get((key, day), 0.0))
            if stock <= point and due is None and not any(known >= day for known in arrivals[key]):
                due = day + timedelta(days=max(1, lead))
                want.append((key, day, vendor, quantity, due, quantity * r["price"]))
            elif due == day:
                stock, due = stock + quantity, None
            stock += arrivals[key].get(day, 0)
    assert want
    same(jobs.purchase_plan(spark, folder), want)
