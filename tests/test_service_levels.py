"""The lowest reorder point good enough for a service level, against trying every one."""

from __future__ import annotations

import random

import pytest

from stockflow.operators.service_levels import MAY_LOSE, lowest_reorder_point, required_reorder_points
from stockflow.plans import jobs

N_DAYS = 14
SCHEMA = "inventory_id string, label string, reorder_point double, avg_lead_time long, quantity long, onhand long, demand long, days array<struct<day:long,units:long>>"


def lost_units(demand: list[int], stock: int, quantity: int, lead_time: int, point: float) -> int:
    lost, due = 0, None
    for day, wanted in enumerate(demand):
        lost, stock = lost + max(0, wanted - stock), max(0, stock - wanted)
        if stock <= point and due is None:
            due = day + lead_time
        elif due == day:
            stock, due = stock + quantity, None
    return lost


def made_up_positions(n: int) -> list[tuple]:
    """Positions with few days and units, made up for the test, so that every reorder point can be tried."""
    rng = random.Random(5)
    rows = []
    for i in range(n):
        demand = [rng.choice([0, 0, 1, 2, 5, 9]) if i % 10 else 0 for _ in range(N_DAYS)]
        days = [(day, units) for day, units in enumerate(demand) if units]
        rows.append((str(i), rng.choice("ABC"), 1.0, rng.randint(1, 5), rng.randint(1, 30), rng.randint(-2, 40), sum(demand), days))
    return rows


def by_trying_all(row: tuple) -> tuple[int | None, int]:
    _, label, _, lead_time, quantity, onhand, demand, days = row
    by_day = [dict(days).get(day, 0) for day in range(N_DAYS)]
    highest_stock = max(onhand, 0) + quantity * N_DAYS
    lost = [lost_units(by_day, max(onhand, 0), quantity, lead_time, point) for point in range(highest_stock + 1)]
    return next((point for point, units in enumerate(lost) if 100 * units <= MAY_LOSE[label] * demand), None), min(lost)


def test_every_reorder_point_counts(spark):
    rows = made_up_positions(400)
    got = {r.inventory_id: (r.required_reorder_point, r.lowest_lost_units) for r in required_reorder_points(spark.createDataFrame(rows, SCHEMA), N_DAYS).collect()}
    assert got == {row[0]: by_trying_all(row) for row in rows}
    assert {None, 0} < {point for point, _ in got.values()}


@pytest.mark.parametrize("at_once", [1, 3, 1000])
def test_search_in_parts(at_once):
    for _, label, _, lead_time, quantity, onhand, demand, days in made_up_positions(200):
        by_day = [dict(days).get(day, 0) for day in range(N_DAYS)]
        want, _ = by_trying_all(("", label, 1.0, lead_time, quantity, onhand, demand, days))
        assert lowest_reorder_point(by_day, onhand, quantity, lead_time, MAY_LOSE[label] * demand // 100, at_once) == want


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_job_agrees_with_the_replay(spark, data_root, name):
    folder = f"{data_root}/{name}"
    replayed = {r.inventory_id: r for r in jobs.reorder_point_replay(spark, folder).collect()}
    rows = jobs.required_reorder_points(spark, folder).collect()
    assert {r.inventory_id for r in rows} == set(replayed) and rows
    for r in rows:
        now = replayed[r.inventory_id]
        assert r.lowest_lost_units <= now.lost_units
        good_enough = 100 * now.lost_units <= MAY_LOSE[r.label] * now.demand
        if good_enough and r.reorder_point >= 0:
            assert r.required_reorder_point <= r.reorder_point
        assert (r.required_reorder_point is None) == (100 * r.lowest_lost_units > MAY_LOSE[r.label] * now.demand)
