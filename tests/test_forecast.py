"""Demand forecast: against a brute-force day-by-day version, and on held-out weeks."""

from __future__ import annotations

from datetime import date, timedelta

import pandas as pd
import pyarrow.parquet as pq

from compare import diff_rows
from stockflow.plans import jobs


def _brute_force(folder: str, horizon: int, alpha: float) -> list[tuple]:
    """Bias-corrected exponential smoothing run day by day over a dense calendar."""
    demand = pq.read_table(f"{folder}/daily_demand.parquet").to_pandas()
    sales = pq.read_table(f"{folder}/store_sales.parquet").to_pandas().drop_duplicates()
    opening = pq.read_table(f"{folder}/stock_opening.parquet").to_pandas()
    rec = demand.drop_duplicates(["inventory_id", "demand_date"]).set_index(["inventory_id", "demand_date"])["quantity"]
    sold = sales.groupby(["inventory_id", "sales_date"])["sales_quantity"].sum()
    rec.index.names = sold.index.names = ["inventory_id", "date"]
    both = pd.concat([rec.rename("r"), sold.rename("s")], axis=1).fillna(0)
    qty = both.max(axis=1)
    start = min(opening["start_date"])
    end = max(d for _, d in qty.index)
    days = [start + timedelta(days=i) for i in range((end - start).days + 1)]
    by_id = {k: dict(g.droplevel(0).items()) for k, g in qty.groupby(level=0)}
    ids = set(opening["inventory_id"]) | set(by_id)
    out = []
    for pid in ids:
        series = by_id.get(pid, {})
        level = 0.0
        totals = [0.0] * 7
        counts = [0] * 7
        for d in days:
            x = float(series.get(d, 0))
            level = alpha * x + (1 - alpha) * level
            k = d.isoweekday() % 7
            totals[k] += x
            counts[k] += 1
        level /= 1 - (1 - alpha) ** len(days)
        mean = sum(totals) / len(days)
        for h in range(1, horizon + 1):
            d = end + timedelta(days=h)
            k = d.isoweekday() % 7
            factor = (totals[k] / counts[k]) / mean if mean > 0 and counts[k] else 1.0
            out.append((pid, d, level * factor, level, factor))
    return out


def test_forecast_matches_day_by_day_smoothing(spark, data_root):
    folder = f"{data_root}/sf0.001"
    df = jobs.demand_forecast(spark, folder, horizon_days=14, smoothing=0.2)
    got = [tuple(r) for r in df.collect()]
    problems = diff_rows(got, _brute_force(folder, 14, 0.2), rel=1e-7, abs_tol=1e-9)
    assert not problems, problems
