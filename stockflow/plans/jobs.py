"""Ready-to-run jobs: each reads the tables under one folder and returns a result.

Every job takes ``(spark, folder)``, where the folder holds the source
tables as ``<name>.parquet``, and returns a DataFrame. Jobs that build on
the shared analysis tables write those once into the workspace under
``spark.checkpoint.dir`` and read them back, so running several jobs over
the same folder computes the ledger, episodes and classes only once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import audit as aud
from stockflow.operators import classes as cls_ops
from stockflow.operators import diagnostics as dx
from stockflow.operators import forecast as fc
from stockflow.operators import fulfilment as ful
from stockflow.operators import ledger as led
from stockflow.operators import matching as mat
from stockflow.operators import planning as plan
from stockflow.operators import profit as prof
from stockflow.operators import reports as rpt
from stockflow.operators import sales as sal
from stockflow.operators import service_levels as svc
from stockflow.operators import snapshots as snap
from stockflow.operators import substitution as sub
from stockflow.operators import supply as sup
from stockflow.operators import timeline as tl
from stockflow.operators import vendors as ven
from stockflow.plans import incremental as inc
from stockflow.plans.analysis import PERIOD, STOCK, StockAnalysis
from stockflow.plans.workspace import Workspace, path_exists
from stockflow.sources import ingest as ing
from stockflow.sources.tables import SCHEMAS, load_tables, read_csv, table_path

ID = "inventory_id"

OPENING, CLOSING, ORDERS, SALES = "stock_opening", "stock_closing", "purchase_orders", "store_sales"
DEMAND, ITEMS, VSTORES, VBRANDS = "daily_demand", "item_catalog", "vendor_stores", "vendor_brands"
DELIVERIES = "deliveries"


def open_analysis(spark: SparkSession, folder: str, names: Sequence[str]) -> StockAnalysis:
    """A StockAnalysis over the named tables of a folder, with its workspace."""
    tables = load_tables(spark, folder, tuple(names))
    return StockAnalysis(tables, Workspace.for_folder(spark, folder, names))


def last_sales_day(analysis: StockAnalysis) -> date | None:
    """The latest sales day of the till lines, the default 'as of' date."""
    return analysis.day_sales.agg(F.max("sales_date")).first()[0]


# -- ledger and events ---------------------------------------------------------
def stock_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct signed stock movements of every position."""
    t = load_tables(spark, folder, (OPENING, ORDERS, SALES))
    return led.stock_movements(t.opening, t.purchases, t.sales)


def stock_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """End-of-day stock on every date a position moved (set rule); writes the ledger."""
    return open_analysis(spark, folder, STOCK).ledger


def stock_ledger_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger that counts every distinct line, for transaction-level data."""
    return open_analysis(spark, folder, STOCK).exact_ledger


def analysis_period(spark: SparkSession, folder: str) -> DataFrame:
    """First day, last day and length of the analysis period."""
    t = load_tables(spark, folder, (OPENING, CLOSING))
    return led.analysis_period(t.opening, t.closing)


def stockout_events(spark: SparkSession, folder: str) -> DataFrame:
    """Dates on which a position closed at exactly zero stock."""
    return open_analysis(spark, folder, STOCK).events


def replenishment_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt, order and stockout days of each position with their predecessors."""
    return open_analysis(spark, folder, STOCK).timeline


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts that arrived directly after a stockout."""
    return open_analysis(spark, folder, STOCK).late


def stock_on_order_date(spark: SparkSession, folder: str) -> DataFrame:
    """Stock each position held on each of its order dates."""
    return open_analysis(spark, folder, STOCK).on_order


def position_history(spark: SparkSession, folder: str, ids: Iterable[str] | None = None) -> DataFrame:
    """Ledger rows of chosen positions for a spot check.

    Without ``ids``, the position with the most stockout events (ties by
    id) is chosen, which is where a spot check usually starts.
    """
    a = open_analysis(spark, folder, STOCK)
    if ids is not None:
        return led.position_history(a.ledger, ids)
    worst = a.stockout_counts.orderBy(F.col("num_stockouts").desc(), F.col(ID).asc()).limit(1).select(ID)
    return a.ledger.join(worst, ID, "left_semi")


def positions(spark: SparkSession, folder: str) -> DataFrame:
    """Every position known from opening stock or purchase orders, with its store."""
    t = load_tables(spark, folder, (OPENING, ORDERS))
    return led.positions(t.opening, t.purchases, with_store=True)


def stockout_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Stockout episodes up to the next receipt; writes the episode table."""
    return open_analysis(spark, folder, STOCK).episodes


def stockout_episodes_clipped(spark: SparkSession, folder: str) -> DataFrame:
    """Stockout episodes cut at the period end."""
    return open_analysis(spark, folder, PERIOD).episodes_in_mode(clip=True)


def stockout_episodes_period_end(spark: SparkSession, folder: str) -> DataFrame:
    """Stockout episodes where a stockout without a later receipt runs to the period end."""
    return open_analysis(spark, folder, PERIOD).episodes_in_mode(open_ended="period_end")


def stockout_days(spark: SparkSession, folder: str) -> DataFrame:
    """Total days without stock per position."""
    return open_analysis(spark, folder, STOCK).days


def late_arrival_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days without stock in episodes that ended with a late arrival."""
    return open_analysis(spark, folder, STOCK).late_days


# -- profit and classes ------------------------------------------------------------
def sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold and revenue per position."""
    return open_analysis(spark, folder, (SALES,)).summary


def average_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Plain mean price of each position's distinct lots."""
    return open_analysis(spark, folder, (OPENING, ORDERS)).cost()


def average_cost_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity-weighted average unit cost per position."""
    return open_analysis(spark, folder, (OPENING, ORDERS)).cost(weighted=True)


def position_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue minus average cost times units sold, per position."""
    return open_analysis(spark, folder, STOCK).profit


def stockout_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Profit lost while out of stock, and profit without stockouts, per position."""
    return open_analysis(spark, folder, PERIOD).loss


def profit_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total and adjusted profit, and the share lost to stockouts."""
    return prof.profit_totals(open_analysis(spark, folder, PERIOD).loss)


def abc_classify(spark: SparkSession, folder: str) -> DataFrame:
    """A/B/C class of each position by cumulative adjusted profit."""
    return open_analysis(spark, folder, PERIOD).abc


def stockout_profit_abc(spark: SparkSession, folder: str) -> DataFrame:
    """First half of the analysis: ledger, episodes, classes and the total profits, all written; returns the classes."""
    a = open_analysis(spark, folder, PERIOD)
    a._keep("profit_totals", a.totals, PERIOD)  # builds on the ledger, episodes and classes, which are written first
    return a.abc


def stockout_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Positions that ran out of stock, by event count and then loss."""
    a = open_analysis(spark, folder, PERIOD)
    return cls_ops.stockout_ranking(a.stockout_counts, a.abc)


def class_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each class's share of positions and of adjusted profit."""
    return cls_ops.class_shares(open_analysis(spark, folder, PERIOD).abc)


def brand_stockout_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Actual profit, stockout loss and adjusted profit per brand."""
    a = open_analysis(spark, folder, PERIOD)
    return prof.brand_stockout_loss(a.loss, a.opening)


# -- replenishment ---------------------------------------------------------------------
def lead_time_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population variance of lead time per position."""
    return open_analysis(spark, folder, (ORDERS,)).lead


def demand_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and variance of daily demand over in-stock days."""
    return open_analysis(spark, folder, PERIOD).demand


def safety_stock_reorder_points(spark: SparkSession, folder: str) -> DataFrame:
    """Safety stock and reorder point per classified position; writes the table."""
    return open_analysis(spark, folder, PERIOD).safety


# -- order audit and scorecards -----------------------------------------------------------
def order_details(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of each order date of each position, repeated per vendor the position used."""
    return open_analysis(spark, folder, PERIOD).details("position")


def order_details_by_order(spark: SparkSession, folder: str) -> DataFrame:
    """Order audit with vendor details taken from the order date's own lines."""
    return open_analysis(spark, folder, PERIOD).details("order")


def reorder_behaviour_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Seven reorder-point counts per class."""
    return open_analysis(spark, folder, PERIOD).behaviour("label")


def reorder_behaviour_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Seven reorder-point counts per store."""
    return open_analysis(spark, folder, PERIOD).behaviour("store")


def late_arrival_loss_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Profit, late-arrival loss and total stockout loss per class."""
    return open_analysis(spark, folder, PERIOD).late_loss("label")


def late_arrival_loss_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Profit, late-arrival loss and total stockout loss per store."""
    return open_analysis(spark, folder, PERIOD).late_loss("store")


def class_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Class scorecard of profit, losses and reorder behaviour."""
    return open_analysis(spark, folder, PERIOD).class_report


def store_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Store scorecard of profit, late-arrival loss and reorder behaviour."""
    return open_analysis(spark, folder, PERIOD).store_report


def vendor_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Mean lead time, deviation and coefficient of variation per vendor name."""
    return open_analysis(spark, folder, (ORDERS,)).vendor_report


def reorder_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of orders below the reorder point and the outcome rates, per class."""
    return rpt.reorder_rates(open_analysis(spark, folder, PERIOD).behaviour("label"))


def loss_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Share of stockout loss in late-arrival episodes ordered below the reorder point."""
    a = open_analysis(spark, folder, PERIOD)
    return rpt.loss_attribution(a.details(), a.episodes, a.loss)


def vendor_stockout_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Late-arrival stockout loss charged to the vendors of the late orders."""
    a = open_analysis(spark, folder, PERIOD)
    return rpt.vendor_stockout_loss(a.late, a.episodes, a.loss, a.purchases)


def full_stock_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """The whole analysis end to end; returns the three headline totals.

    Writes the ledger, episodes, classes, safety stock, order audit and the
    class, store and vendor scorecards; a rerun after a stop reads the
    finished tables instead of recomputing them.
    """
    return open_analysis(spark, folder, PERIOD).run_all()


def free_derived_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole analysis in a workspace of its own, then free its derived tables.

    Only the headline totals are kept, since no later step needs the rest. Returns
    a row per freed table with its bytes.
    """
    shared = Workspace.for_folder(spark, folder, PERIOD)
    own = StockAnalysis(load_tables(spark, folder, PERIOD), Workspace(spark, f"{shared.root}/run-{uuid.uuid4().hex}", shared.sources))
    totals = own.run_all().collect()
    shared.table("freed_analysis_totals", lambda: spark.createDataFrame(totals, own.totals().schema), PERIOD)
    return spark.createDataFrame(sorted(own.release().items()), "table_name string, freed_bytes long")


# -- vendors ---------------------------------------------------------------------------------
def vendor_payment_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines, days to invoice and to payment, and unpaid share per vendor."""
    return ven.vendor_payment_terms(open_analysis(spark, folder, (ORDERS,)).purchases)


def lead_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate lead-time percentiles per vendor."""
    return ven.lead_time_quantiles(open_analysis(spark, folder, (ORDERS,)).purchases)


# -- snapshots and daily stock ---------------------------------------------------------------
def snapshot_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Positions listed in only one of the two snapshots."""
    t = load_tables(spark, folder, (OPENING, CLOSING))
    return snap.snapshot_mismatches(t.opening, t.closing)


def snapshot_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Counted closing stock against the stock the movements imply; writes the exceptions."""
    a = open_analysis(spark, folder, PERIOD)
    return a._keep(
        "reconciliation_exceptions",
        lambda: snap.snapshot_reconciliation(a.exact_ledger, a.opening, a.closing),
        PERIOD,
    )


def daily_stock(spark: SparkSession, folder: str) -> DataFrame:
    """End-of-day stock of every position on every day of the period."""
    a = open_analysis(spark, folder, PERIOD)
    return snap.daily_stock(a.exact_ledger, a.period)


def stock_snapshot(spark: SparkSession, folder: str, as_of: date | None = None) -> DataFrame:
    """Stock of every position on a date (default: the last sales day)."""
    a = open_analysis(spark, folder, STOCK)
    day = as_of or last_sales_day(a)
    return snap.stock_snapshot(a.exact_ledger, a.opening, day)


def reorder_candidates(spark: SparkSession, folder: str, as_of: date | None = None) -> DataFrame:
    """Positions at or below their reorder level with no open order, per vendor."""
    a = open_analysis(spark, folder, (OPENING, ORDERS, SALES, ITEMS, VBRANDS, VSTORES))
    day = as_of or last_sales_day(a)
    t = a.tables
    policy = sup.reorder_policy(sup.eligible_vendors(t.items, t.vendor_brands, t.vendor_stores), t.items,
                                t.vendor_stores)
    return snap.reorder_candidates(snap.stock_snapshot(a.exact_ledger, a.opening, day), policy, a.purchases, day)


def days_awaiting_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Days each position sat at zero stock with an order already open."""
    a = open_analysis(spark, folder, PERIOD)
    return snap.days_awaiting_delivery(snap.stock_spans(a.exact_ledger, a.period), a.purchases)


def orders_at_zero_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Order dates on which the position had nothing on hand."""
    return snap.orders_at_zero_stock(open_analysis(spark, folder, STOCK).on_order)


def days_of_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Days the closing stock lasts at planned demand."""
    t = load_tables(spark, folder, (CLOSING, ITEMS))
    return snap.days_of_cover(t.closing, t.items)


def stock_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Closing stock value at cost per store."""
    t = load_tables(spark, folder, (CLOSING,))
    return snap.stock_valuation(t.closing)


def stock_valuation_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Closing stock value at cost per brand and store, and the value tied up in positions that had stockouts."""
    a = open_analysis(spark, folder, PERIOD)
    return snap.stock_valuation_by_brand(a.closing, a.stockout_counts)


def cross_table_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Nine checks that the tables fit together, with rows tested and failed; writes the failing rows."""
    names = (*PERIOD, DEMAND, ITEMS, VSTORES, VBRANDS, DELIVERIES)
    a = open_analysis(spark, folder, names)
    rows = aud.audited_rows(a.tables, eligible_vendors(spark, folder), snap.stock_spans(a.exact_ledger, a.period), a.day_sales)
    a._keep("audit_failures", lambda: rows.where(~F.col("passed")).select("check", "row"), names)
    return aud.audit_totals(rows)


def open_orders_at_period_end(spark: SparkSession, folder: str) -> DataFrame:
    """Units ordered but not received by the period end, per position."""
    a = open_analysis(spark, folder, (ORDERS, CLOSING))
    end = a.closing.agg(F.max("end_date")).first()[0]
    return snap.open_orders_at(a.purchases, end)


def inventory_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold in the period over average end-of-day stock, per position."""
    a = open_analysis(spark, folder, PERIOD)
    return snap.inventory_turnover(snap.stock_spans(a.exact_ledger, a.period), a.day_sales, a.period)


# -- supply network and demand replay ------------------------------------------------------
def eligible_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Vendors able to supply each item to each store."""
    t = load_tables(spark, folder, (ITEMS, VBRANDS, VSTORES))
    return sup.eligible_vendors(t.items, t.vendor_brands, t.vendor_stores)


def assortment(spark: SparkSession, folder: str) -> DataFrame:
    """Positions at least one vendor can supply."""
    return sup.assortment(eligible_vendors(spark, folder))


def reorder_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Reorder level and order quantity per item, store and eligible vendor."""
    t = load_tables(spark, folder, (ITEMS, VBRANDS, VSTORES))
    return sup.reorder_policy(sup.eligible_vendors(t.items, t.vendor_brands, t.vendor_stores), t.items,
                              t.vendor_stores)


def fulfil_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded demand replayed against stock: sold, lost and closing stock per day."""
    a = open_analysis(spark, folder, (OPENING, ORDERS, DEMAND, ITEMS))
    return ful.fulfil_demand(a.opening, a.purchases, a.tables.demand, a.tables.items)


def lost_sales_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue lost to empty shelves per store."""
    a = open_analysis(spark, folder, (OPENING, ORDERS, DEMAND, ITEMS))
    fulfilled = ful.fulfil_demand(a.opening, a.purchases, a.tables.demand, a.tables.items)
    return ful.lost_sales_by_store(fulfilled, a.opening, a.tables.items)


def fill_rate_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Share of recorded demand each store served."""
    a = open_analysis(spark, folder, (DEMAND, SALES, OPENING))
    return ful.fill_rate_by_store(a.tables.demand, a.day_sales, a.opening)


# -- sales reports ------------------------------------------------------------------------------
def monthly_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units and revenue per store and month."""
    return sal.monthly_store_sales(open_analysis(spark, folder, (SALES,)).sales_lines)


def distinct_items_sold_by_store_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct items sold per store and month."""
    return sal.distinct_items_sold_by_store_month(open_analysis(spark, folder, (SALES,)).sales_lines)


# -- diagnostics ------------------------------------------------------------------------------------
def purchase_price_histogram(spark: SparkSession, folder: str, bins: int = dx.DEFAULT_BINS) -> DataFrame:
    """Equal-width histogram of purchase prices."""
    return dx.histogram(open_analysis(spark, folder, (ORDERS,)).purchases, "purchase_price", bins)


def sales_price_histogram(spark: SparkSession, folder: str, bins: int = dx.DEFAULT_BINS) -> DataFrame:
    """Equal-width histogram of shelf prices."""
    return dx.histogram(open_analysis(spark, folder, (SALES,)).sales_lines, "sales_price", bins)


def item_price_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buying and selling price pairs per item."""
    t = load_tables(spark, folder, (ORDERS, SALES))
    return dx.item_price_pairs(t.purchases, t.sales)


def item_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Markup on cost per distinct price pair of an item."""
    return dx.item_margins(item_price_pairs(spark, folder))


def margin_histogram(spark: SparkSession, folder: str, bins: int = dx.DEFAULT_BINS) -> DataFrame:
    """Equal-width histogram of item markups."""
    return dx.histogram(item_margins(spark, folder), "margin_pct", bins)


def lead_time_density(spark: SparkSession, folder: str, grid: Sequence[float] = dx.DEFAULT_GRID) -> DataFrame:
    """Kernel density of lead time per vendor and store, at the lead times in ``grid``."""
    return dx.lead_time_density(open_analysis(spark, folder, (ORDERS,)).purchases, grid)


def order_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Stock on the order date over the vendor's reorder level, per order line."""
    a = open_analysis(spark, folder, PERIOD + (ITEMS, VSTORES))
    lines = a.purchases
    policy = sup.reorder_policy(
        lines.select("item", "store", "vendor_number").distinct(), a.tables.items, a.tables.vendor_stores
    )
    return dx.order_ratio(lines, policy, tl.stock_on_order_date(a.exact_ledger, lines), a.period)


def order_ratio_histogram(spark: SparkSession, folder: str, bins: int = dx.DEFAULT_BINS) -> DataFrame:
    """Equal-width histogram of order ratios."""
    return dx.histogram(order_ratio(spark, folder), "order_ratio", bins)


def zero_stock_share(spark: SparkSession, folder: str) -> DataFrame:
    """Fraction of days each item closed at zero stock in each store."""
    a = open_analysis(spark, folder, PERIOD)
    return dx.zero_stock_share(snap.stock_spans(a.exact_ledger, a.period), a.opening)


def zero_stock_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Item-by-store matrix of zero-stock shares."""
    return dx.zero_stock_matrix(zero_stock_share(spark, folder))


# -- loading raw extracts ------------------------------------------------------------------
def ingest_purchase_orders(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Validated, de-duplicated order lines; rejected lines go to a quarantine table."""
    ws = Workspace.for_folder(spark, folder, (ORDERS,), fmt)
    clean, rejected = ing.clean_purchase_orders(ing.read_raw(spark, folder, ORDERS, fmt))
    ws.table("purchase_order_rejects", lambda: rejected, (ORDERS,), fmt)
    return ws.table("purchase_order_lines", lambda: clean, (ORDERS,), fmt)


def ingest_store_sales(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Validated till lines without re-sent copies, written partitioned by sales day.

    When the folder also holds both stock snapshots, lines dated outside the
    period they span are rejected too.
    """
    bounded = all(path_exists(spark, table_path(folder, n, fmt)) for n in (OPENING, CLOSING))
    names = (SALES, OPENING, CLOSING) if bounded else (SALES,)
    ws = Workspace.for_folder(spark, folder, names, fmt)
    first = last = None
    if bounded:
        t = load_tables(spark, folder, (OPENING, CLOSING), fmt)
        period = led.period_bounds(led.analysis_period(t.opening, t.closing))
        first, last = period.start_date, period.end_date
    clean, rejected = ing.clean_store_sales(ing.read_raw(spark, folder, SALES, fmt), first, last)
    ws.table("store_sales_rejects", lambda: rejected, names, fmt)
    # Range partitioning keeps each day's lines in few files and splits a big day over several tasks.
    written = ws.table(
        "store_sales_lines", lambda: clean.repartitionByRange("sales_date", ID), names, fmt, partition_by=("sales_date",)
    )
    return written.select(*SCHEMAS[SALES].fieldNames())


def load_sales_file(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a sales file in the layout without arrival times, as they stand in the file."""
    return read_csv(spark, path, SALES).drop("recorded_at")


def ingest_stock_snapshots(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Opening and closing counts side by side; ids in only one snapshot are reported."""
    ws = Workspace.for_folder(spark, folder, (OPENING, CLOSING), fmt)
    t = load_tables(spark, folder, (OPENING, CLOSING), fmt)
    pair = ws.table("stock_snapshots", lambda: ing.snapshot_pair(t.opening, t.closing), (OPENING, CLOSING), fmt)
    ws.table("stock_snapshot_mismatches", lambda: pair.where(~F.col("in_both")), (OPENING, CLOSING), fmt)
    return pair


def vendor_lead_time_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean lead time and its spread per vendor and month of ordering."""
    t = load_tables(spark, folder, (ORDERS,))
    return ven.vendor_lead_time_trend(t.purchases)


def days_since_last_receipt(spark: SparkSession, folder: str) -> DataFrame:
    """Days from each position's last receipt to its closing count, with the units counted."""
    t = load_tables(spark, folder, (CLOSING, ORDERS))
    return snap.days_since_last_receipt(t.closing, t.purchases)


def demand_forecast(
    spark: SparkSession,
    folder: str,
    horizon_days: int = fc.DEFAULT_HORIZON_DAYS,
    smoothing: float = fc.DEFAULT_SMOOTHING,
) -> DataFrame:
    """Daily demand forecast per position for the days after the period."""
    a = open_analysis(spark, folder, (DEMAND, SALES, OPENING))
    return fc.demand_forecast(a.tables.demand, a.units_sold, a.opening, horizon_days, smoothing)


# -- matching units: lots to sales, deliveries to orders ------------------------------------
def fifo_gross_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly gross profit per position, each unit sold at the cost of its lot, oldest first; writes the lots left over."""
    a = open_analysis(spark, folder, PERIOD)
    matched = a._keep("lots_to_sales", lambda: mat.lots_to_sales(a.opening, a.purchases, a.sales_lines, a.period.end_date), PERIOD)
    a._keep("lots_left", lambda: mat.lots_left(matched), PERIOD)
    return mat.gross_profit_by_month(matched)


def _delivered_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order items with their deliveries; deliveries that match no order go to a table of their own."""
    names = (ORDERS, DELIVERIES)
    a = open_analysis(spark, folder, names)
    a._keep("deliveries_without_order", lambda: mat.deliveries_without_order(a.tables.purchases, a.tables.deliveries), names)
    return a._keep("delivered_order_items", lambda: mat.delivery_matching(a.tables.purchases, a.tables.deliveries), names)


def delivery_matching(spark: SparkSession, folder: str) -> DataFrame:
    """What arrived, what is missing and what was paid for it, per order item; writes deliveries without an order."""
    return _delivered_items(spark, folder).drop("received")


def vendor_fill_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of ordered units that arrived, and of order items delivered in full, per vendor."""
    return mat.vendor_fill_rate(_delivered_items(spark, folder))


# -- looking ahead ---------------------------------------------------------------------------
AHEAD = (*PERIOD, DEMAND, VSTORES)


def _forecast(a: StockAnalysis) -> DataFrame:
    return a._keep("demand_forecast", lambda: fc.demand_forecast(a.tables.demand, a.units_sold, a.opening), (DEMAND, SALES, OPENING))


def _arrivals(a: StockAnalysis) -> DataFrame:
    """Units on order at the period end, by the day they should arrive."""
    end = a.period.end_date
    return plan.expected_arrivals(snap.lines_on_order(a.purchases, end), a.tables.vendor_stores, end + timedelta(days=1))


def _projection(a: StockAnalysis) -> DataFrame:
    """The stock projection, unrounded."""
    return a._keep("stock_projection", lambda: plan.stock_projection(a.closing, _forecast(a), _arrivals(a), a.period.end_date), AHEAD)


def stock_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Stock of each position on the 28 days after the period, from open orders and forecast demand."""
    rounded = {c: F.round(c, 2) for c in ("shortfall", "projected_stock")}
    return _projection(open_analysis(spark, folder, AHEAD)).withColumns(rounded)


def store_transfer_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers of spare units to stores that would run out of an item within a week."""
    a = open_analysis(spark, folder, AHEAD)
    return plan.store_transfer_plan(_projection(a), a.closing, a.period.end_date)


def purchase_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Orders to place in the 28 days after the period: day, vendor, quantity, arrival and value; writes the plan."""
    names = (*AHEAD, ITEMS, VBRANDS)
    a = open_analysis(spark, folder, names)
    vendors = plan.fastest_vendor(reorder_policy(spark, folder), a.tables.vendor_stores)
    return a._keep("purchase_plan", lambda: plan.purchase_plan(_projection(a), a.closing, _arrivals(a), a.safety, vendors), names)


def forecast_safety_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Safety stock and reorder points from the demand forecast and its error over the last 28 days; writes the table."""
    names = (*PERIOD, DEMAND)
    a = open_analysis(spark, folder, names)

    def build() -> DataFrame:
        errors, known_until = None, a.period.end_date - timedelta(days=plan.HELD_OUT_DAYS)
        if a.period.start_date <= known_until:
            past = fc.demand_forecast(a.tables.demand, a.units_sold, a.opening, plan.HELD_OUT_DAYS, end=known_until)
            held_out = a.tables.demand.where((F.col("demand_date") > F.lit(known_until)) & (F.col("demand_date") <= F.lit(a.period.end_date)))
            errors = plan.forecast_errors(past, held_out)
        return plan.forecast_safety_stock(a.safety, a.lead, _forecast(a), errors)

    return a._keep("forecast_safety_stock", build, names)


def _replay_inputs(a: StockAnalysis) -> DataFrame:
    return plan.replay_inputs(a.safety, a.opening, a.tables.purchases, a.tables.demand, a.period)


def reorder_point_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The year's demand replayed with every position reordered at its recommended point, beside what happened."""
    a = open_analysis(spark, folder, (*PERIOD, DEMAND, ITEMS))
    fulfilled = ful.fulfil_demand(a.opening, a.purchases, a.tables.demand, a.tables.items)
    turnover = snap.inventory_turnover(snap.stock_spans(a.exact_ledger, a.period), a.day_sales, a.period)
    return plan.reorder_point_replay(_replay_inputs(a), a.period.total_days, fulfilled, turnover)


def required_reorder_points(spark: SparkSession, folder: str) -> DataFrame:
    """The lowest reorder point that would have met each position's service level, beside the recommended one."""
    a = open_analysis(spark, folder, (*PERIOD, DEMAND))
    return svc.required_reorder_points(_replay_inputs(a), a.period.total_days)


def stockout_substitution(spark: SparkSession, folder: str) -> DataFrame:
    """Units that other items of the same brand and store sold in place of each position while it was out of stock."""
    a = open_analysis(spark, folder, PERIOD)
    return sub.stockout_substitution(snap.stock_spans(a.exact_ledger, a.period), a.day_sales, a.opening, a.period)


# -- tables kept current by merging daily batches --------------------------------------------
def incremental_ledger_merge(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every-line stock ledger kept current by merging one batch per recorded day.

    Sales lines join the batch of the UTC day they were recorded, receipts
    the batch of their receiving day. Progress is kept under ``root`` (by
    default a workspace folder for these opening counts), so a stopped run
    resumes from the last merged batch, and new files of sales and orders
    continue the table.
    """
    names = (OPENING, ORDERS, SALES)
    t = load_tables(spark, folder, names)
    if root is None:
        root = Workspace.for_folder(spark, folder, names).location("incremental_ledger", (OPENING,))
    table = inc.ledger_table(spark, root, t.opening)
    return table.apply(inc.ledger_batches(t.purchases, t.sales)).select(*inc.LEDGER_KEYS, "quantity", "current_stock")


def daily_sales_merge(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Position-by-day sales totals kept current by merging each recorded day's till lines."""
    names = (SALES,)
    t = load_tables(spark, folder, names)
    if root is None:
        root = Workspace.for_folder(spark, folder, names).location("daily_sales_merged", (), params=folder)
    table = inc.daily_sales_table(spark, root)
    return table.apply(inc.sales_batches(t.sales)).select(*inc.SALES_KEYS, *inc.SALES_MEASURES)


def purchase_order_upsert(spark: SparkSession, extracts: DataFrame, root: str) -> DataFrame:
    """Order lines after upserting each extract in ``extracts``, oldest ``extract_day`` first.

    ``extracts`` holds whole purchase-order extracts, told apart by an
    ``extract_day`` column. Each is merged into the table under ``root``:
    new lines are added and receiving, invoice and payment dates fill in as
    they become known. Merged extracts are recorded, so a rerun only merges
    the newer ones.
    """
    table = inc.order_line_table(spark, root)
    return table.apply(extracts.withColumnRenamed("extract_day", inc.BATCH), batches_per_merge=1)
