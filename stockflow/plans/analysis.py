"""The stock analysis wired end to end, with its shared tables written once.

``StockAnalysis`` holds the input tables and exposes every derived table
as a property. Tables that several results build on (purchase lines,
per-day sales, the ledger, episodes, classes, safety stock, the order
audit and the scorecards) are written to a :class:`Workspace` when one is
given, so each is computed once, survives executor loss, and is picked up
again after a restart. Without a workspace the properties are plain lazy
DataFrames.

Flow::

    opening, purchases, sales      -> ledger
    ledger, purchases              -> late arrivals, stock on order date, episodes
    episodes, sales, cost, period  -> loss -> classes
    classes, lead time, demand     -> safety stock -> reorder point
    stock on order date, late arrivals, reorder point, classes -> order details
    order details, late-arrival loss -> class report, store report
    purchases                      -> vendor reliability
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions import distinct_rows
from stockflow.operators import classes as cls_ops
from stockflow.operators import ledger as led
from stockflow.operators import profit as prof
from stockflow.operators import replenishment as rep
from stockflow.operators import reports as rpt
from stockflow.operators import stockouts as sto
from stockflow.operators import timeline as tl
from stockflow.operators import vendors as ven
from stockflow.plans.workspace import Workspace
from stockflow.sources.tables import StockTables

ID = "inventory_id"

# Source tables each family of derived tables depends on.
STOCK = ("stock_opening", "purchase_orders", "store_sales")
PERIOD = ("stock_opening", "stock_closing", "purchase_orders", "store_sales")
ORDERS = ("purchase_orders",)
SALES = ("store_sales",)

LINE_COLUMNS = ("inventory_id", "item", "store", "sales_date", "sales_quantity", "sales_price", "sales_total")


class StockAnalysis:
    """Derived tables of one set of inputs, each built at most once."""

    def __init__(self, tables: StockTables, workspace: Workspace | None = None, buckets: int | None = None):
        self.tables = tables
        self.workspace = workspace
        self.buckets = buckets

    # -- plumbing -------------------------------------------------------
    def _keep(
        self,
        name: str,
        build: Callable[[], DataFrame],
        depends_on: Sequence[str],
        params: str = "",
        bucket_by: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        if self.workspace is None:
            return build()
        # Rows per position are few bytes on disk and many in memory. By the files' size, Spark would
        # take such a table whole through the driver for each join.
        return self.workspace.table(name, build, depends_on, params, bucket_by, sort_by).hint("merge")

    def _materializer(self, name: str, depends_on: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
        if self.workspace is None:
            return lambda df: df.checkpoint(eager=True)
        return lambda df: self.workspace.table(name, lambda: df, depends_on)

    def _need(self, frame: DataFrame | None, name: str) -> DataFrame:
        if frame is None:
            raise ValueError(f"this result needs the {name} table")
        return frame

    @property
    def opening(self) -> DataFrame:
        return self._need(self.tables.opening, "stock_opening")

    @property
    def closing(self) -> DataFrame:
        return self._need(self.tables.closing, "stock_closing")

    # -- cleaned inputs -------------------------------------------------
    @cached_property
    def purchases(self) -> DataFrame:
        """Purchase lines with exact repeats removed."""
        raw = self._need(self.tables.purchases, "purchase_orders")
        return self._keep("purchase_lines", lambda: distinct_rows(raw), ORDERS)

    @cached_property
    def sales_lines(self) -> DataFrame:
        """Till lines with exact re-sent copies removed, in the columns that reports on lines read."""
        raw = self._need(self.tables.sales, "store_sales")
        return self._keep("sales_lines", lambda: distinct_rows(raw).select(*LINE_COLUMNS), SALES)

    @cached_property
    def day_sales(self) -> DataFrame:
        """One row per position and sales day: lines, units, squares, revenue."""
        raw = self._need(self.tables.sales, "store_sales")
        return self._keep("daily_sales", lambda: led.daily_sales(raw), SALES)

    @property
    def units_sold(self) -> DataFrame:
        """Units sold per position and day, named as on till lines."""
        return self.day_sales.select(ID, "sales_date", F.col("units").alias("sales_quantity"))

    @cached_property
    def period(self) -> led.Period:
        return led.period_bounds(self.period_table)

    @cached_property
    def period_table(self) -> DataFrame:
        return led.analysis_period(self.opening, self.closing)

    # -- ledger ---------------------------------------------------------
    @cached_property
    def ledger_table(self) -> DataFrame:
        return self._keep(
            "ledger",
            lambda: led.ledger_table(self.opening, self.purchases, self.day_sales),
            STOCK,
            bucket_by=ID,
            sort_by=(ID, "date"),
        )

    @property
    def ledger(self) -> DataFrame:
        return led.set_ledger(self.ledger_table)

    @property
    def exact_ledger(self) -> DataFrame:
        return led.exact_ledger(self.ledger_table)

    @property
    def events(self) -> DataFrame:
        return led.stockout_events(self.ledger)

    @property
    def exact_events(self) -> DataFrame:
        return led.stockout_events(self.exact_ledger)

    @property
    def stockout_counts(self) -> DataFrame:
        return led.stockout_counts(self.events)

    @property
    def position_ids(self) -> DataFrame:
        return led.positions(self.opening, self.purchases, with_store=False)

    @property
    def position_stores(self) -> DataFrame:
        return led.positions(self.opening, self.purchases, with_store=True)

    # -- sequences ------------------------------------------------------
    @property
    def timeline(self) -> DataFrame:
        return tl.replenishment_timeline(self.events, self.purchases)

    @cached_property
    def late(self) -> DataFrame:
        return self._keep("late_arrivals", lambda: tl.late_arrivals(self.timeline), STOCK)

    @cached_property
    def on_order(self) -> DataFrame:
        return self._keep("stock_on_order", lambda: tl.stock_on_order_date(self.ledger, self.purchases), STOCK)

    # -- episodes -------------------------------------------------------
    @cached_property
    def episodes(self) -> DataFrame:
        return self._keep(
            "episodes", lambda: sto.stockout_episodes(self.events, self.purchases, self.position_ids), STOCK
        )

    def episodes_in_mode(self, open_ended: str = "drop", clip: bool = False) -> DataFrame:
        if open_ended == "drop" and not clip:
            return self.episodes
        return sto.stockout_episodes(
            self.events, self.purchases, self.position_ids, self.period, open_ended=open_ended, clip=clip
        )

    @property
    def days(self) -> DataFrame:
        return sto.stockout_days(self.episodes)

    @property
    def late_days(self) -> DataFrame:
        return sto.late_arrival_days(self.late, self.episodes)

    # -- profit and classes ---------------------------------------------
    @property
    def summary(self) -> DataFrame:
        return prof.sales_summary(self.day_sales)

    def cost(self, weighted: bool = False) -> DataFrame:
        return prof.average_cost(self.opening, self.purchases, weighted=weighted)

    @property
    def profit(self) -> DataFrame:
        return prof.position_profit(self.summary, self.cost())

    @property
    def loss(self) -> DataFrame:
        return prof.stockout_loss(self.profit, self.days, self.period)

    @cached_property
    def abc(self) -> DataFrame:
        return self._keep(
            "classes",
            lambda: cls_ops.abc_classify(
                self.loss, buckets=self.buckets, materialize=self._materializer("class_buckets", PERIOD)
            ),
            PERIOD,
        )

    # -- replenishment --------------------------------------------------
    @property
    def lead(self) -> DataFrame:
        return rep.lead_time_stats(self.purchases)

    @property
    def demand(self) -> DataFrame:
        return rep.demand_stats(self.day_sales, self.days, self.period)

    @cached_property
    def safety(self) -> DataFrame:
        return self._keep("safety_stock", lambda: rep.safety_stock(self.lead, self.demand, self.abc), PERIOD)

    @property
    def rop(self) -> DataFrame:
        return rep.reorder_point(self.safety)

    # -- order audit and scorecards ---------------------------------------
    def details(self, vendor_match: str = "position") -> DataFrame:
        return self._keep(
            "order_details",
            lambda: rpt.order_details(
                self.on_order, self.late, self.rop, self.stockout_counts, self.abc, self.purchases, vendor_match
            ),
            PERIOD,
            params=vendor_match,
        )

    def behaviour(self, by: str = "label") -> DataFrame:
        return rpt.reorder_behaviour(self.details(), by)

    def late_loss(self, by: str = "label") -> DataFrame:
        stores = self.position_stores if by == "store" else None
        return rpt.late_arrival_loss(self.late_days, self.abc, by, stores)

    @cached_property
    def class_report(self) -> DataFrame:
        return self._keep(
            "class_scorecard", lambda: rpt.class_report(self.late_loss("label"), self.behaviour("label")), PERIOD
        )

    @cached_property
    def store_report(self) -> DataFrame:
        return self._keep(
            "store_scorecard", lambda: rpt.store_report(self.late_loss("store"), self.behaviour("store")), PERIOD
        )

    @cached_property
    def vendor_report(self) -> DataFrame:
        return self._keep("vendor_scorecard", lambda: ven.vendor_reliability(self.purchases), ORDERS)

    # -- named views for SQL ------------------------------------------------
    def _views(self) -> dict[str, Callable[[], DataFrame]]:
        return {
            "stock_ledger": lambda: self.ledger,
            "stock_ledger_exact": lambda: self.exact_ledger,
            "stockout_events": lambda: self.events,
            "late_arrivals": lambda: self.late,
            "stock_on_order_date": lambda: self.on_order,
            "stockout_episodes": lambda: self.episodes,
            "stockout_loss": lambda: self.loss,
            "abc_classes": lambda: self.abc,
            "safety_stock": lambda: self.safety,
            "reorder_points": lambda: self.rop,
            "order_details": lambda: self.details(),
            "class_scorecard": lambda: self.class_report,
            "store_scorecard": lambda: self.store_report,
            "vendor_reliability": lambda: self.vendor_report,
        }

    def register_views(self, names: Iterable[str] | None = None, prefix: str = "") -> list[str]:
        """Register derived tables as temporary views, so Spark SQL can query them by name.

        ``names`` picks some of the tables (all by default); only those are
        built. Returns the view names, ``prefix`` + table name.
        """
        views = self._views()
        wanted = list(views) if names is None else list(names)
        unknown = [n for n in wanted if n not in views]
        if unknown:
            raise ValueError(f"no derived table named {', '.join(unknown)}")
        registered = []
        for name in wanted:
            views[name]().createOrReplaceTempView(prefix + name)
            registered.append(prefix + name)
        return registered

    def release_views(self, views: Iterable[str]) -> None:
        """Drop temporary views made by :meth:`register_views`."""
        spark = next(f for f in vars(self.tables).values() if f is not None).sparkSession
        for view in views:
            spark.catalog.dropTempView(view)

    def release(self) -> dict[str, int]:
        """Delete the tables this analysis has written, unless another one uses them (see :meth:`Workspace.release`)."""
        return {} if self.workspace is None else self.workspace.release()

    def totals(self) -> DataFrame:
        """Headline totals over the classified positions."""
        return prof.profit_totals(self.abc)

    def run_all(self) -> DataFrame:
        """Write every shared table and scorecard, then return the headline totals."""
        for frame in (self.safety, self.details(), self.class_report, self.store_report, self.vendor_report):
            if self.workspace is None:
                frame.count()
        return self.totals()
