"""The analysis wired end to end, its workspace of written tables, and runnable jobs."""

from stockflow.plans.analysis import StockAnalysis
from stockflow.plans.workspace import Workspace

__all__ = ["StockAnalysis", "Workspace"]
