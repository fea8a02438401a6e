"""stockflow: retail stock and replenishment analytics on Spark.

From stock snapshots, purchase orders and point-of-sale lines, stockflow
rebuilds the stock history of every item in every store, measures stockouts
and the profit they cost, assigns A/B/C classes, computes safety stock and
reorder points, and scores order timing and vendor reliability.

Every operator is a plain function from DataFrames to a DataFrame, so the
whole analysis is one Catalyst plan per result. ``stockflow.plans`` wires the
operators together and writes the shared intermediate tables once.
"""

__version__ = "0.1.0"
