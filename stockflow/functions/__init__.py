"""Helpers shared by the operators: exact rounding, safe ratios, dates, distinct rows."""

from stockflow.functions.numeric import (
    exact_ratio,
    exact_sum,
    moment_variance,
    round_half_even,
    round_half_up,
    safe_divide,
)
from stockflow.functions.rows import deal, distinct_rows

__all__ = [
    "deal",
    "distinct_rows",
    "exact_ratio",
    "exact_sum",
    "moment_variance",
    "round_half_even",
    "round_half_up",
    "safe_divide",
]
