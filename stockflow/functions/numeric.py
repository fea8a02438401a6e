"""Numeric column helpers.

Spark runs with ANSI mode on, where ``x / 0`` raises. Ratios therefore go
through ``try_divide``, which yields NULL for a zero divisor.

Means and variances of integer quantities (lead times, daily demand) are
computed from exact integer moments and divided once at the end. That keeps
the result independent of partitioning and summation order, and it makes
half-way cases (such as 2.345) round the same way on every run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for n * sum(x^2) over billions of lines without overflow.
_EXACT = "decimal(38,0)"


def safe_divide(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def exact_ratio(num: Column, den: Column) -> Column:
    """Quotient of two integer columns, computed with one double division."""
    return safe_divide(num.cast(_EXACT), den.cast(_EXACT))


def moment_variance(n: Column, s1: Column, s2: Column) -> Column:
    """Population variance from count, sum and sum of squares of integers.

    (n * s2 - s1^2) / n^2, with the numerator and denominator formed exactly
    in decimal arithmetic before the single division.
    """
    n_ = n.cast(_EXACT)
    s1_ = s1.cast(_EXACT)
    s2_ = s2.cast(_EXACT)
    return safe_divide(n_ * s2_ - s1_ * s1_, n_ * n_)


def exact_sum(col: Column) -> Column:
    """Sum of doubles that does not depend on the order of addition.

    Each value is fixed to 12 decimal places and summed as a decimal, so the
    total is the same on every run and partitioning, and rounding it later
    gives the same digits every time.
    """
    return F.sum(col.cast("decimal(38,12)")).cast("double")


def round_half_up(col: Column, places: int = 0) -> Column:
    """Round half away from zero, on the shortest decimal form of the double."""
    return F.round(col, places)


def round_half_even(col: Column, places: int = 0) -> Column:
    """Round half to even (banker's rounding)."""
    return F.bround(col, places)
