"""Rounded ratios where a zero or NULL divisor gives NULL instead of an error or infinity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``, NULL when either side is NULL or ``den`` is 0."""
    return F.when(den != 0, F.try_divide(num, den))


def round_half_away(c: Column, digits: int) -> Column:
    """Round half away from zero (Spark's ``round`` on the decimal form of the value)."""
    return F.round(c, digits)


def pct_share(part: Column, whole: Column, digits: int = 2) -> Column:
    """``part x 100 / whole`` rounded; NULL for a zero or NULL whole."""
    return round_half_away(safe_div(part * F.lit(100.0), whole), digits)


def growth_pct(current: Column, earlier: Column, digits: int = 1) -> Column:
    """``(current / earlier - 1) x 100`` rounded; NULL when ``earlier`` is 0 or either is NULL."""
    return round_half_away((safe_div(current, earlier) - F.lit(1.0)) * F.lit(100.0), digits)


def ticket_inr(value_cr: Column, volume_mn: Column, digits: int = 0) -> Column:
    """Average ticket in rupees: value in crore (10^7) over volume in millions (10^6)."""
    return round_half_away(safe_div(value_cr * F.lit(1e7), volume_mn * F.lit(1e6)), digits)
