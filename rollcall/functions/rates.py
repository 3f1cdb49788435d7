"""Ratios and threshold flags over attendance totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive pct_present thresholds the dashboard flags.
PRESENT_THRESHOLDS = (95, 96, 97, 98)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def ada(present: Column, enrolled: Column) -> Column:
    """Average daily attendance on a 0 to 100 scale: divide first, then multiply."""
    return ratio(present, enrolled) * F.lit(100.0)


def threshold_flag(pct: Column, percent: int) -> Column:
    """``pct >= percent / 100``; false when ``pct`` is NULL."""
    return F.coalesce(pct >= F.lit(percent / 100.0), F.lit(False))
