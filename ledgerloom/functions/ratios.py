"""Ratios of exact totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double; NULL when the denominator is 0
    or NULL.  Totals are summed exactly (decimal) before this cast."""
    den = denominator.cast("double")
    return F.when(den != 0, numerator.cast("double") / den)
