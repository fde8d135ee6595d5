"""Exact statistics as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values pass unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def sorted_median(sorted_values: Column, min_count: int) -> Column:
    """Exact median of an ascending array with no NULLs.

    The mean of the two middle values for an even count; NULL when the array
    holds fewer than ``min_count`` values.
    """
    n = F.size(sorted_values)
    lo = F.get(sorted_values, F.floor((n - 1) / 2).cast("int"))
    hi = F.get(sorted_values, F.floor(n / 2).cast("int"))
    return F.when(n >= F.lit(max(min_count, 1)), (lo + hi) / 2.0)
