"""Rounding and display rules for money and scores.

Three rounding rules are in play and they differ at ties:

* the daily model rounds sums to cents half away from zero (SQL ``ROUND``);
* scores, baselines, excess and KPI figures use ``r2``: multiply by 100,
  round half to even, divide by 100, and clear negative zero;
* display labels round to whole dollars (or one decimal for scores) half to
  even, with comma thousands separators for money.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2(c: Column | str) -> Column:
    """Round to 2 dp by ``rint(v * 100) / 100``; ``-0.0`` becomes ``0.0``."""
    return F.rint(_col(c) * 100.0) / 100.0 + F.lit(0.0)


def round_half_up(c: Column | str, scale: int = 2) -> Column:
    """SQL ``ROUND``: half away from zero at the given scale."""
    return F.round(_col(c), scale)


def cents(c: Column | str) -> Column:
    """A money value in whole cents as a long, so sums are exact and order-free.

    NaN and infinite values give NULL rather than an overflow error.
    """
    return F.round(_col(c) * 100.0).try_cast("long")


def from_cents(c: Column | str) -> Column:
    """Whole cents back to dollars as a double."""
    return _col(c).cast("double") / 100.0


def money_label(c: Column | str) -> Column:
    """'$' and the value in whole dollars, half to even, with thousands commas."""
    return F.concat(F.lit("$"), F.format_number(_col(c), 0))


def score_label(c: Column | str) -> Column:
    """A score with one decimal, half to even, without thousands separators."""
    return F.regexp_replace(F.format_number(_col(c), 1), ",", "")


def r2_mean_of_cents(cents_sum: Column | str, count: Column | str) -> Column:
    """``r2`` of a mean of whole-cent amounts, computed exactly.

    The mean in cents is ``cents_sum / count``; it is rounded half to even as
    a decimal, so a mean that falls exactly on half a cent rounds the same way
    whatever order the floating-point sum would have taken.
    """
    exact = _col(cents_sum).cast("decimal(38,0)") / _col(count).cast("decimal(38,0)")
    return (F.bround(exact, 0).cast("double") / 100.0) + F.lit(0.0)


def micros(c: Column | str) -> Column:
    """A money value in millionths as a long: exact sums that also keep parts of a cent.

    NaN and infinite values give NULL.
    """
    return F.round(_col(c) * 1e6).try_cast("long")


def micros_to_cents(c: Column | str) -> Column:
    """Summed millionths in dollars, rounded to cents half away from zero."""
    return F.round(_col(c) / 10000.0) / 100.0
