"""Column expressions shared by the operators: rounding, labels, dates, medians."""

from spendlens.functions.rounding import (
    cents,
    from_cents,
    money_label,
    r2,
    round_half_up,
    score_label,
)
from spendlens.functions.dates import strict_iso_date, utc_date, weekday
from spendlens.functions.stats import sorted_median, nan_to_null

__all__ = [
    "cents",
    "from_cents",
    "money_label",
    "r2",
    "round_half_up",
    "score_label",
    "strict_iso_date",
    "utc_date",
    "weekday",
    "sorted_median",
    "nan_to_null",
]
