"""Date parsing and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_iso_date(c: Column | str) -> Column:
    """A date only when the text is exactly ``YYYY-MM-DD`` naming a real day.

    Padded text, a time part, other separators or orders, and impossible days
    such as 2026-02-30 all give NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    # Once the shape is fixed by the pattern, a plain cast parses it; the cast
    # yields NULL for days that do not exist and is cheaper than a formatter.
    return F.when(col.rlike(ISO_DATE_PATTERN), col.try_cast("date"))


def utc_date(c: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86400).cast("int"))


def weekday(c: Column | str) -> Column:
    """Day of week with Monday = 0 .. Sunday = 6."""
    col = F.col(c) if isinstance(c, str) else c
    return F.weekday(col)
