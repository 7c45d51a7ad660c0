"""Calendar bucket labels for the trend roll-ups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanelens.functions.columns import as_column

PERIODS = ("day", "week", "month")


def week_end(day) -> Column:
    """Monday that closes the Tuesday..Monday week of ``day`` (a Monday labels its own week)."""
    return F.next_day(F.date_sub(as_column(day), 1), "Mon")


def month_end(day) -> Column:
    """Last day of the calendar month of ``day``."""
    return F.last_day(as_column(day))


def month_start(day) -> Column:
    """First day of the calendar month of ``day``."""
    return F.trunc(as_column(day), "month")


def bucket(day, period: str) -> Column:
    """Bucket label of ``day`` for ``period`` in ('day', 'week', 'month'); weeks and months end-labelled."""
    if period == "day":
        return as_column(day)
    if period == "week":
        return week_end(day)
    if period == "month":
        return month_end(day)
    raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")
