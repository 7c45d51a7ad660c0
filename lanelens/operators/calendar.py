"""Calendar gap filling: every bucket between a series' first and last one, empty ones with null values.

One pass over the bucket aggregates: a window per series finds each bucket's
successor (``lead``), and each row emits itself followed by the labels
strictly between it and its successor, with nulls in the value columns.  No
calendar table is joined back, so the aggregates are read once, and nothing
is collected to the driver.  Each series is one window partition whose size
is its number of buckets (weeks or months spanned), independent of the data
volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _between(label: Column, following: Column, period: str) -> Column:
    """Labels strictly between ``label`` and ``following`` (empty when adjacent or when there is no successor)."""
    if period in ("day", "week"):
        step = 1 if period == "day" else 7
        gap = F.sequence(F.date_add(label, step), F.date_sub(following, step), F.expr(f"INTERVAL {step} DAYS"))
        return F.when(F.datediff(following, label) > step, gap).otherwise(F.array().cast("array<date>"))
    if period == "month":
        first, last = F.add_months(F.trunc(label, "month"), 1), F.add_months(F.trunc(following, "month"), -1)
        gap = F.transform(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")), lambda d: F.last_day(d))
        return F.when(F.months_between(F.trunc(following, "month"), F.trunc(label, "month")) > 1, gap) \
            .otherwise(F.array().cast("array<date>"))
    raise ValueError(f"unknown period {period!r}")


def fill_calendar(df: DataFrame, label: str, period: str, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Add the missing bucket labels between each series' first and last label.

    ``df`` has one row per (``by``, ``label``) with end-of-bucket labels (a
    Monday for weeks, a month end for months); added rows carry nulls in the
    other columns.  Each ``by`` group is its own series with its own range.
    """
    by = list(by)
    values = [c for c in df.columns if c not in (*by, label)]
    following = F.lead(label).over(Window.partitionBy(*by).orderBy(label))
    with_next = df.select(*by, label, *values, following.alias("_following"))

    def entry(day: Column, filled: bool) -> Column:
        cells = [(F.col(v) if filled else F.lit(None).cast(df.schema[v].dataType)).alias(v) for v in values]
        return F.struct(day.alias(label), *cells)

    own = F.array(entry(F.col(label), True))
    gaps = F.transform(F.coalesce(_between(F.col(label), F.col("_following"), period),
                                  F.array().cast("array<date>")),
                       lambda d: entry(d, False))
    return with_next.select(*by, F.inline(F.concat(own, gaps)))
