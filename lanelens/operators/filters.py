"""Filters of the summary tables: day ranges, presets, value lists with a null choice, filter choices.

Presets anchor on the data's own latest day.  The bounds are computed by an
aggregate that Spark runs as a scalar sub-query of the filter, so the filter
stays one distributed plan (and can prune ``base_date`` partitions of a
saved summary) instead of collecting dates to the driver first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NULL_CHOICE = "None"

# Presets offered by the date pickers: name -> number of days ending at the latest day (None: whole range).
PRESETS: dict[str, int | None] = {
    "Last 7 Days": 7,
    "Last 30 Days": 30,
    "Last 90 Days": 90,
    "Full range": None,
}


def between_dates(df: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
                  column: str = "base_date") -> DataFrame:
    """Rows with ``start <= day <= end``; a None end is open.  Null days never pass a bound."""
    day = F.col(column)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (day >= F.lit(start))
    if end is not None:
        cond = cond & (day <= F.lit(end))
    return df.where(cond)


def in_values(df: DataFrame, column: str, values: Sequence | None, null_choice: bool = True) -> DataFrame:
    """Rows whose value is in ``values``; an empty list does not filter.

    With ``null_choice``, the text 'None' (or a None) in the list selects rows
    whose value is null, besides those whose text is 'None'.  Without it, nulls never pass.
    """
    if not values:
        return df
    values = list(values)
    wants_null = null_choice and any(v is None or v == NULL_CHOICE for v in values)
    concrete = [v for v in values if v is not None]
    col = F.col(column)
    cond = col.isin(*concrete) if concrete else F.lit(False)
    if wants_null:
        cond = cond | col.isNull()
    return df.where(F.coalesce(cond, F.lit(False)))


def date_bounds(df: DataFrame, column: str = "base_date") -> DataFrame:
    """One row: ``min_date`` and ``max_date`` of the non-null days (both null for no rows)."""
    return df.agg(F.min(column).alias("min_date"), F.max(column).alias("max_date"))


def preset_range(df: DataFrame, preset: str, column: str = "base_date") -> tuple[Column, Column]:
    """(start, end) columns of a preset as scalar sub-queries over the data's day bounds.

    'Last N Days' is ``[max - (N-1), max]`` with the start raised to the
    earliest day; 'Full range' is ``[min, max]``.
    """
    if preset not in PRESETS:
        raise ValueError(f"unknown preset {preset!r}; expected one of {list(PRESETS)}")
    bounds = date_bounds(df, column).select(F.struct("min_date", "max_date").alias("b")).scalar()
    lo, hi = bounds.getField("min_date"), bounds.getField("max_date")
    days = PRESETS[preset]
    if days is None:
        return lo, hi
    return F.greatest(lo, F.date_sub(hi, days - 1)), hi


def apply_preset(df: DataFrame, preset: str, column: str = "base_date") -> DataFrame:
    """Rows of ``df`` inside the preset's day range, both ends included (none for empty data)."""
    start, end = preset_range(df, preset, column)
    day = F.col(column)
    return df.where((day >= start) & (day <= end))


@dataclass(frozen=True)
class ConversionSelection:
    """Filter state of the conversion tab: a preset or a day range, and value lists."""

    preset: str | None = "Full range"
    start: dt.date | None = None
    end: dt.date | None = None
    lane_type: tuple[str, ...] = ()
    is_registered: tuple[str, ...] = ()
    device_platform: tuple[str, ...] = ()
    distribution_tenant: tuple[str, ...] = ()


@dataclass(frozen=True)
class PrecisionSelection:
    """Filter state of the precision tab: a preset or a day range, and value lists (no null choice)."""

    preset: str | None = "Full range"
    start: dt.date | None = None
    end: dt.date | None = None
    is_registered: tuple[str, ...] = ()
    watched_any_recommended: tuple[bool, ...] = ()
    distribution_tenant: tuple[str, ...] = ()


def _dates(df: DataFrame, preset: str | None, start, end) -> DataFrame:
    if preset is not None and preset != "Custom":
        return apply_preset(df, preset)
    return between_dates(df, start, end)


def apply_conversion_selection(df: DataFrame, sel: ConversionSelection) -> DataFrame:
    """The conversion summary rows the selection keeps."""
    out = _dates(df, sel.preset, sel.start, sel.end)
    for column in ("lane_type", "is_registered", "device_platform", "distribution_tenant"):
        out = in_values(out, column, getattr(sel, column), null_choice=True)
    return out


def apply_precision_selection(df: DataFrame, sel: PrecisionSelection) -> DataFrame:
    """The precision summary rows the selection keeps."""
    out = _dates(df, sel.preset, sel.start, sel.end)
    for column in ("is_registered", "watched_any_recommended", "distribution_tenant"):
        out = in_values(out, column, getattr(sel, column), null_choice=False)
    return out


def _unpivot_text(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return df.select(F.inline(pairs))


def filter_choices(df: DataFrame, columns: Sequence[str] = ("lane_type", "is_registered", "device_platform",
                                                             "distribution_tenant")) -> DataFrame:
    """Per column, its distinct values with nulls offered as 'None', numbered in ascending byte order.

    Columns: column_name, value, position.  The value lists are bounded by the
    columns' vocabularies, so the numbering window is small.
    """
    values = (_unpivot_text(df, columns)
              .select("column_name", F.coalesce("value", F.lit(NULL_CHOICE)).alias("value"))
              .distinct())
    order = Window.partitionBy("column_name").orderBy("value")
    return values.select("column_name", "value", F.row_number().over(order).cast("int").alias("position"))


def precision_filter_choices(df: DataFrame) -> DataFrame:
    """Choices of the precision filters: non-null values only; the watched flag as 'true' before 'false'."""
    texts = (_unpivot_text(df, ("is_registered", "distribution_tenant"))
             .where(F.col("value").isNotNull()).distinct()
             .withColumn("_rank", F.col("value")))
    flags = (df.where(F.col("watched_any_recommended").isNotNull())
             .select(F.lit("watched_any_recommended").alias("column_name"),
                     F.when(F.col("watched_any_recommended"), "true").otherwise("false").alias("value"))
             .distinct()
             .withColumn("_rank", F.when(F.col("value") == "true", "0").otherwise("1")))
    order = Window.partitionBy("column_name").orderBy("_rank")
    return texts.unionByName(flags).select("column_name", "value",
                                           F.row_number().over(order).cast("int").alias("position"))
