"""Readers of the raw event tables, with declared schemas and day-window pushdown.

Each event table is a Parquet dataset (a file or a folder, ideally partitioned
by ``base_date``).  The readers never infer a schema; the day window is a plain
``where`` on ``base_date`` so Catalyst pushes it into the scan as a Parquet
row-group filter, or prunes whole partitions when the data is partitioned.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelens import schemas

TABLES = ("lane_views", "asset_selects", "playback_requests", "video_views", "notes")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read event table ``name`` at ``path`` with its declared schema."""
    return spark.read.schema(schemas.EVENT_SCHEMAS[name]).parquet(path)


def day_window(as_of: dt.date, lookback_days: int | None, maturity_days: int | None,
               column: str = "base_date") -> Column:
    """``as_of - lookback < day < as_of - maturity``; a None bound is open.

    The upper bound keeps only days whose follow-up window has fully elapsed.
    """
    day = F.col(column)
    cond = F.lit(True)
    if lookback_days is not None:
        cond = cond & (day > F.lit(as_of - dt.timedelta(days=lookback_days)))
    if maturity_days is not None:
        cond = cond & (day < F.lit(as_of - dt.timedelta(days=maturity_days)))
    return cond


@dataclass(frozen=True)
class EventPaths:
    """Locations of the five source tables."""

    lane_views: str
    asset_selects: str
    playback_requests: str
    video_views: str
    notes: str

    @classmethod
    def in_folder(cls, folder: str) -> "EventPaths":
        """Tables stored as ``<folder>/<table>.parquet``."""
        base = folder.rstrip("/")
        return cls(**{name: f"{base}/{name}.parquet" for name in TABLES})


@dataclass(frozen=True)
class EventTables:
    """The source tables as DataFrames (lazy scans)."""

    lane_views: DataFrame
    asset_selects: DataFrame
    playback_requests: DataFrame
    video_views: DataFrame
    notes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, paths: EventPaths) -> "EventTables":
        return cls(**{name: read_table(spark, getattr(paths, name), name) for name in TABLES})
