"""Declared schemas of the event tables, the notes submissions and the two summary tables.

Sources are always read with these schemas (no inference), so a producer that
adds columns or changes a type fails loudly at the scan instead of silently
changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(*spec: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


_EVENT_HEAD = (
    ("event_id", StringType()),
    ("user_id", StringType()),
    ("base_date", DateType()),
    ("event_ts", TimestampNTZType()),
    ("received_at", TimestampNTZType()),
)

LANE_VIEWS = _fields(
    *_EVENT_HEAD,
    ("device_platform", StringType()),
    ("distribution_tenant", StringType()),
    ("list_type", StringType()),
    ("list_name", StringType()),
    ("screen_name", StringType()),
    ("asset_list", ArrayType(StructType([StructField("asset_id", StringType(), True)]), True)),
)

CLICKS = _fields(
    *_EVENT_HEAD,
    ("lane_type", StringType()),
    ("lane_label", StringType()),
    ("screen_name", StringType()),
    ("event_type", StringType()),
    ("distribution_tenant", StringType()),
    ("asset_id", StringType()),
)

ASSET_SELECTS = CLICKS
PLAYBACK_REQUESTS = CLICKS

VIDEO_VIEWS = _fields(
    *_EVENT_HEAD,
    ("asset_id", StringType()),
    ("tvshow_asset_id", StringType()),
    ("content_type", StringType()),
    ("distribution_tenant", StringType()),
    ("device_platform", StringType()),
    ("watched_seconds", LongType()),
)

NOTES = _fields(
    ("id", LongType()),
    ("note_date", DateType()),
    ("timestamp", TimestampNTZType()),
    ("content", StringType()),
    ("category", StringType()),
)

EVENT_SCHEMAS = {
    "lane_views": LANE_VIEWS,
    "asset_selects": ASSET_SELECTS,
    "playback_requests": PLAYBACK_REQUESTS,
    "video_views": VIDEO_VIEWS,
    "notes": NOTES,
}

# Result of the lane conversion job: one row per day x lane x registration x platform x tenant.
LANE_CONVERSION = _fields(
    ("base_date", DateType()),
    ("lane_type", StringType()),
    ("is_registered", StringType()),
    ("device_platform", StringType()),
    ("distribution_tenant", StringType()),
    ("distinct_user_impressions", LongType()),
    ("distinct_user_clicks", LongType()),
    ("conversion_rate_pct", DecimalType(18, 2)),
)

# Result of the recommendation precision job: one row per day x registration x watched flag x tenant.
PRECISION_METRICS = _fields(
    ("base_date", DateType()),
    ("is_registered", StringType()),
    ("watched_any_recommended", BooleanType()),
    ("total_users", LongType()),
    ("median_recommendation_watch_ratio", DoubleType()),
    ("distribution_tenant", StringType()),
)

CONVERSION_KEY = ("base_date", "lane_type", "is_registered", "device_platform", "distribution_tenant")
PRECISION_KEY = ("base_date", "is_registered", "watched_any_recommended", "distribution_tenant")


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    """Raise ValueError naming the columns of ``columns`` that ``df`` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns {missing}; has {df.columns}")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast ``df``'s columns to ``schema`` in its order (names must exist)."""
    require_columns(df, schema.names)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
