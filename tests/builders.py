"""Builders of small event tables for tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from lanelens import schemas

D0 = dt.date(2025, 6, 2)


def day(offset: int) -> dt.date:
    return D0 + dt.timedelta(days=offset)


def _ts(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day, 12, 0, 0)


def lane_views(spark, rows):
    """rows: dicts with user, day, lane type/name, screen, platform, tenant, assets (list of ids or None)."""
    out = []
    for i, r in enumerate(rows):
        d = r.get("day", D0)
        assets = r.get("assets", ["a1"])
        out.append((f"v{i:015d}", r.get("user", "JNAA1"), d, _ts(d), _ts(d), r.get("platform", "tv"),
                    r.get("tenant", "stream_de"), r.get("type", "standard"), r.get("name", "Neu"),
                    r.get("screen", "home"),
                    None if assets is None else [{"asset_id": a} for a in assets]))
    return spark.createDataFrame(out, schemas.LANE_VIEWS)


def clicks(spark, rows):
    """rows: dicts with user, day, lane type/label, screen, tenant, event_type."""
    out = []
    for i, r in enumerate(rows):
        d = r.get("day", D0)
        out.append((f"c{i:015d}", r.get("user", "JNAA1"), d, _ts(d), _ts(d), r.get("type", "standard"),
                    r.get("name", "Neu"), r.get("screen", "home"), r.get("event_type", "asset_select"),
                    r.get("tenant", "stream_de"), r.get("asset", "a1")))
    return spark.createDataFrame(out, schemas.CLICKS)


def video_views(spark, rows):
    """rows: dicts with user, day, asset, show, content_type, tenant."""
    out = []
    for i, r in enumerate(rows):
        d = r.get("day", D0)
        out.append((f"w{i:015d}", r.get("user", "JNAA1"), d, _ts(d), _ts(d), r.get("asset", "a2"),
                    r.get("show"), r.get("content_type", "VOD"), r.get("tenant", "stream_de"), "tv", 60))
    return spark.createDataFrame(out, schemas.VIDEO_VIEWS)


def empty_clicks(spark):
    return spark.createDataFrame([], schemas.CLICKS)
