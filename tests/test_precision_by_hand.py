"""Precision queries on a few events (made up for the tests) with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from lanelens import schemas
from lanelens.plans.maintenance import upsert_precision
from lanelens.plans.precision import PrecisionOptions, precision_by_lane
from lanelens.sources.events import EventTables
from lanelens.sources.summary import read_summary
from tests.builders import day, empty_clicks, lane_views, video_views

RECO = {"type": "recoforyoulane", "name": "x"}
BECAUSE = {"type": "becauseyouwatchedlane", "name": "x"}


def _tables(spark, views, watches):
    none = empty_clicks(spark)
    return EventTables(lane_views=lane_views(spark, views), asset_selects=none, playback_requests=none,
                       video_views=video_views(spark, watches), notes=none)


def test_shares_are_taken_per_lane(spark):
    t = _tables(spark,
                [{**RECO, "assets": ["a1", "a2"]}, {**BECAUSE, "assets": ["a3"]}, {**RECO, "user": "JNDE2", "assets": ["a1"]}],
                [{"day": day(1), "asset": "a1"}, {"day": day(8), "asset": "a3"}])
    got = precision_by_lane(t.lane_views, t.video_views, PrecisionOptions.unbounded()).collect()
    assert {(r.lane_type, r.is_registered, r.watched_any_recommended, r.total_users, r.median_recommendation_watch_ratio)
            for r in got} == {
        ("recoforyoulane", "no", True, 1, 0.5),
        ("becauseyouwatchedlane", "no", False, 1, 0.0),
        ("recoforyoulane", "yes", False, 1, 0.0),
    }


def test_a_run_replaces_its_days_and_keeps_older_ones(spark, scratch):
    old, new = dt.date(2025, 7, 20), dt.date(2025, 12, 1)
    before = _tables(spark, [{**RECO, "day": old}, {**RECO, "day": new}], [])
    after = _tables(spark, [{**RECO, "day": new}, {**RECO, "day": new, "user": "JNAA2"}], [])
    path = f"{scratch}/precision"
    upsert_precision(spark, before, path, dt.date(2026, 1, 1))
    upsert_precision(spark, after, path, dt.date(2026, 2, 8))
    rows = read_summary(spark, path, schemas.PRECISION_METRICS).collect()
    assert {(r.base_date, r.total_users) for r in rows} == {(old, 1), (new, 2)}
