"""Watch rate per title and clicks per tile position on a few events (made up for the tests)."""

from __future__ import annotations

from decimal import Decimal

from lanelens.plans.conversion import ConversionOptions
from lanelens.plans.precision import PrecisionOptions
from lanelens.plans.titles import tile_position_clicks, title_watch_rate
from tests.builders import clicks, day, empty_clicks, lane_views, video_views


def test_each_view_counts_once_per_title(spark):
    reco = {"type": "recoforyoulane", "assets": ["a1", "a1", None]}
    shown = lane_views(spark, [reco, {**reco, "day": day(1)}, {**reco, "user": "JNAA2"}, {**reco, "user": "JNAA3"},
                               {**reco, "user": None, "tenant": None}])
    watched = video_views(spark, [{"day": day(2), "asset": "a3", "show": "a1"}, {"day": day(3), "asset": "a1", "show": "a1"},
                                  {"day": day(0), "user": "JNAA2", "asset": "a1"}])
    got = title_watch_rate(shown, watched.union(watched), PrecisionOptions.unbounded())
    assert {tuple(r) for r in got.collect()} == {
        ("a1", "stream_de", 3, 1, Decimal("33.33"), 120), ("a1", None, 0, 0, None, 0)}


def test_positions_count_from_one_and_skip_tiles_without_a_title(spark):
    shown = lane_views(spark, [{"type": "recoforyoulane", "assets": ["a1", None, "a2", "a1"]}, {"user": None}])
    clicked = clicks(spark, [{"type": "recoforyoulane", "asset": "a1", "day": day(7)},
                             {"type": "recoforyoulane", "asset": "a2", "day": day(8)}])
    got = tile_position_clicks(shown, clicked, empty_clicks(spark), ConversionOptions.unbounded())
    assert {tuple(r)[1:4] for r in got.collect()} == {(1, 1, 1), (3, 1, 0), (4, 1, 1)}


def test_a_click_answers_the_eight_days_up_to_it_wherever_they_fall(spark):
    daily = [{"type": "recoforyoulane", "day": day(n)} for n in range(70)]
    shown = lane_views(spark, daily + daily)
    clicked = clicks(spark, [{"type": "recoforyoulane", "day": day(n)} for n in (10, 31, 33, 59)])
    got = tile_position_clicks(shown, clicked, empty_clicks(spark), ConversionOptions.unbounded())
    assert {tuple(r)[1:4] for r in got.collect()} == {(1, 70, 8 + 10 + 8)}
