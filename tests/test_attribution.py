"""Window edges, key equality, the show-or-asset match and null handling, on events built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lanelens.plans.conversion import ConversionOptions, click_attribution, lane_conversion
from lanelens.plans.precision import PrecisionOptions, recommendation_precision, user_recommendation_share
from tests.builders import D0, clicks, day, empty_clicks, lane_views, video_views

AS_OF = D0 + dt.timedelta(days=60)


def _attribution(spark, views, click_rows):
    opts = ConversionOptions(as_of=AS_OF)
    return click_attribution(lane_views(spark, views), clicks(spark, click_rows), empty_clicks(spark), opts)


def test_click_window_includes_days_0_and_7_only(spark):
    views = [{"user": f"JNAA{lag}", "day": D0} for lag in (-1, 0, 7, 8)]
    click_rows = [{"user": f"JNAA{lag}", "day": day(lag)} for lag in (-1, 0, 7, 8)]
    got = {r.user_id: r.clicked for r in _attribution(spark, views, click_rows).collect()}
    assert got == {"JNAA-1": False, "JNAA0": True, "JNAA7": True, "JNAA8": False}


def test_first_click_date_is_earliest_in_window(spark):
    views = [{"day": D0}]
    click_rows = [{"day": day(5)}, {"day": day(2)}, {"day": day(9)}, {"day": day(-2)}]
    [row] = _attribution(spark, views, click_rows).collect()
    assert row.clicked and row.first_click_date == day(2)


def test_other_tenant_or_lane_does_not_match(spark):
    views = [{"user": "JNAA1"}, {"user": "JNAA2"}]
    click_rows = [{"user": "JNAA1", "tenant": "stream_at"}, {"user": "JNAA2", "type": "resume"}]
    got = {r.user_id: r.clicked for r in _attribution(spark, views, click_rows).collect()}
    assert got == {"JNAA1": False, "JNAA2": False}


def test_null_keys_never_match_but_keep_their_group(spark):
    views = [{"user": None}, {"user": "JNAA1", "tenant": None}, {"user": "JNAA2", "type": None, "name": None}]
    click_rows = [{"user": None}, {"user": "JNAA1", "tenant": None}, {"user": "JNAA2", "type": None, "name": None}]
    opts = ConversionOptions(as_of=AS_OF, drop_invalid_lanes=False)
    rows = lane_conversion(lane_views(spark, views), clicks(spark, click_rows), empty_clicks(spark), opts).collect()
    assert len(rows) == 3
    assert all(r.distinct_user_clicks == 0 for r in rows)
    null_user = [r for r in rows if r.distinct_user_impressions == 0]
    assert len(null_user) == 1 and null_user[0].conversion_rate_pct is None and null_user[0].is_registered == "yes"


def test_repeated_events_change_nothing(spark):
    views = [{"user": "JNAA1"}, {"user": "JNDE2"}]
    click_rows = [{"user": "JNAA1", "day": day(3)}]
    opts = ConversionOptions(as_of=AS_OF)
    once = lane_conversion(lane_views(spark, views), clicks(spark, click_rows), empty_clicks(spark), opts)
    twice = lane_conversion(lane_views(spark, views * 3), clicks(spark, click_rows * 4), clicks(spark, click_rows),
                            opts)
    assert sorted(once.collect()) == sorted(twice.collect())
    rows = {r.is_registered: r for r in once.collect()}
    assert rows["yes"].conversion_rate_pct is not None and str(rows["yes"].conversion_rate_pct) == "100.00"
    assert str(rows["no"].conversion_rate_pct) == "0.00"


def test_maturity_cut_and_lookback(spark):
    views = [{"user": "JNAA1", "day": AS_OF - dt.timedelta(days=7)},
             {"user": "JNAA2", "day": AS_OF - dt.timedelta(days=8)},
             {"user": "JNAA3", "day": AS_OF - dt.timedelta(days=365)},
             {"user": "JNAA4", "day": AS_OF - dt.timedelta(days=364)}]
    opts = ConversionOptions(as_of=AS_OF)
    rows = lane_conversion(lane_views(spark, views), empty_clicks(spark), empty_clicks(spark), opts).collect()
    assert sorted(r.base_date for r in rows) == [AS_OF - dt.timedelta(days=364), AS_OF - dt.timedelta(days=8)]
    script = lane_conversion(lane_views(spark, views), empty_clicks(spark), empty_clicks(spark),
                             ConversionOptions.script(AS_OF)).collect()
    assert len(script) == 3


def _shares(spark, views, watches):
    opts = PrecisionOptions(as_of=AS_OF)
    return user_recommendation_share(lane_views(spark, views), video_views(spark, watches), opts)


RFY = {"type": "recoforyoulane", "name": "Empfehlungen für dich"}


def test_watch_window_includes_days_1_and_7_only(spark):
    views = [{**RFY, "user": f"JNAA{lag}", "assets": ["a2x"]} for lag in (0, 1, 7, 8)]
    watches = [{"user": f"JNAA{lag}", "day": day(lag), "asset": "a2x"} for lag in (0, 1, 7, 8)]
    got = {r.user_id: r.watched_any_recommended for r in _shares(spark, views, watches).collect()}
    assert got == {"JNAA0": False, "JNAA1": True, "JNAA7": True, "JNAA8": False}


def test_show_or_asset_match_is_counted_once_under_the_show(spark):
    views = [{**RFY, "assets": ["a1show", "a2movie", "a1show", None]}]
    watches = [{"day": day(1), "asset": "a3ep1", "show": "a1show"},
               {"day": day(2), "asset": "a3ep2", "show": "a1show"},
               {"day": day(3), "asset": "a2movie", "show": None},
               {"day": day(3), "asset": "a2other", "show": None},
               {"day": day(2), "asset": "a2movie", "content_type": "LIVE"}]
    [row] = _shares(spark, views, watches).collect()
    assert (row.distinct_recommended, row.distinct_watched, row.watched_any_recommended, row.pct_watched) == \
        (2, 2, True, 1.0)


def test_asset_match_credits_the_show_id(spark):
    views = [{**RFY, "assets": ["a3ep1", "a2movie", "a2b"]}]
    watches = [{"day": day(1), "asset": "a3ep1", "show": "a1show"}]
    [row] = _shares(spark, views, watches).collect()
    assert (row.distinct_recommended, row.distinct_watched, row.pct_watched) == (3, 1, 0.33)


def test_non_vod_and_other_tenant_do_not_count(spark):
    views = [{**RFY, "user": "JNAA1"}, {**RFY, "user": "JNAA2"}]
    watches = [{"user": "JNAA1", "day": day(1), "asset": "a1", "content_type": "vod"},
               {"user": "JNAA2", "day": day(1), "asset": "a1", "tenant": "stream_ch"}]
    got = {r.user_id: r.watched_any_recommended for r in _shares(spark, views, watches).collect()}
    assert got == {"JNAA1": False, "JNAA2": False}


def test_empty_null_and_idless_lists(spark):
    views = [{**RFY, "user": "JNAA1", "assets": []}, {**RFY, "user": "JNAA2", "assets": None},
             {**RFY, "user": "JNAA3", "assets": [None]}, {"user": "JNAA4", "type": "standard", "assets": ["a1"]}]
    rows = _shares(spark, views, [{"day": day(1)}]).collect()
    assert [(r.user_id, r.distinct_recommended, r.pct_watched) for r in rows] == [("JNAA3", 0, None)]


def test_precision_groups_median_and_users(spark):
    views = [{**RFY, "user": "JNDE1", "assets": ["a1", "a2"]},
             {**RFY, "user": "JNDE1", "platform": "web", "assets": ["a1", "a3", "a4", "a5"]},
             {**RFY, "user": "JNDE2", "assets": ["a1"]},
             {**RFY, "user": "JNAA3", "assets": ["a9"]}]
    watches = [{"user": "JNDE1", "day": day(1), "asset": "a1"}, {"user": "JNDE2", "day": day(2), "asset": "a1"}]
    rows = recommendation_precision(lane_views(spark, views), video_views(spark, watches),
                                    PrecisionOptions(as_of=AS_OF)).collect()
    got = {(r.is_registered, r.watched_any_recommended): (r.total_users, r.median_recommendation_watch_ratio)
           for r in rows}
    assert got == {("yes", True): (2, 0.5), ("no", False): (1, 0.0)}
    assert {r.base_date for r in rows} == {D0}


def test_shares_keep_column_types(spark):
    df = _shares(spark, [{**RFY}], [{"day": day(1), "asset": "a1"}])
    assert dict(df.dtypes) == {"user_id": "string", "base_date": "date", "device_platform": "string",
                               "distribution_tenant": "string", "distinct_recommended": "bigint",
                               "distinct_watched": "bigint", "watched_any_recommended": "boolean",
                               "pct_watched": "double", "is_registered": "string"}
    assert df.where(F.col("pct_watched") == 1.0).count() == 1
