"""Morning runs of the conversion summary compute only what arrivals can change (events made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lanelens import schemas
from lanelens.plans.maintenance import daily_conversion_run
from lanelens.sources.events import EventTables
from lanelens.sources.summary import read_summary
from tests.builders import clicks, day, empty_clicks, lane_views, video_views


def test_a_late_click_changes_its_days_only(spark, scratch):
    first, second = day(20), day(21)
    arrival = F.lit(first.isoformat()).cast("timestamp_ntz")
    tables = EventTables(
        lane_views=lane_views(spark, [{"day": day(n)} for n in (0, 5, 12, 13, 14)]),
        asset_selects=clicks(spark, [{"day": day(6)}]).withColumn("received_at", arrival),
        playback_requests=empty_clicks(spark), video_views=video_views(spark, []), notes=empty_clicks(spark))
    path = f"{scratch}/summary"

    def saved():
        rows = read_summary(spark, path, schemas.LANE_CONVERSION).collect()
        return {(r.base_date - day(0)).days: r.distinct_user_clicks for r in rows}

    assert len(daily_conversion_run(spark, tables, path, first)) == 357
    assert saved() == {0: 0, 5: 0, 12: 0}
    assert daily_conversion_run(spark, tables, path, second) == [day(0) + dt.timedelta(n) for n in (-1, 0, 1, 2, 3, 4, 5, 6, 13)]
    assert saved() == {0: 1, 5: 1, 12: 0, 13: 0}
    assert daily_conversion_run(spark, tables, path, second) == []
    assert saved() == {0: 1, 5: 1, 12: 0, 13: 0}
