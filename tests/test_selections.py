"""Totals of every filter selection follow the morning runs (events made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lanelens import schemas
from lanelens.plans import selections
from lanelens.plans.maintenance import daily_conversion_run
from lanelens.sources.events import EventTables
from lanelens.sources.summary import read_summary
from tests.builders import clicks, day, empty_clicks, lane_views, video_views


def test_only_changed_months_are_computed(spark, scratch):
    runs = [day(45), day(46), day(47)]
    late = F.lit(runs[0].isoformat()).cast("timestamp_ntz")
    tables = EventTables(
        lane_views=lane_views(spark, [{"day": day(0), "platform": None}, {"day": day(0), "user": "b", "platform": "None"}, {"day": day(33)}]),
        asset_selects=clicks(spark, [{"day": day(1)}]).withColumn("received_at", late),
        playback_requests=empty_clicks(spark), video_views=video_views(spark, []), notes=empty_clicks(spark))
    summary, sums, rollups = (f"{scratch}/{name}" for name in ("summary", "sums", "rollups"))

    def run(as_of):
        return selections.daily_selection_run(spark, tables, summary, sums, rollups, as_of)

    def totals(**fixed):
        found = selections.selection_totals(read_summary(spark, sums, selections.SELECTION_SUMS))
        for column in selections.SELECTABLE:
            found = found.where(F.col(column).eqNullSafe(F.lit(fixed.get(column))))
        return {r.month_end: (r.summary_rows, r.total_impressions, r.total_clicks, r.conversion_rate, r.mean_rate) for r in found.collect()}

    june, july = dt.date(2025, 6, 30), dt.date(2025, 7, 31)
    assert run(runs[0]) is None
    assert totals() == {june: (2, 2, 0, 0.0, 0.0), july: (1, 1, 0, 0.0, 0.0), None: (3, 3, 0, 0.0, 0.0)}
    assert june.replace(day=1) in run(runs[1]) and run(runs[1]) == []
    assert totals(device_platform="None") == {june: (2, 2, 1, 50.0, 50.0), None: (2, 2, 1, 50.0, 50.0)}
    assert totals(device_platform="tv", is_registered="yes") == {july: (1, 1, 0, 0.0, 0.0), None: (1, 1, 0, 0.0, 0.0)}
    headline = spark.read.parquet(rollups).where("rollup = 'conversion_summary' and metric = 'total_clicks'").first()
    assert headline.value == 1.0

    daily_conversion_run(spark, tables, summary, runs[2])  # a run that stopped before the totals
    assert run(runs[2]) is None
    assert totals()[None][:3] == (3, 3, 1)
    assert read_summary(spark, summary, schemas.LANE_CONVERSION).count() == 3
