"""Lane reach from saved daily sketches equals (within sketch error) an exact distinct count."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, StringType, StructField, StructType

from lanelens import jobs
from lanelens.functions.lanes import is_valid_lane
from lanelens.plans.conversion import ConversionOptions, impression_keys
from lanelens.plans.reach import daily_lane_sketches, reach_between
from lanelens.sources.events import EventPaths, EventTables
from lanelens.sources.summary import read_summary, save_summary

SKETCHES = StructType([StructField("base_date", DateType()), StructField("lane_type", StringType()),
                       StructField("users_sketch", BinaryType())])


def test_reach_of_a_day_range_from_saved_sketches(spark, data_root, scratch):
    t = EventTables.read(spark, EventPaths.in_folder(str(data_root / "sf0.01")))
    opts = ConversionOptions(as_of=jobs.DEFAULT_AS_OF)
    save_summary(daily_lane_sketches(t.lane_views, opts), f"{scratch}/sketches", create=True)
    saved = read_summary(spark, f"{scratch}/sketches", SKETCHES)
    start, end = dt.date(2025, 10, 1), dt.date(2025, 12, 31)
    got = {r.lane_type: r.users_reached for r in reach_between(saved, start, end).collect()}
    exact = {r.lane_type: r.n for r in impression_keys(t.lane_views, opts)
             .where(F.col("user_id").isNotNull() & is_valid_lane("lane_type")
                    & F.col("base_date").between(F.lit(start), F.lit(end)))
             .groupBy("lane_type").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert got.keys() == exact.keys() and exact
    for lane, n in exact.items():
        assert abs(got[lane] - n) <= max(2, 0.05 * n), (lane, got[lane], n)
