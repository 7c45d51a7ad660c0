"""Reach and click timing per lane.

* Reach: distinct users who saw a lane in a week or month.  The conversion
  summary counts a user once per day, platform and tenant, so its sums
  overstate reach.  Daily HyperLogLog sketches per lane are mergeable: saved
  next to the daily summary, they give the reach of any range of days by a
  union of sketches, without going back to the events.
* Click latency: for impressions that led to a click in the lane, how many
  days later the first click came, per lane; it shows how much of the 0..7
  day window is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanelens.functions.calendar import bucket
from lanelens.functions.lanes import is_valid_lane
from lanelens.plans.conversion import ConversionOptions, click_attribution, impression_keys

LABELS = {"day": "base_date", "week": "week_end", "month": "month_end"}


def daily_lane_sketches(lane_views: DataFrame, opts: ConversionOptions, lg_config_k: int = 14) -> DataFrame:
    """Per (base_date, lane_type) of kept lanes: a HyperLogLog sketch of the users who saw the lane."""
    keys = impression_keys(lane_views, opts).where(F.col("user_id").isNotNull() & is_valid_lane("lane_type"))
    return keys.groupBy("base_date", "lane_type").agg(F.hll_sketch_agg("user_id", lg_config_k).alias("users_sketch"))


def lane_reach(sketches: DataFrame, period: str = "week") -> DataFrame:
    """Estimated distinct users per (bucket, lane_type) from daily sketches (union, then estimate)."""
    label = LABELS[period]
    return (sketches.groupBy(bucket("base_date", period).alias(label), "lane_type")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).cast("long").alias("users_reached")))


def reach_between(sketches: DataFrame, start, end) -> DataFrame:
    """Estimated distinct users per lane over the days ``start..end`` (inclusive), from daily sketches.

    ``sketches`` may be read back from a saved, day-partitioned table; the day
    test then prunes partitions and only the sketches of the range are merged.
    """
    in_range = sketches.where(F.col("base_date").between(F.lit(start), F.lit(end)))
    return (in_range.groupBy("lane_type")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).cast("long").alias("users_reached")))


def click_latency(lane_views: DataFrame, asset_selects: DataFrame, playback_requests: DataFrame,
                  opts: ConversionOptions) -> DataFrame:
    """Per kept lane and days to the first click: impression keys clicked, and their share of the lane's clicks.

    An impression key is one user, day, platform and tenant in a lane.
    Columns: lane_type, days_to_first_click, clicked_impressions, share_of_lane.
    """
    clicked = (click_attribution(lane_views, asset_selects, playback_requests, opts)
               .where(F.col("clicked") & F.col("user_id").isNotNull() & is_valid_lane("lane_type"))
               .select("lane_type", F.datediff("first_click_date", "base_date").alias("days_to_first_click")))
    counts = clicked.groupBy("lane_type", "days_to_first_click").agg(
        F.count(F.lit(1)).cast("long").alias("clicked_impressions"))
    # One row per lane and lag (at most max_lag - min_lag + 1 per lane) in each window partition.
    per_lane = Window.partitionBy("lane_type")
    return counts.select("lane_type", F.col("days_to_first_click").cast("int").alias("days_to_first_click"),
                         "clicked_impressions",
                         (F.col("clicked_impressions") / F.sum("clicked_impressions").over(per_lane))
                         .alias("share_of_lane"))
