"""How lanes share their audience: users who saw one lane and clicked in another.

Counts of users can't be added up over days or compared between lanes, sets of
them can.  Each day's audiences are saved as theta sketches, which hold a sample
of a set chosen by hash: unions over days, and what two of them have in common,
come from the sketches alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanelens.functions.calendar import month_start
from lanelens.functions.lanes import is_valid_lane
from lanelens.plans.conversion import ConversionOptions, click_events, impression_keys

#: Binary logarithm of the users a sketch samples at most: a standard error of 0.55 % of two lanes' joint audience.
LG_USERS = 15


def daily_audiences(lane_views: DataFrame, asset_selects: DataFrame, playback_requests: DataFrame, opts: ConversionOptions,
                    lg_users: int = LG_USERS) -> DataFrame:
    """``base_date, lane_type, seen, clicked``: the day's known users of each kept lane as sketches; null if there are none."""
    keys = ["base_date", "lane_type", "user_id"]
    seen = impression_keys(lane_views, opts).select(*keys, F.col("user_id").alias("seen"), F.lit(None).cast("string").alias("clicked"))
    clicks = click_events(asset_selects, playback_requests, opts).select(*keys, F.lit(None).cast("string").alias("seen"), F.col("user_id").alias("clicked"))
    users = seen.union(clicks).where(F.col("user_id").isNotNull() & is_valid_lane("lane_type")).distinct()

    def sketch(kind: str) -> Column:
        return F.when(F.count(kind) > 0, F.theta_sketch_agg(kind, lg_users)).alias(kind)

    return users.groupBy("base_date", "lane_type").agg(sketch("seen"), sketch("clicked"))


def monthly_overlap(audiences: DataFrame, lg_users: int = LG_USERS) -> DataFrame:
    """Per month, lane seen and lane clicked in: users_both, and users_seen_only (who didn't click there), estimated.

    ``audiences`` are those of :func:`daily_audiences`, saved and restricted to
    any days.  A month has one row for each pair of lanes, of which there are
    as many however many users there are.
    """
    def of_month(kind: str) -> DataFrame:
        return (audiences.where(F.col(kind).isNotNull()).groupBy(month_start("base_date").alias("month"), F.col("lane_type").alias(f"{kind}_lane"))
                .agg(F.theta_union_agg(kind, lg_users).alias(kind)))

    pairs = of_month("seen").join(of_month("clicked"), "month")
    return pairs.select("month", "seen_lane", "clicked_lane",
                        F.theta_sketch_estimate(F.theta_intersection("seen", "clicked")).cast("long").alias("users_both"),
                        F.theta_sketch_estimate(F.theta_difference("seen", "clicked")).cast("long").alias("users_seen_only"))
