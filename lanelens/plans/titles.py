"""Which shown titles are acted on: watch rate per recommended title, and clicks per tile position of a lane; and top titles.

The first two follow a title from where it was shown to what the same user did with it
in the following days: the watch rate by exact equi-joins on (user, tenant, title, day),
the tile clicks by going through each title's events in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanelens.functions.calendar import month_start
from lanelens.functions.lanes import is_valid_lane, with_lane
from lanelens.functions.numbers import rate_pct
from lanelens.operators.attribution import not_null
from lanelens.plans.conversion import USER_KEYS, ConversionOptions, click_events
from lanelens.plans.precision import MATCH_KEYS, PrecisionOptions, shown_titles
from lanelens.sources.summary import shuffle_partitions

TITLE_KEYS = [*MATCH_KEYS, "asset_id"]
#: Days of a user's events in a lane that are brought together: few enough to spread a shared device over many tasks.
SPAN_DAYS = 28


def _span(day: str | Column) -> Column:
    return F.floor(F.unix_date(day) / SPAN_DAYS).cast("int")


def daily_watch_time(video_views: DataFrame, opts: PrecisionOptions) -> DataFrame:
    """Seconds watched per (user_id, distribution_tenant, asset_id, watch_day) of known users.

    A view counts under its asset id and under its show id, once under each;
    a redelivered view counts once.
    """
    views = (video_views.where(opts.view_window() & (F.col("content_type") == opts.content_type) & not_null(*MATCH_KEYS))
             .select("event_id", *MATCH_KEYS, "base_date", "asset_id", "tvshow_asset_id", "watched_seconds").distinct())
    ids = F.array_distinct(F.array_compact(F.array("asset_id", "tvshow_asset_id")))
    return (views.select(*MATCH_KEYS, F.explode(ids).alias("asset_id"), F.col("base_date").alias("watch_day"), "watched_seconds")
            .groupBy(*TITLE_KEYS, "watch_day").agg(F.sum("watched_seconds").alias("seconds")))


def title_watch_rate(lane_views: DataFrame, video_views: DataFrame, opts: PrecisionOptions) -> DataFrame:
    """Per recommended title and tenant: users it was shown to, users who then watched it, and their watch time.

    Columns: asset_id, distribution_tenant, users_recommended, users_watched,
    watch_rate_pct (null when no user is known), watched_seconds.  Watch time
    counts each view once, however many recommendations came before it.
    """
    shown = (shown_titles(lane_views, opts).where("asset_id is not null")
             .select(*TITLE_KEYS, "base_date").distinct())
    # Each watch day with the days a recommendation may have come before it.
    before = F.explode(F.sequence(F.lit(opts.min_lag), F.lit(opts.max_lag)))
    answers = (daily_watch_time(video_views, opts).withColumn("lag", before)
               .select(*TITLE_KEYS, F.date_sub("watch_day", F.col("lag")).alias("base_date"), "watch_day", "seconds"))
    watched = (shown.join(answers, [*TITLE_KEYS, "base_date"])
               .select(*TITLE_KEYS, "watch_day", "seconds").distinct()
               .groupBy(*TITLE_KEYS).agg(F.sum("seconds").alias("seconds"), F.lit(True).alias("watched")))
    return (shown.select(*TITLE_KEYS).distinct().join(watched, TITLE_KEYS, "left")
            .groupBy("asset_id", "distribution_tenant")
            .agg(F.count("user_id").alias("users_recommended"), F.count("watched").alias("users_watched"),
                 F.coalesce(F.sum("seconds"), F.lit(0)).cast("long").alias("watched_seconds"))
            .select("asset_id", "distribution_tenant", "users_recommended", "users_watched",
                    rate_pct("users_watched", "users_recommended").alias("watch_rate_pct"), "watched_seconds"))


def tile_position_clicks(lane_views: DataFrame, asset_selects: DataFrame, playback_requests: DataFrame,
                         opts: ConversionOptions) -> DataFrame:
    """Per kept lane and tile position (from 1): titles shown there to known users, and those they clicked in the lane.

    A showing is one user, day, tenant and title at a position.  Columns:
    lane_type, position, showings, clicked_showings, click_rate_pct.

    Impressions are shuffled once, with their title lists whole; the lists are
    taken apart, and repeated tiles dropped, where all events of a user, lane
    and ``SPAN_DAYS`` days have come together.  There each title's events are
    gone through from the latest day back, so that a tile meets the next click
    after it.
    """
    screen = "screen_name" if opts.use_screen else None
    seen = lane_views.where(opts.impression_window() & F.col("user_id").isNotNull())
    shown = (with_lane(seen, "list_type", "list_name", screen)
             .select(*USER_KEYS, "base_date", _span("base_date").alias("span"), F.lit(False).alias("is_click"),
                     F.col("asset_list.asset_id").alias("titles")))
    # A click stands on the last day it can answer for, in each span that its days reach into.
    first, last = F.date_sub("base_date", opts.max_lag), F.date_sub("base_date", opts.min_lag)
    clicks = (click_events(asset_selects, playback_requests, opts).where(not_null(*USER_KEYS, "asset_id"))
              .select(*USER_KEYS, last.alias("base_date"), F.explode(F.sequence(_span(first), _span(last))).alias("span"),
                      F.lit(True).alias("is_click"), F.array("asset_id").alias("titles")))
    together = shown.unionByName(clicks).repartition(shuffle_partitions(lane_views.sparkSession), *USER_KEYS, "span")
    events = (together.select(*USER_KEYS, "span", "base_date", "is_click", F.posexplode("titles").alias("place", "asset_id"))
              .where("asset_id is not null")
              .withColumn("position", F.when(F.col("is_click"), 0).otherwise(F.col("place") + 1)))
    back = Window.partitionBy(*USER_KEYS, "span", "asset_id").orderBy(F.desc("base_date"), "position")
    next_click = F.last(F.when(F.col("position") == 0, F.col("base_date")), ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, 0))
    repeated = (F.lag("base_date").over(back) == F.col("base_date")) & (F.lag("position").over(back) == F.col("position"))
    showings = (events.select("lane_type", "position", "base_date", next_click.alias("next_click"), repeated.alias("repeated"))
                .where((F.col("position") > 0) & ~F.coalesce("repeated", F.lit(False))))
    clicked = F.datediff("next_click", "base_date") <= opts.max_lag - opts.min_lag
    counts = showings.groupBy("lane_type", "position").agg(F.count(F.lit(1)).alias("showings"), F.count_if(clicked).alias("clicked_showings"))
    # Tied to a count, the lane test stays behind the aggregation and the lane rules run once per event.
    return (counts.where(F.when(F.col("showings") > 0, is_valid_lane("lane_type")))
            .withColumn("click_rate_pct", rate_pct("clicked_showings", "showings")))


def daily_title_counts(lane_views: DataFrame, video_views: DataFrame, content_type: str = "VOD") -> DataFrame:
    """``kind, base_date, distribution_tenant, asset_id, times``: how often a title was shown or watched on a day.

    A title counts as often as it stands in an impression's list; a view counts
    for its show, or for its asset without one.  Redelivered events count once.
    There are as many rows a day as there are titles, however many users.
    """
    once = ["base_date", "event_id"]
    shown = (lane_views.select(*once, "distribution_tenant", "asset_list").dropDuplicates(once)
             .select(F.lit("shown").alias("kind"), "base_date", "distribution_tenant", F.explode("asset_list.asset_id").alias("asset_id")))
    watched = (video_views.where(F.col("content_type") == content_type)
               .select(*once, "distribution_tenant", F.coalesce("tvshow_asset_id", "asset_id").alias("asset_id")).dropDuplicates(once)
               .select(F.lit("watched").alias("kind"), "base_date", "distribution_tenant", "asset_id"))
    return (shown.union(watched).where("asset_id is not null")
            .groupBy("kind", "base_date", "distribution_tenant", "asset_id").agg(F.count(F.lit(1)).alias("times")))


def top_titles(counts: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most shown and most watched titles of each month and tenant, from :func:`daily_title_counts` of any days.

    Columns: kind, month, distribution_tenant, position, asset_id, title_count; equal counts are in order of their ids.
    """
    group = ["kind", "month", "distribution_tenant"]
    monthly = counts.groupBy("kind", month_start("base_date").alias("month"), "distribution_tenant", "asset_id").agg(F.sum("times").alias("title_count"))
    place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("title_count"), "asset_id"))
    return monthly.withColumn("position", place).where(F.col("position") <= n).select(*group, "position", "asset_id", "title_count")
