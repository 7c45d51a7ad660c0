"""Recommendation precision: what share of the titles a user was recommended did they watch 1..7 days later.

Pipeline:

1. Impressions of the personalised lanes in the day window are flattened to
   one row per recommended title and reduced to distinct
   ``(user, day, platform, tenant, title)`` rows.
2. VOD views become watch credits keyed by every title id they can match
   (their asset id and their show id) and by every recommendation day they
   answer for (1..7 days before the view), with the id they are credited to
   (show id, else asset id); repeats collapse in a distinct.
3. A left equi-join on (user, tenant, title, day) attaches the credits to each
   recommended title; a group-by per (user, day, platform, tenant) counts
   recommended titles, distinct credited titles and whether anything matched.
4. Per (day, registration, watched flag, tenant): distinct users and the
   median share, exact (``percentile``, whose state is one counter per distinct
   share; shares are two-decimal values, so at most a few hundred counters) or
   approximate (``percentile_approx``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelens import schemas
from lanelens.functions.lanes import PERSONALISED_LANES, with_lane
from lanelens.functions.numbers import share_2dp
from lanelens.functions.users import registration_flag
from lanelens.operators.attribution import title_match_credits
from lanelens.sources.events import day_window

USER_GROUP = ["user_id", "base_date", "device_platform", "distribution_tenant"]
MATCH_KEYS = ["user_id", "distribution_tenant"]


@dataclass(frozen=True)
class PrecisionOptions:
    """Parameters of the recommendation precision job (``as_of=None``: no day window)."""

    as_of: dt.date | None
    lookback_days: int | None = 180
    maturity_days: int | None = 7
    min_lag: int = 1
    max_lag: int = 7
    lanes: tuple[str, ...] = PERSONALISED_LANES
    content_type: str = "VOD"
    registered_when_prefix: bool = False

    @classmethod
    def unbounded(cls) -> "PrecisionOptions":
        """Every recommendation and VOD view counts, as when results are kept current from streams."""
        return cls(as_of=None, lookback_days=None, maturity_days=None)

    def recommendation_window(self):
        if self.as_of is None:
            return F.lit(True)
        return day_window(self.as_of, self.lookback_days, self.maturity_days)

    def view_window(self):
        if self.as_of is None:
            return F.lit(True)
        return day_window(self.as_of, self.lookback_days, None)


def shown_titles(lane_views: DataFrame, opts: PrecisionOptions) -> DataFrame:
    """One row per title shown in a personalised lane, with the user group's columns and ``lane_type``.

    Impressions with a null or empty title list contribute no row; an element
    without an id gives a row with a null ``asset_id`` so that its group exists.
    """
    keys = [*USER_GROUP, "lane_type"]
    windowed = lane_views.where(opts.recommendation_window())
    return (with_lane(windowed, "list_type", "list_name")
            .where(F.col("lane_type").isin(*opts.lanes))
            .select(*keys, F.explode("asset_list").alias("_item"))
            .select(*keys, F.col("_item.asset_id").alias("asset_id")))


def recommended_titles(lane_views: DataFrame, opts: PrecisionOptions, by_lane: bool = False) -> DataFrame:
    """Distinct (user_id, base_date, device_platform, distribution_tenant[, lane_type], asset_id) of personalised lanes.

    With ``by_lane`` the standardized lane is kept as a key.
    """
    keys = [*USER_GROUP, "lane_type"] if by_lane else USER_GROUP
    return shown_titles(lane_views, opts).select(*keys, "asset_id").distinct()


def watch_credits(video_views: DataFrame, opts: PrecisionOptions) -> DataFrame:
    """Credits of the views of the chosen content type, keyed for the equi-join with recommended titles."""
    views = video_views.where(opts.view_window() & (F.col("content_type") == F.lit(opts.content_type)))
    return title_match_credits(views, MATCH_KEYS, min_lag=opts.min_lag, max_lag=opts.max_lag)


def shares_from(recs: DataFrame, credits: DataFrame, opts: PrecisionOptions, by_lane: bool = False) -> DataFrame:
    """Per-user shares from recommended-title rows and watch credits (see :func:`user_recommendation_share`).

    Rows with a null user, tenant or title find no credit and are kept; the
    composite key spreads them over partitions by its other columns.  Both
    counts are distinct counts over the joined rows (a title matched by views
    with two different credits appears twice), planned by Spark as one
    expanded hash aggregation.
    """
    group = [*USER_GROUP, "lane_type"] if by_lane else USER_GROUP
    credits = credits.withColumnRenamed("match_id", "asset_id").withColumnRenamed("rec_day", "base_date")
    matched = recs.join(credits, on=[*MATCH_KEYS, "asset_id", "base_date"], how="left")
    per_user = (matched
                .groupBy(*group)
                .agg(F.count_distinct("asset_id").alias("distinct_recommended"),
                     F.count_distinct("credit").alias("distinct_watched")))
    return per_user.select(
        *group,
        F.col("distinct_recommended").cast("long").alias("distinct_recommended"),
        F.col("distinct_watched").cast("long").alias("distinct_watched"),
        (F.col("distinct_watched") > 0).alias("watched_any_recommended"),
        share_2dp("distinct_watched", "distinct_recommended").alias("pct_watched"),
        registration_flag("user_id", opts.registered_when_prefix).alias("is_registered"),
    )


def user_recommendation_share(lane_views: DataFrame, video_views: DataFrame, opts: PrecisionOptions) -> DataFrame:
    """Per (user, day, platform, tenant): titles recommended, titles watched later, watched flag and share.

    Columns: user_id, base_date, device_platform, distribution_tenant,
    distinct_recommended, distinct_watched, watched_any_recommended,
    pct_watched, is_registered.
    """
    return shares_from(recommended_titles(lane_views, opts), watch_credits(video_views, opts), opts)


def precision_from_shares(shares: DataFrame, approx_median: bool = False, accuracy: int = 10000,
                          by_lane: bool = False) -> DataFrame:
    """Per (day, registration, watched flag, tenant[, lane]): distinct users and the median share (0 when none)."""
    if approx_median:
        median = F.percentile_approx("pct_watched", 0.5, accuracy)
    else:
        median = F.median("pct_watched")
    keys = ["base_date", "is_registered", "watched_any_recommended", "distribution_tenant"]
    if by_lane:
        keys.append("lane_type")
    grouped = shares.groupBy(*keys).agg(F.count_distinct("user_id").alias("total_users"), median.alias("_median"))
    return grouped.select(
        "base_date", "is_registered", "watched_any_recommended",
        F.col("total_users").cast("long").alias("total_users"),
        F.coalesce(F.col("_median").cast("double"), F.lit(0.0)).alias("median_recommendation_watch_ratio"),
        "distribution_tenant", *(["lane_type"] if by_lane else []),
    )


def recommendation_precision(lane_views: DataFrame, video_views: DataFrame, opts: PrecisionOptions,
                             approx_median: bool = False) -> DataFrame:
    """The precision summary; columns as ``schemas.PRECISION_METRICS``."""
    shares = user_recommendation_share(lane_views, video_views, opts)
    return schemas.conform(precision_from_shares(shares, approx_median=approx_median), schemas.PRECISION_METRICS)


def precision_by_lane(lane_views: DataFrame, video_views: DataFrame, opts: PrecisionOptions) -> DataFrame:
    """The precision summary split by personalised lane: a user's share is taken per lane.

    Columns: those of the precision summary plus ``lane_type``; one row per
    (day, registration, watched flag, tenant, lane).
    """
    recs = recommended_titles(lane_views, opts, by_lane=True)
    shares = shares_from(recs, watch_credits(video_views, opts), opts, by_lane=True)
    return precision_from_shares(shares, by_lane=True)
