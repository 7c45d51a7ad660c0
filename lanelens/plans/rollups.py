"""Dashboard roll-ups over the two summary tables.

Every roll-up takes a summary DataFrame (saved or freshly computed, filtered
or not) and returns a small DataFrame; nothing is collected.  Averages are
computed as an exact decimal or integer sum divided once, so results do not
depend on the order in which partitions are merged.

Three kinds of average are deliberately different and kept so:

* headline and per-lane/per-platform rates are weighted
  (summed clicks over summed impressions);
* trend lines are unweighted means of the per-row rates;
* the precision headline weights medians by users, its monthly trend does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanelens.functions.calendar import bucket, month_start
from lanelens.functions.numbers import ratio_or
from lanelens.operators.attribution import not_null
from lanelens.operators.calendar import fill_calendar
from lanelens.operators.profile import profile

LABELS = {"day": "base_date", "week": "week_end", "month": "month_end"}


def _mean(col: str) -> Column:
    """Unweighted mean of a (decimal or double) column as DOUBLE, from one exact sum and a count."""
    return F.sum(F.col(col)).cast("double") / F.count(F.col(col))


def by_day(df: DataFrame, column: str = "base_date") -> DataFrame:
    """The rows ordered by day, earliest first, for display.

    A global sort is a range-partitioning shuffle, so the jobs leave their
    results unordered and only a display (or an export meant for people)
    asks for this order.
    """
    return df.orderBy(F.col(column).asc_nulls_last())


def conversion_summary(df: DataFrame) -> DataFrame:
    """One row: total_impressions, total_clicks, avg_conversion_rate.

    The rate is clicks * 100 / impressions over the sums; when there are no
    impressions it falls back to the mean of the per-row rates (null if none).
    """
    agg = df.agg(F.coalesce(F.sum("distinct_user_impressions"), F.lit(0)).cast("long").alias("total_impressions"),
                 F.coalesce(F.sum("distinct_user_clicks"), F.lit(0)).cast("long").alias("total_clicks"),
                 _mean("conversion_rate_pct").alias("_row_mean"))
    weighted = F.col("total_clicks").cast("double") * 100.0 / F.col("total_impressions").cast("double")
    return agg.select("total_impressions", "total_clicks",
                      F.when(F.col("total_impressions") > 0, weighted).otherwise(F.col("_row_mean"))
                      .alias("avg_conversion_rate"))


def conversion_trend(df: DataFrame, period: str) -> DataFrame:
    """Unweighted mean conversion rate per day, week (Tue..Mon, labelled by the Monday) or month (month end).

    Weeks and months are gap-filled between the first and last bucket, empty
    ones with a null mean; days are not.
    """
    label = LABELS[period]
    rows = df.where(not_null("base_date", "conversion_rate_pct"))
    agg = (rows.select(bucket("base_date", period).alias(label), "conversion_rate_pct")
           .groupBy(label).agg(_mean("conversion_rate_pct").alias("avg_conversion_rate")))
    if period != "day":
        agg = fill_calendar(agg, label, period)
    return agg.select(label, "avg_conversion_rate")


def lane_totals(df: DataFrame) -> DataFrame:
    """Per lane: summed impressions and clicks and the weighted rate (0 when impressions <= 0)."""
    agg = (df.where(F.col("lane_type").isNotNull())
           .groupBy("lane_type")
           .agg(F.sum("distinct_user_impressions").cast("long").alias("total_impressions"),
                F.sum("distinct_user_clicks").cast("long").alias("total_clicks")))
    rate = F.col("total_clicks").cast("double") * 100.0 / F.col("total_impressions").cast("double")
    return agg.withColumn("conversion_rate", F.when(F.col("total_impressions") > 0, rate).otherwise(F.lit(0.0)))


def top_lanes(df: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` lanes with the highest weighted rate, ties by lane name, with their rank 1..n."""
    order = [F.col("conversion_rate").desc(), F.col("lane_type").asc()]
    top = lane_totals(df).orderBy(*order).limit(n)
    # The window runs over at most n rows, after the limit.
    return top.select("lane_type", "total_impressions", "total_clicks", "conversion_rate",
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def overall_median_rate(df: DataFrame) -> DataFrame:
    """One row: median of the non-null per-row rates (mean of the middle pair for an even count)."""
    return df.agg(F.median(F.col("conversion_rate_pct").cast("double")).alias("median_conversion_rate"))


def _trend_rows(df: DataFrame) -> DataFrame:
    return df.where(not_null("lane_type", "base_date", "conversion_rate_pct"))


def lane_mean_rate(df: DataFrame) -> DataFrame:
    """Per lane: unweighted mean rate and the number of rows it is taken over."""
    return (_trend_rows(df).groupBy("lane_type")
            .agg(_mean("conversion_rate_pct").alias("mean_conversion_rate"),
                 F.count(F.lit(1)).cast("long").alias("row_count")))


def top_lanes_by_mean(df: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` lanes with the highest unweighted mean rate, ties by lane name (column lane_type)."""
    return (lane_mean_rate(df).orderBy(F.col("mean_conversion_rate").desc(), F.col("lane_type").asc())
            .limit(n).select("lane_type"))


def top_lane_trend(df: DataFrame, period: str, n: int = 5) -> DataFrame:
    """Mean rate per bucket for each of the ``n`` best lanes; each lane gap-filled over its own range."""
    label = LABELS[period]
    rows = _trend_rows(df).join(F.broadcast(top_lanes_by_mean(df, n)), "lane_type", "left_semi")
    agg = (rows.select("lane_type", bucket("base_date", period).alias(label), "conversion_rate_pct")
           .groupBy("lane_type", label).agg(_mean("conversion_rate_pct").alias("avg_conversion_rate")))
    if period != "day":
        agg = fill_calendar(agg, label, period, by=["lane_type"])
    return agg.select("lane_type", label, "avg_conversion_rate")


def platform_distribution(df: DataFrame) -> DataFrame:
    """Per platform: summed impressions and clicks, click-through rate and shares of the totals.

    ``ctr`` is 0 for a platform without impressions.  ``impression_share`` and
    ``ctr_share`` divide by the sums over all platforms (null when that sum is
    0); the sums are a window over the per-platform rows, one per platform.
    """
    agg = (df.where(F.col("device_platform").isNotNull())
           .groupBy("device_platform")
           .agg(F.sum("distinct_user_impressions").cast("long").alias("total_impressions"),
                F.sum("distinct_user_clicks").cast("long").alias("total_clicks")))
    ctr = F.col("total_clicks").cast("double") * 100.0 / F.col("total_impressions").cast("double")
    with_ctr = agg.withColumn("ctr", F.when(F.col("total_impressions") != 0, ctr).otherwise(F.lit(0.0)))
    everything = Window.partitionBy()
    return with_ctr.select(
        "device_platform", "total_impressions", "total_clicks", "ctr",
        ratio_or(F.col("total_impressions"), F.sum("total_impressions").over(everything)).alias("impression_share"),
        ratio_or(F.col("ctr"), F.sum("ctr").over(everything)).alias("ctr_share"))


def conversion_profile(df: DataFrame) -> DataFrame:
    """Column profile of the conversion summary."""
    return profile(df, text_columns=["lane_type", "is_registered", "device_platform", "distribution_tenant"],
                   numeric_columns=["distinct_user_impressions", "distinct_user_clicks", "conversion_rate_pct"],
                   date_columns=["base_date"])


def precision_profile(df: DataFrame) -> DataFrame:
    """Column profile of the precision summary (the watched flag profiled as 'true'/'false' text)."""
    flagged = df.withColumn("watched_any_recommended",
                            F.when(F.col("watched_any_recommended"), "true")
                            .when(~F.col("watched_any_recommended"), "false"))
    return profile(flagged, text_columns=["is_registered", "watched_any_recommended", "distribution_tenant"],
                   numeric_columns=["total_users", "median_recommendation_watch_ratio"],
                   date_columns=["base_date"])


def _precision_totals(df: DataFrame) -> list[Column]:
    return [F.coalesce(F.sum("total_users"), F.lit(0)).cast("long").alias("total_users"),
            F.coalesce(F.sum(F.when(F.col("watched_any_recommended"), F.col("total_users"))), F.lit(0))
            .cast("long").alias("watched_users")]


def _percent_watched() -> Column:
    pct = F.col("watched_users").cast("double") * 100.0 / F.col("total_users").cast("double")
    return F.when(F.col("total_users") != 0, pct).otherwise(F.lit(0.0)).alias("percent_watched")


def precision_summary(df: DataFrame) -> DataFrame:
    """One row: user-weighted mean median share, total users, users who watched, percent who watched."""
    weighted = F.sum(F.col("median_recommendation_watch_ratio") * F.col("total_users"))
    agg = df.agg(*_precision_totals(df), weighted.alias("_weighted"))
    avg = F.when(F.col("total_users") != 0, F.col("_weighted") / F.col("total_users")).otherwise(F.lit(0.0))
    return agg.select(avg.cast("double").alias("avg_median_ratio"), "total_users", "watched_users",
                      _percent_watched())


def precision_monthly(df: DataFrame) -> DataFrame:
    """Per month with rows (first day as label): users, users who watched, percent and mean median share."""
    agg = (df.where(F.col("base_date").isNotNull())
           .groupBy(month_start("base_date").alias("month_start"))
           .agg(*_precision_totals(df), _mean("median_recommendation_watch_ratio").alias("avg_median_ratio")))
    return agg.select("month_start", "total_users", "watched_users", _percent_watched(), "avg_median_ratio")
