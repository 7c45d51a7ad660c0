"""Lane conversion: of the users who saw a lane, how many clicked in that lane within a week.

Pipeline (all DataFrame operations, three shuffles of reduced data):

1. Impressions in the day window get their standardized lane and are reduced
   to distinct ``(user, day, lane, platform, tenant)`` keys.  The partial
   aggregate runs before the shuffle, so a user's many impressions of a lane
   on one day leave the map task as one row.
2. Clicks (asset selects and playback requests, all event types) get their
   standardized lane and become follow-up credits: one row per
   ``(user, tenant, lane, impression day)`` that a click 0..7 days later answers.
3. A left equi-join attaches the credit to each impression key; a final
   group-by counts users and clicking users per summary row.  After step 1 a
   user appears once per summary row, so plain counts are distinct counts and
   no ``Expand`` of distinct aggregates is needed.

The approximate form estimates both counts with HyperLogLog sketches over the
same per-user rows and divides by the exact impression count, as the dashboard
does.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lanelens import schemas
from lanelens.functions.lanes import is_valid_lane, standardize_lane_type, with_lane
from lanelens.functions.numbers import rate_pct
from lanelens.functions.users import registration_flag
from lanelens.operators.attribution import attribute, follow_up_credits
from lanelens.sources.events import day_window

USER_KEYS = ["user_id", "distribution_tenant", "lane_type"]
GROUP_KEYS = list(schemas.CONVERSION_KEY)


@dataclass(frozen=True)
class ConversionOptions:
    """Parameters of the lane conversion job.

    ``maturity_days=None`` keeps impressions up to ``as_of`` (no cut-off);
    ``lookback_days=None`` removes the lower bound as well (the streaming form).
    """

    as_of: dt.date | None
    lookback_days: int | None = 365
    maturity_days: int | None = 7
    min_lag: int = 0
    max_lag: int = 7
    registered_when_prefix: bool = True
    use_screen: bool = True
    drop_invalid_lanes: bool = True

    @classmethod
    def script(cls, as_of: dt.date) -> "ConversionOptions":
        """The older script form: no maturity cut-off, two-argument lanes, opposite registration, no lane drop."""
        return cls(as_of=as_of, maturity_days=None, registered_when_prefix=False, use_screen=False,
                   drop_invalid_lanes=False)

    @classmethod
    def unbounded(cls, registered_when_prefix: bool = True) -> "ConversionOptions":
        """Every impression and click counts (no day window), as when results are kept current from streams."""
        return cls(as_of=None, lookback_days=None, maturity_days=None,
                   registered_when_prefix=registered_when_prefix)

    def impression_window(self):
        if self.as_of is None:
            return F.lit(True)
        return day_window(self.as_of, self.lookback_days, self.maturity_days)

    def click_window(self):
        if self.as_of is None:
            return F.lit(True)
        return day_window(self.as_of, self.lookback_days, None)


def impression_keys(lane_views: DataFrame, opts: ConversionOptions) -> DataFrame:
    """Distinct (user_id, base_date, lane_type, device_platform, distribution_tenant) of windowed impressions."""
    screen = "screen_name" if opts.use_screen else None
    return (with_lane(lane_views.where(opts.impression_window()), "list_type", "list_name", screen)
            .select("user_id", "base_date", "lane_type", "device_platform", "distribution_tenant")
            .distinct())


# Source tags of the two click tables.
ASSET_SELECT_SOURCE = "as"
PLAYBACK_REQUEST_SOURCE = "vpr"


def click_events(asset_selects: DataFrame, playback_requests: DataFrame, opts: ConversionOptions) -> DataFrame:
    """Both click tables in the click window as (user_id, distribution_tenant, lane_type, base_date, asset_id, event_src).

    All event types count.  Duplicates are kept here (a union of all rows);
    they collapse in the credit aggregation that follows.  ``event_src`` tags
    the table a click came from; the conversion job reads neither it nor the
    clicked title, so the optimizer drops both again.
    """
    screen = "screen_name" if opts.use_screen else None

    def clicks(df: DataFrame, source: str) -> DataFrame:
        raw = df.where(opts.click_window()).select("user_id", "distribution_tenant", "base_date",
                                                   F.col("lane_type").alias("raw_type"), "lane_label", "screen_name", "asset_id")
        return (with_lane(raw, "raw_type", "lane_label", screen)
                .select("user_id", "distribution_tenant", "lane_type", "base_date", "asset_id", F.lit(source).alias("event_src")))

    return clicks(asset_selects, ASSET_SELECT_SOURCE).unionByName(clicks(playback_requests, PLAYBACK_REQUEST_SOURCE))


def click_credits(asset_selects: DataFrame, playback_requests: DataFrame, opts: ConversionOptions) -> DataFrame:
    """Click follow-up credits: (user_id, distribution_tenant, lane_type, credit_day, first_follow_up)."""
    return follow_up_credits(click_events(asset_selects, playback_requests, opts), USER_KEYS,
                             min_lag=opts.min_lag, max_lag=opts.max_lag)


def attribute_clicks(impressions: DataFrame, credits: DataFrame, opts: ConversionOptions) -> DataFrame:
    """Join impression keys to click credits: the per-user attribution rows."""
    joined = attribute(impressions, credits, USER_KEYS)
    return joined.select(
        "user_id", "base_date", "lane_type", "device_platform", "distribution_tenant",
        registration_flag("user_id", opts.registered_when_prefix).alias("is_registered"),
        F.col("first_follow_up").isNotNull().alias("clicked"),
        F.col("first_follow_up").alias("first_click_date"),
    )


def click_attribution(lane_views: DataFrame, asset_selects: DataFrame, playback_requests: DataFrame,
                      opts: ConversionOptions) -> DataFrame:
    """Per impression key: whether the user clicked in that lane 0..7 days later, and the first click day.

    Columns: user_id, base_date, lane_type, device_platform, distribution_tenant,
    is_registered, clicked, first_click_date.  Keys with a null user are kept
    (they still define summary rows) and are never clicked.
    """
    return attribute_clicks(impression_keys(lane_views, opts),
                            click_credits(asset_selects, playback_requests, opts), opts)


def impression_click_attribution(lane_views: DataFrame, asset_selects: DataFrame,
                                 playback_requests: DataFrame, opts: ConversionOptions) -> DataFrame:
    """The per-user stage for users that are known (non-null user id)."""
    return click_attribution(lane_views, asset_selects, playback_requests, opts).where(F.col("user_id").isNotNull())


def conversion_groups(attributed: DataFrame, exact: bool = True, lg_config_k: int = 14) -> DataFrame:
    """Summary rows from per-user attribution rows, before the lane-name drop.

    Exact: distinct users = count of user ids (one row per user and group).
    Approximate: HyperLogLog sketch estimates (``hll_sketch_agg`` with
    ``2**lg_config_k`` buckets, about 1.04 / sqrt(2**lg_config_k) relative
    error; small groups are counted exactly in the sketch's list mode, so the
    per-group state stays small) for both counts, with the rate taken over the
    exact impression count.
    """
    clicked_user = F.when(F.col("clicked"), F.col("user_id"))
    if exact:
        aggs = [F.count("user_id").alias("distinct_user_impressions"),
                F.count(clicked_user).alias("distinct_user_clicks")]
        denominator = F.col("distinct_user_impressions")
    else:
        aggs = [F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("distinct_user_impressions"),
                F.hll_sketch_estimate(F.hll_sketch_agg(clicked_user, lg_config_k)).alias("distinct_user_clicks"),
                F.count("user_id").alias("_exact_impressions")]
        denominator = F.col("_exact_impressions")
    grouped = attributed.groupBy(*GROUP_KEYS).agg(*aggs)
    return grouped.select(
        *GROUP_KEYS,
        F.col("distinct_user_impressions").cast("long").alias("distinct_user_impressions"),
        F.col("distinct_user_clicks").cast("long").alias("distinct_user_clicks"),
        rate_pct(F.col("distinct_user_clicks"), denominator).alias("conversion_rate_pct"),
    )


def lane_conversion_groups(lane_views: DataFrame, asset_selects: DataFrame, playback_requests: DataFrame,
                           opts: ConversionOptions, exact: bool = True, lg_config_k: int = 14) -> DataFrame:
    """All summary rows, including those whose lane name the dashboard drops."""
    attributed = click_attribution(lane_views, asset_selects, playback_requests, opts)
    return conversion_groups(attributed, exact=exact, lg_config_k=lg_config_k)


def keep_valid_lanes(groups: DataFrame) -> DataFrame:
    """Drop summary rows whose lane is null or not only ASCII letters and underscores.

    The test is tied to an aggregated column (always true there) so that the
    optimizer keeps it after the aggregation: pushed below it, the filter
    would run the lane rules a second time on every raw event instead of
    testing each summary row once.
    """
    kept = F.when(F.col("distinct_user_impressions") >= 0, is_valid_lane("lane_type"))
    return groups.where(kept)


def lane_conversion(lane_views: DataFrame, asset_selects: DataFrame, playback_requests: DataFrame,
                    opts: ConversionOptions, exact: bool = True, lg_config_k: int = 14,
                    observation: Observation | None = None) -> DataFrame:
    """The lane conversion summary.

    With ``observation``, the rows loaded and dropped for their lane name are
    recorded as metrics of whatever action runs the result (no second pass):
    ``rows_loaded`` and ``rows_dropped``.
    """
    groups = lane_conversion_groups(lane_views, asset_selects, playback_requests, opts, exact=exact,
                                    lg_config_k=lg_config_k)
    if not opts.drop_invalid_lanes:
        return groups
    if observation is not None:
        groups = groups.observe(observation,
                                F.count(F.lit(1)).alias("rows_loaded"),
                                F.count_if(~is_valid_lane("lane_type")).alias("rows_dropped"))
    return keep_valid_lanes(groups)


def row_counts(groups: DataFrame) -> DataFrame:
    """One row: summary rows produced, dropped for an invalid lane name, and kept."""
    dropped = F.count_if(~is_valid_lane("lane_type"))
    return groups.agg(F.count(F.lit(1)).alias("rows_loaded"), dropped.alias("rows_dropped")).select(
        F.col("rows_loaded").cast("long"), F.col("rows_dropped").cast("long"),
        (F.col("rows_loaded") - F.col("rows_dropped")).cast("long").alias("rows_kept"))


def lane_mapping_audit(lane_views: DataFrame, asset_selects: DataFrame, playback_requests: DataFrame) -> DataFrame:
    """Every raw lane triple seen in impressions or clicks, its volume, standardized lane and kept flag.

    The triples are counted first (a small result) and the lane rules run once
    per distinct triple rather than once per event.
    """
    def triples(df: DataFrame, raw_type: str, raw_name: str, is_impression: bool) -> DataFrame:
        return df.select(F.col(raw_type).alias("raw_type"), F.col(raw_name).alias("raw_name"), "screen_name",
                         F.lit(1 if is_impression else 0).alias("_imp"), F.lit(0 if is_impression else 1).alias("_clk"))

    events = (triples(lane_views, "list_type", "list_name", True)
              .unionByName(triples(asset_selects, "lane_type", "lane_label", False))
              .unionByName(triples(playback_requests, "lane_type", "lane_label", False)))
    counted = events.groupBy("raw_type", "raw_name", "screen_name").agg(
        F.sum("_imp").cast("long").alias("impressions"), F.sum("_clk").cast("long").alias("clicks"))
    lane = standardize_lane_type("raw_type", "raw_name", "screen_name")
    return counted.select("raw_type", "raw_name", "screen_name", "impressions", "clicks",
                          lane.alias("lane_type"), is_valid_lane(lane).alias("kept"))
