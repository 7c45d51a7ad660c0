"""Runnable jobs: each takes a Spark session and the folder holding the source tables.

Every function here reads ``<data_dir>/<table>.parquet`` for the tables it
needs, runs one job of the library with its standard parameters and returns
the result as a DataFrame (lazy unless the job's purpose is to write, in which
case it returns what was written, read back).  Jobs that write put their
tables in a fresh folder below the session's shared working folder (see
``session.work_root``).

Runs are pinned to an explicit reporting day, ``DEFAULT_AS_OF``, so that a
rerun gives the same result; pass another ``as_of`` to report on another day.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lanelens import schemas
from lanelens.operators import filters
from lanelens.operators.filters import ConversionSelection, PrecisionSelection
from lanelens.plans import maintenance, rollups
from lanelens.plans.audiences import daily_audiences, monthly_overlap
from lanelens.plans.conversion import (
    ConversionOptions,
    impression_click_attribution,
    lane_conversion,
    lane_conversion_groups,
    lane_mapping_audit,
    row_counts,
)
from lanelens.plans.medians import daily_values, preset_medians
from lanelens.plans.precision import (
    PrecisionOptions,
    precision_by_lane,
    recommendation_precision,
    user_recommendation_share,
)
from lanelens.plans.reach import click_latency, daily_lane_sketches, lane_reach
from lanelens.plans.selections import SELECTION_SUMS, daily_selection_run, selection_totals
from lanelens.plans.titles import daily_title_counts, tile_position_clicks, title_watch_rate, top_titles
from lanelens.session import new_work_path
from lanelens.sources import event_store, user_store
from lanelens.sources import notes as notes_store
from lanelens.sources.csv_export import read_csv_text, write_csv
from lanelens.sources.csv_load import load_precision_csv
from lanelens.sources.events import EventPaths, EventTables, read_table
from lanelens.sources.summary import read_summary, save_summary, shuffle_partitions
from lanelens.streaming.conversion_stream import lane_conversion_stream_result, start_lane_conversion_stream
from lanelens.streaming.precision_stream import (
    recommendation_precision_stream_result,
    start_recommendation_precision_stream,
)

log = logging.getLogger(__name__)

DEFAULT_AS_OF = dt.date(2026, 2, 8)
MORNINGS = (dt.date(2026, 1, 5), dt.date(2026, 1, 6), dt.date(2026, 1, 20), DEFAULT_AS_OF)
DEFAULT_NOTES_NOW = dt.datetime(2026, 2, 8, 12, 0, 0)


def _tables(spark: SparkSession, data_dir: str) -> EventTables:
    return EventTables.read(spark, EventPaths.in_folder(data_dir))


def conversion_rows(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                    observation: Observation | None = None) -> DataFrame:
    """The exact lane conversion summary rows (not saved)."""
    t = _tables(spark, data_dir)
    return lane_conversion(t.lane_views, t.asset_selects, t.playback_requests, ConversionOptions(as_of=as_of),
                           observation=observation)


def precision_rows(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The exact recommendation precision summary rows (not saved)."""
    t = _tables(spark, data_dir)
    return recommendation_precision(t.lane_views, t.video_views, PrecisionOptions(as_of=as_of))


def _computed_once(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared working folder, for roll-ups that read it more than once.

    A roll-up that needs its input twice (bounds and rows, a ranking and the
    ranked rows, a calendar spine and the values) would otherwise recompute
    the whole summary from the events for each use.  The written table also
    cuts the lineage, so a lost executor never sends the roll-up back to the
    events.
    """
    spark = df.sparkSession
    path = new_work_path(spark, "summary_rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _save_and_reload(spark: SparkSession, df: DataFrame, name: str, schema) -> DataFrame:
    path = new_work_path(spark, name)
    save_summary(df, path, create=True)
    return read_summary(spark, path, schema)


def _saved_by_day(df: DataFrame, name: str) -> DataFrame:
    """Daily data saved by ``base_date``, so that any range of days can be read from it alone."""
    return _save_and_reload(df.sparkSession, df, name, df.schema)


# ---- the two summary jobs and their variants ------------------------------------------------------

def lane_conversion_exact_job(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Compute the exact conversion summary, save it partitioned by day, report dropped rows, return it."""
    counts = Observation()
    result = conversion_rows(spark, data_dir, as_of, observation=counts)
    saved = _save_and_reload(spark, result, "lane_conversion_exact", schemas.LANE_CONVERSION)
    metrics = counts.get
    log.info("lane conversion %s: %s rows, %s dropped for an invalid lane name", as_of,
             metrics.get("rows_loaded"), metrics.get("rows_dropped"))
    return saved


def lane_conversion_job(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                        lg_config_k: int = 14) -> DataFrame:
    """The dashboard's conversion summary with HyperLogLog sketch user estimates, saved and returned."""
    t = _tables(spark, data_dir)
    counts = Observation()
    result = lane_conversion(t.lane_views, t.asset_selects, t.playback_requests, ConversionOptions(as_of=as_of),
                             exact=False, lg_config_k=lg_config_k, observation=counts)
    saved = _save_and_reload(spark, result, "lane_conversion", schemas.LANE_CONVERSION)
    log.info("lane conversion (estimated) %s: %s", as_of, counts.get)
    return saved


def lane_conversion_script_job(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The older script form of the conversion summary (no cut-off, two-argument lanes, no lane drop)."""
    t = _tables(spark, data_dir)
    return lane_conversion(t.lane_views, t.asset_selects, t.playback_requests, ConversionOptions.script(as_of))


def impression_click_attribution_job(spark: SparkSession, data_dir: str,
                                     as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per known user, day, lane, platform and tenant: clicked within 0..7 days, and the first click day."""
    t = _tables(spark, data_dir)
    return impression_click_attribution(t.lane_views, t.asset_selects, t.playback_requests,
                                        ConversionOptions(as_of=as_of))


def conversion_row_counts_job(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Summary rows produced, dropped for an invalid lane name, and kept."""
    t = _tables(spark, data_dir)
    return row_counts(lane_conversion_groups(t.lane_views, t.asset_selects, t.playback_requests,
                                             ConversionOptions(as_of=as_of)))


def lane_mapping_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw lane triple of impressions and clicks with volumes, standardized lane and kept flag."""
    t = _tables(spark, data_dir)
    return lane_mapping_audit(t.lane_views, t.asset_selects, t.playback_requests)


def recommendation_precision_job(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Compute the precision summary, save it partitioned by day and return it."""
    return _save_and_reload(spark, precision_rows(spark, data_dir, as_of), "recommendation_precision",
                            schemas.PRECISION_METRICS)


def precision_approx_median_job(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The precision summary with an approximate (percentile sketch) median share."""
    t = _tables(spark, data_dir)
    return recommendation_precision(t.lane_views, t.video_views, PrecisionOptions(as_of=as_of), approx_median=True)


def precision_by_lane_job(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recommendation precision split by the personalised lane the titles were shown in."""
    t = _tables(spark, data_dir)
    return precision_by_lane(t.lane_views, t.video_views, PrecisionOptions(as_of=as_of))


def user_recommendation_share_job(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per user, day, platform and tenant: recommended titles, titles watched later and the share."""
    t = _tables(spark, data_dir)
    return user_recommendation_share(t.lane_views, t.video_views, PrecisionOptions(as_of=as_of))


def lane_reach_weekly_job(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Estimated distinct users reached per lane and week, merged from daily per-lane sketches."""
    t = _tables(spark, data_dir)
    return lane_reach(daily_lane_sketches(t.lane_views, ConversionOptions(as_of=as_of)), "week")


def click_latency_job(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per lane, how many days after the impression the first click in the lane came."""
    t = _tables(spark, data_dir)
    return click_latency(t.lane_views, t.asset_selects, t.playback_requests, ConversionOptions(as_of=as_of))


def title_watch_rate_job(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per recommended title and tenant: users it was shown to, those who watched it 1..7 days later, watch time."""
    t = _tables(spark, data_dir)
    return title_watch_rate(t.lane_views, t.video_views, PrecisionOptions(as_of=as_of))


def tile_position_clicks_job(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per lane and tile position: titles shown there, and those the same user clicked in the lane within 0..7 days."""
    t = _tables(spark, data_dir)
    return tile_position_clicks(t.lane_views, t.asset_selects, t.playback_requests, ConversionOptions(as_of=as_of))


def lane_audience_overlap_job(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Save each day's lane audiences; per month and pair of lanes, users who saw one and clicked in the other."""
    t = _tables(spark, data_dir)
    audiences = daily_audiences(t.lane_views, t.asset_selects, t.playback_requests, ConversionOptions(as_of=as_of))
    return monthly_overlap(_saved_by_day(audiences, "lane_audiences"))


def preset_medians_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save how often each watch share and conversion rate occurs a day; the medians of each date preset and tenant."""
    shares = daily_values(user_recommendation_share_job(spark, data_dir), "watch_share", "pct_watched")
    rates = daily_values(conversion_rows(spark, data_dir), "conversion_rate", "conversion_rate_pct")
    return preset_medians(_saved_by_day(shares.union(rates), "daily_values"))


def top_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save how often each title is shown and watched a day; the 50 top titles of each month and tenant."""
    t = _tables(spark, data_dir)
    return top_titles(_saved_by_day(daily_title_counts(t.lane_views, t.video_views), "title_counts"))


# ---- conversion roll-ups ---------------------------------------------------------------------------

def conversion_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals: summed impressions and clicks and the weighted conversion rate."""
    return rollups.conversion_summary(conversion_rows(spark, data_dir))


def conversion_trend_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily unweighted mean conversion rate."""
    return rollups.conversion_trend(conversion_rows(spark, data_dir), "day")


def conversion_trend_weekly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly (Tuesday..Monday) unweighted mean conversion rate, empty weeks as null."""
    return rollups.conversion_trend(_computed_once(conversion_rows(spark, data_dir)), "week")


def conversion_trend_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly unweighted mean conversion rate labelled by month end, empty months as null."""
    return rollups.conversion_trend(_computed_once(conversion_rows(spark, data_dir)), "month")


def top_lanes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 lanes with the highest weighted conversion rate."""
    return rollups.top_lanes(conversion_rows(spark, data_dir), 20)


def overall_median_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median conversion rate over all summary rows."""
    return rollups.overall_median_rate(conversion_rows(spark, data_dir))


def lane_mean_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean conversion rate per lane."""
    return rollups.lane_mean_rate(conversion_rows(spark, data_dir))


def top_lane_trend_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean rate of the five lanes with the highest mean rate."""
    return rollups.top_lane_trend(_computed_once(conversion_rows(spark, data_dir)), "day")


def top_lane_trend_weekly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean rate of the five best lanes, each gap-filled over its own weeks."""
    return rollups.top_lane_trend(_computed_once(conversion_rows(spark, data_dir)), "week")


def top_lane_trend_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean rate of the five best lanes, each gap-filled over its own months."""
    return rollups.top_lane_trend(_computed_once(conversion_rows(spark, data_dir)), "month")


def platform_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per platform: totals, click-through rate and shares."""
    return rollups.platform_distribution(conversion_rows(spark, data_dir))


def conversion_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the conversion summary."""
    return rollups.conversion_profile(_computed_once(conversion_rows(spark, data_dir)))


def date_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest day of the conversion summary."""
    return filters.date_bounds(conversion_rows(spark, data_dir))


def preset_last_7_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rows of the 'Last 7 Days' preset."""
    return filters.apply_preset(_computed_once(conversion_rows(spark, data_dir)), "Last 7 Days")


def preset_last_30_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rows of the 'Last 30 Days' preset."""
    return filters.apply_preset(_computed_once(conversion_rows(spark, data_dir)), "Last 30 Days")


def preset_last_90_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rows of the 'Last 90 Days' preset."""
    return filters.apply_preset(_computed_once(conversion_rows(spark, data_dir)), "Last 90 Days")


def preset_full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rows of the 'Full range' preset."""
    return filters.apply_preset(_computed_once(conversion_rows(spark, data_dir)), "Full range")


def filter_range_job(spark: SparkSession, data_dir: str, start: dt.date | None = dt.date(2025, 11, 1),
                     end: dt.date | None = dt.date(2025, 11, 30)) -> DataFrame:
    """Conversion rows inside an inclusive day range (None: open end)."""
    return filters.between_dates(conversion_rows(spark, data_dir), start, end)


def filter_with_null_job(spark: SparkSession, data_dir: str, lane_type=(), is_registered=("yes",),
                         device_platform=("tv", "None"), distribution_tenant=()) -> DataFrame:
    """Conversion rows matching value lists, where 'None' selects missing values."""
    sel = ConversionSelection(preset=None, lane_type=tuple(lane_type), is_registered=tuple(is_registered),
                              device_platform=tuple(device_platform),
                              distribution_tenant=tuple(distribution_tenant))
    return filters.apply_conversion_selection(conversion_rows(spark, data_dir), sel)


def filter_choices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted filter choices of the conversion summary, nulls offered as 'None'."""
    return filters.filter_choices(conversion_rows(spark, data_dir))


# ---- precision roll-ups ----------------------------------------------------------------------------

def precision_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision headline: user-weighted median share, users, watchers, percent watched."""
    return rollups.precision_summary(precision_rows(spark, data_dir))


def precision_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly percent watched and mean of the daily median shares."""
    return rollups.precision_monthly(precision_rows(spark, data_dir))


def precision_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the precision summary."""
    return rollups.precision_profile(_computed_once(precision_rows(spark, data_dir)))


def precision_date_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest day of the precision summary."""
    return filters.date_bounds(precision_rows(spark, data_dir))


def precision_preset_last_7_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision rows of the 'Last 7 Days' preset."""
    return filters.apply_preset(_computed_once(precision_rows(spark, data_dir)), "Last 7 Days")


def precision_preset_last_30_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision rows of the 'Last 30 Days' preset."""
    return filters.apply_preset(_computed_once(precision_rows(spark, data_dir)), "Last 30 Days")


def precision_preset_last_90_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision rows of the 'Last 90 Days' preset."""
    return filters.apply_preset(_computed_once(precision_rows(spark, data_dir)), "Last 90 Days")


def precision_preset_full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision rows of the 'Full range' preset."""
    return filters.apply_preset(_computed_once(precision_rows(spark, data_dir)), "Full range")


def filter_precision_job(spark: SparkSession, data_dir: str, start: dt.date | None = None,
                         end: dt.date | None = None, is_registered=("no",), watched_any_recommended=(True,),
                         distribution_tenant=("stream_de", "stream_at")) -> DataFrame:
    """Precision rows in a day range matching value lists (nulls never match)."""
    sel = PrecisionSelection(preset=None, start=start, end=end, is_registered=tuple(is_registered),
                             watched_any_recommended=tuple(watched_any_recommended),
                             distribution_tenant=tuple(distribution_tenant))
    return filters.apply_precision_selection(precision_rows(spark, data_dir), sel)


def precision_filter_choices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted filter choices of the precision summary."""
    return filters.precision_filter_choices(precision_rows(spark, data_dir))


# ---- roll-ups after a filter selection ------------------------------------------------------------

def filtered_conversion_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals over the 'Last 30 Days' preset for platform 'tv' or missing."""
    sel = ConversionSelection(preset="Last 30 Days", device_platform=("tv", "None"))
    return rollups.conversion_summary(filters.apply_conversion_selection(_computed_once(conversion_rows(spark, data_dir)), sel))


def filtered_top_lanes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 lanes for registered users in the second half of 2025."""
    sel = ConversionSelection(preset=None, start=dt.date(2025, 7, 1), end=dt.date(2025, 12, 31),
                              is_registered=("yes",))
    return rollups.top_lanes(filters.apply_conversion_selection(conversion_rows(spark, data_dir), sel), 20)


def filtered_platform_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform totals and shares for tenant 'stream_de' over the 'Last 90 Days' preset."""
    sel = ConversionSelection(preset="Last 90 Days", distribution_tenant=("stream_de",))
    return rollups.platform_distribution(filters.apply_conversion_selection(_computed_once(conversion_rows(spark, data_dir)), sel))


def filtered_conversion_trend_weekly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean rate of lanes 'recoforyoulane' and 'herolane' over the 'Last 90 Days' preset."""
    sel = ConversionSelection(preset="Last 90 Days", lane_type=("recoforyoulane", "herolane"))
    return rollups.conversion_trend(filters.apply_conversion_selection(_computed_once(conversion_rows(spark, data_dir)), sel), "week")


def filtered_top_lane_trend_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trend of the five best lanes for tenant 'stream_at' over the full range."""
    sel = ConversionSelection(preset="Full range", distribution_tenant=("stream_at",))
    return rollups.top_lane_trend(filters.apply_conversion_selection(_computed_once(conversion_rows(spark, data_dir)), sel), "month")


def filtered_precision_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision headline for registered users over the 'Last 30 Days' preset."""
    sel = PrecisionSelection(preset="Last 30 Days", is_registered=("yes",))
    return rollups.precision_summary(filters.apply_precision_selection(_computed_once(precision_rows(spark, data_dir)), sel))


def filtered_precision_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly precision trend for tenant 'stream_de'."""
    sel = PrecisionSelection(preset=None, distribution_tenant=("stream_de",))
    return rollups.precision_monthly(filters.apply_precision_selection(precision_rows(spark, data_dir), sel))


# ---- saved tables, exports and maintenance --------------------------------------------------------

def conversion_summary_reload_job(spark: SparkSession, data_dir: str, start: dt.date | None = dt.date(2025, 10, 1),
                                  end: dt.date | None = dt.date(2025, 12, 31)) -> DataFrame:
    """Save the conversion summary, then read back the day partitions ``start..end``."""
    path = new_work_path(spark, "conversion_summary")
    save_summary(conversion_rows(spark, data_dir), path, create=True)
    return read_summary(spark, path, schemas.LANE_CONVERSION, start, end)


def conversion_csv_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the conversion summary as CSV and read the files back as text."""
    path = new_work_path(spark, "conversion_csv")
    write_csv(conversion_rows(spark, data_dir), path)
    return read_csv_text(spark, path, schemas.LANE_CONVERSION.names)


def precision_csv_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the precision summary as CSV and read the files back as text."""
    path = new_work_path(spark, "precision_csv")
    write_csv(precision_rows(spark, data_dir), path)
    return read_csv_text(spark, path, schemas.PRECISION_METRICS.names)


def precision_csv_rows(spark: SparkSession, path: str) -> DataFrame:
    """The precision summary in the CSV files at ``path``, with unreadable values repaired, in day order."""
    return rollups.by_day(load_precision_csv(spark, path))


def conversion_partition_upsert_job(spark: SparkSession, data_dir: str, first_as_of: dt.date = dt.date(2026, 1, 1),
                                    as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Two daily runs into one conversion summary (``first_as_of`` then ``as_of``); the table afterwards."""
    path = new_work_path(spark, "conversion_upsert")
    tables = _tables(spark, data_dir)
    for run in (first_as_of, as_of):
        maintenance.upsert_conversion(spark, tables, path, run)
    return read_summary(spark, path, schemas.LANE_CONVERSION)


def conversion_daily_run_job(spark: SparkSession, data_dir: str, mornings: tuple[dt.date, ...] = MORNINGS) -> DataFrame:
    """Morning runs that compute only the days new arrivals can change; the conversion summary after the last one."""
    path = new_work_path(spark, "conversion_daily")
    tables = _tables(spark, data_dir)
    for morning in mornings:
        days = maintenance.daily_conversion_run(spark, tables, path, morning)
        log.info("conversion run %s: %d days computed", morning, len(days))
    return read_summary(spark, path, schemas.LANE_CONVERSION)


def rollups_daily_run_job(spark: SparkSession, data_dir: str, mornings: tuple[dt.date, ...] = MORNINGS) -> DataFrame:
    """Morning runs that also bring the totals of every filter selection up to date; the totals after the last one."""
    root, tables = new_work_path(spark, "selections"), _tables(spark, data_dir)
    for morning in mornings:
        months = daily_selection_run(spark, tables, f"{root}/summary", f"{root}/sums", f"{root}/rollups", morning)
        log.info("selections %s: %s months computed", morning, "all" if months is None else len(months))
    return selection_totals(read_summary(spark, f"{root}/sums", SELECTION_SUMS))


def event_store_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each event table by day with every event once; per source and day, how complete it is."""
    root = new_work_path(spark, "event_store")
    reports = []
    for source in ("lane_views", "asset_selects", "playback_requests", "video_views"):
        schema, store = schemas.EVENT_SCHEMAS[source], f"{root}/{source}"
        raw = read_table(spark, getattr(EventPaths.in_folder(data_dir), source), source)
        event_store.add_events(spark, raw, store, schema)
        reports.append(event_store.completeness(raw, read_summary(spark, store, schema)).select(F.lit(source).alias("source"), "*"))
    return reduce(DataFrame.unionByName, reports)


def user_store_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all events by user and day, each once; returns each user's activity."""
    root, buckets = new_work_path(spark, "user_store"), shuffle_partitions(spark)
    for name in user_store.STORED:
        raw = read_table(spark, getattr(EventPaths.in_folder(data_dir), name), name)
        user_store.add_events(spark, raw, f"{root}/{name}", schemas.EVENT_SCHEMAS[name], buckets)
    return user_store.user_activity(**user_store.open_stores(spark, root, buckets))


def precision_partition_upsert_job(spark: SparkSession, data_dir: str, first_as_of: dt.date = dt.date(2026, 1, 1),
                                   as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Two daily runs into one precision summary (``first_as_of`` then ``as_of``); the table afterwards."""
    path = new_work_path(spark, "precision_upsert")
    tables = _tables(spark, data_dir)
    for run in (first_as_of, as_of):
        maintenance.upsert_precision(spark, tables, path, run)
    return read_summary(spark, path, schemas.PRECISION_METRICS)


def lane_conversion_backfill_job(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                                 batch_days: int = 31) -> DataFrame:
    """Build the year's conversion summary in day batches with a resumable ledger; the table afterwards."""
    root = new_work_path(spark, "conversion_backfill")
    summary, ledger = f"{root}/summary", f"{root}/ledger"
    report = maintenance.backfill_conversion(spark, _tables(spark, data_dir), summary, ledger, as_of, batch_days)
    log.info("backfill %s: %d ranges computed, %d days already done", as_of, len(report.computed),
             report.skipped_days)
    return read_summary(spark, summary, schemas.LANE_CONVERSION)


def dashboard_refresh_job(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Refresh both saved summaries and every roll-up; returns the one-row headline of both tabs."""
    root = new_work_path(spark, "dashboard")
    board = maintenance.refresh_dashboard(spark, _tables(spark, data_dir), f"{root}/lane_conversion",
                                          f"{root}/precision_metrics", as_of)
    maintenance.save_rollups(board.rollups, f"{root}/rollups")
    return maintenance.headline(board)


def dashboard_rollups_job(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                          conversion_selection: ConversionSelection = ConversionSelection(),
                          precision_selection: PrecisionSelection = PrecisionSelection()) -> DataFrame:
    """Refresh both saved summaries, then compute and save everything the dashboard shows for the selections."""
    root = new_work_path(spark, "dashboard")
    board = maintenance.refresh_dashboard(spark, _tables(spark, data_dir), f"{root}/lane_conversion",
                                          f"{root}/precision_metrics", as_of, conversion_selection, precision_selection)
    return maintenance.save_rollups(board.rollups, f"{root}/rollups")


# ---- streams ---------------------------------------------------------------------------------------

def _stream_source(path: str) -> str:
    """File streams watch a folder; a single Parquet file is watched through a one-name glob of its folder."""
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder}/{{{name}}}" if name.endswith(".parquet") else path


def lane_conversion_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the conversion stream over all available events and return the table it maintains."""
    root = new_work_path(spark, "lane_conversion_stream")
    p = EventPaths.in_folder(data_dir)
    query = start_lane_conversion_stream(spark, _stream_source(p.lane_views), _stream_source(p.asset_selects),
                                         _stream_source(p.playback_requests), root)
    query.awaitTermination()
    return lane_conversion_stream_result(spark, root)


def recommendation_precision_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the precision stream over all available events and return the table it maintains."""
    root = new_work_path(spark, "recommendation_precision_stream")
    p = EventPaths.in_folder(data_dir)
    query = start_recommendation_precision_stream(spark, _stream_source(p.lane_views),
                                                  _stream_source(p.video_views), root)
    query.awaitTermination()
    return recommendation_precision_stream_result(spark, root)


# ---- notes -----------------------------------------------------------------------------------------

def _notes_store(spark: SparkSession, data_dir: str, now: dt.datetime) -> str:
    store = new_work_path(spark, "notes")
    submissions = read_table(spark, EventPaths.in_folder(data_dir).notes, "notes")
    report = notes_store.append_notes(spark, submissions, store, now)
    log.info("notes: %d submitted, %d rejected, %d appended", report.submitted, report.rejected, report.appended)
    return store


def notes_append_job(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOTES_NOW) -> DataFrame:
    """Validate the note submissions, append them to a new notes store and return the store."""
    return notes_store.read_notes(spark, _notes_store(spark, data_dir, now))


def notes_on_day_job(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2025, 6, 2),
                     now: dt.datetime = DEFAULT_NOTES_NOW) -> DataFrame:
    """Notes stored for ``day``, newest first."""
    return notes_store.notes_on(notes_store.read_notes(spark, _notes_store(spark, data_dir, now)), day)


def note_days_job(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOTES_NOW) -> DataFrame:
    """Days that have stored notes, newest first."""
    return notes_store.note_days(notes_store.read_notes(spark, _notes_store(spark, data_dir, now)))
