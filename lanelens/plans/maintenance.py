"""Keeping the saved summaries current: daily partition upserts, batched backfill and the dashboard refresh.

All three are restartable.  Writes replace whole ``base_date`` partitions, so
doing a step twice gives the same table; progress is recorded only after a
step's write has committed, so a stop between the two merely repeats a step.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from lanelens import schemas
from lanelens.operators.filters import (
    ConversionSelection,
    PrecisionSelection,
    apply_conversion_selection,
    apply_precision_selection,
)
from lanelens.plans import rollups
from lanelens.plans.conversion import ConversionOptions, lane_conversion
from lanelens.plans.precision import PrecisionOptions, recommendation_precision
from lanelens.sources.events import EventTables
from lanelens.sources.summary import read_summary, record_run, recorded_runs, replace_days, save_summary

log = logging.getLogger(__name__)


def conversion_window(as_of: dt.date, opts: ConversionOptions | None = None) -> tuple[dt.date, dt.date]:
    """First and last impression day a conversion run for ``as_of`` covers (both inclusive)."""
    opts = opts or ConversionOptions(as_of=as_of)
    return as_of - dt.timedelta(days=opts.lookback_days - 1), as_of - dt.timedelta(days=opts.maturity_days + 1)


def precision_window(as_of: dt.date, opts: PrecisionOptions | None = None) -> tuple[dt.date, dt.date]:
    """First and last recommendation day a precision run for ``as_of`` covers (both inclusive)."""
    opts = opts or PrecisionOptions(as_of=as_of)
    return as_of - dt.timedelta(days=opts.lookback_days - 1), as_of - dt.timedelta(days=opts.maturity_days + 1)


def upsert_conversion(spark: SparkSession, tables: EventTables, summary_path: str, as_of: dt.date) -> None:
    """Replace the day partitions of the conversion summary that the run for ``as_of`` covers.

    Days of the window without result rows end up empty; older days stay.
    The run's ``as_of`` is recorded once the table is written.
    """
    opts = ConversionOptions(as_of=as_of)
    first, last = conversion_window(as_of, opts)
    loaded = Observation()
    result = lane_conversion(tables.lane_views, tables.asset_selects, tables.playback_requests, opts,
                             observation=loaded)
    replace_days(spark, result, summary_path, schemas.LANE_CONVERSION, first, last)
    log.info("conversion run %s: %s", as_of, loaded.get)
    record_run(spark, summary_path, as_of, "lane_conversion")


def upsert_precision(spark: SparkSession, tables: EventTables, summary_path: str, as_of: dt.date) -> None:
    """Replace the day partitions of the precision summary that the run for ``as_of`` covers."""
    opts = PrecisionOptions(as_of=as_of)
    first, last = precision_window(as_of, opts)
    result = recommendation_precision(tables.lane_views, tables.video_views, opts)
    replace_days(spark, result, summary_path, schemas.PRECISION_METRICS, first, last)
    record_run(spark, summary_path, as_of, "recommendation_precision")


def changed_days(tables: EventTables, since: dt.date, until: dt.date) -> list[dt.date]:
    """Impression days whose summary rows events received on ``since .. until - 1`` can change.

    These are the days of new impressions, and the days up to a week before new clicks.
    """
    new = _received(tables, since, until)
    opts = ConversionOptions.unbounded()
    lag = F.explode(F.sequence(F.lit(opts.min_lag), F.lit(opts.max_lag)))
    clicks = new.asset_selects.select("base_date").union(new.playback_requests.select("base_date")).distinct()
    days = new.lane_views.select("base_date").union(clicks.select("base_date", lag.alias("lag")).select(
        F.date_sub("base_date", F.col("lag")))).distinct()
    return sorted(r.base_date for r in days.collect())  # bounded by the calendar


def _received(tables: EventTables, since: dt.date | None, until: dt.date) -> EventTables:
    """The impressions and clicks that arrived from ``since`` on and before ``until``."""
    def midnight(day: dt.date) -> Column:
        return F.lit(day.isoformat()).cast("timestamp_ntz")

    arrived = F.col("received_at") < midnight(until)
    if since is not None:
        arrived = arrived & (F.col("received_at") >= midnight(since))
    return replace(tables, **{name: getattr(tables, name).where(arrived)
                              for name in ("lane_views", "asset_selects", "playback_requests")})


def daily_conversion_run(spark: SparkSession, tables: EventTables, summary_path: str, as_of: dt.date) -> list[dt.date]:
    """Bring the saved conversion summary to the morning of ``as_of``; returns the days computed.

    The first run computes the whole look-back window.  A later one computes
    the days that events received since the last run can change, and those
    that have become old enough since; other days are not written.  The table
    is that of a full computation over all events received before ``as_of``.
    A day that the last run covered is done: repeating a run changes nothing,
    and a run that stopped before it was recorded is done again in full.
    """
    runs = recorded_runs(spark, summary_path, "daily_conversion")
    if runs and as_of <= runs[-1]:
        return []
    first, _ = conversion_window(runs[0] if runs else as_of)
    _, last = conversion_window(as_of)
    if runs:
        _, done = conversion_window(runs[-1])
        matured = {done + dt.timedelta(days=i + 1) for i in range((last - done).days)}
        days = sorted(d for d in matured.union(changed_days(tables, runs[-1], as_of)) if first <= d <= last)
    else:
        days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    opts = ConversionOptions.unbounded()
    known = _received(tables, None, as_of)
    follow_ups = sorted({d + dt.timedelta(days=i) for d in days for i in range(opts.min_lag, opts.max_lag + 1)})
    result = lane_conversion(known.lane_views.where(F.col("base_date").isin(*days)),
                             known.asset_selects.where(F.col("base_date").isin(*follow_ups)),
                             known.playback_requests.where(F.col("base_date").isin(*follow_ups)), opts)
    # Events are only ever added, so no saved day can lose all its rows: replacing the days with rows is enough.
    save_summary(schemas.conform(result, schemas.LANE_CONVERSION), summary_path)
    record_run(spark, summary_path, as_of, "daily_conversion")
    return days


@dataclass(frozen=True)
class BackfillReport:
    """Day ranges computed in this call, and the number of days skipped as already recorded."""

    computed: list[tuple[dt.date, dt.date]]
    skipped_days: int


def day_ranges(first: dt.date, last: dt.date, batch_days: int) -> list[tuple[dt.date, dt.date]]:
    """Consecutive inclusive ranges of ``batch_days`` days covering ``first..last``."""
    if batch_days < 1:
        raise ValueError("batch_days must be at least 1")
    out, start = [], first
    while start <= last:
        end = min(last, start + dt.timedelta(days=batch_days - 1))
        out.append((start, end))
        start = end + dt.timedelta(days=1)
    return out


def _finished_days(spark: SparkSession, ledger: str, as_of: dt.date) -> set[dt.date]:
    """Days of the ranges the ledger records as finished for ``as_of``."""
    try:
        done = spark.read.schema("as_of date, first_day date, last_day date, finished_at timestamp").parquet(ledger)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return set()
        raise
    # One small row per finished range of the year being built.
    rows = done.where(F.col("as_of") == F.lit(as_of)).select("first_day", "last_day").distinct().collect()
    days: set[dt.date] = set()
    for r in rows:
        days.update(r.first_day + dt.timedelta(days=i) for i in range((r.last_day - r.first_day).days + 1))
    return days


def pending_ranges(first: dt.date, last: dt.date, finished: set[dt.date], batch_days: int
                   ) -> list[tuple[dt.date, dt.date]]:
    """Ranges of at most ``batch_days`` consecutive days in ``first..last`` that are not finished."""
    out: list[tuple[dt.date, dt.date]] = []
    for start, end in day_ranges(first, last, 1):
        if start in finished:
            continue
        if out and (start - out[-1][1]).days == 1 and (start - out[-1][0]).days < batch_days:
            out[-1] = (out[-1][0], end)
        else:
            out.append((start, end))
    return out


def backfill_conversion(spark: SparkSession, tables: EventTables, summary_path: str, ledger_path: str,
                        as_of: dt.date, batch_days: int = 31, max_batches: int | None = None) -> BackfillReport:
    """Build the conversion summary for ``as_of`` one range of impression days at a time.

    Each range reads only its own impression days and the click days that can
    answer them (up to 7 days later), writes its day partitions, then records
    the range in the ledger.  A later call skips the recorded days (even if it
    uses another batch size), so a stopped backfill resumes where it left off;
    a range written but not yet recorded is simply written again.
    ``max_batches`` bounds the work of one call.
    """
    if batch_days < 1:
        raise ValueError("batch_days must be at least 1")
    opts = ConversionOptions(as_of=as_of)
    first, last = conversion_window(as_of, opts)
    finished = _finished_days(spark, ledger_path, as_of)
    pending = pending_ranges(first, last, finished, batch_days)
    computed = []
    for start, end in pending[:max_batches] if max_batches is not None else pending:
        views = tables.lane_views.where(F.col("base_date").between(F.lit(start), F.lit(end)))
        click_end = end + dt.timedelta(days=opts.max_lag)

        def clicks(df: DataFrame) -> DataFrame:
            return df.where(F.col("base_date").between(F.lit(start), F.lit(click_end)))

        result = lane_conversion(views, clicks(tables.asset_selects), clicks(tables.playback_requests), opts)
        replace_days(spark, result, summary_path, schemas.LANE_CONVERSION, start, end)
        spark.createDataFrame([(as_of, start, end)], "as_of date, first_day date, last_day date") \
            .withColumn("finished_at", F.current_timestamp()) \
            .write.mode("append").parquet(ledger_path)
        computed.append((start, end))
    skipped_days = len([d for d in finished if first <= d <= last])
    return BackfillReport(computed, skipped_days)


@dataclass
class Dashboard:
    """Every roll-up of both tabs for one filter selection, as lazy DataFrames over the saved summaries."""

    conversion: DataFrame
    precision: DataFrame
    rollups: dict[str, DataFrame]


def conversion_rollups(conv: DataFrame) -> dict[str, DataFrame]:
    """Every roll-up of the conversion tab over the given summary rows."""
    return {
        "conversion_summary": rollups.conversion_summary(conv),
        "conversion_trend_daily": rollups.conversion_trend(conv, "day"),
        "conversion_trend_weekly": rollups.conversion_trend(conv, "week"),
        "conversion_trend_monthly": rollups.conversion_trend(conv, "month"),
        "top_lanes": rollups.top_lanes(conv),
        "overall_median_rate": rollups.overall_median_rate(conv),
        "lane_mean_rate": rollups.lane_mean_rate(conv),
        "top_lane_trend_daily": rollups.top_lane_trend(conv, "day"),
        "top_lane_trend_weekly": rollups.top_lane_trend(conv, "week"),
        "top_lane_trend_monthly": rollups.top_lane_trend(conv, "month"),
        "platform_distribution": rollups.platform_distribution(conv),
        "conversion_profile": rollups.conversion_profile(conv),
    }


def dashboard_rollups(conversion: DataFrame, precision: DataFrame,
                      conversion_selection: ConversionSelection = ConversionSelection(),
                      precision_selection: PrecisionSelection = PrecisionSelection()) -> Dashboard:
    """Apply the selections and build every roll-up of the two tabs."""
    conv = apply_conversion_selection(conversion, conversion_selection)
    prec = apply_precision_selection(precision, precision_selection)
    views = conversion_rollups(conv) | {
        "precision_summary": rollups.precision_summary(prec),
        "precision_monthly": rollups.precision_monthly(prec),
        "precision_profile": rollups.precision_profile(prec),
    }
    return Dashboard(conv, prec, views)


def refresh_dashboard(spark: SparkSession, tables: EventTables, conversion_path: str, precision_path: str,
                      as_of: dt.date, conversion_selection: ConversionSelection = ConversionSelection(),
                      precision_selection: PrecisionSelection = PrecisionSelection()) -> Dashboard:
    """Run both summary jobs for ``as_of``, save them, and rebuild every roll-up from the saved tables."""
    upsert_conversion(spark, tables, conversion_path, as_of)
    upsert_precision(spark, tables, precision_path, as_of)
    conversion = read_summary(spark, conversion_path, schemas.LANE_CONVERSION)
    precision = read_summary(spark, precision_path, schemas.PRECISION_METRICS)
    return dashboard_rollups(conversion, precision, conversion_selection, precision_selection)


# The roll-ups a refresh saves, with the columns that tell their rows apart.
ROLLUP_KEYS: dict[str, tuple[str, ...]] = {
    "conversion_summary": (),
    "conversion_trend_daily": ("base_date",),
    "conversion_trend_weekly": ("week_end",),
    "conversion_trend_monthly": ("month_end",),
    "top_lanes": ("lane_type",),
    "overall_median_rate": (),
    "lane_mean_rate": ("lane_type",),
    "top_lane_trend_daily": ("lane_type", "base_date"),
    "top_lane_trend_weekly": ("lane_type", "week_end"),
    "top_lane_trend_monthly": ("lane_type", "month_end"),
    "platform_distribution": ("device_platform",),
    "conversion_profile": ("column_name", "stat"),
    "precision_summary": (),
    "precision_monthly": ("month_start",),
}


def _long_form(name: str, rollup: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per row and column outside the key: ``rollup, item, metric, value, text``."""
    def cell(field: StructField) -> Column:
        text = isinstance(field.dataType, StringType)
        return F.struct(F.lit(field.name).alias("metric"),
                        F.lit(None).cast("double").alias("value") if text else F.col(field.name).cast("double").alias("value"),
                        F.col(field.name).alias("text") if text else F.lit(None).cast("string").alias("text"))

    item = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]) if keys else F.lit("")
    cells = F.array(*[cell(f) for f in rollup.schema.fields if f.name not in keys])
    return rollup.select(F.lit(name).alias("rollup"), item.alias("item"), F.inline(cells))


def save_rollups(views: dict[str, DataFrame], path: str) -> DataFrame:
    """Compute the given roll-ups, save them as one table in long form and return it."""
    rows = reduce(DataFrame.unionByName, (_long_form(n, views[n], keys) for n, keys in ROLLUP_KEYS.items() if n in views))
    rows.coalesce(8).write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def headline(dashboard: Dashboard) -> DataFrame:
    """One row with both tabs' headline numbers; the precision headline enters as a scalar sub-query."""
    prec = dashboard.rollups["precision_summary"]
    p = prec.select(F.struct(*prec.columns).alias("p")).scalar()
    return dashboard.rollups["conversion_summary"].select(
        "total_impressions", "total_clicks", "avg_conversion_rate",
        p.getField("avg_median_ratio").alias("avg_median_ratio"),
        p.getField("total_users").alias("total_users"),
        p.getField("watched_users").alias("watched_users"),
        p.getField("percent_watched").alias("percent_watched"))
