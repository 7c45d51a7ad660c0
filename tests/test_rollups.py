"""Roll-ups and filters on small summary tables built here, plus estimate bounds on the test tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest

from lanelens import jobs, schemas
from lanelens.operators import filters
from lanelens.plans import rollups

D = dt.date


def conversion(spark, rows):
    """rows: (day, lane, registered, platform, tenant, impressions, clicks, rate text or None)."""
    data = [(d, lane, reg, plat, ten, imp, clk, None if rate is None else Decimal(rate))
            for d, lane, reg, plat, ten, imp, clk, rate in rows]
    return spark.createDataFrame(data, schemas.LANE_CONVERSION)


def test_weekly_labels_and_gap_weeks(spark):
    df = conversion(spark, [(D(2024, 1, 1), "a", "yes", "tv", "t", 4, 1, "25.00"),
                            (D(2024, 1, 20), "a", "yes", "tv", "t", 4, 2, "50.00"),
                            (D(2024, 1, 22), "a", "yes", "tv", "t", 4, 3, "75.00")])
    got = rollups.conversion_trend(df, "week").orderBy("week_end").collect()
    assert [(r.week_end, r.avg_conversion_rate) for r in got] == [
        (D(2024, 1, 1), 25.0), (D(2024, 1, 8), None), (D(2024, 1, 15), None), (D(2024, 1, 22), 62.5)]


def test_monthly_labels_and_gap_months(spark):
    df = conversion(spark, [(D(2024, 1, 31), "a", "yes", "tv", "t", 4, 1, "10.00"),
                            (D(2024, 4, 1), "a", "yes", "tv", "t", 4, 1, "20.00"),
                            (D(2024, 4, 2), "a", "yes", "tv", "t", 4, 1, None)])
    got = rollups.conversion_trend(df, "month").orderBy("month_end").collect()
    assert [(r.month_end, r.avg_conversion_rate) for r in got] == [
        (D(2024, 1, 31), 10.0), (D(2024, 2, 29), None), (D(2024, 3, 31), None), (D(2024, 4, 30), 20.0)]


def test_trends_of_empty_input_have_no_rows(spark):
    df = conversion(spark, [])
    for period in ("day", "week", "month"):
        assert rollups.conversion_trend(df, period).count() == 0


def test_summary_falls_back_to_row_mean_without_impressions(spark):
    df = conversion(spark, [(D(2024, 1, 1), "a", "yes", "tv", "t", 0, 0, None)])
    [row] = rollups.conversion_summary(df).collect()
    assert (row.total_impressions, row.total_clicks, row.avg_conversion_rate) == (0, 0, None)
    [empty] = rollups.conversion_summary(conversion(spark, [])).collect()
    assert (empty.total_impressions, empty.total_clicks, empty.avg_conversion_rate) == (0, 0, None)


def test_top_lanes_ties_by_name_and_rank(spark):
    rows = [(D(2024, 1, 1), lane, "yes", "tv", "t", 10, clk, "10.00")
            for lane, clk in [("b", 5), ("a", 5), ("c", 9), ("d", 0)]]
    rows.append((D(2024, 1, 1), None, "yes", "tv", "t", 10, 10, "100.00"))
    got = rollups.top_lanes(conversion(spark, rows), 3).orderBy("rank").collect()
    assert [(r.lane_type, r.rank, r.conversion_rate) for r in got] == [("c", 1, 90.0), ("a", 2, 50.0), ("b", 3, 50.0)]


def test_top_lane_trend_uses_each_lanes_own_range(spark):
    rows = [(D(2024, 1, 1), "a", "yes", "tv", "t", 1, 1, "90.00"), (D(2024, 1, 29), "a", "yes", "tv", "t", 1, 1, "90.00"),
            (D(2024, 1, 15), "b", "yes", "tv", "t", 1, 1, "80.00")]
    got = rollups.top_lane_trend(conversion(spark, rows), "week", n=2).orderBy("lane_type", "week_end").collect()
    assert [(r.lane_type, r.week_end) for r in got] == [
        ("a", D(2024, 1, 1)), ("a", D(2024, 1, 8)), ("a", D(2024, 1, 15)), ("a", D(2024, 1, 22)),
        ("a", D(2024, 1, 29)), ("b", D(2024, 1, 15))]


def test_platform_shares_and_zero_impressions(spark):
    rows = [(D(2024, 1, 1), "a", "yes", "tv", "t", 30, 3, "10.00"), (D(2024, 1, 1), "a", "yes", "web", "t", 10, 3, "30.00"),
            (D(2024, 1, 1), "a", "yes", "ios", "t", 0, 0, None), (D(2024, 1, 1), "a", "yes", None, "t", 5, 5, "100.00")]
    got = {r.device_platform: r for r in rollups.platform_distribution(conversion(spark, rows)).collect()}
    assert set(got) == {"tv", "web", "ios"}
    assert got["ios"].ctr == 0.0 and got["tv"].impression_share == 0.75
    assert got["web"].ctr_share == pytest.approx(30 / 40)
    zero = conversion(spark, [(D(2024, 1, 1), "a", "yes", "tv", "t", 0, 0, None)])
    [row] = rollups.platform_distribution(zero).collect()
    assert row.impression_share is None and row.ctr_share is None


def test_overall_median_even_count(spark):
    rows = [(D(2024, 1, i), "a", "yes", "tv", "t", 1, 1, r) for i, r in enumerate(["1.00", "2.00", "4.00", "10.00", None], 1)]
    assert rollups.overall_median_rate(conversion(spark, rows)).first()[0] == 3.0


def test_value_filters_with_null_choice(spark):
    rows = [(D(2024, 1, 1), "a", "yes", p, "t", 1, 1, "1.00") for p in ("tv", "TV ", None, "web")]
    df = conversion(spark, rows)

    def plats(values):
        return sorted((r.device_platform or "<null>") for r in filters.in_values(df, "device_platform", values).collect())

    assert plats([]) == ["<null>", "TV ", "tv", "web"]
    assert plats(["tv"]) == ["tv"]
    assert plats(["None"]) == ["<null>"]
    assert plats(["tv", "None"]) == ["<null>", "tv"]
    assert [r.device_platform for r in filters.in_values(df, "device_platform", ["None"], null_choice=False).collect()] == []


def test_presets_anchor_on_latest_day_and_clamp(spark):
    rows = [(D(2024, 1, d), "a", "yes", "tv", "t", 1, 1, "1.00") for d in (1, 2, 3, 20, 26)]
    df = conversion(spark, rows)
    assert sorted(r.base_date.day for r in filters.apply_preset(df, "Last 7 Days").collect()) == [20, 26]
    assert sorted(r.base_date.day for r in filters.apply_preset(df, "Last 30 Days").collect()) == [1, 2, 3, 20, 26]
    assert filters.apply_preset(conversion(spark, []), "Last 7 Days").count() == 0
    short = conversion(spark, rows[:2])
    assert filters.apply_preset(short, "Last 90 Days").count() == 2


def test_filter_choices_offer_none_and_sort_bytes(spark):
    rows = [(D(2024, 1, 1), lane, "yes", plat, "t", 1, 1, "1.00")
            for lane, plat in [("b", "tv"), ("B", None), ("a", "None"), ("b", "Android")]]
    got = filters.filter_choices(conversion(spark, rows)).orderBy("column_name", "position").collect()
    plat = [(r.value, r.position) for r in got if r.column_name == "device_platform"]
    lanes = [(r.value, r.position) for r in got if r.column_name == "lane_type"]
    assert plat == [("Android", 1), ("None", 2), ("tv", 3)]
    assert lanes == [("B", 1), ("a", 2), ("b", 3)]


def test_profile_matches_pandas_describe(spark):
    rows = [(D(2024, 1, d), lane, reg, plat, "t", imp, clk, rate)
            for d, lane, reg, plat, imp, clk, rate in [
                (1, "a", "yes", "tv", 10, 1, "10.00"), (2, "b", "no", "tv", 20, 5, "25.00"),
                (3, "b", "no", None, 7, 0, "0.00"), (5, "a", "yes", "web", 0, 0, None), (9, "c", "yes", "web", 3, 3, "100.00")]]
    df = conversion(spark, rows)
    got = {(r.column_name, r.stat): (r.num_value, r.text_value) for r in rollups.conversion_profile(df).collect()}
    pdf = df.toPandas()
    for col in ("distinct_user_impressions", "distinct_user_clicks", "conversion_rate_pct"):
        desc = pd.to_numeric(pdf[col].astype(float)).describe()
        for stat in ("count", "mean", "std", "min", "25%", "50%", "75%", "max"):
            assert got[(col, stat)][0] == pytest.approx(desc[stat]), (col, stat)
    assert got[("device_platform", "top")] == (None, "tv") and got[("device_platform", "freq")] == (2.0, None)
    assert got[("lane_type", "top")] == (None, "a") and got[("lane_type", "unique")] == (3.0, None)
    assert got[("base_date", "min")] == (None, "2024-01-01") and got[("base_date", "max")] == (None, "2024-01-09")
    assert got[("base_date", "count")] == (5.0, None)


def test_precision_summary_and_monthly(spark):
    rows = [(D(2024, 1, 3), "yes", True, 10, 0.5, "t"), (D(2024, 1, 4), "yes", False, 30, 0.0, "t"),
            (D(2024, 2, 1), "no", True, 0, 0.0, "t")]
    df = spark.createDataFrame(rows, schemas.PRECISION_METRICS)
    [s] = rollups.precision_summary(df).collect()
    assert (s.total_users, s.watched_users, s.percent_watched, s.avg_median_ratio) == (40, 10, 25.0, 0.125)
    months = {r.month_start: r for r in rollups.precision_monthly(df).collect()}
    assert months[D(2024, 2, 1)].percent_watched == 0.0 and months[D(2024, 1, 1)].avg_median_ratio == 0.25
    [e] = rollups.precision_summary(spark.createDataFrame([], schemas.PRECISION_METRICS)).collect()
    assert (e.total_users, e.watched_users, e.percent_watched, e.avg_median_ratio) == (0, 0, 0.0, 0.0)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_estimated_counts_within_bounds(spark, data_root, scale):
    folder = str(data_root / scale)
    exact = {tuple(r[:5]): r for r in jobs.conversion_rows(spark, folder).collect()}
    estimated = {tuple(r[:5]): r for r in jobs.lane_conversion_job(spark, folder).collect()}
    assert exact.keys() == estimated.keys()
    for k, e in exact.items():
        a = estimated[k]
        for i in (5, 6):
            bound = 2 if e[i] < 100 else 0.05 * e[i]
            assert abs(a[i] - e[i]) <= bound, (k, i, a[i], e[i])


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_approximate_median_position(spark, data_root, scale):
    import math

    from lanelens.plans.precision import PrecisionOptions, user_recommendation_share
    from lanelens.sources.events import EventPaths, EventTables

    folder = str(data_root / scale)
    t = EventTables.read(spark, EventPaths.in_folder(folder))
    shares = user_recommendation_share(t.lane_views, t.video_views, PrecisionOptions(as_of=jobs.DEFAULT_AS_OF))
    groups: dict = {}
    for r in shares.collect():
        groups.setdefault((r.base_date, r.is_registered, r.watched_any_recommended, r.distribution_tenant), []) \
            .append(r.pct_watched)
    approx = {tuple(r[i] for i in (0, 1, 2, 5)): r for r in jobs.precision_approx_median_job(spark, folder).collect()}
    assert approx.keys() == groups.keys()
    for k, values in groups.items():
        xs = sorted(v for v in values if v is not None)
        m = approx[k].median_recommendation_watch_ratio
        if not xs:
            assert m == 0.0
            continue
        n = len(xs)
        positions = [i + 1 for i, v in enumerate(xs) if v == m]
        assert positions, (k, m)
        target = math.ceil(n / 2)
        assert min(abs(p - target) for p in positions) <= 0.01 * n + 1, (k, m)


def test_profile_of_all_null_and_empty_columns(spark):
    rows = [(D(2024, 1, 1), "a", "yes", None, "t", 1, 1, None), (D(2024, 1, 2), "a", "yes", None, "t", 2, 0, None)]
    got = {(r.column_name, r.stat): (r.num_value, r.text_value)
           for r in rollups.conversion_profile(conversion(spark, rows)).collect()}
    assert got[("device_platform", "count")] == (0.0, None)
    assert got[("device_platform", "unique")] == (None, None) and got[("device_platform", "top")] == (None, None)
    assert got[("conversion_rate_pct", "mean")] == (None, None) and got[("conversion_rate_pct", "std")] == (None, None)
    assert got[("distinct_user_clicks", "std")][0] == pytest.approx(0.7071067811865476)
    empty = {(r.column_name, r.stat) for r in rollups.conversion_profile(conversion(spark, [])).collect()}
    assert ("lane_type", "top") in empty and ("base_date", "min") in empty and len(empty) == 43


def test_by_day_orders_for_display(spark):
    rows = [(D(2024, 1, d), "a", "yes", "tv", "t", 1, 1, "1.00") for d in (3, 1, 2)]
    assert [r.base_date.day for r in rollups.by_day(conversion(spark, rows)).collect()] == [1, 2, 3]
