"""Jobs whose result SQL cannot state, checked against brute-force versions or exact round trips."""

from __future__ import annotations

import pandas as pd
import pytest

from lanelens import jobs


def test_precision_profile_matches_pandas(spark, data_root):
    folder = str(data_root / "sf0.01")
    got = {(r.column_name, r.stat): (r.num_value, r.text_value) for r in jobs.precision_profile_job(spark, folder).collect()}
    pdf = jobs.precision_rows(spark, folder).toPandas()
    for col in ("total_users", "median_recommendation_watch_ratio"):
        desc = pdf[col].astype(float).describe()
        for stat in ("count", "mean", "std", "min", "25%", "50%", "75%", "max"):
            assert got[(col, stat)][0] == pytest.approx(desc[stat]), (col, stat)
    flags = pdf["watched_any_recommended"].map({True: "true", False: "false"})
    for col, series in (("is_registered", pdf["is_registered"]), ("distribution_tenant", pdf["distribution_tenant"]),
                        ("watched_any_recommended", flags)):
        counts = series.dropna().value_counts()
        top = sorted(counts[counts == counts.max()].index)[0]
        assert got[(col, "unique")][0] == len(counts)
        assert got[(col, "top")][1] == top and got[(col, "freq")][0] == counts.max()
    dates = pd.to_datetime(pdf["base_date"])
    assert got[("base_date", "min")][1] == dates.min().strftime("%Y-%m-%d")
    assert got[("base_date", "max")][1] == dates.max().strftime("%Y-%m-%d")


def test_conversion_csv_export_round_trip(spark, data_root):
    folder = str(data_root / "sf0.01")

    def text(v):
        return None if v is None else (v.isoformat() if hasattr(v, "isoformat") else str(v))

    def key(row):
        return tuple((x is None, x or "") for x in row)

    expected = sorted((tuple(text(v) for v in r) for r in jobs.conversion_rows(spark, folder).collect()), key=key)
    got = sorted((tuple(r) for r in jobs.conversion_csv_export_job(spark, folder).collect()), key=key)
    assert got == expected
    assert all(r[7] is None or len(r[7].split(".")[1]) == 2 for r in got)


def test_dashboard_refresh_headline_equals_both_summaries(spark, data_root):
    folder = str(data_root / "sf0.001")
    [head] = jobs.dashboard_refresh_job(spark, folder).collect()
    [conv] = jobs.conversion_summary_job(spark, folder).collect()
    [prec] = jobs.precision_summary_job(spark, folder).collect()
    assert (head.total_impressions, head.total_clicks) == (conv.total_impressions, conv.total_clicks)
    assert head.avg_conversion_rate == pytest.approx(conv.avg_conversion_rate)
    assert (head.total_users, head.watched_users) == (prec.total_users, prec.watched_users)
    assert head.avg_median_ratio == pytest.approx(prec.avg_median_ratio)
    assert head.percent_watched == pytest.approx(prec.percent_watched)
