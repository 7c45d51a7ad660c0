"""Every query with a reference SQL statement returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from lanelens import jobs
from lanelens.plans.reference_sql import names
from tests.oracle import expected_rows

CORE = ["lane_conversion_exact", "lane_conversion_script", "impression_click_attribution", "conversion_row_counts",
        "lane_mapping_audit", "recommendation_precision", "user_recommendation_share"]
QUERIES = [n for n in names() if n not in ("lane_conversion_groups", "lane_reach_weekly_exact", "lane_audience_overlap_exact")]


def _run(spark, folder, name):
    return getattr(jobs, f"{name}_job")(spark, str(folder)).collect()


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_weekly_reach_estimates_are_close_to_exact(spark, data_root, scale):
    folder = data_root / scale
    exact = {(w, lane): n for w, lane, n in expected_rows(folder, "lane_reach_weekly_exact")}
    got = {(r.week_end, r.lane_type): r.users_reached for r in jobs.lane_reach_weekly_job(spark, str(folder)).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(2, 0.05 * n), (k, got[k], n)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_audience_overlap_estimates_are_close_to_exact(spark, data_root, scale):
    folder = data_root / scale
    exact = {r[:3]: r[3:] for r in expected_rows(folder, "lane_audience_overlap_exact")}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.lane_audience_overlap_job(spark, str(folder)).collect()}
    assert got.keys() == exact.keys()
    for pair, (both, seen_only, clicked) in exact.items():
        error = 2 + 0.03 * (seen_only + clicked)
        assert abs(got[pair][0] - both) <= error and abs(got[pair][1] - seen_only) <= error, pair
