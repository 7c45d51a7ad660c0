"""Physical plans of the event-scale jobs: one scan per source, pushed filters, no pair-producing joins."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from lanelens import jobs

HEAVY = {
    "lane_conversion_exact": ["lane_views", "asset_selects", "playback_requests"],
    "lane_conversion_script": ["lane_views", "asset_selects", "playback_requests"],
    "impression_click_attribution": ["lane_views", "asset_selects", "playback_requests"],
    "user_recommendation_share": ["lane_views", "video_views"],
    "lane_mapping_audit": ["lane_views", "asset_selects", "playback_requests"],
    "click_latency": ["lane_views", "asset_selects", "playback_requests"],
    "lane_reach_weekly": ["lane_views"],
}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(HEAVY))
def test_plan_shape(spark, data_root, name):
    folder = str(data_root / "sf0.01")
    if name == "lane_conversion_exact":
        df = jobs.conversion_rows(spark, folder)
    else:
        df = getattr(jobs, f"{name}_job")(spark, folder)
    plan = _plan(df)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "Python" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    locations = re.findall(r"Location: InMemoryFileIndex \[([^\]]+)\]", plan)
    for table in HEAVY[name]:
        scans = [loc for loc in locations if loc.rstrip("/").endswith(f"/{table}.parquet")]
        assert len(scans) == 1, (table, len(scans))
    if name != "lane_mapping_audit":
        pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
        assert pushed and all("base_date" in p for p in pushed), pushed


def test_tile_clicks_shuffle_each_title_list_once_and_whole(spark, data_root):
    plan = _plan(jobs.tile_position_clicks_job(spark, str(data_root / "sf0.01")))
    shuffled = re.findall(r"Arguments: hashpartitioning\(user_id[^\n]*", plan)
    assert len(shuffled) == 1 and "asset_id" not in shuffled[0], shuffled
