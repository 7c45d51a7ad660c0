"""The command-line runner runs a job on a table folder."""

from __future__ import annotations

from lanelens.__main__ import job_names, main


def test_job_names_cover_the_summaries():
    names = job_names()
    assert {"lane_conversion_exact", "recommendation_precision", "conversion_summary"} <= set(names)


def test_runs_a_job_and_writes_its_result(spark, data_root, scratch):
    out = f"{scratch}/result"
    main(["conversion_summary", str(data_root / "sf0.001"), "--output", out, "--shuffle-partitions", "4"])
    [row] = spark.read.parquet(out).collect()
    assert row.total_impressions > 0
