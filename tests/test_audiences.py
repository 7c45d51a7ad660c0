"""Audience sketches of more users than they hold (events made up for the test)."""

from __future__ import annotations

from pyspark.sql import functions as F

from lanelens.plans.audiences import monthly_overlap


def test_large_audiences_are_estimated_closely(spark):
    users = spark.range(60_000).select(F.date_add(F.lit("2025-06-01").cast("date"), (F.col("id") % 20).cast("int")).alias("base_date"),
                                       F.col("id").cast("string").alias("user"))
    seen = users.groupBy("base_date").agg(F.theta_sketch_agg("user", 12).alias("seen")).select(
        "base_date", F.lit("a").alias("lane_type"), "seen", F.lit(None).cast("binary").alias("clicked"))
    clicked = users.where("cast(user as int) % 3 = 0").groupBy("base_date").agg(F.theta_sketch_agg("user", 12).alias("clicked")).select(
        "base_date", F.lit("b").alias("lane_type"), F.lit(None).cast("binary").alias("seen"), "clicked")
    [row] = monthly_overlap(seen.union(clicked), 12).collect()
    assert (row.seen_lane, row.clicked_lane) == ("a", "b")
    assert abs(row.users_both - 20_000) < 3000 and abs(row.users_seen_only - 40_000) < 3000
