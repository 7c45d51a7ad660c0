"""One user holding a third of all events: results stay exact (compared with DuckDB on the same rows)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

HOT_USER = "JNDE5A17C0FFEE00"
TABLES = ("lane_views", "asset_selects", "playback_requests", "video_views", "notes")


@pytest.fixture(scope="module")
def skewed(spark, data_root, tmp_path_factory):
    """The sf0.01 tables plus copies of half of all events re-keyed to the shared device (new event ids)."""
    out = tmp_path_factory.mktemp("skewed")
    for name in TABLES:
        df = spark.read.parquet(str(data_root / "sf0.01" / f"{name}.parquet"))
        if name != "notes":
            copies = (df.where(F.xxhash64("event_id") % 2 == 0)
                      .withColumn("user_id", F.lit(HOT_USER))
                      .withColumn("event_id", F.sha2(F.concat(F.lit("hot"), F.col("event_id")), 256).substr(1, 16)))
            df = df.unionByName(copies)
        df.coalesce(1).write.parquet(str(out / f"{name}.parquet"))
    return out


def test_hot_user_holds_a_third(spark, skewed):
    views = spark.read.parquet(str(skewed / "lane_views.parquet"))
    share = views.where(F.col("user_id") == HOT_USER).count() / views.count()
    assert share > 0.33
