"""Event stores organised by user: what one user did on one day lies together.

Both summary jobs first reduce each user's events of a day, and then match days
of impressions with days of clicks or views.  In a store that is bucketed by
user and day the first step needs no shuffle: raw events never move, only the
reduced follow-ups do.  The day is part of the bucket so that a user with very
many events, such as a shared device, spreads over the buckets with its days;
so do events without a user.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanelens import schemas

KEYS = ("user_id", "base_date")

#: Lets joins keep a store's buckets although they match by more than user and day.
WITHOUT_REGROUPING = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def _columns(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


@contextmanager
def _in_catalogue(spark: SparkSession, store: str, schema: StructType, buckets: int) -> Iterator[str]:
    """A name for the table at ``store``: only of named tables does Spark know the buckets.  The files outlive the name."""
    name = f"user_store_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} ({_columns(schema)}) USING parquet "
              f"CLUSTERED BY ({', '.join(KEYS)}) SORTED BY (base_date) INTO {buckets} BUCKETS LOCATION '{store}'")
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE {name}")


def open_store(spark: SparkSession, store: str, schema: StructType, buckets: int) -> DataFrame:
    """The events stored at ``store``, known to Spark as bucketed by user and day."""
    with _in_catalogue(spark, store, schema, buckets) as name:
        return spark.table(name)


def add_events(spark: SparkSession, raw: DataFrame, store: str, schema: StructType, buckets: int) -> None:
    """Add the events of ``raw`` that the store lacks, by their ``event_id``; loads may overlap, repeat or come in any order.

    A load that stopped leaves only whole events; repeating it adds the others.
    """
    new = raw.select(*schema.names).repartition(buckets, *KEYS).dropDuplicates([*KEYS, "event_id"])
    with _in_catalogue(spark, store, schema, buckets) as name:
        known = spark.table(name).select(*[F.col(c).alias(f"known_{c}") for c in (*KEYS, "event_id")])
        same = [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in (*KEYS, "event_id")]
        missing = new.join(known, reduce(lambda a, b: a & b, same), "left_anti")
        missing.repartition(buckets, *KEYS).write.insertInto(name)


def user_activity(lane_views: DataFrame, asset_selects: DataFrame, playback_requests: DataFrame, video_views: DataFrame) -> DataFrame:
    """Per known user: impressions, clicks, views, active_days, first_day, last_day and watched_seconds.

    Events are counted per user and day first, which a store's buckets already hold together.
    """
    def counted(df: DataFrame, kind: str) -> DataFrame:
        return df.where("user_id is not null").select(
            *KEYS, *[F.lit(int(kind == k)).alias(k) for k in ("impressions", "clicks", "views")],
            (F.col("watched_seconds") if kind == "views" else F.lit(0).cast("long")).alias("watched_seconds"))

    sums = [F.sum(c).cast("long").alias(c) for c in ("impressions", "clicks", "views", "watched_seconds")]
    per_day = reduce(DataFrame.unionByName, (
        counted(df, kind).groupBy(*KEYS).agg(*sums) for df, kind in
        ((lane_views, "impressions"), (asset_selects, "clicks"), (playback_requests, "clicks"), (video_views, "views"))))
    days = per_day.groupBy(*KEYS).agg(*sums)
    return days.groupBy("user_id").agg(
        *sums[:3], F.count("base_date").alias("active_days"), F.min("base_date").alias("first_day"),
        F.max("base_date").alias("last_day"), F.coalesce(sums[3], F.lit(0)).alias("watched_seconds"))


STORED = ("lane_views", "asset_selects", "playback_requests", "video_views")


def open_stores(spark: SparkSession, root: str, buckets: int) -> dict[str, DataFrame]:
    """The stores of all event tables below ``root``, by table name."""
    return {name: open_store(spark, f"{root}/{name}", schemas.EVENT_SCHEMAS[name], buckets) for name in STORED}
