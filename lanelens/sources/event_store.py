"""Event stores: each raw event table by day, with every event once.

Raw tables hold events in arrival order, some of them delivered twice and
some days late.  A load adds what the store does not have yet to the days it
belongs to, so loads may overlap, repeat or come in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanelens.session import SMALL_FOLDERS, settings_for
from lanelens.sources.summary import try_read_summary


def add_events(spark: SparkSession, raw: DataFrame, store: str, schema: StructType) -> None:
    """Add the events of ``raw`` that the store at ``store`` lacks, by their ``event_id``.

    Only the stored days that ``raw`` has events of are read.  An interrupted
    load leaves nothing behind that readers see; repeating it adds each event once.
    """
    new = raw.select(*schema.names).dropDuplicates(["base_date", "event_id"])
    stored = try_read_summary(spark, store, schema)
    if stored is not None:
        days = [r.base_date for r in raw.select("base_date").distinct().collect()]  # bounded by the calendar
        known = stored.where(F.col("base_date").isin(*days)).select("base_date", "event_id")
        new = new.join(known, ["base_date", "event_id"], "left_anti").select(*schema.names)
    # A day goes to as many tasks as its size asks for.
    with settings_for(spark, SMALL_FOLDERS):
        new.hint("rebalance", "base_date").write.mode("append").partitionBy("base_date").parquet(store)


def completeness(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Per day from the first to the last one of ``raw``: what the store holds of it.

    Columns: base_date, events, repeats (deliveries of ``raw`` beyond the
    first), users (distinct, known), last_received.  A day without events has
    zeros and a null, so outages of the tracking show.
    """
    delivered = raw.groupBy("base_date").agg(F.count(F.lit(1)).alias("delivered"))
    per_day = stored.groupBy("base_date").agg(
        F.count("event_id").alias("events"), F.count_distinct("user_id").alias("users"),
        F.max(F.to_date("received_at")).alias("last_received"))
    bounds = delivered.agg(F.min("base_date").alias("first"), F.max("base_date").alias("last")).where("first is not null")
    days = bounds.select(F.explode(F.sequence("first", "last")).alias("base_date"))
    found = days.join(delivered, "base_date", "left").join(per_day, "base_date", "left")
    events, users = (F.coalesce(c, F.lit(0)).cast("long") for c in ("events", "users"))
    return found.select("base_date", events.alias("events"),
                        (F.coalesce("delivered", F.lit(0)) - events).cast("long").alias("repeats"),
                        users.alias("users"), "last_received")
