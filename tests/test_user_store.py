"""Event stores by user: loads, plans of the summary jobs over them, and their results (events made up for the first test)."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from lanelens import jobs, schemas
from lanelens.plans.conversion import ConversionOptions, lane_conversion
from lanelens.plans.precision import PrecisionOptions, recommendation_precision
from lanelens.session import settings_for
from lanelens.sources import user_store
from lanelens.sources.events import EventPaths, EventTables
from tests.builders import day, lane_views
from tests.oracle import assert_same_rows

BUCKETS = 4


def test_overlapping_loads_store_each_event_once(spark, scratch):
    events = lane_views(spark, [{"user": "JNAA1"}, {"user": None}, {"user": "shared", "day": day(2), "assets": None}])
    store = f"{scratch}/store"
    for part in (events.where("user_id is null"), events.union(events), events):
        user_store.add_events(spark, part, store, schemas.LANE_VIEWS, BUCKETS)
    stored = user_store.open_store(spark, store, schemas.LANE_VIEWS, BUCKETS)
    assert sorted(stored.collect(), key=lambda r: r.event_id) == sorted(events.collect(), key=lambda r: r.event_id)


def _raw_events_that_move(df) -> list[str]:
    """Scans of a store below an exchange with no aggregate between them."""
    found, above = [], []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(re.match(r"[\s:+\-|*()\d]*", line)[0])
        above = [(d, name) for d, name in above if d < depth]
        if "Scan parquet" in line:
            nearest = next((name for _, name in reversed(above) if re.match("Exchange|HashAggregate", name)), "")
            found += [line] if nearest.startswith("Exchange") else []
        above.append((depth, line[depth:]))
    return found


def test_summaries_read_the_stores_without_moving_raw_events(spark, data_root, scratch):
    folder = str(data_root / "sf0.001")
    tables = EventTables.read(spark, EventPaths.in_folder(folder))
    for name in user_store.STORED:
        user_store.add_events(spark, getattr(tables, name), f"{scratch}/{name}", schemas.EVENT_SCHEMAS[name], BUCKETS)
    views, selects, playbacks, watched = user_store.open_stores(spark, scratch, BUCKETS).values()
    with settings_for(spark, user_store.WITHOUT_REGROUPING | {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        conversion = lane_conversion(views, selects, playbacks, ConversionOptions(as_of=jobs.DEFAULT_AS_OF))
        precision = recommendation_precision(views, watched, PrecisionOptions(as_of=jobs.DEFAULT_AS_OF))
        assert _raw_events_that_move(conversion) == _raw_events_that_move(precision) == []
        rows = conversion.collect(), precision.collect()
    assert _raw_events_that_move(tables.lane_views.repartition(3, "user_id")) != []
    assert_same_rows(rows[0], jobs.conversion_rows(spark, folder).collect(), "conversion")
    assert_same_rows(rows[1], jobs.precision_rows(spark, folder).collect(), "precision")
    # The user with the most events has them in every bucket.
    hot = views.groupBy("user_id").count().orderBy(F.desc("count")).first().user_id
    assert views.where(F.col("user_id") == hot).select("_metadata.file_name").distinct().count() == BUCKETS
