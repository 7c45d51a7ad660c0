"""Loading an event store in overlapping parts (events made up for the test)."""

from __future__ import annotations

from lanelens import schemas
from lanelens.sources.event_store import add_events, completeness
from lanelens.sources.summary import read_summary
from tests.builders import day, lane_views


def test_overlapping_loads_store_each_event_once(spark, scratch):
    events = lane_views(spark, [{"user": "JNAA1"}, {"user": None}, {"user": "JNAA2", "day": day(2), "assets": None}])
    store = f"{scratch}/store"
    raw = events.union(events.where("user_id = 'JNAA1'"))
    for part in (events.where("user_id is null"), raw, raw):
        add_events(spark, part, store, schemas.LANE_VIEWS)
    stored = read_summary(spark, store, schemas.LANE_VIEWS)
    assert sorted(stored.collect(), key=lambda r: r.event_id) == sorted(events.collect(), key=lambda r: r.event_id)
    report = {r.base_date: tuple(r)[1:] for r in completeness(raw, stored).collect()}
    assert report == {day(0): (2, 1, 1, day(0)), day(1): (0, 0, 0, None), day(2): (1, 0, 1, day(2))}


def test_an_empty_table_gives_no_days(spark, scratch):
    none = lane_views(spark, [])
    add_events(spark, none, f"{scratch}/store", schemas.LANE_VIEWS)
    stored = read_summary(spark, f"{scratch}/store", schemas.LANE_VIEWS)
    assert completeness(none, stored).collect() == []
