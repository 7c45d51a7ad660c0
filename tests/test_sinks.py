"""Saved summaries, partition upserts, resumable backfill, CSV export and the notes store."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re
from decimal import Decimal

from lanelens import jobs, schemas
from lanelens.plans import maintenance
from lanelens.sources import notes as notes_store
from lanelens.sources.csv_export import read_csv_summary, read_csv_text, typed_summary, write_csv
from lanelens.sources.events import EventPaths, EventTables
from lanelens.sources.summary import last_run, read_summary, replace_days, save_summary
from tests.oracle import assert_same_rows

D = dt.date


def _summary(spark, rows):
    return spark.createDataFrame([(d, lane, "yes", "tv", "t", 1, 1, Decimal("100.00")) for d, lane in rows],
                                 schemas.LANE_CONVERSION)


def test_replace_days_keeps_outside_and_empties_stale_days(spark, scratch):
    path = f"{scratch}/summary"
    save_summary(_summary(spark, [(D(2024, 1, d), "old") for d in (1, 2, 3, 4, 5)]), path)
    new = _summary(spark, [(D(2024, 1, 2), "new"), (D(2024, 1, 4), "new")])
    for _ in range(2):
        replace_days(spark, new, path, schemas.LANE_CONVERSION, D(2024, 1, 2), D(2024, 1, 4))
        got = sorted((r.base_date.day, r.lane_type) for r in read_summary(spark, path, schemas.LANE_CONVERSION).collect())
        assert got == [(1, "old"), (2, "new"), (4, "new"), (5, "old")]


def test_upsert_records_the_last_completed_run(spark, data_root, scratch):
    folder = str(data_root / "sf0.001")
    tables = EventTables.read(spark, EventPaths.in_folder(folder))
    path = f"{scratch}/summary"
    for as_of in (D(2026, 1, 1), jobs.DEFAULT_AS_OF):
        maintenance.upsert_precision(spark, tables, path, as_of)
    assert last_run(spark, path).first().as_of == jobs.DEFAULT_AS_OF
    assert read_summary(spark, path, schemas.PRECISION_METRICS).columns == schemas.PRECISION_METRICS.names


def test_reload_prunes_to_range(spark, scratch):
    path = f"{scratch}/summary"
    save_summary(_summary(spark, [(D(2024, 1, d), "x") for d in range(1, 11)]), path)
    df = read_summary(spark, path, schemas.LANE_CONVERSION, D(2024, 1, 3), D(2024, 1, 5))
    assert sorted(r.base_date.day for r in df.collect()) == [3, 4, 5]
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    partition_filters = re.findall(r"PartitionFilters: \[([^\]]*)\]", out.getvalue())
    assert partition_filters and "2024-01-03" in partition_filters[0] and "2024-01-05" in partition_filters[0]
    assert df.dtypes == [(f.name, f.dataType.simpleString()) for f in schemas.LANE_CONVERSION.fields]


def test_backfill_resumes_after_a_stop(spark, data_root, scratch):
    folder = str(data_root / "sf0.001")
    tables = EventTables.read(spark, EventPaths.in_folder(folder))
    summary, ledger = f"{scratch}/summary", f"{scratch}/ledger"
    first, last = maintenance.conversion_window(jobs.DEFAULT_AS_OF)
    all_ranges = maintenance.day_ranges(first, last, 60)
    stopped = maintenance.backfill_conversion(spark, tables, summary, ledger, jobs.DEFAULT_AS_OF, batch_days=60,
                                              max_batches=2)
    assert stopped.computed == all_ranges[:2]
    # Resumed with another batch size: only the days not yet recorded are computed.
    resumed = maintenance.backfill_conversion(spark, tables, summary, ledger, jobs.DEFAULT_AS_OF, batch_days=100)
    assert resumed.skipped_days == 120 and resumed.computed[0][0] == all_ranges[2][0]
    assert resumed.computed[-1][1] == last
    again = maintenance.backfill_conversion(spark, tables, summary, ledger, jobs.DEFAULT_AS_OF, batch_days=60)
    assert again.computed == []
    assert_same_rows(read_summary(spark, summary, schemas.LANE_CONVERSION).collect(),
                     jobs.conversion_rows(spark, folder).collect(), "backfill")


def test_pending_ranges_skip_finished_days():
    first, last = D(2025, 1, 1), D(2025, 1, 10)
    finished = {D(2025, 1, 3), D(2025, 1, 4), D(2025, 1, 9)}
    assert maintenance.pending_ranges(first, last, finished, 3) == [
        (D(2025, 1, 1), D(2025, 1, 2)), (D(2025, 1, 5), D(2025, 1, 7)), (D(2025, 1, 8), D(2025, 1, 8)),
        (D(2025, 1, 10), D(2025, 1, 10))]


def test_csv_round_trip_keeps_text(spark, scratch):
    # Made-up values chosen to exercise quoting and blanks.
    rows = [(D(2025, 1, 1), "herolane", "yes", 'tv, "quoted"', "stream_ä", 3, 1, Decimal("33.33")),
            (D(2025, 1, 2), "grid", "no", "TV ", None, 0, 0, None),
            (D(2025, 1, 3), "grid", "no", "two\nlines", "stream_de", 8, 1, Decimal("12.50"))]
    df = spark.createDataFrame(rows, schemas.LANE_CONVERSION)
    write_csv(df, f"{scratch}/csv")
    back = sorted(read_csv_text(spark, f"{scratch}/csv", schemas.LANE_CONVERSION.names).collect(),
                  key=lambda r: r.base_date)
    assert [tuple(r) for r in back] == [
        ("2025-01-01", "herolane", "yes", 'tv, "quoted"', "stream_ä", "3", "1", "33.33"),
        ("2025-01-02", "grid", "no", "TV ", None, "0", "0", None),
        ("2025-01-03", "grid", "no", "two\nlines", "stream_de", "8", "1", "12.50")]


def test_csv_summary_reads_back_typed(spark, scratch):
    rows = [(D(2025, 1, 1), "yes", True, 3, 0.125, "stream_de"), (D(2025, 1, 2), "no", None, 0, None, None)]
    df = spark.createDataFrame(rows, schemas.PRECISION_METRICS)
    write_csv(df, f"{scratch}/csv")
    back = read_csv_summary(spark, f"{scratch}/csv", schemas.PRECISION_METRICS,
                            zero_fill=("median_recommendation_watch_ratio", "total_users"))
    assert back.dtypes == df.dtypes
    assert sorted(back.collect(), key=lambda r: r.base_date) == [
        (D(2025, 1, 1), "yes", True, 3, 0.125, "stream_de"), (D(2025, 1, 2), "no", None, 0, 0.0, None)]
    bad = typed_summary(spark.createDataFrame([("2025-13-01", "x", "maybe", "many", "NaNx", "t")],
                                              ", ".join(f"{c} string" for c in schemas.PRECISION_METRICS.names)),
                        schemas.PRECISION_METRICS, zero_fill=("total_users",))
    assert bad.collect() == [(None, "x", None, 0, None, "t")]


def test_precision_csv_text_parses_back(spark, data_root):
    folder = str(data_root / "sf0.01")
    exported = {tuple(r[i] for i in (0, 1, 2, 5)): r for r in jobs.precision_csv_export_job(spark, folder).collect()}
    for r in jobs.precision_rows(spark, folder).collect():
        text = exported[(r.base_date.isoformat(), r.is_registered, str(r.watched_any_recommended).lower(),
                         r.distribution_tenant)]
        assert int(text.total_users) == r.total_users
        assert float(text.median_recommendation_watch_ratio) == r.median_recommendation_watch_ratio


def _submissions(spark):
    # Made-up note submissions.
    rows = [(1, D(2025, 6, 2), dt.datetime(2025, 6, 2, 9, 15, 59), "  Release 2.1 live  ", None),
            (2, D(2025, 6, 2), dt.datetime(2025, 6, 2, 17, 1, 5), "Tracking-Ausfall 🚨", "issue"),
            (3, D(2025, 6, 2), None, "   ", "Issue"),
            (4, None, dt.datetime(2025, 6, 3, 8, 0, 0), "no day", "General"),
            (5, D(2025, 6, 3), dt.datetime(2025, 6, 3, 8, 0, 0), "", "General"),
            (6, D(2025, 6, 3), dt.datetime(2025, 6, 3, 8, 0, 0), None, "General"),
            (7, D(2025, 6, 4), dt.datetime(2025, 6, 4, 8, 0, 0), "Tracking-Ausfall 🚨", "issue")]
    return spark.createDataFrame(rows, schemas.NOTES)


def test_notes_append_is_idempotent_and_fills_defaults(spark, scratch):
    store = f"{scratch}/notes"
    now = dt.datetime(2026, 2, 8, 12, 0, 0)
    report = notes_store.append_notes(spark, _submissions(spark), store, now)
    assert (report.submitted, report.rejected, report.appended) == (7, 3, 4)
    again = notes_store.append_notes(spark, _submissions(spark), store, now)
    assert again.appended == 0
    stored = {r.id: r for r in notes_store.read_notes(spark, store).collect()}
    assert sorted(stored) == [1, 2, 3, 7]
    assert stored[1].category == "General" and stored[1].content == "  Release 2.1 live  "
    assert stored[3].timestamp == now and stored[2].category == "issue"


def test_notes_of_a_day_newest_first_and_days_listed(spark, scratch):
    store = f"{scratch}/notes"
    notes_store.append_notes(spark, _submissions(spark), store, dt.datetime(2026, 2, 8, 12, 0, 0))
    notes = notes_store.read_notes(spark, store)
    on_day = notes_store.notes_on(notes, D(2025, 6, 2)).collect()
    assert [(r.id, r.timestamp_str) for r in on_day] == [(3, "2026-02-08 12:00"), (2, "2025-06-02 17:01"),
                                                          (1, "2025-06-02 09:15")]
    assert [r.note_date for r in notes_store.note_days(notes).collect()] == [D(2025, 6, 4), D(2025, 6, 2)]
