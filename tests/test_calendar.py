"""Gap filling of bucket series: every label between each series' first and last one."""

from __future__ import annotations

import datetime as dt

from lanelens.functions.calendar import month_end, week_end
from lanelens.operators.calendar import fill_calendar

D = dt.date


def test_days_weeks_and_months_per_series(spark):
    df = spark.createDataFrame([("a", D(2024, 12, 30), 1.0), ("a", D(2025, 1, 2), 2.0), ("b", D(2025, 3, 1), 3.0)],
                               "k string, d date, v double")
    days = sorted(tuple(r) for r in fill_calendar(df, "d", "day", by=["k"]).collect())
    assert days == [("a", D(2024, 12, 30), 1.0), ("a", D(2024, 12, 31), None), ("a", D(2025, 1, 1), None),
                    ("a", D(2025, 1, 2), 2.0), ("b", D(2025, 3, 1), 3.0)]
    months = spark.createDataFrame([(D(2024, 11, 30), 1.0), (D(2025, 2, 28), 2.0)], "m date, v double")
    got = sorted(tuple(r) for r in fill_calendar(months, "m", "month").collect())
    assert got == [(D(2024, 11, 30), 1.0), (D(2024, 12, 31), None), (D(2025, 1, 31), None), (D(2025, 2, 28), 2.0)]


def test_week_and_month_labels(spark):
    df = spark.createDataFrame([(D(2024, 1, d),) for d in (1, 2, 7, 8, 31)], "d date")
    rows = df.select("d", week_end("d").alias("w"), month_end("d").alias("m")).collect()
    assert [(r.d.day, r.w, r.m) for r in rows] == [
        (1, D(2024, 1, 1), D(2024, 1, 31)), (2, D(2024, 1, 8), D(2024, 1, 31)), (7, D(2024, 1, 8), D(2024, 1, 31)),
        (8, D(2024, 1, 8), D(2024, 1, 31)), (31, D(2024, 2, 5), D(2024, 1, 31))]


def test_empty_input_stays_empty(spark):
    df = spark.createDataFrame([], "d date, v double")
    assert fill_calendar(df, "d", "week").count() == 0
