"""Loading a precision CSV whose values other tools have changed (all rows made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from lanelens import jobs

LINES = [
    "distribution_tenant,base_date,is_registered,watched_any_recommended,total_users,median_recommendation_watch_ratio,comment",
    "late,2025-03-09,yes,true,7,0.25,as exported",
    "zone,2025-03-04T00:00:00Z,yes,TRUE,8,0.5,a day with time and zone",
    'offset,2025-03-05 23:30:00.000+02:00,no,False,"9",1,the day as written',
    "no day,n/a,yes,true,5,0.1,",
    "no such day,2025-02-30,yes,true,5,0.1,",
    "words,2025-03-06,yes,maybe,n/a,unknown,",
    ',2025-03-07,,,,,"all\nempty"',
    '"",2025-03-08, no ,true,12.0,NaN,',
]


def test_every_kind_of_damage_is_repaired(spark, tmp_path):
    (tmp_path / "touched.csv").write_text("\n".join(LINES) + "\n")
    got = [tuple(r) for r in jobs.precision_csv_rows(spark, str(tmp_path)).collect()]
    day = lambda n: dt.date(2025, 3, n)
    assert got[:6] == [
        (day(4), "yes", True, 8, 0.5, "zone"),
        (day(5), "no", False, 9, 1.0, "offset"),
        (day(6), "yes", None, 0, 0.0, "words"),
        (day(7), None, None, 0, 0.0, None),
        (day(8), " no ", True, 12, 0.0, ""),
        (day(9), "yes", True, 7, 0.25, "late"),
    ]
    assert sorted(got[6:], key=lambda r: r[-1]) == [(None, "yes", True, 5, 0.1, "no day"), (None, "yes", True, 5, 0.1, "no such day")]


def test_a_missing_column_is_named(spark, tmp_path):
    (tmp_path / "other.csv").write_text("base_date,total_users\n2025-01-01,1\n")
    with pytest.raises(ValueError, match="is_registered"):
        jobs.precision_csv_rows(spark, str(tmp_path))
