"""Null, empty text and the text 'None' stay apart in filters and exports; the shared folder is required on a cluster."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from lanelens import session
from lanelens.operators.filters import in_values
from lanelens.plans import maintenance
from lanelens.sources.csv_export import read_csv_text, write_csv

VALUES = [(1, None), (2, ""), (3, "None"), (4, "tv")]


def test_none_choice_takes_nulls_and_the_text_none(spark):
    df = spark.createDataFrame(VALUES, "i int, v string")
    assert sorted(r.i for r in in_values(df, "v", ["None", "tv"]).collect()) == [1, 3, 4]
    assert [r.i for r in in_values(df, "v", [""]).collect()] == [2]


def test_csv_keeps_null_and_empty_text_apart(spark, scratch):
    write_csv(spark.createDataFrame(VALUES, "i int, v string"), f"{scratch}/csv")
    assert sorted((int(r.i), r.v) for r in read_csv_text(spark, f"{scratch}/csv", ["i", "v"]).collect()) == VALUES


def test_a_cluster_session_needs_a_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None, getConf=lambda: {})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.work_root(SimpleNamespace(sparkContext=context, conf={}))


def test_rollups_are_saved_in_long_form(spark, scratch):
    rows = spark.createDataFrame([("tv", 2, "x"), (None, None, None)], "device_platform string, n int, t string")
    got = maintenance._long_form("r", rows, ("device_platform",)).collect()
    assert {tuple(r) for r in got} == {("r", "tv", "n", 2.0, None), ("r", "tv", "t", None, "x"),
                                       ("r", "", "n", None, None), ("r", "", "t", None, None)}
