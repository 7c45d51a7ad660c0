"""The dated notes store: analysts' notes kept as Parquet partitioned by ``note_date``.

Submissions are validated in bulk and appended; a note is looked up by day
(a single partition) and the days that have notes are listed newest first.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lanelens import schemas

DEFAULT_CATEGORY = "General"


@dataclass(frozen=True)
class AppendReport:
    """Outcome of one append: submissions seen, rejected as invalid, and rows newly stored."""

    submitted: int
    rejected: int
    appended: int


def valid_submission():
    """A submission is kept when its content is neither null nor '' and its day is known."""
    content = F.col("content")
    return content.isNotNull() & (content != F.lit("")) & F.col("note_date").isNotNull()


def prepare_notes(submissions: DataFrame, now: dt.datetime) -> DataFrame:
    """Valid submissions with defaults filled: submission time ``now`` and category 'General' when missing."""
    return submissions.where(valid_submission()).select(
        F.col("id").cast("long").alias("id"),
        F.col("note_date").cast("date").alias("note_date"),
        # From text, so the wall-clock value does not depend on any time zone.
        F.coalesce(F.col("timestamp"), F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")).alias("timestamp"),
        F.col("content"),
        F.coalesce(F.col("category"), F.lit(DEFAULT_CATEGORY)).alias("category"),
    )


def read_notes(spark: SparkSession, store: str) -> DataFrame | None:
    """The notes store at ``store`` with its declared schema, or None when it does not exist yet."""
    try:
        return spark.read.schema(schemas.NOTES).parquet(store).select(*schemas.NOTES.names)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def append_notes(spark: SparkSession, submissions: DataFrame, store: str, now: dt.datetime) -> AppendReport:
    """Validate submissions and append the accepted ones whose id is not stored yet.

    Re-running the same submissions (for example after a stop part way) adds
    nothing twice: ids already in the store are skipped with an anti-join on
    the store's id column.
    """
    seen = Observation()
    observed = submissions.observe(seen, F.count(F.lit(1)).alias("submitted"),
                                   F.count_if(~valid_submission()).alias("rejected"))
    accepted = prepare_notes(observed, now).dropDuplicates(["id"])
    existing = read_notes(spark, store)
    if existing is not None:
        accepted = accepted.join(existing.select("id"), "id", "left_anti")
    added = Observation()
    accepted = accepted.observe(added, F.count(F.lit(1)).alias("appended"))
    accepted.write.mode("append").partitionBy("note_date").parquet(store)
    metrics, appended = seen.get, added.get
    return AppendReport(int(metrics.get("submitted", 0)), int(metrics.get("rejected", 0)),
                        int(appended.get("appended", 0)))


def notes_on(notes: DataFrame, day: dt.date) -> DataFrame:
    """Notes of one day, newest first, with the time to the minute (seconds cut, not rounded)."""
    return (notes.where(F.col("note_date") == F.lit(day))
            .select("id", F.date_format("timestamp", "yyyy-MM-dd HH:mm").alias("timestamp_str"),
                    "content", "category", "timestamp")
            .orderBy(F.col("timestamp").desc())
            .drop("timestamp"))


def note_days(notes: DataFrame) -> DataFrame:
    """Distinct days that have notes, newest first."""
    return notes.select("note_date").where(F.col("note_date").isNotNull()).distinct() \
        .orderBy(F.col("note_date").desc())
