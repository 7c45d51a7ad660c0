"""Totals of the conversion summary for every filter selection, looked up instead of computed.

A selection fixes any of four columns to one value each.  The sums of every
selection are saved by month, and a morning run replaces those of the months
whose days it changed.  What covers all days is added up from the months.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelens import schemas
from lanelens.functions.calendar import month_end
from lanelens.operators.filters import NULL_CHOICE, between_dates
from lanelens.plans import maintenance
from lanelens.sources.events import EventTables
from lanelens.sources.summary import read_summary, record_run, recorded_runs, save_summary

SELECTABLE = ["lane_type", "is_registered", "device_platform", "distribution_tenant"]
SUMS = schemas.StructType().add("summary_rows", "long").add("total_impressions", "long").add("total_clicks", "long") \
    .add("rate_sum", "decimal(28,2)").add("rates", "long")
SELECTION_SUMS = schemas.StructType([*(f for f in schemas.LANE_CONVERSION.fields if f.name in SELECTABLE), *SUMS.fields]).add("month_end", "date")
JOB = "selections"


def selection_sums(summary: DataFrame) -> DataFrame:
    """The sums of every selection and month that has summary rows; a column that isn't fixed is null, a missing value 'None'."""
    rows = summary.select(*[F.coalesce(c, F.lit(NULL_CHOICE)).alias(c) for c in SELECTABLE], month_end("base_date").alias("month_end"),
                          "distinct_user_impressions", "distinct_user_clicks", "conversion_rate_pct")
    fixed = [[*chosen, "month_end"] for n in range(len(SELECTABLE) + 1) for chosen in combinations(SELECTABLE, n)]
    sums = rows.groupingSets([[F.col(c) for c in columns] for columns in fixed], *SELECTABLE, "month_end").agg(
        F.count(F.lit(1)).alias("summary_rows"), F.sum("distinct_user_impressions").alias("total_impressions"),
        F.sum("distinct_user_clicks").alias("total_clicks"), F.sum("conversion_rate_pct").alias("rate_sum"), F.count("conversion_rate_pct").alias("rates"))
    return schemas.conform(sums, SELECTION_SUMS)


def selection_totals(sums: DataFrame) -> DataFrame:
    """Per selection and month, and per selection over all days (month_end null): rows, totals, weighted and mean rate."""
    all_days = sums.groupBy(*SELECTABLE).agg(*[F.sum(c).alias(c) for c in SUMS.names]).withColumn("month_end", F.lit(None).cast("date"))
    rate = F.col("total_clicks") * F.lit(100.0) / F.col("total_impressions")
    return sums.unionByName(all_days).select(
        *SELECTABLE, "month_end", "summary_rows", "total_impressions", "total_clicks",
        F.when(F.col("total_impressions") > 0, rate).alias("conversion_rate"),
        F.when(F.col("rates") > 0, F.col("rate_sum").cast("double") / F.col("rates")).alias("mean_rate"))


def daily_selection_run(spark: SparkSession, tables: EventTables, summary_path: str, sums_path: str, rollups_path: str,
                        as_of: dt.date) -> list[dt.date] | None:
    """The morning run of the conversion summary, and of what the dashboard shows of it.

    Returns the months computed, None for all of them: so it is at the first
    run, and when an earlier one stopped between the summary and its totals.
    """
    def last(path: str, job: str) -> list[dt.date]:
        return recorded_runs(spark, path, job)[-1:]

    in_step = last(summary_path, "daily_conversion") == last(sums_path, JOB) != []
    days = maintenance.daily_conversion_run(spark, tables, summary_path, as_of)
    if in_step and not days:
        return []
    summary = read_summary(spark, summary_path, schemas.LANE_CONVERSION)
    months = sorted({d.replace(day=1) for d in days}) if in_step else None
    changed = summary
    if months is not None:
        changed = between_dates(summary, months[0]).where(F.trunc("base_date", "month").isin(*months))
    save_summary(selection_sums(changed), sums_path, "month_end")
    maintenance.save_rollups(maintenance.conversion_rollups(summary), rollups_path)
    record_run(spark, sums_path, last(summary_path, "daily_conversion")[0], JOB)
    return months
