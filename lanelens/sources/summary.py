"""The saved summary tables: Parquet datasets partitioned by ``base_date``.

A summary is computed once and saved; the dashboard's roll-ups read it back
restricted to a day range, which prunes whole day partitions at the scan.
Daily maintenance replaces exactly the day partitions a run covers
(dynamic partition overwrite), so a rerun or a restart after a stop yields
the same table and days outside the run's window are left as they are.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanelens.operators.filters import between_dates
from lanelens.session import settings_for

PARTITION = "base_date"
RUNS = StructType().add("job", "string").add("as_of", "date").add("completed_at", "timestamp")


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's configured shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def save_summary(df: DataFrame, path: str, partition: str = PARTITION, create: bool = False) -> None:
    """Write ``df`` partitioned by day.

    By default only the day partitions ``df`` holds rows for are replaced
    (dynamic partition overwrite); other days of an existing table stay.
    With ``create`` the table must not exist yet and is written directly,
    without the staging step that partition replacement needs.

    Rows are first hash-partitioned by day so that each day is written by one
    task as one file; otherwise every task would write a small file into every
    day folder.  A summary holds at most a few thousand rows per day, so one
    task per day is ample.  The partition count is given explicitly (the
    session's shuffle partition count) so that adaptive execution does not
    merge the tiny day groups into a single task that writes every day folder
    one after the other.
    """
    writer = df.repartition(shuffle_partitions(df.sparkSession), partition).write.partitionBy(partition)
    if create:
        writer.mode("errorifexists").parquet(path)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def _saved_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``.  Its day folders are listed by as many tasks as there are cores, not by one for each folder."""
    with settings_for(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(spark.sparkContext.defaultParallelism)}):
        return spark.read.schema(schema).parquet(path)


def read_summary(spark: SparkSession, path: str, schema: StructType, start: dt.date | None = None,
                 end: dt.date | None = None, partition: str = PARTITION) -> DataFrame:
    """Read a saved summary with its declared schema, keeping days ``start..end`` (None: open end).

    The day test is on the partition column, so only partitions in range are listed and read.
    """
    df = _saved_rows(spark, path, schema)
    return between_dates(df, start, end, partition).select(*schema.names)


def try_read_summary(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The saved summary at ``path``, or None when nothing has been saved there yet."""
    try:
        return _saved_rows(spark, path, schema).select(*schema.names)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def clear_days(spark: SparkSession, path: str, schema: StructType, days: list[dt.date],
               partition: str = PARTITION) -> None:
    """Empty the given day partitions of a saved summary.

    Uses Spark's static-partition ``INSERT OVERWRITE`` of an empty result
    through a session-scoped external table over ``path``; the table
    definition is dropped afterwards (dropping an external table keeps its data).
    """
    if not days:
        return
    name = f"summary_{uuid.uuid4().hex}"
    data_cols = [f for f in schema.fields if f.name != partition]
    cols_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
    spark.sql(f"CREATE TABLE {name} ({cols_ddl}) USING parquet PARTITIONED BY ({partition}) LOCATION '{path}'")
    try:
        for day in days:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({partition} = DATE'{day.isoformat()}') "
                      f"SELECT {empty} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def replace_days(spark: SparkSession, df: DataFrame, path: str, schema: StructType,
                 first_day: dt.date, last_day: dt.date, partition: str = PARTITION) -> None:
    """Make days ``first_day..last_day`` of the saved summary hold exactly ``df``'s rows for them.

    ``df`` must only hold rows of those days.  Days with rows are replaced by
    a dynamic partition overwrite; days in the range that ``df`` has no rows
    for but the table has are emptied.  Days outside the range are untouched.
    The days written are gathered as a metric of the write itself (at most
    one value per day of the range), so ``df`` is computed once.
    """
    written = Observation()
    observed = df.select(*schema.names).observe(written, F.collect_set(partition).alias("days"))
    save_summary(observed, path, partition)
    days_written = set(written.get.get("days") or [])
    saved = between_dates(_saved_rows(spark, path, schema), first_day, last_day, partition)
    saved_days = [r[0] for r in saved.select(partition).distinct().collect()]
    clear_days(spark, path, schema, sorted(d for d in saved_days if d not in days_written), partition)


def record_run(spark: SparkSession, path: str, as_of: dt.date, job: str) -> None:
    """Append the as_of of a completed run to the table's run log (``_runs`` below the table, hidden from readers)."""
    spark.createDataFrame([(job, as_of)], "job string, as_of date") \
        .withColumn("completed_at", F.current_timestamp()) \
        .write.mode("append").parquet(f"{path.rstrip('/')}/_runs")


def recorded_runs(spark: SparkSession, path: str, job: str) -> list[dt.date]:
    """The as_of days of the job's completed runs, in order; empty before the first one."""
    runs = try_read_summary(spark, f"{path.rstrip('/')}/_runs", RUNS)
    return [] if runs is None else sorted(r.as_of for r in runs.where(F.col("job") == job).select("as_of").distinct().collect())


def last_run(spark: SparkSession, path: str) -> DataFrame:
    """One row with the latest recorded as_of (null if none)."""
    runs = spark.read.schema(RUNS).parquet(f"{path.rstrip('/')}/_runs")
    return runs.agg(F.max_by("as_of", "completed_at").alias("as_of"))
