"""Spark session settings and the shared working folder of the jobs.

Jobs that save tables (summaries, exports, the notes store, streaming state)
write below the folder the cluster names in ``spark.checkpoint.dir``; that
folder is shared by all executors, so a lost executor never takes saved work
with it.  Only a session that runs in one process may do without that setting;
it gets a fresh folder of its own.
"""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings for the event-scale jobs.  Adaptive execution sizes shuffle
# partitions from the actual data (coalescing small ones, splitting skewed join
# partitions), so the static partition count only has to be large enough for
# the biggest stage.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int = 2000, app_name: str = "lanelens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the job settings; ``master`` and ``shuffle_partitions`` for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(CLUSTER_SETTINGS)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared working folder: the session's checkpoint folder, set up from ``spark.checkpoint.dir``.

    A session in one process (master ``local``) that names no checkpoint folder
    gets a fresh local one.  On a cluster each machine would see a folder of its
    own there, so the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="lanelens-")
        log.warning("spark.checkpoint.dir is not set; using local folder %s", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the working folder for one run of job ``name``."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def settings_for(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for what is planned and run inside the block."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


# Tasks that write many small folders spend their time on creating files: small data is split over all cores too.
SMALL_FOLDERS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
