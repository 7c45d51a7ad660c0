"""Folders in the shared store, wherever it is: Spark's own file system classes reach every store that Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself; nothing happens if it is gone already."""
    store, found = _located(spark, path)
    store.delete(found, True)
