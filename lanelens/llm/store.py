"""Intermediate tables in the shared folder: they cut lineage and outlive a lost executor."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelens.session import new_work_path
from lanelens.sources.files import remove_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the shared working folder, and read back."""
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def saved_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` written and read back like :func:`saved`, for steps that end with tables of their own; then it is deleted."""
    path = new_work_path(df.sparkSession, name)
    try:
        df.write.parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        remove_folder(df.sparkSession, path)


def keeping_columns(docs: DataFrame, needed: tuple[str, ...], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``step`` returns, with exactly the columns of ``docs``.

    ``step`` sees the ``needed`` columns under their names and the others under
    reserved ones, so whatever it adds, no column of the input is lost to it.
    """
    inside = [c if c in needed else f"__given_{i}" for i, c in enumerate(docs.columns)]
    done = step(docs.select(*[F.col(f"`{c}`").alias(name) for c, name in zip(docs.columns, inside, strict=True)]))
    return done.select(*[F.col(f"`{name}`").alias(c) for c, name in zip(docs.columns, inside, strict=True)])
