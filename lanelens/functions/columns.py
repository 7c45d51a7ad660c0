"""Small helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value) -> Column:
    """A column given by name, or the column itself."""
    return F.col(value) if isinstance(value, str) else value
