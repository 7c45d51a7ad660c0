"""Precision summaries loaded from CSV files that other tools have touched.

Spreadsheets and scripts rewrite dates, empty fields and truth values.  Each
column has a rule of its own for what it makes of such a value, so a load never
fails and never drops a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from lanelens import schemas
from lanelens.sources.csv_export import CSV_OPTIONS, EMPTY_TEXT

# A day, and after it perhaps a time of day and a zone.
_WRITTEN_DAY = r"^\s*(\d{4}-\d{2}-\d{2})(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?\s*(?:Z|UTC|[+-]\d{2}(?::?\d{2})?)?)?\s*$"


def day_as_written(text: Column) -> Column:
    """The day that the text names, whatever its time and zone; null if there is none."""
    return F.regexp_extract(text, _WRITTEN_DAY, 1).try_cast("date")


def number_or_zero(text: Column, kind: DataType) -> Column:
    """The number in the text, without its fraction if ``kind`` has none; 0 if it is empty, unreadable or not finite."""
    number = text.try_cast("double")
    finite = F.when(F.abs(number) < float("inf"), number)
    return F.coalesce(F.when(finite.isNotNull(), text.try_cast(kind)), finite.try_cast(kind), F.lit(0).cast(kind))


def truth(text: Column) -> Column:
    """Whether the text says true or false, in any case; null if neither."""
    return F.lower(F.trim(text)).try_cast("boolean")


def load_precision_csv(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the CSV files at ``path`` with the precision summary's columns and types, found by their header.

    One row for each row of the files; text columns stay as they are.
    """
    found = spark.read.options(**CSV_OPTIONS).options(multiLine="true", emptyValue=EMPTY_TEXT).csv(path)
    schemas.require_columns(found, schemas.PRECISION_METRICS.names, path)
    rules = {"date": day_as_written, "boolean": truth, "string": lambda text: F.when(text == EMPTY_TEXT, "").otherwise(text)}
    return found.select(*[rules.get(f.dataType.simpleString(), lambda text, kind=f.dataType: number_or_zero(text, kind))(F.col(f.name)).alias(f.name)
                          for f in schemas.PRECISION_METRICS.fields])
