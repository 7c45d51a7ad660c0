"""CSV export of a summary table: header line, RFC 4180 quoting, nulls as empty fields.

Files are written in parallel, one per partition, each with its own header;
nothing is funnelled through a single task.  Dates are written as
yyyy-MM-dd, decimals in plain notation (12.50), booleans as true/false.
Leading and trailing blanks are preserved (a platform value 'TV ' stays
distinct from 'TV').
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# What a quoted empty field reads as, before it becomes empty text: no export holds this character.
EMPTY_TEXT = "\x00"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV files with a header line below ``path``."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV files written by :func:`write_csv` with every column as text.

    An empty field is null, a quoted empty one is empty text.

    Quoted fields may span lines, so each file is parsed whole (``multiLine``);
    the export's files are one per write task, which keeps the read parallel.
    """
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    text = spark.read.options(**CSV_OPTIONS).options(multiLine="true", emptyValue=EMPTY_TEXT).schema(schema).csv(path)
    return text.select(*[F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)).alias(c) for c in columns])


def typed_summary(text: DataFrame, schema: StructType, zero_fill: tuple[str, ...] = ()) -> DataFrame:
    """Summary rows typed from text columns: values that do not parse become null.

    Columns named in ``zero_fill`` get 0 instead of null (the precision tab
    treats a missing median or user count as 0).  Uses ``try_cast``, so a bad
    value never fails the job.
    """
    cols = []
    for f in schema.fields:
        value = F.col(f.name).try_cast(f.dataType)
        if f.name in zero_fill:
            value = F.coalesce(value, F.lit(0).cast(f.dataType))
        cols.append(value.alias(f.name))
    return text.select(*cols)


def read_csv_summary(spark: SparkSession, path: str, schema: StructType, zero_fill: tuple[str, ...] = ()
                     ) -> DataFrame:
    """Read an exported summary back with its declared types (see :func:`typed_summary`)."""
    return typed_summary(read_csv_text(spark, path, schema.names), schema, zero_fill)
