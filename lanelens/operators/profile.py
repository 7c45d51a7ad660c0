"""Column profile of a summary table, in the shape of a long (column, statistic, value) table.

Statistics follow the usual describe-all layout: every column has ``count``
(non-null values); text columns add ``unique``, ``top`` (most frequent value,
ties to the smallest in byte order) and ``freq``; numeric columns add
``mean``, ``std`` (sample), ``min``, ``25%``, ``50%``, ``75%`` and ``max``
(quantiles interpolate linearly at position q*(n-1)); date columns add ``min``
and ``max`` as yyyy-MM-dd text.

Two distributed passes: one global aggregate for counts and numeric
statistics, and one value count per text column (bounded by the column's
vocabulary) for unique/top/freq.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def _row(column: str, stat: str, num: Column | None = None, text: Column | None = None) -> Column:
    return F.struct(F.lit(column).alias("column_name"), F.lit(stat).alias("stat"),
                    (num if num is not None else F.lit(None)).cast("double").alias("num_value"),
                    (text if text is not None else F.lit(None)).cast("string").alias("text_value"))


def profile(df: DataFrame, text_columns: Sequence[str], numeric_columns: Sequence[str],
            date_columns: Sequence[str]) -> DataFrame:
    """Long-form profile with columns column_name, stat, num_value, text_value."""
    aggs: list[Column] = []
    for c in [*date_columns, *text_columns, *numeric_columns]:
        aggs.append(F.count(c).alias(f"{c}__count"))
    for c in date_columns:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    for c in numeric_columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__std"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"),
                 F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"{c}__q")]
    wide = df.agg(*aggs)

    rows: list[Column] = []
    for c in [*date_columns, *text_columns, *numeric_columns]:
        rows.append(_row(c, "count", num=F.col(f"{c}__count")))
    for c in date_columns:
        rows.append(_row(c, "min", text=F.date_format(f"{c}__min", "yyyy-MM-dd")))
        rows.append(_row(c, "max", text=F.date_format(f"{c}__max", "yyyy-MM-dd")))
    for c in numeric_columns:
        q = F.col(f"{c}__q")
        for stat, value in (("mean", F.col(f"{c}__mean")), ("std", F.col(f"{c}__std")),
                            ("min", F.col(f"{c}__min")), ("25%", q.getItem(0)), ("50%", q.getItem(1)),
                            ("75%", q.getItem(2)), ("max", F.col(f"{c}__max"))):
            rows.append(_row(c, stat, num=value))
    numeric_part = wide.select(F.inline(F.array(*rows)))

    if not text_columns:
        return numeric_part
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in text_columns])
    counts = (df.select(F.inline(pairs)).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    # One empty entry per text column, so that a column without values still gets its (null) statistics.
    placeholders = df.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("value"),
                 F.lit(0).cast("long").alias("n"))
        for c in text_columns])))
    per_column = counts.unionByName(placeholders).groupBy("column_name").agg(
        F.count("value").alias("unique"),
        F.min_by("value", F.struct(F.col("value").isNull().alias("missing"), (-F.col("n")).alias("neg_n"),
                                   F.col("value"))).alias("top"),
        F.max(F.when(F.col("value").isNotNull(), F.col("n"))).alias("freq"))

    def stat(name: str, num: Column | None = None, text: Column | None = None) -> Column:
        return F.struct(F.col("column_name"), F.lit(name).alias("stat"),
                        (num if num is not None else F.lit(None)).cast("double").alias("num_value"),
                        (text if text is not None else F.lit(None)).cast("string").alias("text_value"))

    unique = F.when(F.col("unique") > 0, F.col("unique"))
    text_part = per_column.select(F.inline(F.array(stat("unique", num=unique), stat("top", text=F.col("top")),
                                                   stat("freq", num=F.col("freq")))))
    return numeric_part.unionByName(text_part)
