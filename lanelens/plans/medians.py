"""True medians of any range of days, from saved daily data.

A median of daily medians is not the median of all values.  Shares and rates
are rounded to two places, so a day has few different ones however many users
there are: how often each occurs is small, exact, and adds up over days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanelens.operators.filters import PRESETS


def daily_values(rows: DataFrame, measure: str, value: str) -> DataFrame:
    """``measure, base_date, distribution_tenant, value, times``: how often each value of column ``value`` occurs on a day.

    Rows without a value are counted too, as their day is one of the data.
    """
    return (rows.groupBy("base_date", "distribution_tenant", F.col(value).cast("double").alias("value"))
            .agg(F.count(F.lit(1)).alias("times"))
            .select(F.lit(measure).alias("measure"), "base_date", "distribution_tenant", "value", "times"))


def preset_medians(values: DataFrame) -> DataFrame:
    """Per measure, date preset and tenant: value_count and median_value, the lower middle one of an even number.

    'Last N Days' ends with the measure's latest day.  Groups without a value have no row.
    """
    last = values.groupBy("measure").agg(F.max("base_date").alias("last_day"))
    presets = F.array(*[F.struct(F.lit(name).alias("preset"), F.lit(days).cast("int").alias("days")) for name, days in PRESETS.items()])
    of_presets = (values.where("value is not null").join(F.broadcast(last), "measure")  # a row for each measure
                  .withColumn("chosen", F.explode(presets))
                  .where("chosen.days is null or base_date > date_sub(last_day, chosen.days)"))
    group = ["measure", "preset", "distribution_tenant"]
    counts = of_presets.groupBy("measure", F.col("chosen.preset").alias("preset"), "distribution_tenant", "value").agg(F.sum("times").alias("times"))
    in_group = Window.partitionBy(*group)  # as many rows as there are different values
    up_to = F.sum("times").over(in_group.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = counts.withColumns({"up_to": up_to, "value_count": F.sum("times").over(in_group)})
    middle = F.ceil(F.col("value_count") / 2)
    return (placed.where((F.col("up_to") >= middle) & (F.col("up_to") - F.col("times") < middle))
            .select(*group, F.col("value_count").cast("long").alias("value_count"), F.col("value").alias("median_value")))
