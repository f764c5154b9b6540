"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, keys: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``keys`` up to and including this one.

    Rows are ordered by ``order``, whose first column is a time.  Each day is summed by itself, and starts from the total
    of the days before it.  No task therefore holds more than one day of a group, however large the group is.
    """
    day: Column = F.to_date(order[0])
    days = df.groupBy(*keys, day.alias("_day")).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    starts = days.select(*keys, "_day", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*keys, "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = df.withColumn("_day", day).join(starts, [*keys, "_day"])
    return rows.withColumn(name, F.col("_start") + F.sum(value).over(within)).drop("_day", "_start")
