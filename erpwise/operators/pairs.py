"""Pairs of items that belong to one group, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpwise.operators.spread import spread


def pairs_within(rows: DataFrame, group: str, item: str, block: int = 500, total: int = 0) -> DataFrame:
    """``group``, ``a`` and ``b`` for any two items a < b of a group; ``rows`` holds each item once per group.

    The items of a group are dealt into blocks of about ``block``, and each pair of blocks is a unit of work of its own.
    A very large group is thus spread over many tasks, while an ordinary one is a single block.  ``total`` is about
    the number of ``rows``, if they may be many.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block).alias("_blocks"))
    dealt = (
        rows.join(sizes, group)
        .withColumn("_own", F.pmod(F.xxhash64(item), "_blocks"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)))
    )
    first = dealt.select(group, F.col("_own").alias("_x"), F.col("_other").alias("_y"), F.col(item).alias("a"))
    second = dealt.select(group, F.col("_other").alias("_x"), F.col("_own").alias("_y"), F.col(item).alias("b"))
    unit = [group, "_x", "_y"]
    # Without the explicit shuffle the rows would stay partitioned by group alone.
    return spread(first, total, *unit).join(spread(second, total, *unit), unit).filter("a < b").select(group, "a", "b")
