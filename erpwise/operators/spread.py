"""Tasks that stay small however many rows a table has."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

#: About so many rows meet in one task, where several joins and sums may hold them in memory at once.
ROWS_PER_TASK = 200_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` partitioned by ``keys``, with as many partitions as ``rows`` rows call for.

    Adaptive execution merges partitions up to a size in compressed bytes.  Rows of ids and amounts are so much
    larger in memory that a task would then hold gigabytes.  A given number of partitions is left as it is.  Tables
    of a few tasks' rows are still merged.
    """
    if rows <= 4 * ROWS_PER_TASK:
        return df.repartition(*keys)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, ceil(rows / ROWS_PER_TASK)), *keys)
