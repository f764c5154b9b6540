"""Joins on keys that very many rows may share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_counted(rows: DataFrame, facts: DataFrame, key: str, count: str, most: int = 300_000) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which has each ``key`` once and in ``count`` how many rows hold it.

    The facts of the most frequent keys, ``most`` at the most, go to where the rows are.  Only rows of rarer keys are
    shuffled, so no task gets all rows of a frequent key.  ``facts`` should be a stored table, as it is read several times.
    """
    size = F.floor(F.log2(F.greatest(count, F.lit(1)))).cast("int")
    keys = {r["size"]: r["count"] for r in facts.groupBy(size.alias("size")).count().collect()}
    least, taken = max(keys, default=0) + 1, 0
    while least > 0 and taken + keys.get(least - 1, 0) <= most:
        least -= 1
        taken += keys.get(least, 0)
    frequent = facts.filter(size >= least)
    found = rows.join(F.broadcast(frequent), key)
    if least == 0:
        return found
    rest = rows.join(F.broadcast(frequent.select(key)), key, "left_anti").join(facts.filter(size < least), key)
    return found.unionByName(rest)
