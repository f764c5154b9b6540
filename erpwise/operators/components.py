"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda df: df.checkpoint()) -> DataFrame:
    """``id`` and ``component``, the smallest id it is connected to, for every id in ``edges`` (a, b).

    Alternates two steps until nothing changes, a number of times that grows with the logarithm of the
    graph's size: every node links its larger neighbours to the smallest one it knows, then its smaller
    neighbours.  Nodes keep only minima, so a node with very many edges costs no more than its edges.
    ``keep`` writes each step's links to shared storage.
    """

    def links(df: DataFrame, a: str, b: str) -> DataFrame:
        return df.select(F.col(a).alias("a"), F.col(b).alias("b"))

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = keep(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, after = None, state(now)
    while before != after:
        least = now.unionAll(links(now, "b", "a")).groupBy("a").agg(F.min("b").alias("m"))
        least = least.select(F.col("a").alias("b"), F.least("a", "m").alias("m"))
        larger = links(now.join(least, "b"), "a", "m").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = links(larger.join(least, "a"), "b", "m").filter("a != b")
        now = keep(smaller.unionAll(links(least, "a", "m")).distinct())
        before, after = after, state(now)
    roots = now.select("b").distinct()
    return links(now, "a", "b").unionAll(links(roots, "b", "b")).toDF("id", "component")
