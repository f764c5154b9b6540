"""Mixing of sources to target weights by dependent rounding of copy probabilities.

A source that is to give 1.3 times its words takes every document once and a further copy with
probability 0.3.  Rounding these probabilities one by one would miss the target by chance, so they are
rounded in pairs (the pivotal method): two documents exchange words of probability, in a random
direction that keeps each one's expectation, until one of them has probability 0 or 1.  The other one
goes on to the next pair.  Words are conserved in every exchange, so a source misses its target by at
most the one document that is left over at the end.

The pairs form a reduction tree: small groups of documents settle all but one of their members, the
ones left over meet in groups of the next level, and so on up to one per source.  Everything is built
from DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erpwise.llm.storage import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
GROUP = 64
_ITEM = "struct<doc_id: {id}, size: bigint, times: bigint, part: double>"
_SETTLED = "array<struct<doc_id: {id}, size: bigint, extra: int>>"


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Give the distinct values of ``source``, in code point order with null last, these weights in turn."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*map(F.lit, weights))[F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))]
    return sources.select("source").distinct().select("source", turn.alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame | None, share: float, most: float) -> DataFrame:
    """Words that each source is to give: source, documents, source_size, target.

    All targets add up to ``share`` times all words and follow the weights, but none exceeds ``most``
    times its source's words; what is cut off goes to the others by weight, again and again.  Sorted by
    limit per weight, the sources at their limit come first, which gives the final level directly.
    The windows hold one row per source.
    """
    totals = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("documents"), F.sum("size").alias("source_size"))
    weights = (cycled_weights(totals) if weights is None else weights).select(F.col("source").alias("_of"), "weight")
    known = totals.join(weights, F.col("source").eqNullSafe(F.col("_of")), "left").fillna(0.0, ["weight"])
    limit, every = F.col("source_size") * F.lit(most), Window.partitionBy()
    order = Window.orderBy(F.expr("_limit / weight").asc_nulls_last(), F.col("source"))
    before = F.coalesce(F.sum("_limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.try_divide(F.sum("source_size").over(every) * F.lit(share) - before, rest)
    free = F.when(F.col("_limit") > F.col("_level") * F.col("weight"), F.struct("_rank", "_level"))
    return (
        known.withColumn("weight", F.nullif("weight", F.lit(0.0)))
        .withColumn("_limit", limit)
        .withColumns({"_level": level, "_rank": F.row_number().over(order)})
        .withColumn("_common", F.min(free).over(every)["_level"])
        .withColumn("target", F.coalesce(F.least("_limit", F.coalesce("_common", F.lit(float("inf"))) * F.col("weight")), F.lit(0.0)))
        .select("source", "documents", "source_size", "target")
    )


def _uniform(*columns: Column) -> Column:
    """A number in [0, 1) that is the same in every run."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _exchange(state: Column, other: Column, kind: dict[str, str], seed: int) -> Column:
    """Let the held document exchange words of probability with ``other`` until one of them is settled."""
    held = state["held"]
    a, b = held["part"], other["part"]
    words_a, words_b = held["size"] * held["times"], other["size"] * other["times"]
    up, down = F.least((1 - a) * words_a, b * words_b), F.least(a * words_a, (1 - b) * words_b)
    gains = _uniform(held["doc_id"], held["size"], other["doc_id"], other["size"], F.lit(seed)) * (up + down) < down
    held_settles = F.when(gains, (1 - a) * words_a <= b * words_b).otherwise(a * words_a <= (1 - b) * words_b)
    moved = F.when(gains, up).otherwise(-down)

    def item(x: Column, part: Column) -> Column:
        part = F.greatest(F.least(part, F.lit(1.0)), F.lit(0.0))
        return F.struct(x["doc_id"], x["size"], x["times"], part).cast(_ITEM.format(**kind))

    done = F.when(held_settles, F.struct(held["doc_id"], held["size"])).otherwise(F.struct(other["doc_id"], other["size"]))
    settled = F.array(F.struct(done["doc_id"], done["size"], (gains == held_settles).cast("int"))).cast(_SETTLED.format(**kind))
    left = F.when(held_settles, item(other, b - moved / words_b)).otherwise(item(held, a + moved / words_a))
    return F.when(held.isNull(), F.struct(other.alias("held"), state["settled"].alias("settled"))).otherwise(
        F.struct(left.alias("held"), F.concat(state["settled"], settled).alias("settled"))
    )


def round_dependently(items: DataFrame, most_items: int, seed: int = 0) -> DataFrame:
    """Round ``part`` to 0 or 1 within each source, keeping the source's expected words.

    ``items`` has source, doc_id, size, times (equal documents), part and group; groups count from 0
    and hold about ``GROUP`` documents of one source.  ``most_items`` is the number of groups of the
    largest source.  Returns source, doc_id, size, extra.
    """
    kind = {"id": items.schema["doc_id"].dataType.simpleString()}
    start = F.struct(F.lit(None).cast(_ITEM.format(**kind)).alias("held"), F.array().cast(_SETTLED.format(**kind)).alias("settled"))
    item = F.struct("doc_id", "size", "times", "part")
    level, settled, groups = items.select("source", "group", item.alias("item")), [], most_items
    while True:
        members = F.array_sort(F.collect_list("item"))
        level = stored(
            level.groupBy("source", "group")
            .agg(F.aggregate(members, start, lambda s, x: _exchange(s, x, kind, seed)).alias("s"))
            .select("source", "group", "s.held", "s.settled")
        )
        settled.append(level.select("source", F.inline("settled")))
        if groups <= 1:
            break
        groups = -(-groups // GROUP)
        level = level.select("source", F.floor(F.col("group") / GROUP).alias("group"), F.col("held").alias("item"))
    last = (_uniform(F.col("held.doc_id"), F.lit(seed)) < F.col("held.part")).cast("int")
    settled.append(level.select("source", "held.doc_id", "held.size", last.alias("extra")))
    return reduce(DataFrame.unionAll, settled)


def _with_size(documents: DataFrame) -> DataFrame:
    return documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    )


def mixing_plan(
    sizes: DataFrame, weights: DataFrame | None = None, share: float = 1.5, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """How often the mix takes each document of ``sizes`` (doc_id, source, size in words).

    ``weights`` has source and weight (see ``cycled_weights`` for the default); a source without a
    weight is not taken.  Returns one row for each distinct row of ``sizes``: doc_id, source, size,
    source_size, target and copies, from 0 to ``most`` rounded up.  Repeated rows get the same copies.
    Documents without words are taken as often as the whole part of their source's share says.
    """
    targets = stored(source_targets(sizes, weights, share, most)).withColumnRenamed("source", "_of")
    largest = targets.agg(F.max("documents")).first()[0] or 0
    share_of = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    every = stored(
        sizes.groupBy("doc_id", "source", "size")
        .agg(F.count(F.lit(1)).alias("times"))
        .join(targets, F.col("source").eqNullSafe(F.col("_of")))
        .withColumn("whole", F.floor(share_of).cast("int"))
        .withColumn("part", share_of - F.col("whole"))
        .withColumn("group", F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("documents") / GROUP)))
        .drop("_of", "documents")
    )
    extra = round_dependently(every.filter("part > 0 and size > 0"), -(-largest // GROUP), seed)
    same = [F.col(f"e.{c}").eqNullSafe(F.col(f"x.{c}")) for c in ("doc_id", "source", "size")]
    return (
        every.alias("e")
        .join(extra.alias("x"), same, "left")
        .select("e.doc_id", "e.source", "e.size", "source_size", "target", (F.col("whole") + F.coalesce("extra", F.lit(0))).alias("copies"))
    )


def mix_documents(documents: DataFrame, **options: object) -> DataFrame:
    """Rows of ``documents`` (doc_id, source, text and any others), each as often as ``mixing_plan`` says.

    Null texts have no words, rows without a source form a source of their own, an empty table stays
    empty.  ``options`` are those of ``mixing_plan``.
    """
    plan = stored(mixing_plan(stored(_with_size(documents)), **options).filter("copies > 0")).alias("p")
    rows = documents.select(F.struct("*").alias("row"), F.struct(*(_with_size(documents).columns[:2])).alias("key"))
    size = F.coalesce(F.regexp_count("row.text", F.lit(WORD)), F.lit(0))
    same = [F.col("key.doc_id").eqNullSafe(F.col("p.doc_id")), F.col("key.source").eqNullSafe(F.col("p.source")), size == F.col("p.size")]
    # The plan has a row for every document, so it is never broadcast.
    return rows.join(plan.hint("merge"), same).select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each row of ``documents`` the mix takes, beside its source's size and target."""
    sizes = stored(_with_size(read_table(spark, folder, "documents")))
    plan = mixing_plan(sizes)
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"p.{c}")) for c in ("doc_id", "source", "size")]
    return (
        sizes.alias("d")
        .join(plan.alias("p"), same)
        .select("d.doc_id", "d.source", "d.size", "source_size", "target", (F.col("d.size") * F.col("copies")).alias("taken"))
    )
