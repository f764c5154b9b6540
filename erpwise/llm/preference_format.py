"""Formatting of preference data: a shared prompt with a chosen and a rejected completion.

The two conversations of a pair usually begin with the same turns.  Their longest common prefix of turns is
rendered once as the prompt; what follows becomes the completions, each with the spans that a model
learns from.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "<|{role}|>\n{text}<|end|>\n"


def _render(turns: Column, learnt_role: str, template: str) -> Column:
    """The turns' text, and as ``learn`` the spans (start, end) of what ``learnt_role`` says in it."""
    head, tail = template.split("{text}")
    before, after = head.split("{role}")
    after_mark = tail[len(tail.rstrip()) :]
    start = F.struct(F.lit("").alias("text"), F.array().cast("array<struct<start: int, end: int>>").alias("learn"))

    def add(state: Column, turn: Column) -> Column:
        opening = F.concat(state["text"], F.lit(before), turn["role"], F.lit(after))
        text = F.concat(opening, turn["text"], F.lit(tail))
        span = F.array(F.struct(F.char_length(opening), F.char_length(text) - len(after_mark)))
        learn = F.when(turn["role"] == learnt_role, F.concat(state["learn"], span.cast("array<struct<start: int, end: int>>"))).otherwise(state["learn"])
        return F.struct(text.alias("text"), learn.alias("learn"))

    return F.aggregate(turns, start, add)


def format_preferences(turns: DataFrame, learnt_role: str = "assistant", template: str = TURN) -> DataFrame:
    """One row per pair of conversations: pair_id, prompt, chosen, rejected, chosen_learn, rejected_learn, shared_turns.

    ``turns`` has pair_id, chosen (true or false), turn (its place), role and text; more columns are
    ignored.  The completions' spans (start, end), in code points from the start of the completion, cover
    what ``learnt_role`` says and the mark that ends it; everything else, and the whole prompt, is masked.
    Null roles and texts count as empty.  Turns without a place come last; turns with the same place
    are sorted by role and text, and exact repeats of a turn count once.  If a side is missing or all of
    it is shared, its completion is empty.  An empty table gives no rows.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("last"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )

    def side(chosen: bool) -> Column:
        return F.array_sort(F.array_distinct(F.collect_list(F.when(F.col("chosen") == chosen, turn))))

    def said(x: Column) -> Column:
        return F.struct(x["role"], x["text"])

    both = turns.groupBy("pair_id").agg(side(True).alias("a"), side(False).alias("b"))
    shorter = F.least(F.size("a"), F.size("b"))
    places = F.when(shorter > 0, F.sequence(F.lit(0), shorter - 1)).otherwise(F.array().cast("array<int>"))
    differs = F.filter(places, lambda i: said(F.get("a", i)) != said(F.get("b", i)))
    split = both.withColumn("shared", F.coalesce(F.array_min(differs), shorter))
    rest = {x: F.slice(x, F.col("shared") + 1, F.greatest(F.size(x) - F.col("shared"), F.lit(0))) for x in "ab"}
    done = split.select(
        "pair_id",
        "shared",
        _render(F.slice("a", F.lit(1), F.col("shared")), learnt_role, template).alias("prompt"),
        _render(rest["a"], learnt_role, template).alias("chosen"),
        _render(rest["b"], learnt_role, template).alias("rejected"),
    )
    return done.select(
        "pair_id",
        "prompt.text",
        "chosen.text",
        "rejected.text",
        "chosen.learn",
        "rejected.learn",
        "shared",
    ).toDF("pair_id", "prompt", "chosen", "rejected", "chosen_learn", "rejected_learn", "shared_turns")
