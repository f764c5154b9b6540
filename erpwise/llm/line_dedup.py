"""Removal of boilerplate lines: lines that a site repeats on a large share of its pages.

For each host, the pages that contain a line are divided by all pages of the host.  Lines above a
ratio are dropped wherever they stand on that host; the same line stays on hosts where it is rare.
Copies of a page say nothing about boilerplate and do not count.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpwise.llm.storage import read_table, stored

_LENGTH = 0xFFF
_PASSAGE_END = r"[\n.;!?。！？，、]|d\x20"
_SPACE = " \t\n\v\f\r"


def _keys(text: Column) -> Column:
    """A 64-bit key for each line of ``text``, without the white space around it; 0 for blank lines."""

    def key(line: Column) -> Column:
        bare = F.trim(line, F.lit(_SPACE))
        return F.when(bare == "", F.lit(0)).otherwise(F.xxhash64(bare))

    return F.transform(F.split(text, "\n"), key)


def _passages(text: Column) -> Column:
    """A key for each short passage of ``text``, with the passage's length in the lowest 12 bits.

    Passages end where the text itself says so, at line ends, sentence ends and words in "d", so an edit
    changes the passage that it stands in and no other.
    """

    def key(passage: Column) -> Column:
        length = F.least(F.char_length(passage), F.lit(_LENGTH)).cast("long")
        return F.xxhash64(passage).bitwiseAND(F.lit(~_LENGTH)).bitwiseOR(length)

    return F.transform(F.split(text, _PASSAGE_END), key)


def _length(passages: Column) -> Column:
    return F.aggregate(passages, F.lit(0).cast("long"), lambda n, x: n + x.bitwiseAND(F.lit(_LENGTH)))


def _frequent(pages: DataFrame, keys: str, totals: DataFrame, ratio: float, least: int) -> DataFrame:
    """Per ``host``, those of the pages' distinct ``keys`` on more than ``ratio`` of ``totals`` and at least ``least`` pages."""
    return (
        pages.select("host", F.explode(keys).alias("key"))
        .groupBy("host", "key")
        .agg(F.count(F.lit(1)).alias("with_key"))
        .filter(F.col("with_key") >= least)
        .alias("k")
        .join(totals.alias("t"), F.col("k.host").eqNullSafe(F.col("t.host")))
        .filter(F.col("with_key") > F.col("pages") * ratio)
        .groupBy("k.host")
        .agg(F.collect_list("key").alias(keys))
    )


def boilerplate_lines(pages: DataFrame, max_ratio: float, min_pages: int, least_own: float = 0.2) -> DataFrame:
    """Per ``host``, the keys of lines on more than ``max_ratio`` of its pages, as the array ``boilerplate``.

    ``pages`` has host and text.  A page counts a line once, and equal texts are one page.  Near copies
    would make boilerplate of the text that they share, so only pages with text of their own count: at least
    ``least_own`` of their characters stand in passages that few other pages have.  If those are less
    than half of the host's pages, the ratio is taken of that half, so a smaller group of copies
    does not pass for boilerplate either.  The array stays short: it holds at most twice the mean number of
    lines per page divided by ``max_ratio``.
    """
    text = F.col("text")
    once = stored(
        pages.select(
            "host",
            F.xxhash64("text").alias("hash"),
            F.array_remove(F.array_distinct(_keys(text)), F.lit(0).cast("long")).alias("lines"),
            F.array_distinct(_passages(text)).alias("passages"),
        ).dropDuplicates(["host", "hash"])
    )
    totals = once.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    shared = _frequent(once, "passages", totals, max_ratio / 3, 2).select(F.col("host").alias("_host"), F.col("passages").alias("shared"))
    none = F.array().cast("array<bigint>")
    own = F.array_except("passages", F.coalesce("shared", none))
    marked = stored(
        once.join(shared, F.col("host").eqNullSafe(F.col("_host")), "left").select(
            "host", "lines", (_length(own) >= _length(F.col("passages")) * least_own).alias("own")
        )
    )
    counted = marked.groupBy("host").agg(F.greatest(F.count_if("own"), F.count(F.lit(1)) / 2).alias("pages"))
    return _frequent(marked.filter("own"), "lines", counted, max_ratio, min_pages).withColumnRenamed("lines", "boilerplate")


def drop_boilerplate_lines(
    documents: DataFrame, host: str = "source", max_ratio: float = 0.1, min_pages: int = 5
) -> DataFrame:
    """``documents`` without the boilerplate lines in ``text``, and with ``lines_dropped``.

    A line is boilerplate on a host if more than ``max_ratio`` of the host's pages, and at least
    ``min_pages``, contain it; without the second bound, every line of a host with few pages would be.
    Rows without a host form a host of their own.  Null and empty texts stay as they are, blank lines
    are never dropped, exact and near copies do not count as pages each, and an empty table stays empty.  A document
    that loses all its lines keeps its row with an empty text.  ``n_chars`` is set to the new length
    if there is such a column; an input column named lines_dropped is replaced.
    """
    found = stored(boilerplate_lines(documents.select(F.col(host).alias("host"), "text"), max_ratio, min_pages))
    joined = documents.select(F.struct("*").alias("row")).join(
        found, F.col("row")[host].eqNullSafe(F.col("host")), "left"
    )
    lines, keys = F.split("row.text", "\n"), _keys(F.col("row.text"))
    marked = joined.withColumn(
        "kept",
        F.when(
            F.col("boilerplate").isNotNull(),
            F.filter(F.arrays_zip(lines.alias("line"), keys.alias("key")), lambda x: ~F.array_contains("boilerplate", x["key"])),
        ),
    )
    text = F.when(F.col("kept").isNull(), F.col("row.text")).otherwise(F.array_join("kept.line", "\n"))
    dropped = F.when(F.col("kept").isNull(), F.lit(0)).otherwise(F.size(lines) - F.size("kept"))
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return marked.select(
        *(new.get(c, F.col("row")[c]).alias(c) for c in documents.columns if c != "lines_dropped"),
        dropped.alias("lines_dropped"),
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table without lines that its sources repeat."""
    return drop_boilerplate_lines(read_table(spark, folder, "documents"))
