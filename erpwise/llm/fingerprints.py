"""Document fingerprints that tell which passages differ between two versions.

A fingerprint is an invertible Bloom lookup table: every passage's digest is added to three cells, and a
cell keeps the XOR of its digests.  The difference of two tables cancels what the versions share.  A
cell left with one digest gives it away, as a digest carries check bits that the XOR of several doesn't fit; taking
that digest out of its other cells frees more of them, until all differing digests are recovered.

To compare two versions of any length, their digests are dealt by a hash into many small tables of a fixed size, and each
is peeled by itself.  Only a table that gets stuck is tried again with four times as many cells, so the cost grows in
proportion to the text.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erpwise.llm.storage import read_table, stored

#: Cells in a third of a table, a power of two.
THIRD = 8
#: Digests of one version that share a small table, on average.
SHARED_TABLE = 6
_DIGESTS = "array<bigint>"
_MOST_ROUNDS = 16
#: Bits of a digest that choose its cell in each third, and all bits that do.
_PLACE_BITS, _LOW_BITS = 13, 40
#: A passage ends with its sentence or line; a longer one at the first blank or comma after 120 characters, or after 240.
_PASSAGE = (
    r"[^\n]{1,120}?(?:[。！？]|[.!?…](?=\s)|(?=\n)|\z)"
    r"|[^\n]{120,240}?(?=[\s,、])"
    r"|[^\n]{1,240}"
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _signed(low: Column) -> Column:
    """A hash of 40 bits with 23 bits above it that tell it from the XOR of several."""
    return low + F.shiftleft(F.xxhash64(low).bitwiseAND(F.lit((1 << 23) - 1)), _LOW_BITS)


def passage_digests(text: Column) -> Column:
    """The distinct digests of the passages of ``text`` that are not blank.

    Whole paragraphs would be too coarse: in a text of one or two, an edit leaves none as it was.
    """
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_PASSAGE), F.lit(0))
    passages = F.filter(found, lambda x: F.trim(x) != "")
    return F.array_distinct(F.transform(passages, lambda x: _signed(F.xxhash64(x).bitwiseAND(F.lit((1 << _LOW_BITS) - 1)))))


def _cell(digests: Column, start: Column, third: int, mask: Column, place: Column) -> Column:
    """``start`` XOR those of ``digests`` that belong into a cell."""

    def add(x: Column, d: Column) -> Column:
        return F.when(F.shiftright(d, third * _PLACE_BITS).bitwiseAND(mask) == place, x.bitwiseXOR(d)).otherwise(x)

    return F.aggregate(digests, start, add)


def sketch(digests: Column, mask: Column) -> Column:
    """The table that holds ``digests``: three arrays of cells, ``mask`` + 1 each."""
    places, empty = F.sequence(F.lit(0).cast("long"), mask), F.lit(0).cast("long")

    def third(k: int) -> Column:
        return F.transform(places, lambda place: _cell(digests, empty, k, mask, place))

    return F.array(*map(third, range(3)))


def _minus(a: Column, b: Column) -> Column:
    """The difference of two tables."""
    return F.zip_with(a, b, lambda x, y: F.zip_with(x, y, lambda c, d: c.bitwiseXOR(d)))


def _peel(difference: Column, mask: Column) -> Column:
    """The digests in the difference of two tables; null if it is too full."""

    def alone(x: Column) -> Column:
        return (x != 0) & (x == _signed(x.bitwiseAND(F.lit((1 << _LOW_BITS) - 1))))

    def take(state: Column, single: Column) -> Column:
        return F.struct(
            F.when(F.size(single) == 0, state["table"]).otherwise(_minus(state["table"], sketch(single, mask))).alias("table"),
            F.concat(state["found"], single).alias("found"),
            (F.size(single) == 0).alias("done"),
        )

    def step(state: Column, _: Column) -> Column:
        single = F.array_distinct(F.filter(F.flatten(state["table"]), alone))
        return F.when(state["done"], state).otherwise(_let(single, lambda found: take(state, found)))

    start = F.struct(difference.alias("table"), F.array().cast(_DIGESTS).alias("found"), F.lit(False).alias("done"))
    rounds = F.sequence(F.lit(1), F.lit(_MOST_ROUNDS))
    return F.aggregate(rounds, start, step, lambda s: F.when(~F.exists(F.flatten(s["table"]), lambda x: x != 0), s["found"]))


def _differing(a: Column, b: Column) -> Column:
    """Digests in only one of two short arrays; a table that gets stuck is enlarged."""
    masks = F.array(*(F.lit((THIRD << 2 * k) - 1).cast("long") for k in range(6)))

    def attempt(found: Column, mask: Column) -> Column:
        return F.when(found.isNotNull(), found).otherwise(_peel(_minus(sketch(a, mask), sketch(b, mask)), mask))

    # Two digests that share all cells of the largest table count as differing, like all others with them.
    return F.coalesce(F.aggregate(masks, F.lit(None).cast(_DIGESTS), attempt), F.concat(a, b))


def _dealt(versions: Column, parts: Column, bits: int) -> Column:
    """Deal the digests of both versions into ``parts`` pairs of arrays by the bits from ``bits`` on, which small tables don't use."""

    def part(k: Column) -> Column:
        return F.transform(versions, lambda digests: F.filter(digests, lambda d: F.shiftright(d, bits) % parts == k))

    return F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), part)


def differing_digests(a: Column, b: Column) -> Column:
    """Digests in only one of the arrays ``a`` and ``b``, recovered from tables.

    Dealing in two steps keeps the work in proportion to the length, but for its square root.
    """
    parts = F.ceil(F.sqrt(F.greatest(F.size(a), F.size(b), F.lit(1)) / SHARED_TABLE)).cast("long")
    tables = F.flatten(F.transform(_dealt(F.array(a, b), parts, _PLACE_BITS + 7), lambda versions: _dealt(versions, parts, 2 * _PLACE_BITS + 7)))
    return F.flatten(F.transform(tables, lambda versions: _differing(versions[0], versions[1])))


def likeness(a: Column, b: Column) -> Column:
    """Shared passages by all passages of two versions, from 0 to 1; two empty ones are alike."""
    differing, all_ = F.size(differing_digests(a, b)), F.size(a) + F.size(b)
    return _let(differing, lambda d: F.when(all_ == 0, F.lit(1.0)).otherwise((all_ - d) / (all_ + d)))


def fingerprint(digests: Column) -> Column:
    """One table of all digests as text, cell by cell."""
    cells = F.flatten(sketch(digests, F.lit(THIRD - 1).cast("long")))
    return F.array_join(F.transform(cells, lambda x: F.lower(F.hex(x))), " ")


def following(rows: DataFrame, order: list[str]) -> DataFrame:
    """Each row's columns with those of the next one in ``order`` as ``next``; the last is followed by the first.

    Rows are dealt into ranges, looked up within each range, and joined at the ends of ranges.
    """
    every = F.struct(*rows.columns)
    dealt = stored(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    within = Window.partitionBy("_range").orderBy(*order)
    key = F.struct(*order, *(c for c in rows.columns if c not in order))
    firsts = dealt.groupBy("_range").agg(F.min(key).alias("first"))
    order_of_ranges = Window.orderBy("_range")
    after = firsts.select(
        "_range", F.coalesce(F.lead("first").over(order_of_ranges), F.first("first").over(order_of_ranges)).alias("first")
    )
    again = F.struct(*(F.col("first")[c].alias(c) for c in rows.columns))
    return (
        dealt.withColumn("next", F.lead(every).over(within))
        .join(after, "_range")
        .select(*rows.columns, F.coalesce("next", again).alias("next"))
    )


def fingerprint_versions(documents: DataFrame) -> DataFrame:
    """Fingerprint each document and a version of it whose second half comes from the next document.

    ``documents`` has doc_id and text; more columns are ignored.  In the edited version, the last half of the code
    points (rounded down) is replaced by as many from the start of the next text in order of doc_id, or
    by all of it if it is shorter.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next, the likeness to the edited and to the next text.  A fingerprint
    alone tells up to about 15 differing passages; the likeness comes from as many tables as the texts need.
    Null texts count as empty.  Rows with the same doc_id and text are followed by the next different one.
    An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", F.xxhash64(text).alias("hash"), text.alias("text"))
    keys = texts.select("doc_id", "hash", F.char_length("text").alias("n")).distinct()
    pairs = stored(following(keys, ["doc_id", "hash"]))
    half = F.floor(F.col("n") / 2).cast("int")
    before = pairs.select(F.col("doc_id").alias("of_id"), F.col("hash").alias("of_hash"), half.alias("half"), "next")
    same_next = F.col("doc_id").eqNullSafe(F.col("next.doc_id")) & (F.col("hash") == F.col("next.hash"))
    nexts = (
        texts.join(before.hint("merge"), same_next)
        .select("of_id", "of_hash", "half", F.substring("text", F.lit(1), F.col("half")).alias("start"), passage_digests(F.col("text")).alias("next_digests"))
        .groupBy("of_id", "of_hash")  # one of each, if the next row is repeated
        .agg(*(F.any_value(c).alias(c) for c in ("half", "start", "next_digests")))
    )
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("hash") == F.col("of_hash"))
    n = F.char_length("text")
    edited = F.concat(F.substring("text", F.lit(1), n - F.col("half")), F.col("start"))
    versions = texts.join(nexts.hint("merge"), same).select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"),
        passage_digests(F.col("text")).alias("own"),
        passage_digests(edited).alias("edited"),
        "next_digests",
    )
    return versions.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_digests")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every row of the ``documents`` table and of its edited version."""
    return fingerprint_versions(read_table(spark, folder, "documents"))
