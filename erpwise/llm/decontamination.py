"""Benchmark passages in training documents, found by winnowing.

Of every run of ten words, the word 5-gram with the smallest hash is kept as a fingerprint, in documents and in
benchmark items alike.  Equal runs keep equal fingerprints, so joining the two finds every shared run of ten
words or more, although only about a third of all 5-grams are kept.  Each fingerprint carries the words around it.  After the
join, a hit is extended over them to the words that the two texts really share.

An item of fewer than ten words is one run.  For each such length that occurs, all runs of the documents are fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpwise.llm.storage import read_table, stored
from erpwise.llm.words import mixed, word_hashes

RUN, GRAM = 10, 5
#: Bits of the filter that spares the join most fingerprints of documents, as a power of two.
FILTER_BITS = 25
_STEP = 0x9E3779B97F4A7C15
_HIT = "array<struct<fingerprint: bigint, at: int, words: array<bigint>>>"


def _grams(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` words in a row."""
    if len(words) < n:
        return np.empty(0, dtype=np.uint64)
    last = len(words) - n + 1
    return mixed(sum(words[k : last + k] * np.uint64(pow(_STEP, k + 1, 1 << 64)) for k in range(n)))


def winnow(words: np.ndarray, cuts: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the fingerprints for runs of ``run`` words; ``cuts`` are the ends of texts.

    The last of the smallest hashes of each run is kept, which depends on nothing but the run's words.
    """
    gram = GRAM if run == RUN else run
    hashes = _grams(words, gram)
    runs = len(words) - run + 1
    if runs <= 0:
        return np.empty(0, dtype=np.int64), hashes[:0]
    whole = np.ones(runs, dtype=bool)
    for k in range(1, run):  # a run must not reach into the next text
        over = cuts[1:-1] - k
        whole[over[(over >= 0) & (over < runs)]] = False
    least, place = hashes[:runs].copy(), np.zeros(runs, dtype=np.int8)
    for k in range(1, run - gram + 1):
        later = hashes[k : runs + k]
        smaller = later <= least
        np.copyto(least, later, where=smaller)
        place[smaller] = k
    kept = np.zeros(len(hashes), dtype=bool)
    kept[(np.arange(runs) + place)[whole]] = True
    at = np.flatnonzero(kept)
    return at, hashes[at] ^ np.uint64(run)


def _around(words: np.ndarray, at: np.ndarray, first: np.ndarray, last: np.ndarray, run: int, outside: int) -> np.ndarray:
    """The words that runs through the fingerprints can reach; ``outside`` stands for those beyond the text.

    Documents and items mark the outside differently, so the two never count as equal.
    """
    gram = GRAM if run == RUN else run
    near = at[:, None] + np.arange(gram - run, run)
    inside = (near >= first[:, None]) & (near < last[:, None])
    return np.where(inside, words[np.clip(near, 0, len(words) - 1)].view(np.int64), outside)


def _fingerprints(texts: pa.Array, runs: list[int], outside: int, may_match: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, list]:
    """For each text its number of words, a key of all words in order, and its fingerprints as (fingerprint, at, words).

    ``may_match`` is a bitmap of the only fingerprints that are wanted.
    """
    counts, keys, found = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts), dtype=np.int64), [[] for _ in range(len(texts))]
    for start, words, cuts in word_hashes(texts):
        n = len(cuts) - 1
        counts[start : start + n] = np.diff(cuts)
        order = np.arange(len(words), dtype=np.uint64) - np.repeat(cuts[:-1], np.diff(cuts)).astype(np.uint64)
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mixed(words + order * np.uint64(_STEP)))])
        keys[start : start + n] = (sums[cuts[1:]] - sums[cuts[:-1]]).view(np.int64)
        for run in runs:
            at, prints = winnow(words, cuts, run)
            if may_match is not None and len(at):
                code = prints >> np.uint64(64 - FILTER_BITS)
                wanted = may_match[(code >> np.uint64(3)).astype(np.int64)] >> (code & np.uint64(7)).astype(np.uint8) & 1 == 1
                at, prints = at[wanted], prints[wanted]
            if not len(at):
                continue
            text = np.searchsorted(cuts, at, side="right") - 1
            around = _around(words, at, cuts[text], cuts[text + 1], run, outside)
            rows = zip(text.tolist(), prints.view(np.int64).tolist(), (at - cuts[text]).tolist(), around.tolist(), strict=True)
            for k, fingerprint, place, near in rows:
                found[start + k].append((fingerprint, place, near))
    return counts, keys, found


def item_fingerprints(benchmark: DataFrame) -> DataFrame:
    """fingerprint, run (its length in words), near (the words around it) and item_id for all items."""

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = batch.column("text"), batch.column("item_id")
            counts, _, _ = _fingerprints(texts, [], 1)
            for run in np.unique(np.minimum(counts, RUN)).tolist():
                if run == 0:
                    continue
                at = pa.array(np.flatnonzero(np.minimum(counts, RUN) == run))
                _, _, found = _fingerprints(texts.take(at), [run], 1)
                rows = [(f, run, near, item) for item, hits in zip(ids.take(at).to_pylist(), found, strict=True) for f, _, near in hits]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.list_(pa.int64()), ids.type), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["fingerprint", "run", "near", "item_id"])

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", "text").mapInArrow(fingerprint, f"fingerprint long, run int, near array<long>, item_id {kind}").distinct()


def fingerprint_filter(items: DataFrame) -> np.ndarray:
    """A bitmap of the leading bits of all fingerprints: 4 MB however many there are."""
    code = F.shiftrightunsigned("fingerprint", 64 - FILTER_BITS)
    parts = items.select(code.alias("code")).groupBy(F.shiftright("code", 15).alias("part"))
    filled = parts.agg(F.bitmap_construct_agg(F.col("code").bitwiseAND(F.lit(0x7FFF))).alias("bits"))
    bitmap = np.zeros((1 << FILTER_BITS - 15, 4096), dtype=np.uint8)
    for row in filled.toLocalIterator():
        bitmap[row["part"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bitmap.ravel()


def document_fingerprints(documents: DataFrame, runs: list[int], may_match: np.ndarray) -> DataFrame:
    """doc_id, words_key (a hash of all words), n_words and hits, the fingerprints that ``may_match`` lets through."""

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("fingerprint", pa.int64()), ("at", pa.int32()), ("words", pa.list_(pa.int64()))]))
        for batch in batches:
            for k in range(0, len(batch), 1024):
                part = batch.slice(k, 1024)
                counts, keys, found = _fingerprints(part.column("text"), runs, 0, may_match)
                columns = [part.column("doc_id"), pa.array(keys), pa.array(counts), pa.array(found, kind)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "words_key", "n_words", "hits"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(fingerprint, f"doc_id {kind}, words_key long, n_words long, hits {_HIT}")


def _extended(equal: Column, before: Column, gram: Column) -> tuple[Column, Column]:
    """Equal words right before and right after the fingerprint in the middle of ``equal``."""

    def until_false(values: Column) -> Column:
        first = F.array_position(values, F.lit(False)).cast("int")
        return F.when(first > 0, first - 1).otherwise(F.size(values))

    return until_false(F.reverse(F.slice(equal, F.lit(1), before))), until_false(F.slice(equal, before + gram + 1, before))


def benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of each document that stand in a passage of ``benchmark``, and the items that the passages come from.

    A passage is ten words in a row of an item, or all words of a shorter one, wherever they occur in a document.
    ``documents`` has doc_id and text, ``benchmark`` item_id and text; more columns are ignored.  Returns one row per row
    of ``documents``: doc_id, n_words, n_hit (words in a passage), n_items, items_sha256 (a digest of
    the item_ids, sorted as strings and joined by commas) and contaminated (n_hit > 0).  Null and empty texts have
    no words.  Items that repeat an item_id count as one; words hit by an item without an id count, but the item is
    not listed.  An empty benchmark hits nothing, and an empty table gives no rows.
    """
    items = stored(item_fingerprints(benchmark))
    runs = sorted(r["run"] for r in items.select("run").distinct().collect())
    found = stored(document_fingerprints(documents, runs, fingerprint_filter(items)))

    hits = found.select("doc_id", "words_key", F.inline("hits")).join(items, "fingerprint")
    equal = F.zip_with("words", "near", lambda a, b: a == b)
    gram = F.when(F.col("run") == RUN, GRAM).otherwise(F.col("run"))
    before, after = _extended(F.col("equal"), F.col("run") - F.col("gram"), F.col("gram"))
    hits = (
        hits.withColumns({"equal": equal, "gram": gram})
        .filter(F.forall(F.slice("equal", F.col("run") - F.col("gram") + 1, F.col("gram")), lambda x: x))
        .withColumns({"before": before, "after": after})
        .filter(F.col("before") + F.col("gram") + F.col("after") >= F.col("run"))
        .select("doc_id", "words_key", "item_id", (F.col("at") - F.col("before")).alias("first"), (F.col("at") + F.col("gram") + F.col("after") - 1).alias("last"))
    )
    hits = stored(hits.distinct())
    places = hits.select("doc_id", "words_key", "first", "last").distinct().select("doc_id", "words_key", F.explode(F.sequence("first", "last")).alias("at"))
    words = places.distinct().groupBy("doc_id", "words_key").agg(F.count(F.lit(1)).alias("n_hit"))
    names = F.array_sort(F.collect_list(F.col("item_id").cast("string")))
    listed = hits.select("doc_id", "words_key", "item_id").distinct().groupBy("doc_id", "words_key").agg(F.count("item_id").alias("n_items"), F.array_join(names, ",").alias("items"))
    result = words.join(listed, ["doc_id", "words_key"]).withColumnsRenamed({"doc_id": "_id", "words_key": "_key"})
    n_hit = F.coalesce("n_hit", F.lit(0))
    return found.join(result, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("words_key") == F.col("_key")), "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.sha2(F.coalesce("items", F.lit("")), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the ``benchmark`` table in every row of the ``documents`` table."""
    return benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
