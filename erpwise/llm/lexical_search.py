"""Ranked search of documents by the words of queries.

Documents are cut into shards, each with an inverted list per query term: the documents that hold the term, and what it
adds to their scores.  A query is answered in two steps, term by term and then document by document:

1. The short lists are added up at once.  The result is one list of documents with summed scores.
2. This list and the long ones are passed through together in order of documents.  Each has an upper bound, its
   largest entry.  Lists whose bounds together cannot lift a document into the best ``k`` name no candidates any more; they are
   only looked up for the candidates of the others, and skipped in between.

Every shard gives its best ``k`` documents per query, and the best of those are the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erpwise.llm.storage import read_table, stored
from erpwise.llm.words import word_hashes

#: Terms of queries that are searched for in one pass; more queries take more passes.
QUERY_TERMS = 1_000_000
#: Entries of the inverted lists of a shard.
SHARD = 2_000_000
#: Documents that are passed through in the first step; each further step takes twice as many.
FIRST_STEP = 1024


def query_terms(queries: DataFrame) -> DataFrame:
    """``item_id`` and the hashes of its distinct ``terms``; rows that repeat an item_id are one query."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [np.unique(words[a:b]).view(np.int64) for _, words, cuts in word_hashes(batch.column("text")) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(terms, pa.list_(pa.int64()))], names=["item_id", "terms"])

    kind = queries.schema["item_id"].dataType.simpleString()
    terms = queries.select("item_id", "text").mapInArrow(hashed, f"item_id {kind}, terms array<long>")
    return terms.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))


def term_counts(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, ``n`` (all terms with repeats), and the places in ``vocabulary`` of the terms it holds, with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, words, cuts in word_hashes(batch.column("text")):
                n = len(cuts) - 1
                place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                known = vocabulary[place] == words
                text = np.repeat(np.arange(n), np.diff(cuts))[known]
                pairs, counts = np.unique(text * len(vocabulary) + place[known], return_counts=True)
                offsets = pa.array(np.searchsorted(pairs, np.arange(n + 1) * len(vocabulary)).astype(np.int32))
                terms = pa.ListArray.from_arrays(offsets, (pairs % len(vocabulary)).astype(np.int32))
                counts = pa.ListArray.from_arrays(offsets, counts.astype(np.int32))
                columns = [batch.column("doc_id").slice(start, n), pa.array(np.diff(cuts)), terms, counts]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "terms", "counts"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n long, terms array<int>, counts array<int>")


class Best:
    """The ``k`` highest scores so far, equal ones by ascending id."""

    def __init__(self, k: int) -> None:
        self.k, self.scores, self.ids = k, np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)

    @property
    def least(self) -> int:
        """The score that a document needs at least."""
        return max(int(self.scores[-1]), 1) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]


@dataclass
class Postings:
    """Documents in ascending order with what each gets, and the most that one gets."""

    documents: np.ndarray
    scores: np.ndarray
    bound: int

    def within(self, first: int, end: int) -> slice:
        return slice(*np.searchsorted(self.documents, (first, end)))

    def look_up(self, documents: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.documents, documents), len(self.documents) - 1)
        return np.where(self.documents[place] == documents, self.scores[place], 0)


class Shard:
    """Inverted lists of some documents."""

    def __init__(self, ids: np.ndarray, documents: np.ndarray, terms: np.ndarray, scores: np.ndarray, vocabulary: int) -> None:
        order = np.argsort(terms, kind="stable")
        self.ids, self.documents, self.scores = ids, documents[order], scores[order]
        self.starts = np.searchsorted(terms[order], np.arange(vocabulary + 1))

    def lists(self, terms: np.ndarray) -> list[Postings]:
        """The short lists of ``terms`` as one, and each long one; the lowest bounds come first."""
        spans = [slice(self.starts[t], self.starts[t + 1]) for t in terms.tolist() if self.starts[t] < self.starts[t + 1]]
        most = max(len(self.ids) // 32, 16)
        short = [s for s in spans if s.stop - s.start <= most]
        found = [(self.documents[s], self.scores[s]) for s in spans if s.stop - s.start > most]
        if short:
            documents, place = np.unique(np.concatenate([self.documents[s] for s in short]), return_inverse=True)
            sums = np.zeros(len(documents), dtype=np.int64)
            np.add.at(sums, place, np.concatenate([self.scores[s] for s in short]))
            found.append((documents, sums))
        return sorted((Postings(d, s, int(s.max())) for d, s in found), key=lambda x: x.bound)

    def search(self, terms: np.ndarray, best: Best) -> None:
        """Add the documents with the highest sums over ``terms`` to ``best``."""
        lists = self.lists(terms)
        bounds = np.cumsum([0] + [x.bound for x in lists])  # the most that the first lists give together
        first, step = 0, FIRST_STEP
        while first < len(self.ids):
            end = min(first + step, len(self.ids))
            looked_up = int(np.searchsorted(bounds, best.least)) - 1  # these lists alone lift no document high enough
            if looked_up >= len(lists):
                return
            sums = np.zeros(end - first, dtype=np.int64)
            for x in lists[looked_up:]:
                part = x.within(first, end)
                sums[x.documents[part] - first] += x.scores[part]
            candidates = np.flatnonzero(sums)
            scores = sums[candidates]
            for k in range(looked_up - 1, -1, -1):
                enough = scores + bounds[k + 1] >= best.least
                candidates, scores = candidates[enough], scores[enough]
                scores = scores + lists[k].look_up(candidates + first)
            enough = scores >= best.least
            if enough.any():
                best.add(scores[enough], self.ids[candidates[enough] + first])
            first, step = end, step * 2


def _shards(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[Shard]:
    """Shards of rows (doc_id, m, terms, counts), each of about ``SHARD`` entries."""
    waiting: list[pa.RecordBatch] = []

    def shard() -> Shard:
        table = pa.Table.from_batches(waiting).combine_chunks()
        waiting.clear()
        column = {c: table.column(c).combine_chunks() for c in table.column_names}
        sizes = column["terms"].value_lengths().to_numpy(zero_copy_only=False)
        documents = np.repeat(np.arange(len(sizes)), sizes)
        terms = column["terms"].flatten().to_numpy(zero_copy_only=False)
        counts = column["counts"].flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        scores = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * column["m"].to_numpy()[documents]))
        return Shard(column["doc_id"].to_numpy(), documents, terms, scores, len(weights))

    entries = 0
    for batch in batches:
        for k in range(0, len(batch), 1024):
            waiting.append(batch.slice(k, 1024))
            entries += len(waiting[-1].column("terms").flatten())
            if entries >= SHARD:
                yield shard()
                entries = 0
    if waiting:
        yield shard()


def search_shards(counted: DataFrame, queries: list[np.ndarray], weights: np.ndarray, k: int) -> DataFrame:
    """(query, doc_id, score): the best ``k`` documents of each task for each query, given as places of its terms."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        for shard in _shards(batches, weights):
            for terms, found in zip(queries, best, strict=True):
                shard.search(terms, found)
        number = np.repeat(np.arange(len(best)), [len(x.ids) for x in best])
        columns = [number, *(np.concatenate([getattr(x, c) for x in best]) for c in ("ids", "scores"))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query", "doc_id", "score"])

    return counted.select("doc_id", "m", "terms", "counts").mapInArrow(search, "query long, doc_id long, score long")


def _best_documents(documents: DataFrame, queries: list[tuple], k: int) -> DataFrame:
    """(query, doc_id, score) with the best ``k`` documents of each task for ``queries`` (item_id, terms)."""
    terms = [np.array(r["terms"], dtype=np.int64).view(np.uint64) for r in queries]
    vocabulary = np.unique(np.concatenate(terms))
    counted = stored(term_counts(documents, vocabulary))
    n_documents, length = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holding = np.zeros(len(vocabulary), dtype=np.int64)
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[r["term"]] = r["count"]
    weights = [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in holding.tolist()]

    def whole(x: Column | int) -> Column:
        return (F.lit(x) if isinstance(x, int) else x).cast("decimal(19,0)")

    m = 10 + F.call_function("div", whole(90 * F.col("n")) * whole(n_documents), whole(max(length or 0, 1)))
    counted = counted.filter("doc_id is not null and size(terms) > 0").select(F.col("doc_id").cast("long"), m.alias("m"), "terms", "counts")
    return search_shards(counted, [np.searchsorted(vocabulary, t) for t in terms], np.array(weights), k)


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores for each query: item_id, rank from 1, doc_id and score.

    A term adds its weight, which falls with the share of documents that hold it, times a part that grows with its
    occurrences and falls with the document's length.  Only scores above 0 count, and equal ones are ranked by
    ascending doc_id.  ``documents`` has an integer doc_id and text, ``queries`` item_id and text; more columns are
    ignored.  Null and empty texts have no terms: such documents are not found, and such queries find nothing.
    Rows that repeat a doc_id are ranked each for itself.  Rows that repeat an item_id are one query with the terms of
    all.  Rows without a doc_id count in the statistics but are not ranked.  Empty tables give no rows.
    """
    terms = stored(query_terms(queries).filter("size(terms) > 0"))
    blocks = math.ceil((terms.agg(F.sum(F.size("terms"))).first()[0] or 0) / QUERY_TERMS)
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    found = []
    for block in range(blocks):
        some = terms.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if some:
            ids = F.array(*(F.lit(r["item_id"]) for r in some))
            ranked = _best_documents(documents, some, k).withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
            found.append(ranked.select(ids[F.col("query").cast("int")].alias("item_id"), "rank", "doc_id", "score"))
    kind = queries.schema["item_id"].dataType.simpleString()
    if not found:
        return documents.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents of the ``documents`` table that match each item of the ``benchmark`` table best."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
