"""Search of documents for benchmark items, against brute-force versions on small tables that the tests make up."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from erpwise.llm import lexical_search
from erpwise.llm.decontamination import benchmark_passages
from erpwise.llm.lexical_search import Best, Shard, rank_documents

WORDS = "the of and to in is was for that with as by on are this be from or at an not have had 42 x1 é ß 日本 naïve".split()
DOCUMENTS, ITEMS = "doc_id long, text string, near string, items string", "item_id long, text string, run int, doc_id long"


def prose(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(WORDS).upper() if rng.random() < 0.1 else rng.choice(WORDS) + rng.choice([" ", " ", ", ", "\n", "-"]) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(3)
    items = [prose(rng, rng.randrange(12, 40)) for _ in range(30)]
    items += [None, "", " .. ", "Zebra", "two words", "quokka of the north", "nine words are one whole run here too now", "ten words are one whole run here too just now"]
    texts = [None, "", "?!", "zebra zebra", "a ZEBRA", "x" * 3000, "the quokka of the north pole", "Nine words are one whole run here too now", "ten words are one whole run here too just", "two", "words two words two"]
    for k in range(80):
        words = [prose(rng, rng.randrange(0, 60))]
        for _ in range(rng.randrange(3)):
            source = rng.choice(items[:30]).split(" ")
            start = rng.randrange(len(source))
            words += [" ".join(source[start : start + rng.randrange(3, 30)]), prose(rng, rng.randrange(0, 20))]
        texts.append(" ".join(words))
    documents = [(i, t, None, None) for i, t in enumerate(texts)]
    documents += [documents[20], (21, "zebra", None, None)]  # a repeated row and a repeated id
    return documents, [(i, t, 0, 0) for i, t in enumerate(items)] + [(3, items[4], 0, 0), (None, "two", 0, 0)]


def words_of(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_passages_are_those_of_a_full_search(spark, tables):
    documents, items = tables
    windows: dict[tuple, set] = {}
    for item, text, *_ in items:
        words = words_of(text)
        for k in range(max(len(words) - 9, 1) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(item)
    expected = []
    for doc, text, *_ in documents:
        words, hit, listed = words_of(text), set(), set()
        for n in range(1, 11):
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    listed |= windows[tuple(words[k : k + n])]
        names = ",".join(sorted(str(x) for x in listed if x is not None))
        expected.append((doc, len(words), len(hit), len(listed - {None}), hashlib.sha256(names.encode()).hexdigest(), bool(hit)))
    found = benchmark_passages(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(items, ITEMS))
    rows = [tuple(r) for r in found.collect()]
    assert sorted(rows) == sorted(expected)
    assert sum(r[5] for r in rows) > 25


def test_passages_of_empty_tables(spark, tables):
    documents, items = spark.createDataFrame(tables[0], DOCUMENTS), spark.createDataFrame(tables[1], ITEMS)
    assert benchmark_passages(documents.limit(0), items).count() == 0
    assert benchmark_passages(documents, items.limit(0)).filter("contaminated or n_items > 0").count() == 0
    assert benchmark_passages(documents.select("doc_id", F.lit(None).cast("string").alias("text")), items).filter("n_words = 0").count() == len(tables[0])


def ranked(documents: list[tuple], items: list[tuple], k: int = 10) -> list[tuple]:
    texts = [(doc, Counter(words_of(text))) for doc, text, *_ in documents]
    n_documents, length = sum(bool(t) for _, t in texts), sum(t.total() for _, t in texts)
    holding = Counter(term for _, t in texts for term in t)
    queries: dict = {}
    for item, text, *_ in items:
        queries.setdefault(item, set()).update(words_of(text))
    rows = []
    for item, terms in queries.items():
        scores = []
        for doc, counts in texts:
            m, score = 10 + 90 * counts.total() * n_documents // length, 0
            for term in terms & counts.keys():
                weight = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[term] + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return rows


@pytest.mark.parametrize("terms", [lexical_search.QUERY_TERMS, 200])
def test_ranking_is_that_of_all_scores(spark, tables, monkeypatch, terms):
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", terms)
    documents, items = tables
    found = rank_documents(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(items, ITEMS))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(ranked(documents, items), key=str)


def test_ranking_of_empty_tables(spark, tables):
    documents, items = spark.createDataFrame(tables[0], DOCUMENTS), spark.createDataFrame(tables[1], ITEMS)
    assert rank_documents(documents.limit(0), items).count() == 0
    assert rank_documents(documents, items.limit(0)).count() == 0
    assert rank_documents(documents.withColumn("doc_id", F.lit(None).cast("long")), items).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_skipping_over_long_lists_loses_no_document(seed):
    rng = np.random.default_rng(seed)
    n, terms = 20_000, 12
    holds = rng.random((n, terms)) < rng.choice([0.001, 0.01, 0.3, 0.9], terms)
    scores = rng.integers(1, rng.choice([5, 1000], terms), (n, terms)) * holds
    documents, term = np.nonzero(holds)
    ids = rng.permutation(n)
    shard = Shard(ids, documents, term, scores[documents, term], terms)
    for chosen in (np.arange(terms), rng.choice(terms, 4, replace=False), np.arange(0)):
        best = Best(10)
        shard.search(chosen, best)
        total = scores[:, chosen].sum(axis=1)
        order = [i for i in np.lexsort((ids, -total))[:10] if total[i] > 0]
        assert best.ids.tolist() == ids[order].tolist()
        assert best.scores.tolist() == total[order].tolist()
