"""Alignment of two tokenizers over a corpus: which tokens of one cover the same text as which of the other.

Documents are shuffled by their full text, so each distinct text is tokenized and aligned once, however many copies it has.
The places where tokens of both tokenizers end cut a text into groups; all tokens that share a group are linked.  A pair
of linked ids counts the documents that hold it, copies included.  With these counts, measures of each distinct text are
worked out and joined to the ids of its documents.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpwise.llm.frequent import join_counted
from erpwise.llm.storage import read_table, stored
from erpwise.llm.tokens import SPLIT_PATTERN

#: Links of a group beyond which its ids are counted before they are paired.
_MANY = 4096
#: Characters that are aligned at once; a longer text is aligned by itself.
_CHUNK = 1 << 20
_SCHEMA = "digest binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<struct<pair: bigint, times: bigint>>"


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


class Aligner:
    """Aligns a byte-level BPE, given as a file of ranks, with a sentencepiece model."""

    def __init__(self, ranks_file: str, pieces_file: str) -> None:
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
        self.n_a, self.n_b = max(ranks.values()) + 1, self.pieces.get_piece_size()
        names = map(self.pieces.id_to_piece, range(self.n_b))
        self.b_bytes = [bytes([int(x[3:5], 16)]) if self.pieces.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]
        self.a_sizes, self.b_sizes = np.zeros(self.n_a, dtype=np.int64), np.array([*map(len, self.b_bytes)])
        for token, rank in ranks.items():
            self.a_sizes[rank] = len(token)
        #: Ids as text, each followed by what comes next: an id of the same side, the other side, or the next group.
        self.names = [b"%d%c" % (i, mark) for n, marks in ((self.n_a, b",|"), (self.n_b, b",;")) for mark in marks for i in range(n)]

    def tokens(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each text, a blank put before it; none where the pieces don't give the text's own bytes back."""
        a, b = [self.encode(" " + text) if text else [] for text in texts], self.pieces.encode(texts, num_threads=1)
        for k, text in enumerate(texts):
            if text and b"".join(map(self.b_bytes.__getitem__, b[k])) != b" " + text.encode():
                a[k], b[k] = [], []
        return a, b

    def align(self, texts: list[str]) -> list[tuple]:
        """For each text (n_a, n_b, n_groups, n_links, groups_sha256, pairs, times).

        ``pairs`` are the distinct pairs of linked ids, as a * (ids of b) + b, and ``times`` how often each is linked.
        """
        a_lists, b_lists = self.tokens(texts)
        a_of, b_of = (_starts([len(x) for x in ids]) for ids in (a_lists, b_lists))
        a, b = (np.fromiter((i for x in ids for i in x), dtype=np.int64, count=n) for ids, n in ((a_lists, a_of[-1]), (b_lists, b_of[-1])))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends_a = np.zeros(int(a_ends[-1]) + 1 if len(a) else 1, dtype=bool)
        ends_b = ends_a.copy()
        ends_a[a_ends], ends_b[b_ends] = True, True
        a_last, b_last = ends_b[a_ends], ends_a[b_ends]  # whether a token ends a group
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        groups = int(a_last.sum())
        in_a, in_b = np.bincount(a_group, minlength=groups), np.bincount(b_group, minlength=groups)
        a_start, b_start = _starts(in_a), _starts(in_b)
        group_of = a_group[np.minimum(a_of[:-1], max(len(a) - 1, 0))] if len(a) else np.zeros(len(texts), dtype=np.int64)
        group_of = np.append(np.where(np.diff(a_of) > 0, group_of, groups), groups)
        group_of = np.minimum.accumulate(group_of[::-1])[::-1]

        named = np.empty(len(a) + len(b), dtype=np.int64)
        named[np.arange(len(a)) + b_start[a_group]] = a + self.n_a * a_last
        named[np.arange(len(b)) + a_start[b_group + 1]] = b + 2 * self.n_a + self.n_b * b_last
        names = self.names

        links = in_a * in_b
        few = np.where(links <= _MANY, in_b, 0)[a_group]  # tokens of b that each token of a is paired with here
        first = np.repeat(b_start[a_group] - _starts(few)[:-1], few)
        text_of = np.repeat(np.arange(len(texts)), np.diff(a_of))
        width = self.n_a * self.n_b
        codes = np.repeat(text_of * width + a * self.n_b, few) + b[first + np.arange(len(first))]
        codes, times = np.unique(codes, return_counts=True)
        large = np.flatnonzero(links > _MANY)
        if len(large):
            codes, times = self._with_large(codes, times, [(a[a_start[g] : a_start[g + 1]], b[b_start[g] : b_start[g + 1]], text_of[a_start[g]] * width) for g in large])
        cuts = np.searchsorted(codes, np.arange(len(texts) + 1) * width)
        pairs, links = codes % width, _starts(links)
        found = []
        for k in range(len(texts)):
            span, own = slice(cuts[k], cuts[k + 1]), slice(group_of[k], group_of[k + 1])
            n_a, n_b = len(a_lists[k]), len(b_lists[k])
            text = b"".join([names[i] for i in named[a_of[k] + b_of[k] : a_of[k + 1] + b_of[k + 1]].tolist()])[:-1]
            digest = hashlib.sha256(text).hexdigest() if n_a else ""
            found.append((n_a, n_b, own.stop - own.start, int(links[own.stop] - links[own.start]), digest, pairs[span], times[span]))
        return found

    def _with_large(self, codes: np.ndarray, times: np.ndarray, groups: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        """Add the pairs of large groups, which repeat a few ids."""
        parts = [(codes, times)]
        for a, b, text in groups:
            (a, of_a), (b, of_b) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
            parts.append(((text + a[:, None] * self.n_b + b).ravel(), np.outer(of_a, of_b).ravel()))
        codes, place = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
        sums = np.zeros(len(codes), dtype=np.int64)
        np.add.at(sums, place, np.concatenate([n for _, n in parts]))
        return codes, sums


@lru_cache(maxsize=1)
def _aligner(ranks_file: str, pieces_file: str) -> Aligner:
    return Aligner(ranks_file, pieces_file)


def _runs(texts: list[str]) -> Iterator[slice]:
    """Runs of texts of about ``_CHUNK`` characters together."""
    start = size = 0
    for k, text in enumerate(texts):
        if k > start and size + len(text) > _CHUNK:
            yield slice(start, k)
            start, size = k, 0
        size += len(text)
    if texts:
        yield slice(start, len(texts))


def align_texts(texts: DataFrame, ranks_file: str, pieces_file: str) -> DataFrame:
    """Align each row of (digest, text, copies) and return the alignment without the text."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(ranks_file, pieces_file)
        kinds = [pa.int64()] * 4 + [pa.string()]
        for batch in batches:
            every = batch.column("text").to_pylist()
            for run in _runs(every):
                *measures, pairs, times = zip(*aligner.align(every[run]), strict=True)
                offsets = _starts([len(x) for x in pairs]).astype(np.int32)
                linked = pa.StructArray.from_arrays([np.concatenate(pairs), np.concatenate(times)], ["pair", "times"])
                same = [batch.column(c).slice(run.start, run.stop - run.start) for c in ("digest", "copies")]
                columns = [*same, *(pa.array(m, t) for m, t in zip(measures, kinds, strict=True)), pa.ListArray.from_arrays(offsets, linked)]
                yield pa.RecordBatch.from_arrays(columns, names=["digest", "copies", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"])

    return texts.select("digest", "text", "copies").mapInArrow(align, _SCHEMA)


def align_tokenizers(documents: DataFrame, ranks_file: str, pieces_file: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document, and how common its links are in all documents.

    ``documents`` has doc_id and text; more columns are ignored.  Both tokenizers read the text with a blank before it;
    special tokens in a text are plain text.  Returns one row per row: doc_id, n_a and n_b (tokens), n_groups (stretches
    between places where tokens of both end), n_links (pairs of tokens in one group), n_best (links whose pair of ids is in as
    many documents as any pair with the same first id), count_sum (over all links, the documents that hold their
    pair) and groups_sha256, a digest of all ids by group.  Null and empty texts, and those that a tokenizer doesn't
    give back unchanged, have no tokens: zeros and an empty digest.  Repeated rows count as documents of their own.  An
    empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    distinct = documents.groupBy(text.alias("text")).agg(F.count(F.lit(1)).alias("copies"))
    aligned = stored(align_texts(distinct.withColumn("digest", F.unhex(F.md5("text"))), ranks_file, pieces_file))

    linked = aligned.select("digest", "copies", F.inline("pairs"))
    counts = stored(linked.groupBy("pair").agg(F.sum("copies").alias("held")))
    first = F.floor(F.col("pair") / _aligner(ranks_file, pieces_file).n_b)
    highest = counts.groupBy(first.alias("first")).agg(F.max("held").alias("highest"))
    counts = stored(counts.withColumn("first", first).join(highest, "first").select("pair", "held", (F.col("held") == F.col("highest")).alias("best")))
    sums = join_counted(linked.drop("copies"), counts, "pair", "held").groupBy("digest").agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("held")).alias("count_sum")
    )
    measures = stored(aligned.drop("pairs").join(sums, "digest", "left").fillna(0, ["n_best", "count_sum"]))
    rows = documents.select("doc_id", F.unhex(F.md5(text)).alias("digest"))
    return join_counted(rows, measures, "digest", "copies", most=10_000).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def aligned_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align two tokenizers in ``tokenizer_dir`` (default: $TOKENIZER_DIR) over the whole ``documents`` table."""
    files = (os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    return align_tokenizers(read_table(spark, folder, "documents"), *files)
