"""Best-fit packing of tokenized documents into training sequences of a fixed length.

Documents are cut into pieces of at most ``capacity`` tokens.  How pieces share sequences depends
only on how many pieces there are of each length, a histogram of at most ``capacity`` rows, so the
packing plan is made from that histogram and its size does not grow with the corpus.  The plan
first fills gaps exactly: for the longest length left, it looks up one, two or three other lengths
that add up to the gap, and consumes the combination as often as the counts allow.  What remains
goes best-fit into the fullest sequence that still has room.  Spark then numbers the pieces of
each length and looks up their place in the plan.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erpwise.llm.storage import read_table, stored
from erpwise.llm.tokens import ByteTokenizer

SEQUENCE_TOKENS = 2048
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_into_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize each ``text`` (null: empty), end it with id 0 and cut it into pieces.

    A document of more than ``capacity`` ids becomes pieces of exactly ``capacity`` ids, except that its
    first piece holds what is left over.  Returns doc_id, piece (from 0), start (ids before it),
    length and the CRC-32 of the ids as little-endian 32-bit integers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(tokenizer_file)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = tokenizer.ids(text.as_py() or "") + b"\0\0\0\0"
                n = len(ids) // 4
                first = n % capacity or min(n, capacity)
                bounds = [0, *range(first, n + 1, capacity)]
                for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    rows.append((doc_id, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return documents.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


class PackingPlan:
    """Places for the pieces of each length: the r-th piece of a length gets a sequence and an offset."""

    def __init__(self, counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> None:
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, dtype=np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self._placed = np.zeros(capacity + 1, dtype=np.int64)
        self.sequences = 0
        self._rows: list[tuple[int, int, int, int]] = []  # length, first rank, first sequence, offset
        self._fill_exactly()
        self._best_fit()
        table = np.array(sorted(self._rows), dtype=np.int64).reshape(-1, 4)
        self.lengths, self.ranks, self.first, self.offsets = table.T.copy()

    def _emit(self, lengths: tuple[int, ...], times: int) -> None:
        """``times`` new sequences, each holding one piece of every length in ``lengths``."""
        offset = 0
        for length in lengths:
            self._rows.append((length, int(self._placed[length]), self.sequences, offset))
            self._placed[length] += times
            offset += length
        self.sequences += times

    def _consume(self, lengths: tuple[int, ...]) -> None:
        """Use a combination that fills a sequence, as often as the counts allow."""
        times = min(int(self.left[x]) // lengths.count(x) for x in lengths)
        for x in lengths:
            self.left[x] -= times
        self._emit(lengths, times)

    def _pair(self, longest: int, total: int, taken: tuple[int, ...]) -> tuple[int, int] | None:
        """Two available lengths that add up to ``total``, the longer one at most ``longest``."""
        a = np.arange(min(longest, total - 1), (total + 1) // 2 - 1, -1)
        for x in a[(self.left[a] > 0) & (self.left[total - a] > 0)]:
            pair = (int(x), int(total - x))
            if all(self.left[y] >= (*taken, *pair).count(y) for y in pair):
                return pair
        return None

    def _fill_exactly(self) -> None:
        left, capacity = self.left, self.capacity
        if left[capacity]:
            self._consume((capacity,))
        present = left > 0
        pair_sums = np.convolve(present, present)[: capacity + 1] > 0
        for length in range(capacity - 1, 0, -1):
            while left[length]:
                gap = capacity - length
                if gap <= length and left[gap] >= 1 + (gap == length):
                    self._consume((length, gap))
                    continue
                pair = self._pair(length, gap, (length,)) if pair_sums[gap] else None
                if pair:
                    self._consume((length, *pair))
                    continue
                # Counts only fall, so the pair sums index can only promise too much.
                a = np.arange(min(length, gap - 2), 0, -1)
                for x in a[(left[a] > (a == length)) & pair_sums[gap - a]].tolist():
                    pair = self._pair(x, gap - x, (length, x))
                    if pair:
                        self._consume((length, x, *pair))
                        break
                else:
                    break

    def _best_fit(self) -> None:
        """Longest first, each piece into the open sequence with the least sufficient room."""
        capacity = self.capacity
        room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
        free = np.zeros(capacity + 1, dtype=bool)

        def put(lengths: tuple[int, ...], times: int, space: int) -> None:
            room.setdefault(space, []).append((lengths, times))
            free[space] = True

        for length in range(capacity, 0, -1):
            n = int(self.left[length])
            while n:
                fits = np.flatnonzero(free[length:])
                if len(fits):
                    space = length + int(fits[0])
                    lengths, times = room[space].pop()
                    free[space] = bool(room[space])
                    used = min(n, times)
                    if times > used:
                        put(lengths, times - used, space)
                    put((*lengths, length), used, space - length)
                    n -= used
                else:
                    each = min(capacity // length, n)
                    times = n // each
                    put((length,) * each, times, capacity - each * length)
                    n -= each * times
            self.left[length] = 0
        for patterns in room.values():
            for lengths, times in patterns:
                self._emit(lengths, times)

    def places(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks (from 0) among their length."""
        most = int(self._placed.max()) + 1
        at = np.searchsorted(self.lengths * most + self.ranks, lengths * most + ranks, side="right") - 1
        return self.first[at] + ranks - self.ranks[at], self.offsets[at]


def number_within_length(pieces: DataFrame, rows_per_group: int = 1 << 20) -> DataFrame:
    """Add ``rank``: 0, 1, 2, ... among the pieces of each length.

    A length may hold a third of all pieces.  Pieces are therefore numbered in small groups, split by a
    hash, and each group starts where the groups before it end.
    """
    groups = 64 + pieces.count() // rows_per_group
    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).cast("int"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(
        pieces.groupBy("length", "_group")
        .count()
        .select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32")
    return (
        pieces.withColumn("_n", F.row_number().over(within))
        .join(starts, ["length", "_group"])
        .withColumn("rank", F.col("_start") + F.col("_n") - 1)
        .drop("_group", "_start", "_n")
    )


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all ``documents`` (doc_id, text; more columns are ignored) into few sequences.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.  The
    pieces of a sequence lie side by side from offset 0.  Null and empty texts are one piece that
    holds the end id only; repeated rows are packed once each; an empty table gives no rows.
    """
    pieces = stored(cut_into_pieces(documents, tokenizer_file, capacity))
    plan = PackingPlan({r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}, capacity)

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        sequence, offset = plan.places(np.asarray(lengths), np.asarray(ranks))
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    placed = number_within_length(pieces).withColumn("_place", place("length", "rank"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "_place.sequence_id", "_place.offset")


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the whole ``documents`` table with the rank file in ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file)
