"""Comparison of all members of a group in blocks of bounded size, so that no task holds a whole group."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def paired_blocks(members: DataFrame, values: DataFrame, key: str, by: str, most: int) -> DataFrame:
    """Deal the members of each ``key`` into blocks and bring every two blocks together.

    ``members`` has ``key``, ``by`` (an id) and ``weight``; ``values`` has ``by`` and ``member``, a struct that goes along.
    A group whose weights add up to more than ``most`` is dealt into several blocks by a hash of its ids.  Returns the
    members of every two blocks of a group, a block also with itself, as rows (block, side, key, member).  ``side`` is 0 in a
    block with itself, else 1 or 2.  Rows of a block follow each other in one task, and the blocks of a group are spread
    over all tasks.  Groups of one member are left out.  Only ids are dealt, and ``values`` join them afterwards.
    """
    groups = members.groupBy(key).agg(F.sum("weight").alias("_weight"), F.count(F.lit(1)).alias("_members"))
    blocks = F.ceil(F.col("_weight") / most).cast("int")
    return (
        members.join(groups.filter("_members > 1").withColumn("_blocks", blocks), key)
        .withColumn("_own", F.pmod(F.xxhash64(by), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("block", F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other")))
        .withColumn("side", F.when(F.col("_own") == F.col("_other"), 0).when(F.col("_own") < F.col("_other"), 1).otherwise(2))
        .select(by, "block", "side", F.col(key).alias("key"))
        .join(values, by)
        .select("block", "side", "key", "member")
        .repartition("block")
        .sortWithinPartitions("block", "side")
    )


def each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[pa.StructArray]]]:
    """The key and the members of each of the ``paired_blocks`` that has pairs: one array, or one for each side.

    Rows come in batches of any length, and only one block is put together at a time.
    """

    def whole(own: list[pa.RecordBatch]) -> Iterator[tuple[object, list[pa.StructArray]]]:
        side = np.concatenate([b.column("side").to_numpy() for b in own])
        members = pa.concat_arrays([b.column("member") for b in own])
        first = int(np.searchsorted(side, 2))
        if side[0] == 0 and len(side) > 1:
            yield own[0].column("key")[0].as_py(), [members]
        elif side[0] == 1 and first < len(side):
            yield own[0].column("key")[0].as_py(), [members[:first], members[first:]]

    own, last = [], None
    for batch in batches:
        block = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)] if len(block) else []
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if own and last != block[start]:
                yield from whole(own)
                own = []
            own.append(batch.slice(start, end - start))
            last = block[start]
    if own:
        yield from whole(own)


class Sets:
    """Sets of 64-bit hashes from an Arrow array of structs (id, set)."""

    def __init__(self, *parts: pa.StructArray) -> None:
        self.ids = np.concatenate([p.field("id").to_numpy(zero_copy_only=False) for p in parts])
        values = [p.field("set").flatten().to_numpy(zero_copy_only=False) for p in parts]
        self.sizes = np.concatenate([p.field("set").value_lengths().to_numpy(zero_copy_only=False) for p in parts])
        self.values = np.concatenate(values)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes[:-1], dtype=np.int64)])
        self.part = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        self.codes = np.unique(self.values, return_inverse=True)[1]
        self._marked = np.zeros(len(self.values) + 1, dtype=np.int32)

    def of(self, i: int) -> slice:
        return slice(self.starts[i], self.starts[i] + self.sizes[i])

    def shared(self, i: int) -> np.ndarray:
        """How many values each set shares with set ``i``."""
        self._marked[self.codes[self.of(i)]] = 1
        shared = np.add.reduceat(self._marked[self.codes], self.starts)
        self._marked[self.codes[self.of(i)]] = 0
        return shared


def smallest_ids(ids: np.ndarray, label: np.ndarray) -> np.ndarray:
    """For each id, the smallest one with the same label; labels count from 0 and stay under ``len(ids)``."""
    smallest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(smallest, label, ids)
    return smallest[label]


def spanning_links(sets: Sets, alike: Callable[[Sets, int], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what ``alike`` connects: each id with the smallest one of its component.

    ``alike(sets, i)`` says which sets are like set ``i``.  Sets of two parts are compared across only.
    Sets that are connected already are not compared again, so near copies of one text are quick.
    """
    n = len(sets.ids)
    label = np.arange(n)
    across = int(np.searchsorted(sets.part, 1))
    for i in range(across):
        open_ = label != label[i]
        open_[: i if across == n else across] = False
        if open_.any():
            found = np.unique(label[open_ & alike(sets, i)])
            if len(found):
                label[np.isin(label, found)] = label[i]
    root = smallest_ids(sets.ids, label)
    other = root != sets.ids
    return sets.ids[other], root[other]


def link_blocks(blocks: DataFrame, alike: Callable[[Sets, int], np.ndarray]) -> DataFrame:
    """Links (a, b) between the members (id, set) of ``paired_blocks`` that ``alike`` connects."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in each_block(batches):
            a, b = spanning_links(Sets(*parts), alike)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.int64)), pa.array(b.astype(np.int64))], names=["a", "b"])

    return blocks.mapInArrow(link, "a long, b long").distinct()
