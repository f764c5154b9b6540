"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; the k smallest hashes of a document are its sketch.

1. Documents with equal shingle sets become one class with the smallest doc_id as its representative.
2. Inverted lists of retained hashes bring together representatives that may be alike.  Two sketches
   with enough in common must share one of their rarest values, so only those are listed, and passages
   that very many documents quote rarely get into a list.
3. Within the lists, the similarity is estimated from the sketch of the union.  What seems alike
   forms candidate clusters.
4. Within the clusters, the exact Jaccard similarity of the full sets decides on each link.

Lists and clusters are compared in blocks of bounded size.  They yield spanning links, not all pairs,
and connected components of the links are the groups of near duplicates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpwise.llm.blocks import Sets, link_blocks, paired_blocks
from erpwise.llm.components import connected_components
from erpwise.llm.shingles import shingle_sets
from erpwise.llm.storage import read_table, stored

#: Retained hashes that the inverted lists are made of, and those that estimates use.
LISTED, SKETCH = 64, 128
#: Standard errors by which an estimate may fall short of the similarity.
MARGIN = 4.3
#: Documents in a block of a list, and shingles in a block of a cluster.
LIST_BLOCK, CLUSTER_BLOCK = 1024, 100_000


def shingle_table(documents: DataFrame, most: int | None) -> DataFrame:
    """doc_id, n_shingles, digest of the whole set, and its ``most`` smallest hashes (all: None) as ``set``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 512):
                part = batch.slice(k, 512)
                sets = list(shingle_sets(part.column("text")))
                kept = [s[:most] for s in sets]
                offsets = np.concatenate([[0], np.cumsum([len(s) for s in kept])]).astype(np.int32)
                columns = {
                    "doc_id": part.column("doc_id"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "digest": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    "set": pa.ListArray.from_arrays(offsets, np.concatenate(kept)),
                }
                yield pa.RecordBatch.from_pydict(columns)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(hashed, f"doc_id {kind}, n_shingles long, digest binary, set array<long>")


def _least_shared(size: int, similarity: float) -> int:
    """Hashes that the ``size`` smallest of one document share with another one's if the two are alike."""
    if size <= similarity * LISTED:
        return int(np.ceil(similarity * size))
    error = np.sqrt(LISTED * similarity * (1 - similarity))
    return int((similarity * LISTED - MARGIN * error) * size / LISTED)


def inverted_lists(sketches: DataFrame, similarity: float) -> DataFrame:
    """``value`` and ``doc_id`` for the rarest retained hashes of each document, where others have them too."""
    values = sketches.select("doc_id", F.size("set").alias("size"), F.explode("set").alias("value"))
    frequent = values.groupBy("value").agg(F.count(F.lit(1)).alias("documents")).filter("documents > 1")
    length = F.array(*(F.lit(n - max(_least_shared(n, similarity), 1) + 1) for n in range(1, LISTED + 1)))
    shared = (
        values.join(frequent, "value")
        .groupBy("doc_id", "size")
        .agg(F.array_sort(F.collect_list(F.struct("documents", "value"))).alias("shared"))
        .withColumn("listed", length[F.col("size") - 1] - (F.col("size") - F.size("shared")))
    )
    return shared.filter("listed > 0").select("doc_id", F.explode(F.slice("shared", 1, F.col("listed"))["value"]).alias("value"))


def estimated_alike(similarity: float):
    """Whether sketches seem alike, judged by the part of their union below the smaller of their largest hashes."""

    def alike(sets: Sets, i: int) -> np.ndarray:
        own, last = sets.values[sets.of(i)], sets.values[sets.starts + sets.sizes - 1]
        # A sketch that is the whole set knows all of it.
        end = np.where(sets.sizes < SKETCH, np.iinfo(np.int64).max, last)
        limit = np.minimum(end, end[i])
        mine = np.searchsorted(own, limit, side="right")
        theirs = np.where(end <= end[i], sets.sizes, np.add.reduceat((sets.values <= end[i]).astype(np.int32), sets.starts))
        shared = sets.shared(i)
        union = mine + theirs - shared
        return shared >= similarity * union - MARGIN * np.sqrt(similarity * (1 - similarity) * union)

    return alike


def exactly_alike(percent: int):
    """Whether 100 times the intersection is at least ``percent`` times the union."""

    def alike(sets: Sets, i: int) -> np.ndarray:
        shared = sets.shared(i).astype(np.int64)
        return 100 * shared >= percent * (sets.sizes[i] + sets.sizes - shared)

    return alike


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of ``percent`` % or more.

    ``documents`` has an integer doc_id and text; more columns are ignored.  Returns one row per row:
    doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and kept
    (doc_id = component_id).  Texts without words, null ones among them, are linked with nothing.  Rows
    that repeat a doc_id are in one component if their texts are alike.  Rows without a doc_id are not
    compared: their component_id is null and they are kept.  An empty table gives no rows.
    """
    similarity = percent / 100
    sketches = stored(shingle_table(documents, LISTED))
    words = sketches.filter("n_shingles > 0 and doc_id is not null")
    classes = stored(
        words.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    )
    single = words.join(classes, "digest", "left").filter("first is null or doc_id = first").dropDuplicates(["doc_id", "digest"])
    lists = stored(inverted_lists(single, similarity))

    candidates = stored(lists.select("doc_id").distinct())
    sets = stored(shingle_table(documents.select("doc_id", "text").join(candidates, "doc_id"), None).filter("n_shingles > 0"))
    sketch = F.struct(F.col("doc_id").cast("long").alias("id"), F.slice("set", 1, SKETCH).alias("set"))
    listed = lists.withColumn("weight", F.lit(1))
    seeming = link_blocks(paired_blocks(listed, sets.select("doc_id", sketch.alias("member")), "value", "doc_id", LIST_BLOCK), estimated_alike(similarity))
    clusters = connected_components(seeming).withColumnRenamed("id", "doc_id")

    whole = F.struct(F.col("doc_id").cast("long").alias("id"), "set")
    clustered = sets.join(clusters, "doc_id").select("component", "doc_id", F.col("n_shingles").alias("weight"))
    links = link_blocks(paired_blocks(clustered, sets.select("doc_id", whole.alias("member")), "component", "doc_id", CLUSTER_BLOCK), exactly_alike(percent))
    groups = stored(connected_components(links))

    of_class = F.when(F.col("n_shingles") > 0, F.coalesce("first", "doc_id")).otherwise(F.col("doc_id"))
    component = F.coalesce("component", "_class")
    return (
        sketches.select("doc_id", "n_shingles", "digest")
        .join(classes, "digest", "left")
        .withColumn("_class", of_class)
        .join(groups, F.col("_class") == F.col("id"), "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near duplicates in the whole ``documents`` table, at a similarity of 85 %."""
    return near_duplicates(read_table(spark, folder, "documents"), percent=85)
