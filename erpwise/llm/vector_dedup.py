"""Near-duplicate vectors by random-hyperplane signs, exact cosines and connected components.

The signs of a vector's products with a few random hyperplanes name its bucket in a table.  Similar
vectors often fall on the same sides, so with several tables nearly every similar pair meets in some
bucket.  There, exact cosines in double precision decide.  Equal vectors are compared once and counted.  Large buckets
are compared in blocks of bounded size.  A block yields how many links each vector has and spanning
links, never all pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpwise.llm.blocks import each_block, paired_blocks, smallest_ids
from erpwise.llm.components import connected_components
from erpwise.llm.frequent import join_counted
from erpwise.llm.storage import read_table, stored

BLOCK = 1024


def table_shape(rows: int, similarity: float, missed: float, bucket: int = 256) -> tuple[int, int]:
    """Hyperplanes per table and tables, so that buckets hold about ``bucket`` of ``rows`` vectors and a
    pair at ``similarity`` misses all tables with a probability of at most ``missed``."""
    planes = min(62, max(4, math.ceil(math.log2(max(rows, 1) / bucket)))) if rows > bucket else 4
    meets = (1 - math.acos(similarity) / math.pi) ** planes
    return planes, math.ceil(math.log(missed) / math.log1p(-meets))


def _units(lists: pa.ListArray, length: int) -> np.ndarray:
    """Vectors of one length scaled to length 1, in double precision; rows of nan for those that are zero or not finite."""
    x = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    scale = np.abs(x).max(axis=1)
    x = x / np.where(np.isfinite(scale) & (scale > 0), scale, np.nan)[:, None]
    return x / np.linalg.norm(x, axis=1)[:, None]


def usable(embedding: str) -> Column:
    """Whether a vector has a direction: it isn't null or zero, and all its components are finite."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def signatures(vectors: DataFrame, planes: int, tables: int, seed: int = 0) -> DataFrame:
    """vec_id, ``vector`` (a digest of it), embedding and its bucket in each table as ``buckets``.

    Vectors that are null, zero or hold null or non-finite components are left out.  Each length of
    vector has its own hyperplanes and buckets.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            for length in np.unique(lengths[lengths > 0]).tolist():
                at = np.flatnonzero(lengths == length)
                x = _units(lists.take(pa.array(at)), length)
                good = np.isfinite(x[:, 0])
                at, x = at[good], x[good]
                if not len(at):
                    continue
                normals = np.random.default_rng([seed, length]).standard_normal((length, tables * planes))
                signs = (x @ normals > 0).reshape(-1, tables, planes)
                rows = batch.take(pa.array(at))
                raw = rows.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
                digests = [int.from_bytes(hashlib.blake2b(v.tobytes(), digest_size=8).digest(), "little", signed=True) for v in raw]
                buckets = pa.array(list(signs @ (1 << np.arange(planes, dtype=np.int64))), pa.list_(pa.int64()))
                columns = [rows.column("vec_id"), pa.array(digests, pa.int64()), rows.column("embedding"), buckets]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "vector", "embedding", "buckets"])

    kind, numbers = (vectors.schema[c].dataType.simpleString() for c in ("vec_id", "embedding"))
    return vectors.select("vec_id", "embedding").mapInArrow(sign, f"vec_id {kind}, vector long, embedding {numbers}, buckets array<long>")


def _connected(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A label for each of ``n`` nodes, the same for nodes that the links between ``a`` and ``b`` connect."""
    label, before = np.arange(n), None
    while before is None or (label != before).any():
        before = label.copy()
        np.minimum.at(label, a, before[b])
        np.minimum.at(label, b, before[a])
        label = label[label]
    return label


def compare_blocks(blocks: DataFrame, similarity: float) -> DataFrame:
    """From blocks of members (id, copies, embedding, buckets): rows (a, b, n).

    A row says that ``a`` has ``n`` links that no earlier table has counted, and that it is connected to ``b``.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, parts in each_block(batches):
            units = [_units(p.field("embedding"), key["length"]) for p in parts]
            linked = units[0] @ units[-1].T >= similarity
            if len(parts) == 1:
                np.fill_diagonal(linked, False)
            if not linked.any():
                continue
            new, (i, j) = linked.copy(), np.nonzero(linked)
            left, right = (p.field("buckets").flatten().to_numpy().reshape(len(p), -1) for p in (parts[0], parts[-1]))
            for t in range(key["table"]):
                new[i, j] &= left[i, t] != right[j, t]
            ids, copies = (np.concatenate([p.field(c).to_numpy() for p in parts]) for c in ("id", "copies"))
            across = len(parts) == 2
            n = new @ copies[len(parts[0]) * across :]
            if across:
                n = np.concatenate([n, copies[: len(parts[0])] @ new])
            root = smallest_ids(ids, _connected(len(ids), i, j + len(parts[0]) * across))
            some = (root != ids) | (n > 0)
            yield pa.RecordBatch.from_arrays([pa.array(c[some].astype(np.int64)) for c in (ids, root, n)], names=["a", "b", "n"])

    return blocks.mapInArrow(compare, "a long, b long, n long")


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.95, missed: float = 1e-4) -> DataFrame:
    """Link vectors with a cosine of at least ``similarity`` and group what is connected.

    ``vectors`` has an integer vec_id and embedding, an array of numbers; more columns are ignored.  Returns one
    row per row: vec_id, n_links, component_id (the smallest vec_id reachable, itself included) and
    kept (vec_id = component_id).  Links are never wrong; one at exactly ``similarity`` is missed with a
    probability of ``missed``, closer ones far less.  Vectors that are null, zero or not finite are
    linked with nothing.  Rows that repeat a vec_id are vectors of their own; rows without one are
    not compared and are kept.  An empty table gives no rows.
    """
    planes, tables = table_shape(vectors.count(), similarity, missed)
    signed = stored(signatures(vectors.filter("vec_id is not null"), planes, tables))
    distinct = stored(
        signed.groupBy("vector").agg(
            F.min("vec_id").cast("long").alias("first"), F.count(F.lit(1)).alias("copies"), F.any_value("embedding").alias("embedding"), F.any_value("buckets").alias("buckets")
        )
    )
    bucket = F.struct("table", "bucket", F.size("embedding").alias("length"))
    members = distinct.select("vector", "embedding", F.posexplode("buckets").alias("table", "bucket")).select("vector", bucket.alias("bucket"), F.lit(1).alias("weight"))
    member = F.struct(F.col("vector").alias("id"), "copies", "embedding", "buckets")
    found = stored(compare_blocks(paired_blocks(members, distinct.select("vector", member.alias("member")), "bucket", "vector", BLOCK), similarity))

    groups = connected_components(found.select("a", "b")).withColumnRenamed("id", "vector")
    links = found.groupBy(F.col("a").alias("vector")).agg(F.sum("n").alias("n"))
    known = distinct.select("vector", "first", "copies").join(groups, "vector", "left").join(links, "vector", "left")
    known = stored(known.select("vector", "first", "copies", F.coalesce("component", "vector").alias("component"), (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links")))
    smallest = known.groupBy("component").agg(F.min("first").alias("component_id"))
    known = stored(known.join(smallest, "component").select("vector", "copies", "n_links", "component_id"))

    kind = vectors.schema["vec_id"].dataType
    compared = join_counted(signed.select("vec_id", "vector"), known, "vector", "copies").select("vec_id", "n_links", F.col("component_id").cast(kind).alias("component_id"))
    unusable = vectors.select("vec_id", (F.col("vec_id").isNull() | ~usable("embedding")).alias("_unusable")).filter("_unusable")
    alone = unusable.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return compared.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near duplicates in the whole ``embeddings`` table, whatever their labels."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
