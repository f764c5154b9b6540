"""Tables kept for the length of a job in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from erpwise.session import checkpoint_dir


#: Bytes of rows that go to a Python worker at a time; ten thousand long texts would take far more.
BATCH_BYTES = 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Bound the batches of rows for Python workers by their size while a job runs; the session keeps its own setting."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(BATCH_BYTES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage in a way that survives lost executors, and tells the planner the table's
    real size, so that a join broadcasts it only below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``, a local path or one in any store that Spark reads."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
