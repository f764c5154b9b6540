"""Running stock-movement totals from the transaction history read as a stream.

Transactions arrive in modified_date order, some long after their transaction
date, and some are sent again.  The stream keeps, in its checkpointed state,
every transaction id seen so far (a copy counts once however late it arrives)
and the running totals per product and movement type.  Nothing is dropped for
lateness, so no watermark bounds the state; on a cluster, run it with the
RocksDB state store (see ``erpwise.session.RECOMMENDED_CONF``).

Each micro-batch writes the complete current result to a new folder of the
totals table, and readers take the newest complete one.  They never see a table
half written, and a batch replayed after a failure only writes the same rows
again: restarts neither lose nor double-count movements.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from erpwise.plans.common import shape
from erpwise.session import checkpoint_dir
from erpwise.sources.schemas import RAW_SCHEMAS

TOTALS_SPEC = (
    "product_id bigint, transaction_type string, movements bigint, quantity bigint, cost decimal(29,4), "
    "first_date timestamp_ntz, last_date timestamp_ntz"
)


def movement_totals(movements: DataFrame) -> DataFrame:
    """Totals per product and movement type over distinct transaction ids.

    Works on a streaming or a static DataFrame of transaction_history rows.
    """
    distinct = movements.dropDuplicates(["transaction_id"])
    return distinct.groupBy("product_id", "transaction_type").agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum("quantity").alias("quantity"),
        F.sum("actual_cost").cast("decimal(29,4)").alias("cost"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )


def start_stock_movement_stream(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    checkpoint_path: str | None = None,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the streaming job over Parquet files arriving under ``source_path``.

    The checkpoint (offsets and state) defaults to a folder under the session's
    shared checkpoint directory.  With ``available_now`` the query processes what
    has arrived and stops; otherwise it runs on ``processing_time`` triggers.
    """
    checkpoint_path = checkpoint_path or f"{checkpoint_dir(spark).rstrip('/')}/stock_movement_stream"
    reader = spark.readStream.schema(RAW_SCHEMAS["transaction_history"])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    totals = movement_totals(reader.parquet(source_path))

    def write_totals(batch: DataFrame, epoch_id: int) -> None:
        batch.write.parquet(f"{output_path}/epoch={epoch_id}/attempt={time.time_ns()}")

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_path).foreachBatch(
        write_totals
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_stock_movement_stream(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    checkpoint_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every file that has arrived, then return the current totals table."""
    query = start_stock_movement_stream(
        spark, source_path, output_path, checkpoint_path, max_files_per_trigger=max_files_per_trigger
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_totals(spark, output_path)


def read_totals(spark: SparkSession, output_path: str) -> DataFrame:
    """The newest totals written by the stream, in their declared column types."""
    written = spark.read.parquet(output_path)
    newest = written.agg(F.max(F.struct("epoch", "attempt")).alias("newest")).first()["newest"]
    if newest is not None:
        written = written.filter((F.col("epoch") == newest["epoch"]) & (F.col("attempt") == newest["attempt"]))
    return shape(written, TOTALS_SPEC)


def stock_movement_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of the whole transaction history in ``folder``, read in place as a stream.

    State and totals go to a new folder under the session's checkpoint directory.
    """
    own = f"{checkpoint_dir(spark).rstrip('/')}/stock_movements-{uuid.uuid4().hex}"
    # A pattern lets the stream read a table that is a single file as well as a folder of files.
    source = f"{folder.rstrip('/')}/transaction_history.parque[t]"
    return run_stock_movement_stream(spark, source, f"{own}/totals", f"{own}/state")


STOCK_MOVEMENT_TOTALS_SQL = """
WITH movements AS (SELECT DISTINCT ON (transaction_id) * FROM transaction_history)
SELECT product_id, transaction_type, count(*) AS movements, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(actual_cost) AS DECIMAL(29,4)) AS cost, min(transaction_date) AS first_date,
       max(transaction_date) AS last_date
FROM movements GROUP BY product_id, transaction_type"""
