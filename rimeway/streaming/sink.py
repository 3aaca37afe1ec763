"""Exactly-once `foreachBatch` sink for the warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rimeway.scratch import scratch_scope
from rimeway.session import ensure_min_shuffle_partitions
from rimeway.warehouse.store import Transaction, Warehouse

BatchHandler = Callable[[Transaction, DataFrame], object]

WRITES_PER_COMPACTION = 8


def apply_batch_idempotently(
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
    batch: DataFrame,
    batch_id: int,
) -> None:
    """Commit a batch's writes atomically with its batch ID, skipping already committed batches."""
    last_batch_key = f"last_batch:{name}"
    with scratch_scope(warehouse.spark), warehouse.begin() as txn:
        if batch_id > txn.marks.get(last_batch_key, -1):
            handler(txn, batch)
            _compact_recent_writes(txn)
            txn.marks[last_batch_key] = batch_id


def _compact_recent_writes(txn: Transaction) -> None:
    """Run tiered compaction: every 8th version merges the last 8, every 64th the last 64, etc.

    This keeps both the number of directories per day partition and write amplification logarithmic
    in the number of batches.
    """
    version, num_versions = txn.version + 1, 1
    while version % (num_versions * WRITES_PER_COMPACTION) == 0:
        num_versions *= WRITES_PER_COMPACTION
    for table in txn.grown.values():
        txn.compact(table, after_version=version - num_versions)


def with_shuffle_scaling(handler: BatchHandler) -> BatchHandler:
    """Wrap a handler that shuffles its whole batch so a backlog runs as more tasks, not larger ones."""

    def wrapper(txn: Transaction, batch: DataFrame) -> object:
        num_partitions = batch.rdd.getNumPartitions()
        # The batch uses the stream's cloned session and the stored tables don't, so configure both.
        for spark in (batch.sparkSession, txn.spark):
            ensure_min_shuffle_partitions(spark, num_partitions)
        return handler(txn, batch)

    return wrapper


def create_warehouse_writer(
    stream: DataFrame, warehouse: Warehouse, name: str, handler: BatchHandler
) -> DataStreamWriter:
    """Return a writer that runs `handler` on each micro-batch and checkpoints in the warehouse.

    Call `start()` on it to run continuously, or pass it to `run_available_now`.
    """
    return (
        stream.writeStream.foreachBatch(
            lambda batch, batch_id: apply_batch_idempotently(
                warehouse, name, handler, batch, batch_id
            )
        )
    ).option("checkpointLocation", f"{warehouse.root}/_streams/{name}")


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
