"""Scratch storage for intermediate results in the cluster's shared checkpoint directory.

Data written there survives executor loss. Each application uses its own subdirectory, which is
deleted when the application ends; nothing else in the shared directory is modified.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rimeway.folders import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_lock = threading.Lock()
_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rimeway-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    with _lock:
        checkpoint_dir = get_checkpoint_dir(spark)
        cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
        if cache_key not in _application_folders:
            _application_folders[cache_key] = TemporaryFolder(
                spark, checkpoint_dir, "rimeway"
            ).location
        return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, valid until the enclosing `scratch_scope` or the application ends."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so long-running jobs don't accumulate them."""
    folder = TemporaryFolder(spark, _get_application_folder(spark), "scope")
    token = _scope_folder.set(folder.location)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `df` to scratch storage as Parquet and read it back.

    This truncates the lineage, freezes non-deterministic columns and gives the optimizer the actual
    size. Later filters on the `partition_by` column benefit from partition pruning.
    """
    location = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(location, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(location)
