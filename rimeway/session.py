"""Spark session creation and default configuration for the jobs."""

from __future__ import annotations

import threading
from collections.abc import Mapping

from pyspark.sql import SparkSession

# These never affect results, so values set by the cluster or the caller always take precedence.
RUNTIME_DEFAULTS = {
    # Split skewed join partitions even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Observations compress to a few bytes per row, so even a file of a few MB needs many tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # A few stops or routes fan out into very many rows, so avoid coalescing even small partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Avoid launching one task per directory when listing thousands of feed directories.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256",
    # Each task writes facts for only a few days, so concurrent writers let it skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}

# An observation takes 3 bytes in Parquet, 25 in a shuffle and over 100 in a sort or a hash table.
# With Spark's default partition sizes, one task would hold tens of millions of them.
OBSERVATION_SPLIT_MB = 8
OBSERVATION_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": f"{OBSERVATION_SPLIT_MB}m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

STARTUP_DEFAULTS = {
    "spark.app.name": "rimeway",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load runs dozens of small, similar plans; keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Records the partition count set by this module, to distinguish it from one set by the caller.
_SCALED_PARTITIONS_KEY = "spark.rimeway.shuffle.widenedTo"
_partition_scaling_lock = threading.Lock()


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = RUNTIME_DEFAULTS
) -> SparkSession:
    """Apply each default that is not already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def ensure_min_shuffle_partitions(spark: SparkSession, min_partitions: int) -> None:
    """Raise the initial shuffle partition count to at least `min_partitions`, unless the caller set it.

    Passing an input's scan task count keeps each post-shuffle task's share no larger than a scan
    task's, however the input grows. Adaptive execution coalesces partitions that turn out small.
    The count never decreases, since DataFrames read earlier may not have been evaluated yet.
    """
    with _partition_scaling_lock:
        initial_partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        if initial_partitions not in (
            None,
            spark.conf.get(_SCALED_PARTITIONS_KEY, None),
        ):
            return
        shuffle_partitions = get_shuffle_partitions(spark)
        if initial_partitions or min_partitions > shuffle_partitions:
            for key in (_INITIAL_PARTITIONS_KEY, _SCALED_PARTITIONS_KEY):
                spark.conf.set(
                    key,
                    max(
                        min_partitions, shuffle_partitions, int(initial_partitions or 0)
                    ),
                )


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session or reuse the active one. If omitted, `master` comes from `spark-submit`."""
    active_session = SparkSession.getActiveSession()
    builder = SparkSession.builder.config(
        map={} if active_session else STARTUP_DEFAULTS
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.config(map=dict(settings or {})).getOrCreate())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_initial_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, which grows with the inputs read so far."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or get_shuffle_partitions(spark)
    )
