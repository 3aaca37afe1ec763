"""Sharding by weighted rendezvous hashing, so that few records move when the shards change.

Each record's key is scored against every shard, and the highest score wins. Adding a shard, or
raising its weight, moves records only into that shard; setting a weight to 0 moves only that
shard's records.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    floor,
    lit,
    log,
    row_number,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from rimeway.llm.prefix_sums import compute_bucket_totals
from rimeway.session import get_shuffle_partitions


def shard_for_key(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard index for `key`. A shard's expected share is proportional to its weight.

    Equal keys, including nulls, map to the same shard. Ties go to the lower shard index.
    """
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "Shard weights must be finite and not negative, and one must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        return weight / -log(_uniform_hash(key, shard))

    scores = transform(lit([float(weight) for weight in weights]), score_shard)
    ranked = transform(
        scores, lambda score, shard: struct(score, (-shard).alias("precedence"))
    )
    return -array_max(ranked)["precedence"]


def assign_shards(
    df: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Assign each row a `shard` and `slot`, nesting it in a `record` struct to avoid name clashes.

    Slots number a shard's records consecutively from 0, ordered by a hash of the key, so reading
    in slot order gives a reproducible shuffle. Each shard is split into hash ranges, as many as its
    share of the shuffle partitions, and each task sorts one range. Assignment depends only on the
    key: null is treated like any other key, and rows with the same key get adjacent slots.
    """
    shard, sort_key = col("group"), col("order")
    sharded_df = df.select(
        struct("*").alias("record"),
        shard_for_key(col(key), weights).alias("group"),
        _uniform_hash(col(key), lit("slot")).alias("order"),
    )
    shares = np.array(weights) / sum(weights)
    range_counts = np.ceil(shares * get_shuffle_partitions(df.sparkSession)).astype(
        np.int32
    )
    first = lit(range_counts.cumsum() - range_counts)[shard]
    count = lit(range_counts)[shard]
    sharded_df = sharded_df.withColumn(
        "stretch", (first + floor(sort_key * count)).cast("int")
    )

    # Small enough to broadcast: one row per output partition.
    offsets_df = broadcast(compute_bucket_totals(sharded_df, lit(1)))
    range_window = Window.partitionBy("group", "stretch").orderBy(
        sort_key, col("record")[key]
    )
    slot = col("start") + row_number().over(range_window) - 1
    return (
        sharded_df.join(offsets_df, ["group", "stretch"])
        .repartitionById(int(range_counts.sum()), "stretch")
        .select("record", shard.alias("shard"), slot.alias("slot"))
    )


def write_shards(
    df: DataFrame, path: str, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Write the result of `assign_shards` as Parquet, partitioned by shard, and read it back.

    `path` must not exist yet. Each file holds consecutive slots; empty shards have no directory.
    """
    sharded_df = assign_shards(df, weights, key)
    sharded_df.write.parquet(path, partitionBy="shard", compression="zstd")
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def find_shard_moves(
    sharded_df: DataFrame, new_weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Return the rows of an `assign_shards` result that change shard, with their `new_shard`."""
    new_shard = shard_for_key(col("record")[key], new_weights)
    return sharded_df.withColumn("new_shard", new_shard).filter("new_shard != shard")


def _uniform_hash(*columns: Column) -> Column:
    """Hash the columns to a value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2.0**52
