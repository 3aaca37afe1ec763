"""Skew-resistant joins and rankings that stay parallel when one key holds most rows."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from rimeway.session import get_shuffle_partitions

# Salts are hashed to partitions, so an even distribution needs several salts per partition.
SALTS_PER_PARTITION = 8
ROWS_PER_SALT = 1_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` that was just aggregated by the join key.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle. A fresh aggregate is already partitioned by the key and would be joined in place,
    sending all rows of a hot key to one task. Rebalancing the small side gives the join its own
    shuffle.
    """
    return df.join(lookup_df.hint("rebalance"), on, how)


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str, salt_col: str, how: str = "inner"
) -> DataFrame:
    """Join like `lookup_join`, but always spread hot keys over all tasks by salting on `salt_col`.

    Each `lookup_df` row is replicated only for the salts that occur with its key. `df` is scanned
    twice.
    """
    num_salts = SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_lane", lane(num_salts, salt_col))
    replicated_df = salted_df.select(on, "_lane").distinct().join(lookup_df, on)
    return salted_df.join(replicated_df, [on, "_lane"], how).drop("_lane")


class FanOutJoin:
    """Salted join for hot keys whose rows each produce many output rows.

    AQE detects skew from a join's input size, so it misses skew caused by fan-out. The hottest keys
    of `df` are salted in proportion to their row counts, and the other side is replicated for each
    salt. Only the hashes of these keys are collected, at most one per shuffle partition; no other
    key can exceed a partition's even share of the rows.
    """

    def __init__(self, df: DataFrame, *key: str):
        num_partitions = get_shuffle_partitions(df.sparkSession)
        self._hash = xxhash64(*key)
        required_salts = ceil(count("*") / ROWS_PER_SALT)
        salt_counts_df = df.groupBy(self._hash.alias("_key")).agg(
            required_salts.alias("_lanes")
        )
        hot_keys = (
            salt_counts_df.filter("_lanes > 1")
            .orderBy(desc("_lanes"), "_key")
            .take(num_partitions)
        )
        max_salts = SALTS_PER_PARTITION * num_partitions
        self._lanes = {
            key_hash: min(num_salts, max_salts) for key_hash, num_salts in hot_keys
        }

    def join(
        self,
        df: DataFrame,
        other_df: DataFrame,
        on: Sequence[str],
        salt_cols: Sequence[str],
    ) -> DataFrame:
        """Inner join on `on`, which must include the key; `salt_cols` distinguish a key's rows."""
        if not self._lanes:
            return df.join(other_df, list(on))
        hot_keys = pa.table(
            {"_key": list(self._lanes), "_lanes": list(self._lanes.values())}
        )
        hot_keys = broadcast(df.sparkSession.createDataFrame(hot_keys))

        def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
            with_salt_counts_df = side_df.withColumn("_key", self._hash).join(
                hot_keys, "_key", "left"
            )
            return with_salt_counts_df.withColumn("_lane", salt).drop("_key", "_lanes")

        num_salts = coalesce("_lanes", lit(1)).cast("int")
        replicated_df = add_salt(other_df, explode(sequence(lit(0), num_salts - 1)))
        # A broadcast join or coalescing of small partitions would undo the salting.
        salted_df = add_salt(df, lane(num_salts, *salt_cols))
        salted_df = salted_df.repartition(
            get_shuffle_partitions(df.sparkSession), *on, "_lane"
        )
        return salted_df.join(replicated_df.hint("merge"), [*on, "_lane"]).drop("_lane")


def fan_out_join(
    df: DataFrame, other_df: DataFrame, on: str, salt_col: str
) -> DataFrame:
    """Run a single `FanOutJoin`. `df` is scanned twice, so it should be materialized."""
    return FanOutJoin(df, on).join(df, other_df, [on], [salt_col])


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `limit` rows per key, ranked from 1 in `rank_col`.

    Spark also applies a limit on `row_number` before the shuffle, so each input partition sends at
    most `limit` rows per key, regardless of skew.
    """
    rank_window = Window.partitionBy(*key).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(rank_window)).filter(
        col(rank_col) <= limit
    )


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key; unlike with `dropDuplicates`, `order_by` determines the row to keep."""
    return top_per_key(df, key, order_by, 1, "_place").drop("_place")


def lane(num_salts: Column | int, *columns: Column | str) -> Column:
    """Hash `columns` to a salt from 0 to `num_salts - 1` that is stable across task retries."""
    return pmod(xxhash64(*columns), lit(num_salts)).cast("int")
