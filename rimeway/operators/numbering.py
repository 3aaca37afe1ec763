"""Gapless numbering without a global sort."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from rimeway.operators.skew import lane
from rimeway.session import get_shuffle_partitions

MAX_BROADCAST_BUCKETS = 1_000_000
MIN_NUMBERS_PER_PARTITION = 100_000
MAX_NUMBERS_PER_PARTITION = 50_000_000


class RangeAllocator:
    """Allocates a range of `size` numbers to each row of `df`; the ranges cover 0 to total - 1.

    Rows in a lower tier get lower numbers. `tiers` are non-null, low-cardinality columns, such as
    a day; `key` uniquely identifies a row within its tier.

    Each tier is salted into `lanes` buckets. Only the bucket sizes are collected to the driver and
    summed; each bucket then numbers its rows independently. The numbering is deterministic, so a
    retried task assigns the same numbers.

    Attributes:
        totals: the sum of "size" and of each of the `measures`, keyed by name.
    """

    def __init__(
        self,
        df: DataFrame,
        size: Column,
        tiers: Sequence[str],
        key: Sequence[str],
        lanes: int,
        **measures: Column,
    ):
        self._bucket, self._key = [*tiers, "_lane"], key
        self._sizing = {"_lane": lane(lanes, *key), "_size": size.cast("bigint")}
        sum_cols = {"size": col("_size"), **measures}
        self._buckets = (
            df.withColumns(self._sizing)
            .groupBy(*self._bucket)
            .agg(*[F.sum(column).alias(name) for name, column in sum_cols.items()])
            .toArrow()
            .sort_by([(column, "ascending") for column in self._bucket])
        )
        self.totals = {
            name: int(self._buckets[name].to_numpy().sum()) for name in sum_cols
        }

    def apply(self, df: DataFrame) -> DataFrame:
        """Add an `offset` column with the start of each row's range.

        `df` must hold the same rows that were passed to the constructor, but may have additional
        columns. Rows of size 0 are dropped. Each output partition holds a contiguous range of
        numbers, and therefore only one or two tiers.
        """
        spark = df.sparkSession
        num_partitions = _choose_partition_count(
            self.totals["size"], get_shuffle_partitions(spark)
        )
        offsets_df = spark.createDataFrame(
            _compute_bucket_offsets(self._buckets, self._bucket, num_partitions)
        )
        if self._buckets.num_rows <= MAX_BROADCAST_BUCKETS:
            offsets_df = broadcast(offsets_df)

        bucket_window = Window.partitionBy("_partition", *self._bucket).orderBy(
            *self._key
        )
        running_total = F.sum("_size").over(
            bucket_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            df.withColumns(self._sizing)
            .filter("_size > 0")
            .join(offsets_df, self._bucket)
            .repartitionById(num_partitions, "_partition")
            .withColumn("offset", col("_start") + running_total - col("_size"))
            .drop("_lane", "_size", "_start", "_partition")
        )


def _choose_partition_count(total_size: int, shuffle_partitions: int) -> int:
    """Return the configured parallelism, adjusted to avoid undersized or oversized partitions."""
    max_partitions = math.ceil(total_size / MIN_NUMBERS_PER_PARTITION)
    min_partitions = math.ceil(total_size / MAX_NUMBERS_PER_PARTITION)
    return max(min(shuffle_partitions, max_partitions), min_partitions, 2)


def _compute_bucket_offsets(
    buckets: pa.Table, bucket_cols: Sequence[str], num_partitions: int
) -> pa.Table:
    """Return each bucket's start offset and the equal-width range partition containing it."""
    sizes = buckets["size"].to_numpy()
    offsets = sizes.cumsum() - sizes
    partition_size = max(math.ceil(sizes.sum() / num_partitions), 1)
    return (
        buckets.select(bucket_cols)
        .append_column("_start", pa.array(offsets, pa.int64()))
        .append_column("_partition", pa.array(offsets // partition_size, pa.int32()))
    )
