"""Prefix sums within groups of any size, without sorting a whole group in one task.

Rows must have a non-null `group` and bucket key `stretch`. A group's buckets are consecutive ranges
of its sort order. Only the bucket totals are combined in one task; each bucket is sorted separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

_BUCKET_KEYS = ["group", "stretch"]


def range_bucket(key: Column, min_buckets: int) -> Column:
    """Map a random 64-bit `key` to one of at least `min_buckets` equal ranges, preserving order.

    Unlike sampled range bounds, these are deterministic across runs and retries.
    """
    return shiftright(key, 64 - max(min_buckets - 1, 1).bit_length())


def compute_bucket_totals(df: DataFrame, amount: Column) -> DataFrame:
    """Sum `amount` per `group` and `stretch` as `total`, with the sum of earlier buckets as `start`."""
    bucket_totals = df.groupBy(*_BUCKET_KEYS).agg(F.sum(amount).alias("total"))
    running_total = F.sum("total").over(Window.partitionBy("group").orderBy("stretch"))
    return bucket_totals.withColumn("start", running_total - col("total"))


def with_prefix_sums(
    df: DataFrame,
    bucket_totals: DataFrame,
    order_by: Sequence[Column | str],
    amount: Column,
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `amount` within each group.

    `bucket_totals` comes from `compute_bucket_totals`. Any extra columns it has are passed through,
    which avoids a separate skewed join on `group`.
    """
    bucket_window = Window.partitionBy(*_BUCKET_KEYS).orderBy(*order_by)
    running_total = F.sum(amount).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    summed_df = df.join(bucket_totals, _BUCKET_KEYS).withColumn(
        "before", col("start") + running_total - amount
    )
    return summed_df.drop("total", "start")


def with_positions(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add `position`, the zero-based row number within each group. `df` is scanned twice."""
    one = lit(1)
    numbered_df = with_prefix_sums(df, compute_bucket_totals(df, one), order_by, one)
    return numbered_df.withColumnRenamed("before", "position")
