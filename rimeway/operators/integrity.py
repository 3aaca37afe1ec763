"""Database-style constraint checks, implemented as queries that return the violations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from rimeway.operators.skew import lookup_join


class ValidationResult(NamedTuple):
    """Input split into accepted and rejected rows; rejected rows have a `reason`."""

    accepted: DataFrame
    rejected: DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def any_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true if any of the columns is null."""
    return expr(" or ".join(f"`{column}` is null" for column in columns))


def repeated_keys(df: DataFrame, key: Sequence[str], *aggregates: Column) -> DataFrame:
    """Return duplicate keys with their `row_count`, ignoring keys that contain a null."""
    grouped = df.filter(~any_null(key)).groupBy(*key)
    return grouped.agg(count("*").alias("row_count"), *aggregates).filter(
        "row_count > 1"
    )


def find_orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return non-null `foreign_key` values with no parent, as `missing_key` and `child_rows`.

    Both sides are reduced to one row per key before the join, so hot keys cause no skew.
    """
    child_keys = (
        child_df.filter(col(foreign_key).isNotNull())
        .groupBy(col(foreign_key).alias("missing_key"))
        .agg(count("*").alias("child_rows"))
    )
    parent_keys = parent_df.select(col(parent_key).alias("missing_key")).distinct()
    return child_keys.join(parent_keys, "missing_key", "left_anti")


def validate_by_key(
    df: DataFrame, key: Sequence[str], attributes: Sequence[str]
) -> ValidationResult:
    """Deduplicate by key, rejecting all rows of any key with conflicting attributes.

    `df` must have a `reason` column that is non-null for rows already known to be invalid. Exact
    duplicates collapse to one row. A key is consistent if and only if its min and max attribute
    structs are equal, which takes a single aggregation with a map-side combine.
    """
    valid_df = df.filter(col("reason").isNull())
    attrs = struct(*attributes)
    key_bounds = valid_df.groupBy(*key).agg(
        F.min(attrs).alias("low"), F.max(attrs).alias("high")
    )
    is_consistent = col("low") == col("high")
    conflicting_df = lookup_join(
        valid_df, key_bounds.filter(~is_consistent).select(*key), list(key), "left_semi"
    )
    rejected_df = df.filter(col("reason").isNotNull()).unionByName(
        conflicting_df.withColumn("reason", lit("conflicting_key"))
    )
    return ValidationResult(
        key_bounds.filter(is_consistent).select(*key, "low.*"), rejected_df
    )
