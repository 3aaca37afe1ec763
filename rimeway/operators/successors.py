"""Pairing of consecutive rows in arbitrarily long series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead, max_by, min_by, shiftright


def consecutive_value_pairs(
    df: DataFrame,
    series_col: str,
    position_col: str,
    value_col: str,
    chunk_bits: int = 14,
) -> DataFrame:
    """Pair each row's value (`source`) with the next value in its series (`target`).

    `value_col` must be non-null, and `position_col` an integer that is unique within its series. A
    plain `lead` would sort a skewed series in a single task. Instead, each chunk of 2**`chunk_bits`
    positions is paired independently, and only the first and last value of each chunk enter the
    window that pairs across chunk boundaries.
    """
    chunked_df = df.withColumn("_stretch", shiftright(position_col, chunk_bits))
    chunked_df = chunked_df.repartition(series_col, "_stretch")
    next_value = lead(value_col).over(
        Window.partitionBy(series_col, "_stretch").orderBy(position_col)
    )
    within_chunk_df = chunked_df.select(
        col(value_col).alias("source"), next_value.alias("target")
    )

    boundaries_df = chunked_df.groupBy(series_col, "_stretch").agg(
        min_by(value_col, position_col).alias("first"),
        max_by(value_col, position_col).alias("source"),
    )
    next_chunk_first = lead("first").over(
        Window.partitionBy(series_col).orderBy("_stretch")
    )
    cross_chunk_df = boundaries_df.select("source", next_chunk_first.alias("target"))
    return within_chunk_df.unionByName(cross_chunk_df).filter(col("target").isNotNull())
