"""Exact set-similarity self-join using prefix and positional filtering."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, log2

from rimeway.operators.skew import lane, lookup_join
from rimeway.scratch import materialize

_BANDS_PER_FREQUENCY = 256


def find_overlapping_sets(members_df: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return all set pairs with a Jaccard similarity (`shared` / `combined`) >= `min_jaccard`.

    `members_df` holds distinct (`set_id`, `item`) rows. It is scanned several times, so it should
    be materialized. Each pair is returned once, with `set_a` < `set_b`.

    Items are ordered by ascending frequency. Two sets can meet the threshold only if both have
    enough items remaining at their first shared item, so candidates are generated only from each
    set's prefix of rare items. An item present in most sets therefore produces no pairs beyond
    those it actually makes similar.
    """
    num = min_jaccard.numerator
    denom = min_jaccard.denominator
    prefixes_df = materialize(
        _with_suffix_sizes(members_df).filter(f"items_left * {denom} >= size * {num}")
    )
    small_prefixes_df = prefixes_df.toDF(
        "item", "small", "small_size", "small_left"
    ).filter(f"small_left * {denom + num} >= small_size * {2 * num}")
    candidates_df = (
        small_prefixes_df.join(
            prefixes_df.toDF("item", "large", "large_size", "large_left"), "item"
        )
        .filter(
            "small_size < large_size or (small_size = large_size and small < large)"
        )
        .withColumn("sizes", col("small_size") + col("large_size"))
        .filter(f"least(small_left, large_left) * {denom + num} >= sizes * {num}")
        .select("small", "large", "sizes")
        .distinct()
    )
    return (
        candidates_df.join(members_df.withColumnRenamed("set_id", "small"), "small")
        .join(
            members_df.withColumnRenamed("set_id", "large"),
            ["large", "item"],
            "left_semi",
        )
        .groupBy("small", "large", "sizes")
        .agg(count("*").alias("shared"))
        .selectExpr(
            "least(small, large) as set_a",
            "greatest(small, large) as set_b",
            "shared",
            "sizes - shared as combined",
        )
        .filter(f"shared * {denom} >= combined * {num}")
    )


def _with_suffix_sizes(members_df: DataFrame) -> DataFrame:
    """Return the set size and suffix size for each occurrence of an item found in multiple sets.

    The suffix size, `items_left`, counts the set's items from this one onward. The ordering is
    bucketed into a fixed number of bands, and items in the same band share a rank. This admits a
    few more candidates, but lets a very large set be aggregated rather than sorted.
    """
    item_counts_df = members_df.groupBy("item").agg(count("*").alias("sets"))
    band = floor(4 * log2("sets")) * _BANDS_PER_FREQUENCY + lane(
        _BANDS_PER_FREQUENCY, "item"
    )
    banded_df = lookup_join(members_df, item_counts_df, "item").withColumn("band", band)
    set_window = Window.partitionBy("set_id")
    band_sizes_df = (
        banded_df.groupBy("set_id", "band")
        .count()
        .withColumn("items_left", F.sum("count").over(set_window.orderBy(desc("band"))))
        .withColumn("size", F.sum("count").over(set_window))
    )
    shared_items_df = banded_df.filter("sets > 1").join(
        band_sizes_df, ["set_id", "band"]
    )
    return shared_items_df.select("item", "set_id", "size", "items_left")
