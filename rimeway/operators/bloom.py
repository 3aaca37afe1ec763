"""Bloom filter that drops most non-matching rows before a join's shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr

# Caps the filter at 2**21 64-bit words, regardless of the number of keys.
_WORD_INDEX_BITS = 21


def apply_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows of `df` that match a row of `keys` (null-safe), plus some false positives.

    The keys are broadcast as a Bloom filter, so `df` is filtered without a shuffle. The false
    positive rate is negligible for thousands of keys and about 1% for ten million.
    The key columns must have the same types on both sides.
    """
    word_index, bit_mask = _hash_to_word_and_mask(keys.columns)
    filter_df = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_set")
    )
    probe_df = df.withColumns({"_probe": word_index, "_bits": bit_mask})
    might_contain = expr("_probe = _word and _set & _bits = _bits")
    return probe_df.join(broadcast(filter_df), might_contain, "left_semi").drop(
        "_probe", "_bits"
    )


def _hash_to_word_and_mask(columns: Sequence[str]) -> tuple[Column, Column]:
    digest = f"xxhash64({', '.join(f'`{column}`' for column in columns)})"
    bits = (
        f"shiftleft(1L, int(shiftright({digest}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    return expr(f"shiftrightunsigned({digest}, {64 - _WORD_INDEX_BITS})"), expr(
        " | ".join(bits)
    )
