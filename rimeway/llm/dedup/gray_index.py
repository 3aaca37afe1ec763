"""Exact Hamming distance self-join of fingerprints, using a hierarchical index in Gray order.

Adjacent codes in Gray order share most of their leading bits. Each index node covers a contiguous
range of codes and stores the bits common to all of them. If two nodes already differ in too many
of those bits, the pair is pruned along with all of its descendant pairs.

Fingerprints within distance `d` match on at least one of `d + 1` bit bands. The index therefore has
one tree per band, built on codes rotated to start with that band, and any mismatch within the band
prunes the pair. Levels above the leaf blocks are DataFrames that Spark joins; levels within a block
are built by the task that searches it. Blocks are split by row count, regardless of data skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    col,
    explode,
    expr,
    lit,
    shiftright,
    struct,
    when,
)

from rimeway.llm.dedup.gray_tree import find_close_pairs
from rimeway.llm.prefix_sums import range_bucket, with_positions
from rimeway.operators.components import find_local_roots
from rimeway.parallel import register_pickle_by_value
from rimeway.scratch import materialize
from rimeway.session import get_shuffle_partitions

register_pickle_by_value(__name__)

_SIGN_BIT = -(2**63)

# Block schema: `in_all` and `in_any` are the bitwise AND and OR of the codes, and `first` and
# `last` are the Gray ranks of the first and last code.
_BLOCK_FIELDS = {
    "tree": "int",
    **dict.fromkeys(["in_all", "in_any", "first", "last"], "bigint"),
    "codes": "array<bigint>",
}


def build_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    block_size: int = 10_000,
    fan_out: int = 32,
) -> DataFrame:
    """Build edges (`a`, `b`) between the distinct bigint values of the `fingerprint` column.

    Two fingerprints are in the same connected component if and only if they are linked by a path
    whose steps each differ in at most `max_distance` bits. Each task reduces its matching pairs to
    a spanning forest, so a dense cluster never emits all of its pairs.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    band_bits = 64 // (max_distance + 1)
    blocks = materialize(
        _build_leaf_blocks(fingerprints, max_distance + 1, band_bits, block_size)
    )
    candidate_pairs = _find_candidate_block_pairs(
        blocks.drop("codes"), max_distance, band_bits, fan_out
    )

    def search_block_pairs(batches):
        for batch in batches:
            for tree, left, right in zip(*batch.columns):
                code_arrays = left.values.to_numpy(), (
                    right.values.to_numpy() if right.is_valid else None
                )
                yield from _build_spanning_forest(
                    *code_arrays, max_distance, band_bits, tree.as_py() * band_bits
                )

    block_codes = blocks.select("tree", "first", "codes")
    return (
        candidate_pairs.join(block_codes.toDF("tree", "one", "left"), ["tree", "one"])
        .join(block_codes.toDF("tree", "other", "right"), ["tree", "other"])
        .repartition(
            get_shuffle_partitions(fingerprints.sparkSession), "tree", "one", "other"
        )
        .select("tree", "left", when(expr("one != other"), col("right")).alias("right"))
        .mapInArrow(search_block_pairs, "a bigint, b bigint")
    )


def _build_leaf_blocks(
    fingerprints: DataFrame, n_trees: int, band_bits: int, block_size: int
) -> DataFrame:
    """Build the Spark-level leaf nodes, each with up to `block_size` consecutive `codes` of a `tree`."""
    exploded = fingerprints.withColumn("tree", explode(lit(list(range(n_trees)))))
    rotation = f"tree * {band_bits}"
    rotated_code = expr(
        f"shiftleft(fingerprint, {rotation}) | shiftrightunsigned(fingerprint, 64 - {rotation})"
    )
    entries = exploded.select(
        "tree", rotated_code.alias("code"), rotated_code.alias("rank")
    )
    for shift in (1, 2, 4, 8, 16, 32):
        entries = entries.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    entries = entries.withColumn("rank", col("rank").bitwiseXOR(_SIGN_BIT))

    def pack_blocks(batches):
        for batch in batches:
            tree_ids, codes, ranks = (column.to_numpy() for column in batch.columns)
            boundaries = {
                *range(0, len(tree_ids), block_size),
                *np.flatnonzero(np.diff(tree_ids)) + 1,
            }
            starts = np.array(sorted(boundaries), np.intp)
            offsets = np.append(starts, len(tree_ids))
            bit_aggs = (
                ufunc.reduceat(codes, starts)
                for ufunc in (np.bitwise_and, np.bitwise_or)
            )
            block_columns = [
                tree_ids[starts],
                *bit_aggs,
                ranks[starts],
                ranks[offsets[1:] - 1],
            ]
            yield pa.record_batch(
                [*block_columns, pa.ListArray.from_arrays(offsets, codes)],
                list(_BLOCK_FIELDS),
            )

    sorted_entries = entries.repartitionByRange("tree", "rank").sortWithinPartitions(
        "tree", "rank"
    )
    return sorted_entries.mapInArrow(
        pack_blocks, ", ".join(map(" ".join, _BLOCK_FIELDS.items()))
    )


def _find_candidate_block_pairs(
    blocks: DataFrame, max_distance: int, band_bits: int, fan_out: int
) -> DataFrame:
    """Traverse each tree top-down and return the unpruned block pairs, keyed by their first ranks."""
    bucket_cols = {"group": col("tree"), "stretch": range_bucket(col("first"), 64)}
    indexed_blocks = materialize(
        with_positions(blocks.withColumns(bucket_cols), ["first"])
    )
    max_position = indexed_blocks.agg(F.max("position")).first()[0] or 0
    diff_bits = "(a.in_all & ~b.in_any) | (b.in_all & ~a.in_any)"
    bands_overlap = shiftright("a.last", 64 - band_bits) >= shiftright(
        "b.first", 64 - band_bits
    )

    pairs = indexed_blocks.filter("position = 0").selectExpr(
        "tree", "0L as one", "0L as other"
    )
    for level in reversed(range(math.ceil(math.log(max_position + 2, fan_out)))):
        nodes = indexed_blocks.groupBy(
            "tree", expr(f"position div {fan_out**level} as node")
        ).agg(
            bit_and("in_all").alias("in_all"),
            bit_or("in_any").alias("in_any"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        children = nodes.select("tree", expr(f"node div {fan_out}"), struct("*"))
        key_col = "node" if level else "first"
        pairs = (
            pairs.join(children.toDF("tree", "one", "a"), ["tree", "one"])
            .join(children.toDF("tree", "other", "b"), ["tree", "other"])
            .filter(f"a.node <= b.node and bit_count({diff_bits}) <= {max_distance}")
            .filter(bands_overlap)
            .selectExpr("tree", f"a.{key_col} as one", f"b.{key_col} as other")
        )
    return pairs


def _build_spanning_forest(
    left: np.ndarray,
    right: np.ndarray | None,
    max_distance: int,
    band_bits: int,
    rotation: int,
) -> Iterator[pa.RecordBatch]:
    """Reduce the matching pairs of two blocks to edges from fingerprints to their component roots."""
    left = left.view(np.uint64)
    right = None if right is None else right.view(np.uint64)
    nodes = roots = np.empty(0, np.int64)
    for left_idx, right_idx in find_close_pairs(left, right, max_distance, band_bits):
        endpoints = np.stack(
            [left[left_idx], (left if right is None else right)[right_idx]]
        )
        endpoints = (endpoints >> rotation | endpoints << (64 - rotation) % 64).view(
            np.int64
        )
        components = find_local_roots(
            np.append(nodes, endpoints[0]), np.append(roots, endpoints[1])
        )
        nodes = components["node"].to_numpy()
        roots = components["root"].to_numpy()
    yield pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})
