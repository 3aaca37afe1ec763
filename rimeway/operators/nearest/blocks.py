"""Shuffle-based nearest-neighbour join for site tables too large to broadcast.

Sites are partitioned into spatially compact blocks of equal row count, so a dense area produces
many small blocks rather than one skewed cell. Only the blocks' bounding boxes are broadcast. Each
point is shuffled to its nearest block first, then to any other candidate blocks that could contain
a closer site. Most points have no such candidates.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from rimeway.operators.nearest.boxtree import BoxTree
from rimeway.operators.nearest.search import NearestSearch
from rimeway.operators.skew import lane, top_per_key
from rimeway.parallel import broadcast_to_tasks, register_pickle_by_value
from rimeway.scratch import materialize
from rimeway.session import get_shuffle_partitions

register_pickle_by_value(__name__)

_NO_BLOCK = -1

# Called inside a task; returns a tree of the blocks' bounding boxes and the block id of each box.
BlockIndexLoader = Callable[[], tuple[BoxTree, np.ndarray]]


@dataclass(frozen=True)
class JoinLimits:
    """Limits on how much data the join may broadcast or send to a single task."""

    broadcast_sites: int = 200_000
    broadcast_bytes_per_site: int = 400
    sites_per_block: int = 1 << 16
    points_per_task: int = 250_000
    # Block size grows to keep to this many blocks, which bounds the size of the broadcast index.
    blocks: int = 1 << 18


def join_by_blocks(
    points: DataFrame, sites: DataFrame, search: NearestSearch, sizes: JoinLimits
) -> DataFrame:
    """Compute `nearest_join` without collecting or broadcasting either side."""
    blocks = _partition_into_blocks(sites, search, sizes)
    load_index = _broadcast_block_index(blocks, search)
    assigned_points = materialize(_assign_nearest_block(points, load_index, search))
    schema = search.matched_schema(assigned_points, sites)

    def search_block(block_points: pa.Table, block: pa.Table) -> pa.Table:
        return search.match(block_points, search.index(block))

    def search_nearest_block(block_points: pa.Table, block: pa.Table) -> pa.Table:
        matched = search_block(block_points, block)
        return matched.append_column("_rivals", _rivals(matched, load_index, search))

    first_pass_schema = StructType(list(schema)).add("_rivals", ArrayType(LongType()))
    first_pass = materialize(
        _search_blocks(
            assigned_points, blocks, search_nearest_block, first_pass_schema, sizes
        )
    )
    resolved = first_pass.filter("size(_rivals) = 0")
    unresolved = first_pass.filter("size(_rivals) > 0")

    unresolved_points = unresolved.filter("coalesce(place, 1) = 1")
    probes = unresolved_points.withColumn("_block", explode("_rivals")).select(
        assigned_points.columns
    )
    second_pass = _search_blocks(probes, blocks, search_block, schema, sizes)
    reranked = _select_nearest_candidates(
        unresolved.drop("_rivals").unionByName(second_pass), search
    )
    return resolved.drop("_rivals").unionByName(reranked).drop("_block", "_point")


def _partition_into_blocks(
    sites: DataFrame, search: NearestSearch, sizes: JoinLimits
) -> DataFrame:
    """Apply sort-tile packing: range-partition on the first axis, then split along the second."""
    sites = materialize(sites)
    site_count = sites.count()
    block_size = max(sizes.sites_per_block, math.ceil(site_count / sizes.blocks))
    num_blocks = max(math.ceil(site_count / block_size), 1)
    num_partitions = max(
        math.isqrt(num_blocks),
        min(num_blocks, get_shuffle_partitions(sites.sparkSession)),
    )
    return materialize(
        sites.repartitionByRange(num_partitions, *search.columns)
        .sortWithinPartitions(*search.columns[1:], search.columns[0])
        .withColumn("_block", expr(f"monotonically_increasing_id() div {block_size}"))
    )


def _broadcast_block_index(
    blocks: DataFrame, search: NearestSearch
) -> BlockIndexLoader:
    bounds: list[Column] = []
    for column in search.columns:
        bounds += [
            F.min(column).alias(f"low_{column}"),
            F.max(column).alias(f"high_{column}"),
        ]
    boxes = blocks.groupBy("_block").agg(*bounds).toArrow()
    low = search.positions(boxes, "low_")
    high = search.positions(boxes, "high_")
    tree = BoxTree(low, high, grouped=bool(search.by))
    return broadcast_to_tasks(blocks.sparkSession, (tree, boxes["_block"].to_numpy()))


def _assign_nearest_block(
    points: DataFrame, load_index: BlockIndexLoader, search: NearestSearch
) -> DataFrame:
    """Add each point's nearest `_block` and a `_point` id that is only stable once materialized."""

    def assign_blocks(batches):
        tree, block_ids = load_index()
        for batch in batches:
            table = pa.table(batch)
            point_idx, block_idx, _ = tree.nearest(search.positions(table))
            nearest_block = np.full(table.num_rows, _NO_BLOCK)
            nearest_block[point_idx] = block_ids[block_idx]
            yield batch.append_column("_block", pa.array(nearest_block))

    schema = StructType(list(points.schema)).add("_block", LongType()).toNullable()
    return points.mapInArrow(assign_blocks, schema).withColumn(
        "_point", monotonically_increasing_id()
    )


def _rivals(
    matched: pa.Table, load_index: BlockIndexLoader, search: NearestSearch
) -> pa.Array:
    """For each row, list the other blocks within its point's current k-th nearest distance."""
    tree, block_ids = load_index()
    _, first_idx, inverse, match_counts = np.unique(
        matched["_point"].to_numpy(),
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    farthest = matched.take(first_idx + match_counts - 1)
    max_distance = np.where(
        match_counts == search.neighbours, farthest["distance"].to_numpy(), np.inf
    )
    max_distance[np.isnan(max_distance)] = np.inf
    point_idx, block_idx, _ = tree.within(search.positions(farthest), max_distance)
    is_other_block = block_ids[block_idx] != farthest["_block"].to_numpy()[point_idx]
    offsets = np.searchsorted(
        point_idx[is_other_block], np.arange(farthest.num_rows + 1)
    )
    return pa.ListArray.from_arrays(offsets, block_ids[block_idx[is_other_block]]).take(
        inverse
    )


def _search_blocks(
    points: DataFrame,
    blocks: DataFrame,
    search_block: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    sizes: JoinLimits,
) -> DataFrame:
    """Cogroup and search points by block. Hot blocks are salted and replicated to avoid skew."""
    point_cols = points.columns
    num_salts = ceil(count("*") / sizes.points_per_task).cast("int")
    # Safe to broadcast: one small row per block, and `JoinLimits.blocks` bounds the block count.
    salt_counts = broadcast(points.groupBy("_block").agg(num_salts.alias("_lanes")))

    def group_by_salted_block(df: DataFrame, salt: Column) -> GroupedData:
        salted_df = df.join(salt_counts, "_block").select(
            *df.columns, salt.alias("_lane")
        )
        return salted_df.groupBy("_block", "_lane")

    def search_group(group_points: pa.Table, block: pa.Table) -> pa.Table:
        return search_block(group_points.select(point_cols), block)

    salted_points = group_by_salted_block(points, lane(col("_lanes"), "_point"))
    replicated_blocks = group_by_salted_block(
        blocks, expr("explode(sequence(0, _lanes - 1))")
    )
    return salted_points.cogroup(replicated_blocks).applyInArrow(search_group, schema)


def _select_nearest_candidates(
    candidates: DataFrame, search: NearestSearch
) -> DataFrame:
    """Keep each point's nearest sites across all searched blocks and recompute their rank."""
    order_by = [asc_nulls_last("distance"), *search.ties]
    is_matched = col("distance").isNotNull()
    return (
        top_per_key(candidates.drop("place"), ["_point"], order_by, search.neighbours)
        .filter(is_matched | (col("place") == 1))
        .withColumn("place", when(is_matched, col("place")))
    )
