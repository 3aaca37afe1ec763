"""Breadth-first search over a bipartite graph, where members of a group are one step apart."""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from rimeway.operators.integrity import union_all
from rimeway.operators.skew import lane, lookup_join
from rimeway.scratch import materialize

_LAYERS_PER_UNION = 50
_MAX_PARTITIONS = 1_024


class PartitionedMemberships:
    """Memberships that can still extend the search, hash-partitioned on demand by either column."""

    def __init__(self, df: DataFrame, rows_per_part: int):
        self.rows = materialize(df)
        self.size = self.rows.count()
        self.parts = min(math.ceil(self.size / rows_per_part), _MAX_PARTITIONS)
        self._by: dict[str, DataFrame] = {}

    def touching(self, keys_df: DataFrame) -> DataFrame:
        """Semi-join to `keys_df`, a single column of distinct keys, with partition pruning."""
        (key_col,) = keys_df.columns
        if self.parts <= 1:
            return lookup_join(self.rows, keys_df, key_col, "left_semi")
        partition_id = lane(self.parts, key_col).alias("part")
        if key_col not in self._by:
            partitioned_df = self.rows.select("*", partition_id).hint(
                "rebalance", "part"
            )
            self._by[key_col] = materialize(partitioned_df, partition_by="part")
        keys_df = materialize(keys_df)
        partitions_to_read = keys_df.agg(collect_set(partition_id)).first()[0]
        return (
            self._by[key_col]
            .filter(col("part").isin(partitions_to_read))
            .join(keys_df, key_col, "left_semi")
        )


def shortest_path_lengths(
    memberships_df: DataFrame,
    group_col: str,
    member_col: str,
    start_df: DataFrame,
    rows_per_part: int = 1_000_000,
) -> DataFrame:
    """Return the minimum number of `steps` from the members in `start_df` to each reachable member.

    The search traverses the memberships directly, so groups are never expanded into member pairs.
    Each layer holds the groups first reached at that step. Its neighbors can only be in the same,
    the previous or the next layer, so no growing visited set is needed. Only members of multiple
    groups (connectors) can extend a path; the others are assigned their steps at the end.

    A small frontier reads only the connector partitions it needs. Whenever over half of the
    connector rows belong to visited groups, they are rewritten without those groups.
    `memberships_df` must have distinct rows and should be materialized.
    """
    memberships_df = memberships_df.select(group_col, member_col)
    shared_members_df = memberships_df.groupBy(member_col).count().filter("count > 1")
    connectors = PartitionedMemberships(
        lookup_join(memberships_df, shared_members_df, member_col, "left_semi"),
        rows_per_part,
    )

    frontier_df = (
        memberships_df.join(start_df, member_col, "left_semi")
        .select(group_col)
        .distinct()
    )
    layers = []
    recent_layers = []
    visited_row_count = 0
    for steps in count(1):
        layer_df = materialize(frontier_df)
        layers.append(layer_df.withColumn("steps", lit(steps)))
        if layer_df.isEmpty():
            break
        if len(layers) == _LAYERS_PER_UNION:
            layers = [materialize(union_all(layers))]
        recent_layers = [*recent_layers[-1:], layer_df]
        outgoing_df = connectors.touching(layer_df)
        neighbors_df = (
            connectors.touching(outgoing_df.select(member_col).distinct())
            .select(group_col)
            .distinct()
        )
        frontier_df = neighbors_df.join(
            union_all(recent_layers), group_col, "left_anti"
        )
        if connectors.parts > 1:
            visited_row_count += outgoing_df.count()
        if 2 * visited_row_count > connectors.size:
            unvisited_df = connectors.rows.join(
                union_all(layers), group_col, "left_anti"
            )
            connectors = PartitionedMemberships(unvisited_df, rows_per_part)
            visited_row_count = 0

    reached_df = memberships_df.join(union_all(layers), group_col).select(
        member_col, "steps"
    )
    start_steps_df = start_df.select(member_col, lit(0).alias("steps"))
    return (
        reached_df.union(start_steps_df)
        .groupBy(member_col)
        .agg(F.min("steps").alias("steps"))
    )
