"""Connected components by iterative local contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, min_by

from rimeway.parallel import register_pickle_by_value
from rimeway.scratch import materialize

register_pickle_by_value(__name__)

# An odd multiplier permutes the 64-bit ids, avoiding the worst case on chains of increasing ids.
_HASH_MULTIPLIER = np.int64(0x5851F42D4C957F2D)


def connected_components(
    edges: DataFrame, edges_per_chunk: int = 2_000_000
) -> DataFrame:
    """Label each node in `edges` (bigint columns `a`, `b`) with a representative `component` node.

    Each task contracts chunks of its edges to one root per local component. Roots that share a node
    are linked, and those edges form the much smaller graph for the next iteration. A node is
    shuffled once per chunk regardless of its degree, and even a long chain converges in a
    logarithmic number of iterations. An isolated node with a self-loop is its own component.
    """

    def contract_partition(batches):
        for chunk in _iter_chunks(batches, edges_per_chunk):
            yield find_local_roots(chunk["a"].to_numpy(), chunk["b"].to_numpy())

    min_priority_root = min_by("root", "priority").over(Window.partitionBy("node"))
    labels_by_iteration = []
    while True:
        # Sort so that a retried task produces the same chunks and the same roots.
        sorted_edges = edges.distinct().sortWithinPartitions("a", "b")
        roots = sorted_edges.mapInArrow(
            contract_partition, "node bigint, root bigint, priority bigint"
        )
        roots = materialize(
            roots.select("node", "root", min_priority_root.alias("component"))
        )
        labels_by_iteration.append(roots.select("node", "component").distinct())
        edges = roots.filter("root != component").selectExpr(
            "root as a", "component as b"
        )
        if edges.isEmpty():
            break

    labels = labels_by_iteration.pop()
    for previous_labels in reversed(labels_by_iteration):
        merged = previous_labels.join(
            labels.toDF("component", "merged_into"), "component", "left"
        )
        labels = materialize(
            merged.select(
                "node", coalesce("merged_into", "component").alias("component")
            )
        )
    return labels


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            buffer.append(batch.slice(start, chunk_size))
            row_count += buffer[-1].num_rows
            if row_count >= chunk_size:
                yield pa.Table.from_batches(buffer)
                buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def find_local_roots(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Map each node to the lowest-priority node reachable through the given edges."""
    endpoints = np.concatenate([a, b])
    priority, first_idx, inverse = np.unique(
        endpoints * _HASH_MULTIPLIER, return_index=True, return_inverse=True
    )
    node = endpoints[first_idx]
    root = np.arange(len(first_idx))
    src, dst = np.split(inverse, 2)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return pa.record_batch(
        {"node": node, "root": node[root], "priority": priority[root]}
    )
