"""Cover trees and dual-tree maximum inner product search."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from rimeway.llm.ragged import lengths_to_offsets, concat_ranges
from rimeway.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

# The covering radius shrinks by at least this factor from one level to the next.
BASE = 1.3
# Number of adjacent query nodes traversed together, as the rows of one matrix product.
_QUERY_BATCH_SIZE = 32
# Bounds are widened by this fraction of the maximum possible score to absorb rounding error.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class Level:
    """A tree level. Node `i` covers points `starts[i]:starts[i + 1]` within `radii[i]` of the first."""

    starts: np.ndarray
    radii: np.ndarray


class CoverTree:
    """A cover tree over a non-empty block of points. Construction computes their full Gram matrix.

    `points` holds the input permuted by `order`, so that each node is a contiguous slice with its
    centre first. A node's first child shares its centre, its children cover all of its points, and
    their centres are separated by more than their covering radius. Singleton nodes are repeated on
    deeper levels, so the last level has one node per point.
    """

    def __init__(self, points: np.ndarray):
        sq_distances = _squared_distances(points)
        self.order = np.arange(len(points))
        self.levels = []
        starts = np.array([0, len(points)])
        while True:
            self.points = points[self.order]
            centres = self.points[np.repeat(starts[:-1], np.diff(starts))]
            radii = np.maximum.reduceat(
                np.linalg.norm(self.points - centres, axis=1), starts[:-1]
            )
            self.levels.append(Level(starts, radii))
            if len(radii) == len(points):
                break
            child_starts = [starts]
            for node in np.flatnonzero(np.diff(starts) > 1):
                span = slice(*starts[node : node + 2])
                children = _split_node(self.order[span], sq_distances)
                self.order[span] = np.concatenate(children)
                child_starts.append(
                    span.start + lengths_to_offsets([len(child) for child in children])
                )
            starts = np.unique(np.concatenate(child_starts))
        self.norms = np.linalg.norm(self.points, axis=1)

    def level(self, depth: int) -> Level:
        return self.levels[min(depth, len(self.levels) - 1)]

    def descend(self, depth: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of `nodes` and, for each child, its parent's index in `nodes`."""
        starts = self.level(depth).starts
        child_starts = self.level(depth + 1).starts
        first, end = np.searchsorted(child_starts, [starts[nodes], starts[nodes + 1]])
        return concat_ranges(first, end - first), np.repeat(
            np.arange(len(nodes)), end - first
        )


def _squared_distances(points: np.ndarray) -> np.ndarray:
    sq_distances = points @ points.T
    sq_norms = sq_distances.diagonal().copy()
    sq_distances *= -2
    sq_distances += sq_norms
    sq_distances += sq_norms[:, None]
    return sq_distances


def _split_node(members: np.ndarray, sq_distances: np.ndarray) -> list[np.ndarray]:
    """Split a node with a greedy epsilon-net at the next scale. Duplicates become separate leaves."""
    sq_radius = sq_distances[members[0], members].max()
    if sq_radius <= 0:
        return list(members[:, None])
    scale = BASE ** (math.ceil(math.log(sq_radius, BASE) / 2 - 1e-9) - 1)
    children = []
    while len(members):
        is_covered = sq_distances[members[0]].take(members) <= scale**2
        children.append(members[is_covered])
        members = members[~is_covered]
    return children


def find_candidate_pairs(
    query_tree: CoverTree, data_tree: CoverTree, k: int, min_scores: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of query and data points whose inner product may be in the query's top `k`.

    `min_scores` is a known lower bound on each query's result scores. A pair of nodes is pruned when
    the upper bound from their centres and covering radii is below the smallest lower bound in the
    query node. Ties are never pruned.
    """
    min_scores = min_scores[query_tree.order]
    max_depth = max(len(query_tree.levels), len(data_tree.levels)) - 1
    levels = map(query_tree.level, range(max_depth + 1))
    node_min_scores = [
        np.minimum.reduceat(min_scores, level.starts[:-1]) for level in levels
    ]
    root = np.zeros(1, np.intp)
    stack = [(0, root, root, np.ones((1, 1), bool), np.full(1, -np.inf))]
    while stack:
        depth, query_nodes, data_nodes, is_candidate, lower_bounds = stack.pop()
        query_level = query_tree.level(depth)
        data_level = data_tree.level(depth)
        query_centres = query_level.starts[query_nodes]
        data_centres = data_level.starts[data_nodes]
        query_norms = query_tree.norms[query_centres]
        data_norms = data_tree.norms[data_centres]
        query_radii = (
            query_level.radii[query_nodes] * (1 + TOLERANCE) + query_norms * TOLERANCE
        )
        data_radii = data_level.radii[data_nodes] * (1 + TOLERANCE)

        scores = query_tree.points[query_centres] @ data_tree.points[data_centres].T
        margins = np.outer(query_radii, data_norms)
        lower_bounds = np.maximum(lower_bounds, node_min_scores[depth][query_nodes])
        if len(data_nodes) >= k:
            lower_bounds = np.maximum(
                lower_bounds, np.partition(scores - margins, -k, axis=1)[:, -k]
            )
        upper_bounds = (
            scores + margins + np.outer(query_norms + query_radii, data_radii)
        )
        is_candidate &= upper_bounds >= lower_bounds[:, None]

        if depth == max_depth:
            rows, columns = np.nonzero(is_candidate)
            yield query_tree.order[query_centres[rows]], data_tree.order[
                data_centres[columns]
            ]
            continue
        active_rows = np.flatnonzero(is_candidate.any(axis=1))
        query_children, parents = query_tree.descend(depth, query_nodes[active_rows])
        for start in range(0, len(query_children), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            rows = active_rows[parents[batch]]
            active_columns = np.flatnonzero(is_candidate[rows].any(axis=0))
            data_children, columns = data_tree.descend(
                depth, data_nodes[active_columns]
            )
            child_mask = is_candidate[rows].take(active_columns[columns], axis=1)
            stack.append(
                (
                    depth + 1,
                    query_children[batch],
                    data_children,
                    child_mask,
                    lower_bounds[rows],
                )
            )
