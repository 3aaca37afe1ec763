"""In-memory spatial index over a set of sites or the bounding boxes of all blocks."""

from __future__ import annotations

import numpy as np

from rimeway.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_LEAF_SIZE = 4
MAX_FRONTIER_PAIRS = 1 << 15


class BoxTree:
    """A balanced k-d tree over boxes, with queries vectorized over arrays of points.

    Arrays have one row per axis, and a point is a box with equal low and high corners. Distances
    are squared. A query returns three parallel arrays: point index, box index and distance.

    If `grouped`, the first axis holds a group id. It does not contribute to the distance, but a
    point only matches boxes whose range includes its group.

    Attributes:
        order: input box indexes, sorted so that every node covers a contiguous range.
        edges: per level, the start and end offsets of the nodes' ranges.
        boxes: the low and high corners of the boxes, sorted by `order`.
        nodes: per level, the low and high corners of each node's bounding box.
    """

    def __init__(
        self, low: np.ndarray, high: np.ndarray, neighbours: int = 1, grouped=False
    ):
        num_boxes = low.shape[1]
        self.grouped = grouped
        self.neighbours = min(neighbours, num_boxes)
        depth = max(num_boxes // max(MIN_LEAF_SIZE, neighbours), 1).bit_length() - 1
        self.edges = [
            (np.arange(2**level + 1) * num_boxes) >> level for level in range(depth + 1)
        ]
        self.order = np.arange(num_boxes)
        for offsets in self.edges[:-1]:
            # Split each node at the median: by group if it has several, else on its widest axis.
            corners = low[:, self.order]
            mins, maxs = _bounding_boxes(corners, corners, offsets)
            node_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            split_axis = np.where(
                grouped & (maxs[0] > mins[0]), 0, (maxs - mins).argmax(axis=0)
            )
            sort_key = corners[split_axis[node_idx], np.arange(num_boxes)]
            self.order = self.order[np.lexsort((sort_key, node_idx))]
        self.boxes = low[:, self.order], high[:, self.order]
        self.nodes = (
            [_bounding_boxes(*self.boxes, offsets) for offsets in self.edges]
            if num_boxes
            else []
        )

    def within(self, points: np.ndarray, max_distance: np.ndarray):
        """Return all boxes within `max_distance` of each point, ordered by point."""
        return _select_closest_hits(
            self._search(points, max_distance, shrinking=False), len(self.order)
        )

    def nearest(self, points: np.ndarray):
        """Return each point's nearest boxes at any distance, ordered by point, distance and box."""
        hit_batches = self._search(
            points, np.full(points.shape[1], np.inf), shrinking=True
        )
        return _select_closest_hits(
            (_select_closest_hits([hits], self.neighbours) for hits in hit_batches),
            self.neighbours,
        )

    def _search(self, points: np.ndarray, max_distance: np.ndarray, shrinking: bool):
        """Traverse the tree with a frontier of (point, node) pairs, batched to bound memory use.

        If `shrinking`, each point's `max_distance` is tightened in place as closer boxes are found.
        """
        all_point_idx = np.arange(points.shape[1])
        stack = [(0, all_point_idx, np.zeros_like(all_point_idx))] if self.nodes else []
        while stack:
            level, point_idx, node_idx = stack.pop()
            if len(point_idx) > MAX_FRONTIER_PAIRS:
                stack += zip(
                    [level] * 2,
                    np.array_split(point_idx, 2),
                    np.array_split(node_idx, 2),
                )
                continue
            coords, starts = points[:, point_idx], self.edges[level][node_idx]
            if shrinking:
                # A node's first k boxes give an upper bound on the k-th nearest distance.
                candidate_distances = [
                    self._gap(coords, self.boxes, starts + i)
                    for i in range(self.neighbours)
                ]
                np.fmin.at(max_distance, point_idx, np.max(candidate_distances, axis=0))
            in_range = (
                self._gap(coords, self.nodes[level], node_idx)
                <= max_distance[point_idx]
            )
            point_idx, node_idx, starts = (
                point_idx[in_range],
                node_idx[in_range],
                starts[in_range],
            )
            if level + 1 < len(self.nodes):
                stack.append(
                    (
                        level + 1,
                        point_idx.repeat(2),
                        (2 * node_idx[:, None] + [0, 1]).ravel(),
                    )
                )
                continue
            # These nodes are leaves: pair each point with every box in its leaf.
            leaf_sizes = self.edges[level][node_idx + 1] - starts
            box_idx = np.arange(leaf_sizes.sum()) + np.repeat(
                starts - leaf_sizes.cumsum() + leaf_sizes, leaf_sizes
            )
            point_idx = point_idx.repeat(leaf_sizes)
            distance = self._gap(points[:, point_idx], self.boxes, box_idx)
            is_hit = distance <= max_distance[point_idx]
            yield point_idx[is_hit], self.order[box_idx[is_hit]], distance[is_hit]

    def _gap(self, points: np.ndarray, boxes, box_idx: np.ndarray) -> np.ndarray:
        """Return squared point-to-box distances: 0 inside the box, NaN outside its group range."""
        total = np.zeros(len(box_idx))
        for axis, (position, low, high) in enumerate(zip(points, *boxes)):
            delta = position - np.minimum(
                np.maximum(position, low[box_idx]), high[box_idx]
            )
            total += (
                np.where(delta, np.nan, 0)
                if self.grouped and axis == 0
                else delta * delta
            )
        return total


def _bounding_boxes(low: np.ndarray, high: np.ndarray, offsets: np.ndarray):
    starts = offsets[:-1]
    return np.minimum.reduceat(low, starts, axis=1), np.maximum.reduceat(
        high, starts, axis=1
    )


def _select_closest_hits(hit_batches, max_hits: int):
    empty_hits = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    point_idx, box_idx, distance = (
        np.concatenate(parts) for parts in zip(empty_hits, *hit_batches)
    )
    order = np.lexsort((box_idx, distance, point_idx))
    order = order[places(point_idx[order]) <= max_hits]
    return point_idx[order], box_idx[order], distance[order]


def places(point_idx: np.ndarray) -> np.ndarray:
    """Return the 1-based rank of each hit within its point. `point_idx` must be sorted."""
    return np.arange(1, len(point_idx) + 1) - np.searchsorted(point_idx, point_idx)
