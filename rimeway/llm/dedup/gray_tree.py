"""Lower levels of the Gray-order index, which search a pair of code blocks within one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from rimeway.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum number of node pairs expanded at once. Bounds memory use however many codes match.
_MAX_FRONTIER_SIZE = 1 << 16


def find_close_pairs(
    left: np.ndarray, right: np.ndarray | None, max_distance: int, band_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of code pairs that share their top `band_bits` and are within `max_distance`.

    The codes must be unsigned and sorted in Gray order. If `right` is None, `left` is self-joined
    and each pair of distinct indices is yielded once.
    """
    depth = (max(len(left), 0 if right is None else len(right)) - 1).bit_length()
    left_levels = _build_tree_levels(left, depth)
    right_levels = left_levels if right is None else _build_tree_levels(right, depth)
    stack = [(0, *np.zeros((2, 1), np.intp), np.zeros(1, np.uint8))]
    while stack:
        level, left_idx, right_idx, distance = stack.pop()
        left_nodes = left_levels[level]
        right_nodes = right_levels[level]
        is_valid = (left_idx < left_nodes.shape[1]) & (right_idx < right_nodes.shape[1])
        if right is None:
            is_valid &= (
                left_idx < right_idx if level == depth else left_idx <= right_idx
            )
        left_idx = left_idx[is_valid]
        right_idx = right_idx[is_valid]
        distance = distance[is_valid]

        left_mask, left_new_mask, left_pattern = left_nodes.take(left_idx, axis=1)
        right_mask, right_new_mask, right_pattern = right_nodes.take(right_idx, axis=1)
        diff_bits = (
            (left_pattern ^ right_pattern)
            & left_mask
            & right_mask
            & (left_new_mask | right_new_mask)
        )
        distance = distance + np.bitwise_count(diff_bits)
        is_close = (distance <= max_distance) & (diff_bits >> (64 - band_bits) == 0)
        left_idx = left_idx[is_close]
        right_idx = right_idx[is_close]
        distance = distance[is_close]
        if level == depth:
            yield left_idx, right_idx
            continue
        for start in range(0, len(left_idx), _MAX_FRONTIER_SIZE):
            chunk = slice(start, start + _MAX_FRONTIER_SIZE)
            left_child_idx = (2 * left_idx[chunk, None] + [0, 0, 1, 1]).ravel()
            right_child_idx = (2 * right_idx[chunk, None] + [0, 1, 0, 1]).ravel()
            stack.append(
                (level + 1, left_child_idx, right_child_idx, distance[chunk].repeat(4))
            )


def _build_tree_levels(codes: np.ndarray, depth: int) -> list[np.ndarray]:
    """Build a binary tree over the codes, root level first. Node `i` has children `2i` and `2i+1`.

    Each level has three rows: the mask of bits common to all codes under a node, the subset of
    that mask not already in its parent's mask, and the values of the common bits.
    """
    and_levels, or_levels = [codes], [codes]
    for _ in range(depth):
        pair_starts = np.arange(0, len(and_levels[0]), 2)
        and_levels.insert(0, np.bitwise_and.reduceat(and_levels[0], pair_starts))
        or_levels.insert(0, np.bitwise_or.reduceat(or_levels[0], pair_starts))
    levels, parent_mask = [], np.zeros(1, np.uint64)
    for pattern, union in zip(and_levels, or_levels):
        mask = pattern | ~union
        levels.append(
            np.stack([mask, mask & ~parent_mask[np.arange(len(mask)) // 2], pattern])
        )
        parent_mask = mask
    return levels
