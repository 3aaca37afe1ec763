"""An acceptor that restricts a lattice of pieces to the single path produced by BPE merging.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the
encoding of its own concatenated text. The acceptor's state is therefore just the previous piece.
There are too many arcs to store, so they are computed lazily and cached.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np

from rimeway.llm.ragged import lengths_to_offsets
from rimeway.llm.tokens.model_file import NORMAL, PieceModel
from rimeway.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

_CACHE_BITS = 20
_HASH_MULTIPLIER = np.int64(0x5851F42D4C957F2D)
_NO_MERGE = -np.inf


class MergeFilter:
    """Checks which pieces BPE can produce (`reachable`) and which may be adjacent (`allows`).

    Stores each piece's merge history: for every merge that builds the piece, the merge's score and
    the piece's first and last parts before that merge.
    """

    def __init__(self, model: PieceModel):
        ids = model.normal_ids
        scores = dict(zip(ids, model.scores[list(ids.values())].tolist()))
        histories = [
            (
                list(_iter_merge_history(piece, scores))
                if kind == NORMAL
                else [(_NO_MERGE, None, None)]
            )
            for piece, kind in zip(model.pieces, model.kinds)
        ]
        steps = [step for history in histories for step in history]
        self._size = len(model.pieces) + 1
        self.reachable = np.array(
            [h[-1][1] == piece for h, piece in zip(histories, model.pieces)]
        )
        self._first_step = lengths_to_offsets([len(history) for history in histories])
        self._score = np.array([score for score, _, _ in steps])
        self._head = np.array([ids.get(head, self._size - 1) for _, head, _ in steps])
        self._tail = np.array([ids.get(tail, self._size - 1) for _, _, tail in steps])

        merges = {self._size**2: _NO_MERGE}
        for piece, score in scores.items():
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    merges[ids[piece[:split]] * self._size + ids[piece[split:]]] = score
        self._merge_pairs = np.array(sorted(merges))
        self._merge_scores = np.array(
            [merges[pair] for pair in self._merge_pairs.tolist()]
        )
        self._cache: np.ndarray | None = None

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if self._cache is None:
            self._cache = np.full(1 << _CACHE_BITS, -1)
        pairs = left * self._size + right
        slots = (pairs * _HASH_MULTIPLIER) >> (64 - _CACHE_BITS)
        entries = self._cache.take(slots)
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            entries[misses] = (
                new_pairs << 1 | self._stay_apart(*np.divmod(new_pairs, self._size))
            )[inverse]
            self._cache[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Mask the pairs with no cross-boundary merge, replaying merges by score, then leftmost."""
        is_allowed = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = self._first_step[left]
        right = self._first_step[right]
        while len(pending):
            boundary_pair = self._tail[left] * self._size + self._head[right]
            idx = np.searchsorted(self._merge_pairs, boundary_pair)
            cross_score = np.where(
                self._merge_pairs[idx] == boundary_pair,
                self._merge_scores[idx],
                _NO_MERGE,
            )
            left_score = self._score[left]
            right_score = self._score[right]
            merges_across = (cross_score > left_score) & (cross_score >= right_score)
            is_allowed[pending[merges_across]] = False
            is_active = ~merges_across & (
                np.maximum(left_score, right_score) > _NO_MERGE
            )
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_allowed


def _iter_merge_history(
    piece: str, scores: Mapping[str, float]
) -> Iterator[tuple[float, str, str]]:
    parts = list(piece)
    while True:
        pair_scores = [scores.get(a + b, _NO_MERGE) for a, b in zip(parts, parts[1:])]
        best_score = max(pair_scores, default=_NO_MERGE)
        yield best_score, parts[0], parts[-1]
        if best_score == _NO_MERGE:
            return
        idx = pair_scores.index(best_score)
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
