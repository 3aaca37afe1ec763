"""A SentencePiece model as a weighted finite-state transducer from bytes to piece ids."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from rimeway.llm.ragged import RaggedArray
from rimeway.llm.texts import is_utf8_start_byte
from rimeway.llm.tokens.machines import (
    UNKNOWN_PENALTY,
    Lexicon,
    PreTokeniser,
    lockstep_depth,
)
from rimeway.llm.tokens.merge_filter import MergeFilter
from rimeway.llm.tokens.model_file import BYTE, NORMAL, UNKNOWN, PieceModel
from rimeway.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

UNKNOWN_TEXT = " ⁇ "


class PieceTransducer:
    """The cascade `normaliser ∘ (pieces ∪ bytes)*`, weighted in the tropical semiring.

    In a unigram model, a piece's weight is its negative log probability, and a byte-fallback
    character costs more than any piece. In a BPE model, only byte-fallback characters have a cost,
    and the cascade ends in a `MergeFilter`. In both cases the shortest path is the encoding that
    the model file defines.
    """

    def __init__(self, model: PieceModel):
        self._pre_tokeniser = PreTokeniser(model)
        self._lexicon = Lexicon(
            {piece.encode(): i for piece, i in model.normal_ids.items()}
        )
        self._filter = MergeFilter(model) if model.is_bpe else None
        if model.is_bpe:
            self._weights = np.where(self._filter.reachable, 0, np.inf)
            fallback_weight = 1.0
        else:
            self._weights = -model.scores
            fallback_weight = (
                self._weights[model.kinds == NORMAL].max() + UNKNOWN_PENALTY
            )
        self._byte_ids = model.byte_ids.astype(np.intp)
        self._byte_weights = is_utf8_start_byte(np.arange(256)) * fallback_weight

        surfaces = list(map(_surface_form, model.pieces, model.kinds))
        self._surfaces = RaggedArray.of_strings(pa.array(surfaces, pa.binary()))
        self._unknown_id = int(np.argmax(model.kinds == UNKNOWN))
        self._bears_prefix = np.array(
            [model.adds_prefix and p[0] == " " for p in model.pieces]
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text to ids. Pre-tokens are independent, so each is encoded only once."""
        pretokens, indices = self._pre_tokeniser.split(texts)
        ids = self._trace_back(pretokens, self._best_arcs(pretokens)).take(
            indices.values
        )
        return RaggedArray(ids.values, ids.offsets[indices.offsets])

    def decode(self, ids: RaggedArray) -> RaggedArray:
        """Decode each row of ids to bytes by running the cascade in reverse."""
        in_vocab = (ids.values >= 0) & (ids.values < len(self._surfaces))
        pieces = np.where(in_vocab, ids.values, self._unknown_id)
        surfaces = self._surfaces.take(pieces)
        offsets = surfaces.offsets[ids.offsets]
        starts = offsets[:-1][np.diff(offsets) > 0]
        first_pieces = pieces[
            np.searchsorted(surfaces.offsets, starts, side="right") - 1
        ]
        prefix_positions = starts[self._bears_prefix[first_pieces]]
        values = np.delete(surfaces.values, prefix_positions)
        return RaggedArray(values, offsets - np.searchsorted(prefix_positions, offsets))

    def _best_arcs(self, inputs: RaggedArray) -> np.ndarray:
        """Return the last piece of the shortest path ending at each input byte.

        All inputs are composed with the transducer in lockstep, one byte at a time. An active state
        of the composition is an input `row`, a lexicon `state`, a `prev_piece` and a `distance`.
        """
        lengths = inputs.lengths
        best_arcs = np.empty(len(inputs.values), np.int32)
        for long_input in np.flatnonzero(lengths > lockstep_depth(lengths)):
            span = slice(*inputs.offsets[long_input : long_input + 2])
            best_arcs[span] = np.fromiter(
                self._best_arcs_alone(inputs.values[span]), np.int32
            )
            lengths[long_input] = 0

        starts = inputs.offsets[np.argsort(-lengths)]
        active_counts = len(inputs) - np.cumsum(np.bincount(lengths))[:-1]
        min_distance = np.zeros(len(inputs))
        last_piece = np.full(len(inputs), self._unknown_id)
        row = state = prev_piece = np.empty(0, np.intp)
        distance = np.empty(0)
        for position, count in enumerate(active_counts.tolist()):
            byte_idx = starts[:count] + position
            labels = inputs.values[byte_idx]
            active = np.flatnonzero(row < count)
            row = np.concatenate([np.arange(count), row[active]])
            state = np.concatenate([np.zeros(count, np.intp), state[active]])
            prev_piece = np.concatenate([last_piece[:count], prev_piece[active]])
            distance = np.concatenate([min_distance[:count], distance[active]])

            matched, state = self._lexicon.step(state, labels[row])
            row = row[matched]
            prev_piece = prev_piece[matched]
            distance = distance[matched]
            piece = self._lexicon.piece.take(state)
            final = np.flatnonzero(piece >= 0)
            if self._filter is not None:
                final = final[self._filter.allows(prev_piece[final], piece[final])]
            final_rows, piece = row[final], piece[final]
            candidate_distances = distance[final] + self._weights[piece]

            min_distance = min_distance[:count] + self._byte_weights.take(labels)
            last_piece = self._byte_ids.take(labels)
            np.minimum.at(min_distance, final_rows, candidate_distances)
            # Longer pieces come later, so they win ties.
            best = np.flatnonzero(candidate_distances == min_distance[final_rows])
            last_piece[final_rows[best]] = piece[best]
            best_arcs[byte_idx] = last_piece
        return best_arcs

    def _best_arcs_alone(self, labels: np.ndarray) -> Iterator[int]:
        """Yield `_best_arcs` for a single input, expanding the composed machine lazily."""

        @lru_cache(1 << 16)
        def get_arc(
            state: int, prev_piece: int, label: int
        ) -> tuple[int, int, float] | None:
            _, next_state = self._lexicon.step(np.array([state]), label)
            if not len(next_state):
                return None
            piece = self._lexicon.piece[next_state]
            is_final = piece >= 0 and (
                not self._filter or self._filter.allows(prev_piece, piece)
            )
            return (
                next_state.item(),
                piece.item(),
                self._weights[piece].item() if is_final else np.inf,
            )

        byte_ids = self._byte_ids.tolist()
        byte_weights = self._byte_weights.tolist()
        min_distance = 0.0
        last_piece = self._unknown_id
        active = []
        for label in memoryview(labels):
            frontier = [(0, last_piece, min_distance), *active]
            active = []
            min_distance = min_distance + byte_weights[label]
            last_piece = byte_ids[label]
            for state, prev_piece, distance in frontier:
                if arc := get_arc(state, prev_piece, label):
                    state, piece, weight = arc
                    active.append((state, prev_piece, distance))
                    if distance + weight <= min_distance:
                        min_distance = distance + weight
                        last_piece = piece
            yield last_piece

    def _trace_back(self, inputs: RaggedArray, best_arcs: np.ndarray) -> RaggedArray:
        on_path = np.zeros(len(best_arcs), bool)
        widths = self._surfaces.lengths
        start = inputs.offsets[:-1]
        pos = inputs.offsets[1:] - 1
        while len(pos):
            on_path[pos] = True
            pos = pos - widths[best_arcs[pos]]
            start, pos = start[pos >= start], pos[pos >= start]
        ends = np.flatnonzero(on_path)
        return RaggedArray(best_arcs[ends], np.searchsorted(ends, inputs.offsets))


def _surface_form(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(piece.strip("<>"), 16)])
    return {NORMAL: piece, UNKNOWN: UNKNOWN_TEXT}.get(kind, "").encode()
