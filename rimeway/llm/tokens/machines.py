"""Finite-state machines over UTF-8 bytes, compiled from a vocabulary."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rimeway.llm.ragged import RaggedArray, lengths_to_offsets
from rimeway.llm.texts import SPACE_BYTE, is_utf8_start_byte
from rimeway.llm.tokens.character_map import CharacterMap
from rimeway.llm.tokens.model_file import WORD_BOUNDARY_MARKER, PieceModel
from rimeway.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

# A unigram model scores an out-of-vocabulary character this far below its rarest piece.
UNKNOWN_PENALTY = 10.0

_IN_WORD, _IN_GAP, _AT_START = range(3)
_COPY, _MARK_AND_COPY, _DROP = range(3)


def lockstep_depth(lengths: np.ndarray) -> int:
    """Return the byte depth up to which vectorising over strings of these lengths is worthwhile.

    A vectorised step costs about as much as 32 scalar steps, so the 32 longest strings are faster
    to process individually if they exceed 64 bytes.
    """
    return int(np.sort(lengths[lengths > 64])[:-32].max(initial=64))


class Normaliser:
    """Applies the model's `CharacterMap`, then its whitespace rules as a three-state transducer."""

    def __init__(self, model: PieceModel):
        start_action = _MARK_AND_COPY if model.adds_prefix else _COPY
        # Output actions for each state's two arcs: (non-space byte, space).
        if model.trims_blanks:
            arcs = [(_COPY, _DROP), (_MARK_AND_COPY, _DROP), (start_action, _DROP)]
        else:
            arcs = [(_COPY, _COPY), (_COPY, _COPY), (start_action, start_action)]
        self._outputs = np.array(arcs, np.uint8).ravel()
        self._start_loops_on_blanks = model.trims_blanks
        self._marks_erased_texts = model.adds_prefix and not model.trims_blanks
        self._character_map = (
            CharacterMap(model.character_map) if model.character_map else None
        )

    def apply(self, strings: pa.Array) -> RaggedArray:
        """Normalise each text. The word boundary marker is a space in both input and output."""
        raw = RaggedArray.of_strings(strings)
        mapped = self._character_map.apply(raw) if self._character_map else raw
        unmarked = pc.replace_substring(mapped.to_binary(), WORD_BOUNDARY_MARKER, " ")
        texts = self._with_blanks(RaggedArray.of_strings(unmarked))
        is_erased = (raw.lengths > 0) & (mapped.lengths == 0)
        if self._marks_erased_texts and is_erased.any():
            values = np.insert(texts.values, texts.offsets[:-1][is_erased], SPACE_BYTE)
            return RaggedArray(values, texts.offsets + lengths_to_offsets(is_erased))
        return texts

    def _with_blanks(self, texts: RaggedArray) -> RaggedArray:
        is_space = texts.values == SPACE_BYTE
        actions = self._outputs[2 * self._states(texts, is_space) + is_space]
        marked = np.flatnonzero(actions == _MARK_AND_COPY)
        dropped = np.flatnonzero(actions == _DROP)
        trimmed = np.delete(texts.values, dropped)
        shifts = np.searchsorted(marked, texts.offsets) - np.searchsorted(
            dropped, texts.offsets
        )
        values = np.insert(
            trimmed, marked - np.searchsorted(dropped, marked), SPACE_BYTE
        )
        return RaggedArray(values, texts.offsets + shifts)

    def _states(self, texts: RaggedArray, is_space: np.ndarray) -> np.ndarray:
        """Return the state before each byte. Past the start, only the previous byte affects it."""
        states = np.append(np.uint8(_AT_START), is_space * np.uint8(_IN_GAP))
        states[texts.offsets] = _AT_START
        if self._start_loops_on_blanks:
            word_starts = np.flatnonzero(
                (states != _IN_WORD) & np.append(~is_space, True)
            )
            states[word_starts[np.searchsorted(word_starts, texts.offsets)]] = _AT_START
        return states[:-1]


class PreTokeniser:
    """Normalises texts and splits them between any two bytes that are not adjacent in any piece.

    Every segmentation has a boundary there, so the pre-tokens can be segmented independently. Most
    are a word with its leading space, or a single digit or punctuation mark.
    """

    def __init__(self, model: PieceModel):
        self._normaliser = Normaliser(model)
        pieces = RaggedArray.of_strings(pa.array(list(model.normal_ids), pa.string()))
        in_same_piece = np.diff(pieces.owners) == 0
        self._is_cut = np.tile(is_utf8_start_byte(np.arange(256)), 256)
        self._is_cut[_byte_pairs(pieces.values)[in_same_piece]] = False

    def split(self, strings: pa.Array) -> tuple[RaggedArray, RaggedArray]:
        """Return the distinct pre-tokens, and each text as a row of indices into them."""
        texts = self._normaliser.apply(strings)
        is_boundary = np.ones(len(texts.values) + 1, bool)
        is_boundary[1:-1] = self._is_cut[_byte_pairs(texts.values)]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pretokens, indices = RaggedArray(texts.values, boundaries).distinct()
        return pretokens, RaggedArray(
            indices, np.searchsorted(boundaries, texts.offsets)
        )


class Lexicon:
    """A DFA that matches pieces from state 0. `piece` maps each state to its piece id, or -1.

    Each state's arcs occupy one slice of a flat table, from its minimum to its maximum label.
    """

    def __init__(self, ids: Mapping[bytes, int]):
        prefixes = sorted(
            {b"", *(key[:end] for key in ids for end in range(1, len(key) + 1))}
        )
        state_by_prefix = {prefix: state for state, prefix in enumerate(prefixes)}
        sources = np.array(
            [state_by_prefix[prefix[:-1]] for prefix in prefixes[1:]], np.intp
        )
        labels = np.array([prefix[-1] for prefix in prefixes[1:]], np.intp)
        min_label = np.full(len(prefixes), 256)
        max_label = np.zeros(len(prefixes), np.intp)
        np.minimum.at(min_label, sources, labels)
        np.maximum.at(max_label, sources, labels)
        offsets = lengths_to_offsets(np.maximum(max_label - min_label + 1, 0)) + 256

        self.piece = np.array([ids.get(prefix, -1) for prefix in prefixes])
        self._base = offsets[:-1] - min_label
        self._source, self._target = np.full((2, offsets[-1] + 256), -1, np.int32)
        self._source[self._base[sources] + labels] = sources
        self._target[self._base[sources] + labels] = np.arange(1, len(prefixes))

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the states with an arc for their label, and those arcs' targets."""
        slots = self._base.take(states) + labels
        matched = np.flatnonzero(self._source.take(slots) == states)
        return matched, self._target.take(slots.take(matched))


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]
