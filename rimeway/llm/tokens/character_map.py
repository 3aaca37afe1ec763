"""A model's normalisation rules, such as NFKC or case folding, as a transducer over UTF-8 bytes."""

from __future__ import annotations

import numpy as np

from rimeway.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from rimeway.llm.texts import is_utf8_start_byte
from rimeway.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

# Bit fields of a unit in the double-array trie that stores the rules' patterns in a model file.
_IS_VALUE = 1 << 31
_IS_FAR = 1 << 9
_IS_FINAL = 1 << 8
_LABEL = 0xFF
_OFFSET_SHIFT, _FAR_SHIFT = 10, 8


class CharacterMap:
    """Applies replacement rules by leftmost-longest match, copying unmatched bytes unchanged.

    `compiled` is the precompiled map from a model file: the trie's size in bytes, the trie itself,
    and the null-terminated replacement strings.
    """

    def __init__(self, compiled: bytes):
        trie_size = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled, "<u4", trie_size // 4, 4).astype(np.int64)
        offsets = (
            self._units
            >> _OFFSET_SHIFT
            << np.where(self._units & _IS_FAR, _FAR_SHIFT, 0)
        )
        self._base = np.arange(len(offsets)) ^ offsets

        output_bytes = np.frombuffer(compiled, np.uint8, offset=4 + trie_size)
        self._output_ends = np.flatnonzero(output_bytes == 0)
        lengths = np.diff(self._output_ends, prepend=-1) - 1
        self._outputs = RaggedArray(
            output_bytes[output_bytes != 0], lengths_to_offsets(lengths)
        )

    def apply(self, texts: RaggedArray) -> RaggedArray:
        """Apply the rules to each text. Matches never cross text boundaries."""
        widths, output_offsets = self._longest_rules(texts)
        starts = _select_leftmost_matches(widths)
        outputs = self._outputs.take(
            np.searchsorted(self._output_ends, output_offsets[starts])
        )
        removed_before = lengths_to_offsets(widths[starts])
        unmatched = np.delete(texts.values, concat_ranges(starts, widths[starts]))
        insert_at = np.repeat(starts - removed_before[:-1], outputs.lengths)
        shifts = (outputs.offsets - removed_before)[
            np.searchsorted(starts, texts.offsets)
        ]
        return RaggedArray(
            np.insert(unmatched, insert_at, outputs.values), texts.offsets + shifts
        )

    def _longest_rules(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the width and output offset of the longest match starting at each byte."""
        widths, output_offsets = np.zeros((2, len(texts.values)), np.int32)
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(is_utf8_start_byte(texts.values))
        states, width = np.zeros(len(starts), np.intp), 0
        while len(starts):
            labels = texts.values[starts + width]
            states = self._base[states] ^ labels
            matched = np.flatnonzero(
                self._units[states] & (_IS_VALUE | _LABEL) == labels
            )
            starts = starts[matched]
            states = states[matched]
            width = width + 1

            final = np.flatnonzero(self._units[states] & _IS_FINAL)
            widths[starts[final]] = width
            output_offsets[starts[final]] = (
                self._units[self._base[states[final]]] & ~_IS_VALUE
            )
            in_bounds = ~is_boundary[starts + width]
            starts = starts[in_bounds]
            states = states[in_bounds]
        return widths, output_offsets


def _select_leftmost_matches(widths: np.ndarray) -> np.ndarray:
    """Return the starts of the leftmost non-overlapping matches, looping only over overlaps."""
    starts = np.flatnonzero(widths)
    ends = starts + widths[starts]
    is_overlapped = np.append(0, np.maximum.accumulate(ends)[:-1]) > starts
    overlaps = np.flatnonzero(is_overlapped | np.roll(is_overlapped, -1))
    skipped, last_end = [], 0
    for match, start, end in zip(
        *map(memoryview, (overlaps, starts[overlaps], ends[overlaps]))
    ):
        if start < last_end:
            skipped.append(match)
        else:
            last_end = end
    return np.delete(starts, skipped)
