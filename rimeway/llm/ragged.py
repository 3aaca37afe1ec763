"""Ragged arrays: variable-length rows stored in one flat array for vectorised batch processing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rimeway.parallel import register_pickle_by_value

register_pickle_by_value(__name__)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` between consecutive `offsets`, which must span all values. Empty rows give 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows], dtype=dtype)
    return sums


@dataclass(frozen=True)
class RaggedArray:
    """An array whose row `i` is `values[offsets[i]:offsets[i + 1]]`. Strings are UTF-8 byte rows."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_strings(cls, strings: pa.Array) -> RaggedArray:
        """Build from the bytes of an Arrow string or binary array. Nulls become empty rows."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        lengths = self.lengths[indices]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Dictionary-encode the rows, returning the distinct strings and each row's index in them."""
        encoded = self.to_binary().dictionary_encode()
        return RaggedArray.of_strings(encoded.dictionary), encoded.indices.to_numpy()

    def to_binary(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
