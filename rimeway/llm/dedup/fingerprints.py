"""64-bit SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from xxhash import xxh64_intdigest

from rimeway.llm.ragged import RaggedArray, concat_ranges
from rimeway.llm.texts import SPACE_BYTE, map_texts, split_words
from rimeway.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    seed: int = 42,
    beside: Sequence[Column] = (),
) -> DataFrame:
    """Return each row's `doc_id` and SimHash `fingerprint`.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are taken
    from the full ASCII-lowercased text, with words joined by single spaces, and are weighted by
    frequency. A text with fewer than `shingle_words` words forms one shingle; a null text or one
    without words has fingerprint 0. The columns in `beside` are passed through.
    """
    return map_texts(
        docs,
        _compute_fingerprints,
        "fingerprint bigint",
        shingle_words,
        seed,
        beside=beside,
    )


def _compute_fingerprints(
    texts: pa.Array, shingle_words: int, seed: int
) -> dict[str, np.ndarray]:
    words, doc_offsets = split_words(RaggedArray.of_strings(pc.ascii_lower(texts)))
    text_bytes = np.insert(words.values, words.offsets[1:], SPACE_BYTE).tobytes()
    word_starts = words.offsets + np.arange(len(words) + 1)

    n_words = np.diff(doc_offsets)
    widths = np.clip(n_words, 1, shingle_words)
    n_shingles = n_words - widths + 1
    first_word_idx = concat_ranges(doc_offsets[:-1], n_shingles)
    starts = word_starts[first_word_idx]
    ends = word_starts[first_word_idx + np.repeat(widths, n_shingles)] - 1
    spans = zip(memoryview(starts), memoryview(ends))
    hashes = np.fromiter(
        (xxh64_intdigest(text_bytes[start:end], seed) for start, end in spans),
        np.uint64,
    )

    bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    fingerprints = np.empty((len(texts), 8), np.uint8)
    for byte_idx, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        byte_counts = np.bincount(
            bin_offsets + byte_values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        majority_bits = 2 * (byte_counts @ _BYTE_TO_BITS) > n_shingles[:, None]
        fingerprints[:, byte_idx] = np.packbits(majority_bits, axis=1)[:, 0]
    return {"fingerprint": fingerprints.view(np.int64).ravel()}
