"""Exact full-text statistics and the features derived from them for the quality trees."""

from __future__ import annotations

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rimeway.llm.ragged import RaggedArray, row_sums
from rimeway.llm.texts import is_word_byte, split_words, is_utf8_start_byte
from rimeway.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_punctuation",
    "n_letter_words",
    "n_short_words",
    "n_echo_words",
)

# Each feature is (numerator, optional denominator, monotone constraint). The constraint says whether
# a higher value may only raise (1) or only lower (-1) a document's score, or is unconstrained (0).
FEATURES = {
    "words": ("n_words", None, 1),
    "word_length": ("word_chars", "n_words", 0),
    "line_length": ("n_words", "n_lines", 0),
    "symbol_share": ("n_symbols", "word_chars", -1),
    "dup_line_share": ("n_dup_lines", "n_lines", -1),
    "repeat_share": ("n_repeat_words", "n_words", -1),
    "echo_share": ("n_echo_words", "n_words", -1),
    "capital_share": ("n_capitals", "word_chars", -1),
    "digit_share": ("n_digits", "word_chars", -1),
    "punctuation_share": ("n_punctuation", "word_chars", 0),
    "letter_word_share": ("n_letter_words", "n_words", 1),
    "short_word_share": ("n_short_words", "n_words", 0),
}

_CHARACTER_COUNTS = {
    "n_symbols": SYMBOLS,
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": ".,;:!?",
}
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_counts(strings: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `COUNT_COLUMNS` for each text. Null and empty texts get all zeros.

    `word_chars` counts code points in words. Lines are split on line feeds and counted only if they
    contain a word; `n_dup_lines` counts duplicates of an earlier line. `n_repeat_words` counts words
    in any `REPEAT_WINDOW`-word window that occurs more than once in the text, and `n_echo_words`
    counts words equal to the previous word. Short words have at most three characters. Letter words
    contain an ASCII letter or a non-ASCII character.
    """
    word_bytes, offsets = split_words(RaggedArray.of_strings(strings))
    vocab, indices = word_bytes.distinct()
    word_ids = RaggedArray(indices.astype(np.intp), offsets)

    def count_per_word(byte_mask: np.ndarray) -> np.ndarray:
        return row_sums(byte_mask, vocab.offsets)

    def match_charset(charset: str) -> np.ndarray:
        return np.isin(np.arange(256), list(charset.encode()))[vocab.values]

    word_lengths = count_per_word(is_utf8_start_byte(vocab.values))
    word_stats = {
        "word_chars": word_lengths,
        "n_short_words": word_lengths <= 3,
        "n_letter_words": count_per_word(
            match_charset(string.ascii_letters) | (vocab.values > 127)
        )
        > 0,
        **{
            name: count_per_word(match_charset(charset))
            for name, charset in _CHARACTER_COUNTS.items()
        },
    }
    text_indices = word_ids.owners
    equals_previous = (np.diff(word_ids.values, prepend=-1) == 0) & (
        np.diff(text_indices, prepend=-1) == 0
    )
    return {
        "n_words": word_ids.lengths,
        **{
            name: row_sums(values[word_ids.values], offsets)
            for name, values in word_stats.items()
        },
        **_count_lines(strings),
        "n_echo_words": row_sums(equals_previous, offsets),
        "n_repeat_words": row_sums(
            _mark_repeated_words(word_ids.values, text_indices), offsets
        ),
    }


def build_feature_matrix(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and one column per entry in `FEATURES`."""
    return np.column_stack(
        [
            counts[numerator]
            / (np.maximum(counts[denominator], 1) if denominator else 1)
            for numerator, denominator, _ in FEATURES.values()
        ]
    )


def _count_lines(strings: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(strings.fill_null(""), "\n")
    distinct_lines, line_ids = RaggedArray.of_strings(lines.flatten()).distinct()
    has_word = (
        row_sums(is_word_byte(distinct_lines.values), distinct_lines.offsets) > 0
    )[line_ids]
    text_indices = pc.list_parent_indices(lines).to_numpy()[has_word]
    deduped_text_indices = np.unique(text_indices << 32 | line_ids[has_word]) >> 32
    n_lines, n_distinct = (
        np.bincount(idx, minlength=len(strings))
        for idx in (text_indices, deduped_text_indices)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _mark_repeated_words(word_ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words inside any window that occurs more than once in the same text.

    Hashing only selects candidates, which are then compared exactly to rule out collisions.
    """
    starts = _find_candidate_windows(word_ids, text_indices)
    columns = [
        text_indices[starts],
        *(word_ids[starts + offset] for offset in range(REPEAT_WINDOW)),
    ]
    window_bytes = np.column_stack(columns).astype(np.int32).ravel().view(np.uint8)
    _, window_ids = RaggedArray(
        window_bytes, np.arange(len(starts) + 1) * 4 * len(columns)
    ).distinct()
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_repeated = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return is_repeated


def _find_candidate_windows(
    word_ids: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return the start positions of windows whose hash matches another window's."""
    n_windows = max(len(word_ids) - REPEAT_WINDOW + 1, 0)
    hashes = text_indices[:n_windows].astype(np.uint64) * _HASH_MULTIPLIER
    for offset in range(REPEAT_WINDOW):
        hashes = (
            hashes + word_ids[offset : offset + n_windows].view(np.uint64)
        ) * _HASH_MULTIPLIER
    starts = np.flatnonzero(
        text_indices[:n_windows] == text_indices[REPEAT_WINDOW - 1 :]
    )
    # Pack the start position into the hash's low 32 bits so that a plain sort groups equal hashes.
    sorted_keys = np.sort(hashes[starts] >> 32 << 32 | starts.view(np.uint64))
    hash_matches = np.flatnonzero(np.diff(sorted_keys >> 32) == 0)
    is_candidate = np.zeros(len(sorted_keys), bool)
    is_candidate[hash_matches] = is_candidate[hash_matches + 1] = True
    return (sorted_keys[is_candidate] & 0xFFFFFFFF).astype(np.intp)
