"""Hashed word and character n-gram features for the quality classifier."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rimeway.llm.ragged import RaggedArray, lengths_to_offsets, row_sums
from rimeway.llm.texts import SPACE_BYTE, split_words, is_utf8_start_byte
from rimeway.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

CHAR_NGRAM_SIZES = (2, 3, 4)

# Two buckets are reserved: an end-of-text marker, so that even an empty text has a feature, and one
# shared by all bigrams of identical words, since no training sample contains every such bigram.
END_OF_TEXT, REPEATED_WORD = 0, 1
_RESERVED_BUCKETS = 2

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SubwordFeatures:
    """Hashed features for a batch of texts.

    Attributes:
        words: each text's words, as indices into the batch vocabulary.
        pairs: the bucket of the word bigram starting at each word.
        grams: whole-word and character n-gram buckets; each array has one row per vocabulary word.
    """

    words: RaggedArray
    pairs: np.ndarray
    grams: list[RaggedArray]

    @classmethod
    def of_texts(cls, texts: pa.Array, n_buckets: int) -> SubwordFeatures:
        word_bytes, offsets = split_words(RaggedArray.of_strings(texts))
        vocab, word_ids = word_bytes.distinct()
        padded = _padded_code_points(vocab)
        positions = np.arange(len(padded.values)) - padded.offsets[padded.owners]
        word_hashes = row_sums(
            _mix_hashes(padded.values << 32 | positions.astype(np.uint64)),
            padded.offsets,
        )
        word_hashes = word_hashes.view(np.uint64)
        word_buckets = RaggedArray(
            _bucket(word_hashes, n_buckets), np.arange(len(vocab) + 1)
        )

        hashes = word_hashes[word_ids]
        next_hashes = np.roll(hashes, -1)
        next_hashes[offsets[offsets > 0] - 1] = 0
        bigram_buckets = _bucket(hashes * _HASH_MULTIPLIER + next_hashes, n_buckets)
        bigram_buckets[hashes == next_hashes] = REPEATED_WORD
        char_ngrams = _hash_char_ngrams(padded, positions, n_buckets)
        return cls(
            RaggedArray(word_ids, offsets), bigram_buckets, [word_buckets, *char_ngrams]
        )

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average `bucket_values` over the features of each text."""
        word_sums = sum(
            row_sums(bucket_values[ngrams.values], ngrams.offsets)
            for ngrams in self.grams
        )
        sums = row_sums(
            word_sums[self.words.values] + bucket_values[self.pairs], self.words.offsets
        )
        features_per_word = sum(ngrams.lengths for ngrams in self.grams) + 1
        counts = row_sums(features_per_word[self.words.values], self.words.offsets)
        return (sums + bucket_values[END_OF_TEXT]) / (counts + 1)

    def bag(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one text's distinct bucket ids and their relative frequencies."""
        span = slice(*self.words.offsets[text_idx : text_idx + 2])
        ngram_buckets = [
            ngrams.take(self.words.values[span]).values for ngrams in self.grams
        ]
        features = np.concatenate(
            [[END_OF_TEXT], self.pairs[span], *ngram_buckets]
        ).astype(np.int32)
        bucket_ids, counts = np.unique(features, return_counts=True)
        return bucket_ids, (counts / len(features)).astype(np.float32)


def _padded_code_points(words: RaggedArray) -> RaggedArray:
    """Return each word's code points, padded with spaces so n-grams capture word boundaries."""
    code_points = np.frombuffer(
        words.values.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    lengths = row_sums(is_utf8_start_byte(words.values), words.offsets)
    boundaries = np.repeat(lengths_to_offsets(lengths), 2)[1:-1]
    return RaggedArray(
        np.insert(code_points, boundaries, SPACE_BYTE).astype(np.uint64),
        lengths_to_offsets(lengths + 2),
    )


def _hash_char_ngrams(
    padded: RaggedArray, positions: np.ndarray, n_buckets: int
) -> list[RaggedArray]:
    ngrams, hashes = [], padded.values
    for length in range(2, max(CHAR_NGRAM_SIZES) + 1):
        hashes = np.roll(hashes, 1) * _HASH_MULTIPLIER + padded.values
        if length in CHAR_NGRAM_SIZES:
            offsets = lengths_to_offsets(np.maximum(padded.lengths - length + 1, 0))
            ngrams.append(
                RaggedArray(
                    _bucket(hashes[positions >= length - 1], n_buckets), offsets
                )
            )
    return ngrams


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER
    return (hashes ^ hashes >> 29) * _HASH_MULTIPLIER


def _bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (
        (_mix_hashes(hashes) >> 32) * np.uint64(n_buckets - _RESERVED_BUCKETS) >> 32
    ).astype(np.intp) + _RESERVED_BUCKETS
