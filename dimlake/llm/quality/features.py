"""Feature hashing for word and character n-grams.

Each feature is an n-gram's relative frequency within its family (n-gram type and size), so scores
are independent of text length and scoring needs only the mean weight per family. Word n-grams that
start and end with the same word share one bucket, so repetition is learnt once, not per word.
"""

from collections.abc import Iterator

import numpy as np

from dimlake.llm.support.arrays import (
    lengths_to_offsets,
    row_sums,
    offsets_to_row_indices,
)
from dimlake.llm.support.words import Words

WORD_NGRAM_SIZES = (1, 2)
CHARACTER_NGRAM_SIZES = (2, 3)
FAMILY_BITS = 16
N_FEATURES = (len(WORD_NGRAM_SIZES) + len(CHARACTER_NGRAM_SIZES)) << FAMILY_BITS

# Multiplier for 32-bit Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def compute_margins(words: Words, weights: np.ndarray) -> np.ndarray:
    """Return the dot product of the weights with each text's feature vector."""
    margins = np.zeros(len(words.counts))
    for family_weights, (buckets, offsets) in zip(
        weights.reshape(-1, 1 << FAMILY_BITS), _hash_ngram_families(words)
    ):
        margins += row_sums(family_weights[buckets], offsets, np.float64) / np.maximum(
            np.diff(offsets), 1
        )
    return margins


def sparse_vectors(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's sparse feature vector as an ``(indices, values)`` pair."""
    keys, freqs = [], []
    for family, (buckets, offsets) in enumerate(_hash_ngram_families(words)):
        family_keys = (
            offsets_to_row_indices(offsets) * N_FEATURES
            + (family << FAMILY_BITS)
            + buckets.astype(np.int64)
        )
        family_keys, counts = np.unique(family_keys, return_counts=True)
        keys.append(family_keys)
        freqs.append(counts / np.diff(offsets)[family_keys // N_FEATURES])
    order = np.argsort(keys := np.concatenate(keys), kind="stable")
    text_indices, features = np.divmod(keys[order], N_FEATURES)
    splits = np.searchsorted(text_indices, np.arange(1, len(words.counts)))
    return list(
        zip(np.split(features, splits), np.split(np.concatenate(freqs)[order], splits))
    )


def _hash_ngram_families(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hash buckets and their per-text offsets for each family."""
    unigram_hashes = words.hashes(words.window_starts(1), 1)
    for n in WORD_NGRAM_SIZES:
        starts = words.window_starts(n)
        buckets = (words.hashes(starts, n) >> 64 - FAMILY_BITS).view(np.int64)
        if n > 1:
            buckets[unigram_hashes[starts] == unigram_hashes[starts + n - 1]] = 0
        yield buckets, np.searchsorted(starts, words.offsets)

    code_points = np.frombuffer(
        words.data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = row_sums((words.data & 0xC0) != 0x80, words.text_offsets)
    ends = lengths_to_offsets(lengths)[1:]
    hashes = np.zeros_like(code_points)
    in_bounds = np.ones(len(code_points), bool)
    for n in range(1, max(CHARACTER_NGRAM_SIZES) + 1):
        hashes = (
            hashes ^ (hashes >> 15) ^ np.roll(code_points, 1 - n)
        ) * _HASH_MULTIPLIER
        if n in CHARACTER_NGRAM_SIZES:
            yield hashes[in_bounds] >> 32 - FAMILY_BITS, lengths_to_offsets(
                np.maximum(lengths - n + 1, 0)
            )
        in_bounds[ends - np.minimum(lengths, n)] = False
