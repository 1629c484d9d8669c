"""Text statistics and heuristic quality rules that reject a text without using a model."""

from dataclasses import dataclass

import numpy as np

from dimlake.llm.support.arrays import coverage_mask, row_sums, find_true_runs
from dimlake.llm.support.words import Words, hash_spans, mix64

COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

_SYMBOLS = b"#*$%&|<>"
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class Rules:
    """Thresholds that reject texts with too few words or too many words in repeated n-grams."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30

    def counts(self, words: Words) -> dict[str, np.ndarray]:
        """Compute the ``COUNTS_SCHEMA`` columns for a batch of texts."""
        is_char_start = ~words.bytes_among(_UTF8_CONTINUATIONS)
        return {
            "n_words": words.counts,
            "word_chars": row_sums(words.in_word & is_char_start, words.text_offsets),
            "n_symbols": row_sums(words.bytes_among(_SYMBOLS), words.text_offsets),
            "n_dup_lines": _count_duplicate_lines(words),
            "n_repeat_words": _count_words_in_repeated_ngrams(
                words, self.repeat_window
            ),
        }

    def failed(self, counts: dict[str, np.ndarray]) -> np.ndarray:
        is_repetitive = (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * counts["n_words"]
        )
        return (counts["n_words"] < self.min_words) | is_repetitive


def _count_duplicate_lines(words: Words) -> np.ndarray:
    starts, ends = find_true_runs(words.data != ord("\n"))
    first_words = np.searchsorted(words.starts, starts)
    has_words = first_words < np.searchsorted(words.starts, ends)
    text_indices = words.texts[first_words[has_words]]
    keys = hash_spans(words.data, starts[has_words], ends[has_words]) ^ mix64(
        text_indices
    )
    duplicates = np.delete(text_indices, np.unique(keys, return_index=True)[1])
    return np.bincount(duplicates, minlength=len(words.counts))


def _count_words_in_repeated_ngrams(words: Words, width: int) -> np.ndarray:
    starts = words.window_starts(width)
    keys = words.hashes(starts, width) ^ mix64(words.texts[starts])
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeat_starts = starts[counts[inverse] > 1]
    return row_sums(
        coverage_mask(repeat_starts, repeat_starts + width, len(words)), words.offsets
    )
