"""Exact substring deduplication across documents, using difference-cover anchors.

Given a difference cover modulo a period, any two positions can be moved into the cover by a common
shift smaller than the period. Short n-grams (*anchors*) are hashed only at cover positions, and two
identical windows still share an anchor at the same offset. Anchors that are unique in the corpus
prune most of the text. The rest are extended to their enclosing windows, which are then compared.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dimlake.llm.support.arrays import (
    coverage_mask,
    lengths_to_offsets,
    pack,
    row_sums,
    to_lists,
    to_structs,
)
from dimlake.llm.support.blocks import BLOCK_BYTES, TextBlocks, Aggregator, BlockReport
from dimlake.llm.support.documents import doc_id, sanitize_text
from dimlake.llm.support.words import Words

_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<first_word: long, words: long>>"
)
_MAX_DOC_ID = np.iinfo(np.int64).max

# An anchor hash collision only causes an unnecessary extension, so a 32-bit checksum is enough.
_OCCURRENCES = Aggregator(np.add, np.uint32, np.uint8)
_FIRST_DOCUMENT = Aggregator(np.minimum, np.uint64, np.int64)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    period: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and matched exactly, against the original input rather than
    the deduplicated text. A larger ``period`` gives fewer but shorter anchors, which match by
    chance more often. It never affects the result, and defaults to half the window.

    Returns one row per document with ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed``
    and the ``removed`` word spans. Whitespace following a removed word is also removed.

    Null text is treated as empty, and texts shorter than the window are unchanged. Duplicates
    within a document, or between rows with the same id, are kept. Rows with a null id are left
    intact and cause no removals elsewhere. Rows with the same id and text are deduplicated to one
    row. Other columns are ignored, and empty input produces empty output.
    """
    period = (window + 1) // 2 if period is None else period
    if not 1 <= period <= window:
        raise ValueError("the period must lie between 1 and the window")
    search = _PassageSearch(window, period)
    blocks = TextBlocks(
        docs.select(doc_id(), sanitize_text().alias("text")), block_bytes
    )
    anchor_counts = blocks.tally(search.report_anchors, _OCCURRENCES)
    min_ids = blocks.tally(search.report_extensions, _FIRST_DOCUMENT, anchor_counts)
    return blocks.map(search.cut, _RESULT_SCHEMA, anchor_counts, min_ids)


def difference_cover(period: int) -> list[int]:
    """Return about ``sqrt(2 * period)`` residues whose differences cover all residues."""
    step = math.isqrt(period // 2) + 1
    strides = range(2 * step - 1, period // 2 + step, step)
    return sorted({residue % period for residue in (*range(step), *strides)})


@dataclass(frozen=True)
class _PassageSearch:
    """The three deduplication passes over a block of ``doc_id`` and ``text`` rows."""

    window: int
    period: int

    def report_anchors(self, rows: pa.StructArray) -> BlockReport:
        _, hashes = self._anchors(Words(rows.field("text")))
        hashes, counts = np.unique(hashes, return_counts=True)
        return BlockReport(hashes, hashes, counts)

    def report_extensions(
        self, rows: pa.StructArray, anchor_counts: np.ndarray
    ) -> BlockReport:
        words = Words(rows.field("text"))
        starts = self._extend(words, anchor_counts)
        hashes, first_idx, inverse = np.unique(
            words.hashes(starts, self.window), return_index=True, return_inverse=True
        )
        ids = rows.field("doc_id").fill_null(_MAX_DOC_ID).to_numpy()
        min_ids = np.full(len(hashes), _MAX_DOC_ID)
        np.minimum.at(min_ids, inverse, ids[words.texts[starts]])
        return BlockReport(
            hashes, words.hashes(starts[first_idx], self.window, seed=1), min_ids
        )

    def cut(
        self, rows: pa.StructArray, anchor_counts: np.ndarray, min_ids: np.ndarray
    ) -> dict:
        words = Words(rows.field("text"))
        starts = self._extend(words, anchor_counts)
        _, inverse = np.unique(words.hashes(starts, self.window), return_inverse=True)
        ids = rows.field("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()
        repeat_starts = starts[min_ids[inverse] < ids[words.texts[starts]]]
        is_removed = coverage_mask(
            repeat_starts, repeat_starts + self.window, len(words)
        )
        return {
            "doc_id": rows.field("doc_id"),
            "text": _remove_words(words, is_removed),
            "n_words": words.counts,
            "n_removed": row_sums(is_removed, words.offsets),
            "removed": _removed_spans(words, is_removed),
        }

    def _anchors(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        width = self.window - self.period + 1
        in_cover = np.isin(np.arange(self.period), difference_cover(self.period))
        starts = words.window_starts(width)
        starts = starts[in_cover[words.positions[starts] % self.period]]
        return starts, words.hashes(starts, width)

    def _extend(self, words: Words, anchor_counts: np.ndarray) -> np.ndarray:
        """Return the start indices of candidate windows, which contain a non-unique anchor."""
        starts, hashes = self._anchors(words)
        repeat_starts = starts[
            anchor_counts[np.unique(hashes, return_inverse=True)[1]] > 1
        ]
        lookback = np.minimum(words.positions[repeat_starts], self.period - 1)
        is_candidate = coverage_mask(
            repeat_starts - lookback, repeat_starts + 1, len(words)
        )
        return np.flatnonzero(is_candidate & (words.remaining >= self.window))


def _remove_words(words: Words, is_removed: np.ndarray) -> pa.Array:
    """Return the texts without the flagged words and their trailing whitespace."""
    text_ends = words.text_offsets[1:] - 1
    next_starts = np.where(
        words.remaining > 1, np.roll(words.starts, -1), text_ends[words.texts]
    )
    boundaries = np.column_stack(
        [words.starts[is_removed], next_starts[is_removed]]
    ).ravel()
    run_lengths = np.diff(boundaries, prepend=0, append=len(words.data))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    keep_mask[text_ends] = False
    return pack(
        words.data[keep_mask],
        lengths_to_offsets(row_sums(keep_mask, words.text_offsets)),
    )


def _removed_spans(words: Words, is_removed: np.ndarray) -> pa.ListArray:
    first = np.flatnonzero(
        is_removed & ((words.positions == 0) | ~np.roll(is_removed, 1))
    )
    last = np.flatnonzero(
        is_removed & ((words.remaining == 1) | ~np.roll(is_removed, -1))
    )
    spans = to_structs(first_word=words.positions[first], words=last - first + 1)
    return to_lists(spans, np.searchsorted(first, words.offsets))
