"""Build the shingle set of each distinct text, sorted by ascending document frequency.

Shingles unique to one text sort first and cannot match, so they are only counted. The remaining
shingles form the text's *core*. Texts with the same core and size form an equivalence class
(``kind``): they have the same similarity to every other text, so the join needs only one
representative.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import sha2, substring, unhex

from dimlake.llm.jaccard.threshold import JaccardThreshold
from dimlake.llm.support.arrays import (
    lengths_to_offsets,
    pack,
    concat_ranges,
    find_run_starts,
    to_lists,
    to_structs,
)
from dimlake.llm.support.blocks import TextBlocks, Aggregator, BlockReport
from dimlake.llm.support.documents import sanitize_text
from dimlake.llm.support.words import Words

_PROFILE_SCHEMA = (
    "digest binary, size long, kind binary, alike boolean, home long, "
    "prefix array<struct<token: long, reach: long>>, core binary"
)
_DIGEST_BYTES = 16
_FREQUENCY = Aggregator(np.add, np.uint32, np.uint32)

# A token packs a shingle's log-scaled frequency into the high bits and its hash into the low bits,
# so rare tokens sort first.
_HASH_BITS = 56
_LEVELS_PER_DOUBLING = 3


def text_digest() -> Column:
    """Return the join key that matches a document to its row in ``profile_texts``."""
    return unhex(substring(sha2(sanitize_text(), 256), 1, 2 * _DIGEST_BYTES))


def profile_texts(
    docs: DataFrame, shingle_words: int, threshold: JaccardThreshold, block_bytes: int
) -> DataFrame:
    """Return one row per distinct text with its ``digest``, ``size`` in shingles and ``kind``.

    ``alike`` indicates whether texts in that equivalence class are similar to each other. A text
    whose core is large enough to match also has the packed ``core``, a ``prefix`` of the core that
    overlaps every similar text, and a ``home`` token, the partition key that its near duplicates
    are likely to share.
    """
    profiler = _Profiler(shingle_words, threshold)
    blocks = TextBlocks(docs.select(sanitize_text().alias("text")), block_bytes)
    return blocks.map(
        profiler.profile, _PROFILE_SCHEMA, blocks.tally(profiler.report, _FREQUENCY)
    )


def _digest(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()[:_DIGEST_BYTES]


@dataclass(frozen=True)
class _Profiler:
    width: int
    threshold: JaccardThreshold

    def report(self, rows: pa.StructArray) -> BlockReport:
        hashes, _, shingle_ids = self._sets(rows.field("text"))
        return BlockReport(
            hashes, hashes, np.bincount(shingle_ids, minlength=len(hashes))
        )

    def profile(self, rows: pa.StructArray, frequencies: np.ndarray) -> dict:
        hashes, text_ids, shingle_ids = self._sets(rows.field("text"))
        sizes = np.bincount(text_ids, minlength=len(rows))
        is_shared = frequencies[shingle_ids] > 1
        core_sizes = np.bincount(text_ids[is_shared], minlength=len(rows))
        min_overlap = np.maximum(self.threshold.least_overlap(sizes), 1)
        core_sizes[core_sizes < min_overlap] = 0
        offsets = lengths_to_offsets(core_sizes)

        in_core = is_shared & (core_sizes[text_ids] > 0)
        text_ids = text_ids[in_core]
        shingle_ids = shingle_ids[in_core]
        levels = (
            _LEVELS_PER_DOUBLING * np.log2(frequencies[shingle_ids] + 0.5)
        ).astype(np.int64)
        tokens = levels << _HASH_BITS | (hashes[shingle_ids] >> 64 - _HASH_BITS).astype(
            np.int64
        )
        tokens = tokens[np.lexsort((tokens, text_ids))]

        remaining = core_sizes[text_ids] - concat_ranges(0, core_sizes)
        prefix_indices = np.flatnonzero(remaining >= min_overlap[text_ids])
        max_sizes = self.threshold.reach(
            sizes[text_ids[prefix_indices]], remaining[prefix_indices]
        )
        prefixes = to_structs(token=tokens[prefix_indices], reach=max_sizes)

        digests = [
            _digest(text) for text in rows.field("text").cast(pa.binary()).to_pylist()
        ]
        class_keys = digests.copy()
        home_tokens = [None] * len(rows)
        for text_id in np.flatnonzero(core_sizes):
            core = tokens[offsets[text_id] : offsets[text_id + 1]]
            class_keys[text_id] = _digest(sizes[text_id].tobytes() + core.tobytes())
            home_tokens[text_id] = _select_home_token(
                core[: len(core) - min_overlap[text_id] + 1]
            )
        return {
            "digest": digests,
            "size": sizes,
            "kind": class_keys,
            "alike": core_sizes
            >= np.maximum(self.threshold.needed_overlap(sizes, sizes), 1),
            "home": pa.array(home_tokens, pa.int64()),
            "prefix": to_lists(prefixes, np.searchsorted(prefix_indices, offsets)),
            "core": pack(tokens, offsets),
        }

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block's distinct shingle hashes and distinct (text, shingle) index pairs."""
        words = Words(texts, fold_case=True)
        starts = np.flatnonzero(
            (words.remaining >= self.width) | (words.positions == 0)
        )
        widths = np.minimum(words.remaining[starts], self.width)
        hashes, shingle_ids = np.unique(
            words.hashes(starts, widths), return_inverse=True
        )
        pairs = np.sort(words.texts[starts] << 32 | shingle_ids)
        pairs = pairs[find_run_starts(pairs)]
        return hashes, pairs >> 32, pairs & 0xFFFFFFFF


def _select_home_token(prefix: np.ndarray) -> int:
    """Return the first prefix token that is at least half as frequent as the last.

    Much rarer tokens come from edits specific to one text, and partitioning on them would separate
    it from its near duplicates.
    """
    min_level = (prefix[-1] >> _HASH_BITS) - _LEVELS_PER_DOUBLING
    return int(prefix[np.searchsorted(prefix, min_level << _HASH_BITS)])
