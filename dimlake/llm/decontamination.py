"""Detect benchmark contamination in documents using approximate string matching.

An item that allows ``k`` edits is split into ``k + 1`` pieces. By the pigeonhole principle, every
match contains at least one piece exactly, and Aho-Corasick searches for all pieces in one pass.
The same principle applies to groups of adjacent pieces: some group has fewer edits than pieces.
Each hit is therefore verified with Myers' edit distance in two stages: first against its group
(vectorized, one machine word per hit), then against the full item. The second stage is slow, so a
count filter skips it when too much of the item is missing from the text.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from dimlake.llm.support.arrays import batches, lengths_to_offsets, concat_ranges
from dimlake.llm.support.documents import (
    join_findings,
    row_key,
    make_text_udf,
    sanitize_text,
)
from dimlake.llm.support.edit_distance import (
    WORD_BITS,
    approximate_matches,
    min_edit_distances,
)
from dimlake.workspace import Store, materialize, scratch

ERROR_RATE = 0.1
BLOCK_CHARACTERS = 2_000_000

_MATCHES = "array<struct<start: long, end: long, item_id: long, distance: long>>"
_WORD = re.compile(r"\w+")
_SPACE = ord(" ")
_PIECES_PER_GROUP = 3
_HITS_PER_BATCH = 2**14


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Return the ``doc_id`` and benchmark ``matches`` for each document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Texts are normalized to case-folded
    words surrounded by spaces, without punctuation. An item matches when the edit distance is at
    most ``error_rate`` times its length, so a very short item matches wherever its words occur.
    Each match contains ``start`` and exclusive ``end`` code point offsets into the document, the
    ``item_id`` and the edit ``distance``. The benchmark is sent to tasks in blocks of about
    ``block_characters`` characters, and the documents are scanned once per block.

    Null or empty text has no matches, and long text is searched in full. Items without words are
    ignored and duplicate items count once, but identical texts with different item IDs are all
    reported. Each row is matched on its own text, even if its ID is null or duplicated. Other
    columns are ignored. Empty ``docs`` gives no rows, and an empty benchmark gives no matches.
    """
    with scratch(docs.sparkSession, "benchmark") as store:
        searches = _build_block_searches(benchmark, error_rate, block_characters, store)
        # Keep unmatched rows in the first search to avoid rescanning the text just for row keys.
        first_search = next(searches).alias("first")
        searched_df = materialize(
            docs.select(row_key().alias("key"), first_search), "searched"
        )
        matches_df = _find_contaminated(
            docs, searches, store, [searched_df.select("key", explode("first"))]
        )
    matches_col = coalesce("matches", array()).alias("matches")
    return searched_df.join(matches_df, "key", "left").select("key.doc_id", matches_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Drop documents with any ``find_benchmark_items`` match, preserving all columns."""
    with scratch(docs.sparkSession, "benchmark") as store:
        searches = _build_block_searches(benchmark, error_rate, block_characters, store)
        matches_df = _find_contaminated(docs, searches, store)
    docs, contaminated_col = join_findings(docs, matches_df.select("key", lit(True)))
    return docs.filter(isnull(contaminated_col)).drop(contaminated_col)


def _build_block_searches(
    benchmark: DataFrame, error_rate: float, block_characters: int, store: Store
) -> Iterator[Column]:
    """Build one match column per benchmark block. There is always at least one block."""
    if not 0 <= error_rate < 0.5:
        raise ValueError("the error rate must be at least 0 and below one half")
    items_df = benchmark.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    return (
        _build_match_column(block, error_rate)
        for block in _blocks(store(items_df), block_characters)
    )


def _find_contaminated(
    docs: DataFrame,
    searches: Iterator[Column],
    store: Store,
    prior_match_dfs: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return ``key`` and sorted ``matches`` per contaminated document, including prior matches."""
    match_dfs = [
        store(docs.select(row_key().alias("key"), explode(search)))
        for search in searches
    ]
    per_document = reduce(DataFrame.union, [*prior_match_dfs, *match_dfs]).groupBy(
        "key"
    )
    matches_col = sort_array(collect_set("col")).alias("matches")
    return materialize(per_document.agg(matches_col), "matches")


def _blocks(items_df: DataFrame, block_characters: int) -> Iterator[list[tuple]]:
    num_blocks = math.ceil(
        (items_df.agg(F.sum(F.length("text") + 1)).first()[0] or 1) / block_characters
    )
    for block_idx in range(num_blocks):
        block_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_idx
        )
        yield [tuple(item) for item in block_df.collect()]


def _build_match_column(items: list[tuple], error_rate: float) -> Column:
    return make_text_udf(_PigeonholeIndex(items, error_rate).search, _MATCHES)("text")


def _normalize_texts(texts: list[str]) -> list[str]:
    """Normalize each text to case-folded words, separated and surrounded by single spaces.

    The whole batch is masked at once because a string per word costs more than the search itself.
    """
    code_points = _code_points(" ".join([*texts, ""]))
    code_points = _mask_non_word_chars(code_points)
    keep_mask = code_points != _SPACE
    keep_mask |= np.roll(keep_mask, 1)  # Also keep the space after each word.
    code_points = code_points[keep_mask]
    words = str(code_points, "utf-32-le")
    offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts], np.int64))
    offsets -= np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    return [
        f" {words[start:end][:-1]} ".casefold()
        for start, end in pairwise(offsets.tolist())
    ]


def _mask_non_word_chars(code_points: np.ndarray) -> np.ndarray:
    """Replace code points that do not match ``_WORD`` with spaces."""
    lookup = np.arange(code_points.max(initial=0) + 1, dtype="<u4")
    characters = lookup.view("<U1")
    lookup[~np.strings.isalnum(characters) & (characters != "_")] = _SPACE
    return lookup[code_points]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class _PigeonholeIndex:
    """An index of the item pieces in one benchmark block, used to search batches of texts."""

    def __init__(self, items: list[tuple], error_rate: float):
        items = [(item_id, text) for item_id, text in items if _WORD.search(text)]
        self._ids = [item_id for item_id, _ in items]
        self._items = _normalize_texts([text for _, text in items])
        self._budgets = [int(round(len(item) * error_rate, 9)) for item in self._items]
        self._item_offsets = lengths_to_offsets(
            np.array([len(item) for item in self._items], np.int64)
        )
        self._item_points = _code_points("".join(self._items) + "\0" * WORD_BITS)

        postings = defaultdict(list)
        for idx, (item, max_edits) in enumerate(zip(self._items, self._budgets)):
            for start, end, *group in _split_into_pieces(len(item), max_edits):
                postings[item[start:end]].append((idx, end, *group))
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for idx, piece in enumerate(postings):
            self._automaton.add_word(piece, idx)
        self._automaton.make_automaton()
        self._place_offsets = lengths_to_offsets(
            np.array([len(p) for p in postings.values()], np.int64)
        )
        self._places = np.array(
            [posting for group in postings.values() for posting in group]
        )

    def search(self, texts: pa.Array) -> pa.ListArray:
        originals = texts.to_pylist()
        normalized = _normalize_texts(originals)
        offsets = lengths_to_offsets(np.array([len(text) for text in normalized]))
        candidates = defaultdict(set)
        for hit_end, item_idx, start in self._confirmed_hits("".join(normalized)):
            row_idx = np.searchsorted(offsets, hit_end, "right") - 1
            candidates[row_idx, item_idx].add(int(start - offsets[row_idx]))

        matches = [[] for _ in originals]
        for (row_idx, item_idx), starts in candidates.items():
            matches[row_idx] += self._verify(
                normalized[row_idx], item_idx, sorted(starts)
            )
        match_type = pa.struct(
            [(name, pa.int64()) for name in ("start", "end", "item_id", "distance")]
        )
        return pa.array(
            map(_map_to_original_spans, matches, normalized, originals),
            pa.list_(match_type),
        )

    def _confirmed_hits(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield (hit end, item index, candidate start) for each hit whose group also matches."""
        if not self._items:
            return
        hits = np.fromiter(self._automaton.iter(text), np.dtype((np.int64, 2)))
        counts = np.diff(self._place_offsets)[hits[:, 1]]
        padding = WORD_BITS + _PIECES_PER_GROUP
        code_points = np.pad(_code_points(text), (padding, 2 * padding))
        for batch in batches(lengths_to_offsets(counts), _HITS_PER_BATCH):
            hit_end = hits[batch, 0].repeat(counts[batch])
            postings = self._places[
                concat_ranges(self._place_offsets[hits[batch, 1]], counts[batch])
            ]
            item_idx, piece_end, group_start, group_length, max_edits = postings.T
            item_start = hit_end + 1 - piece_end
            groups = sliding_window_view(self._item_points, group_length.max())
            windows = sliding_window_view(
                code_points, (group_length + 2 * max_edits).max()
            )
            distances = min_edit_distances(
                groups[self._item_offsets[item_idx] + group_start],
                group_length,
                windows[padding + item_start + group_start - max_edits],
            )
            is_match = distances <= max_edits
            yield from zip(hit_end[is_match], item_idx[is_match], item_start[is_match])

    def _verify(self, text: str, item_idx: int, starts: list[int]) -> Iterator[tuple]:
        """Merge overlapping candidate windows and search each once for the full item."""
        pattern = self._items[item_idx]
        max_edits = self._budgets[item_idx]
        windows = []
        for start in starts:
            if not windows or start - max_edits > windows[-1][1]:
                windows.append([max(0, start - max_edits), None])
            windows[-1][1] = start + len(pattern) + max_edits
        for window_start, window_end in windows:
            window_text = text[window_start:window_end]
            if _passes_count_filter(window_text, pattern, max_edits):
                for start, end, distance in approximate_matches(
                    pattern, window_text, max_edits
                ):
                    yield window_start + start, window_start + end, self._ids[
                        item_idx
                    ], distance


def _passes_count_filter(text: str, pattern: str, max_edits: int) -> bool:
    """Check that at most ``max_edits`` of the pattern's chunks are missing from the text.

    Each edit affects only one chunk. Chunks are about half the length of a piece, so a match
    contains more than half of them unchanged.
    """
    chunk_size = max(1, len(pattern) // (2 * (max_edits + 1)))
    return (
        sum(
            pattern[i : i + chunk_size] not in text
            for i in range(0, len(pattern), chunk_size)
        )
        <= max_edits
    )


def _split_into_pieces(length: int, max_edits: int) -> Iterator[tuple[int, ...]]:
    """Yield each piece's start and end, followed by its group's start, length and allowed edits.

    Groups longer than a machine word are truncated, which can only add false positives.
    """
    boundaries = [length * i // (max_edits + 1) for i in range(max_edits + 2)]
    for first_piece in range(0, max_edits + 1, _PIECES_PER_GROUP):
        group = boundaries[first_piece : first_piece + _PIECES_PER_GROUP + 1]
        for start, end in zip(group, group[1:]):
            group_start = max(group[0], end - WORD_BITS)
            yield start, end, group_start, min(group[-1] - group_start, WORD_BITS), len(
                group
            ) - 2


def _map_to_original_spans(
    found: list[tuple], normalized: str, original: str
) -> list[tuple]:
    """Map spans in the normalized text to the original text, aligned to word boundaries."""
    if not found or not (
        word_spans := [word.span() for word in _WORD.finditer(original)]
    ):
        return []
    space_positions = np.flatnonzero(_code_points(normalized) == _SPACE)[1:-1]
    return [
        (
            word_spans[np.searchsorted(space_positions, start, "right")][0],
            word_spans[np.searchsorted(space_positions, end - 1)][1],
            *rest,
        )
        for start, end, *rest in found
    ]
