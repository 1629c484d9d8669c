"""PPJoin+ filtering and verification of the sets within one task (Xiao et al., 2008)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from dimlake.llm.jaccard.threshold import JaccardThreshold
from dimlake.llm.support.arrays import (
    batches,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    find_run_starts,
    unpack,
)
from dimlake.llm.support.components import union_edges

LINKS_SCHEMA = "node long, root long, partners long"

_PROBES_PER_BATCH = 2**19
_SUFFIX_PARTS = 4


def link_tile_pair(
    sets: pa.Table, within_tile: bool, threshold: JaccardThreshold
) -> pa.Table:
    """Link similar sets within one tile or across two tiles.

    Returns one row per linked set instead of an edge list. ``root`` identifies the set's connected
    component within this tile pair, and ``partners`` is the total weight of its direct neighbours.
    """
    sets = sets.sort_by("tile")
    nodes, tiles, weights = (
        sets[name].to_numpy() for name in ("node", "tile", "weight")
    )
    cores = PackedCores(
        sets["core"].combine_chunks(), sets["size"].to_numpy(), threshold
    )
    roots = np.arange(len(sets))
    neighbour_weights = np.zeros(len(sets), np.int64)
    before = np.arange(len(sets)) if within_tile else np.searchsorted(tiles, tiles)
    for candidates in cores.candidates(before):
        left, right = cores.verify(*cores.filter_by_suffix(*candidates))
        np.add.at(neighbour_weights, left, weights[right])
        np.add.at(neighbour_weights, right, weights[left])
        roots = union_edges(roots, left, right)
    links = pa.table(
        {"node": nodes, "root": nodes[roots], "partners": neighbour_weights}
    )
    return links.filter(neighbour_weights > 0)


class PackedCores:
    """The cores of several sets, concatenated into a flat array.

    A candidate pair is represented by the two positions of its first common token.
    """

    def __init__(
        self, packed: pa.Array, sizes: np.ndarray, threshold: JaccardThreshold
    ):
        tokens, self.offsets = unpack(packed, np.int64)
        self.threshold = threshold
        self.ranks = np.unique(tokens, return_inverse=True)[1]
        self.sets = offsets_to_row_indices(self.offsets)
        self.sizes = sizes[self.sets]
        self.remaining = self.offsets[self.sets + 1] - np.arange(len(tokens))

    def candidates(self, before: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of distinct pairs that pass the prefix, length and positional filters.

        Set ``n`` is paired only with sets whose index is below ``before[n]``.
        """
        max_sizes = self.threshold.reach(self.sizes, self.remaining)
        prefix = np.flatnonzero(
            self.remaining >= self.threshold.least_overlap(self.sizes)
        )
        token_keys = self.ranks[prefix] << 32
        set_ids = self.sets[prefix]
        order = np.argsort(token_keys | set_ids)
        index = (token_keys | set_ids)[order]
        postings = prefix[order]
        posting_starts = np.searchsorted(index, token_keys)
        hit_counts = (
            np.searchsorted(index, token_keys | before[set_ids]) - posting_starts
        )
        prefix_offsets = np.searchsorted(prefix, self.offsets)
        for batch in batches(
            lengths_to_offsets(hit_counts)[prefix_offsets], _PROBES_PER_BATCH
        ):
            probes = slice(prefix_offsets[batch.start], prefix_offsets[batch.stop])
            left = np.repeat(prefix[probes], hit_counts[probes])
            right = postings[concat_ranges(posting_starts[probes], hit_counts[probes])]
            mask = (self.sizes[left] <= max_sizes[right]) & (
                self.sizes[right] <= max_sizes[left]
            )
            left, right = left[mask], right[mask]
            _, first_indices = np.unique(
                self.sets[left] << 32 | self.sets[right], return_index=True
            )
            yield left[first_indices], right[first_indices]

    def filter_by_suffix(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Prune pairs whose overlap upper bound is below the required overlap.

        Both suffixes are split at the same pivots. The overlap of two corresponding segments is
        at most the length of the shorter one.
        """
        split_indices = np.arange(_SUFFIX_PARTS + 1)[:, None]
        left_bounds = left + self.remaining[left] * split_indices // _SUFFIX_PARTS
        pivots = self.sets[right] << 32 | self.ranks[left_bounds[1:-1]]
        pivot_positions = np.searchsorted(self.sets << 32 | self.ranks, pivots)
        right_bounds = np.vstack(
            [right, pivot_positions, right + self.remaining[right]]
        )
        max_overlap = np.minimum(
            np.diff(left_bounds, axis=0), np.diff(right_bounds, axis=0)
        ).sum(axis=0)
        is_candidate = max_overlap >= self._needed(left, right)
        return left[is_candidate], right[is_candidate]

    def verify(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the set indices of the pairs whose exact overlap meets the threshold."""
        overlap = np.zeros(len(left), np.int64)
        in_left_set = np.zeros(len(self.ranks), bool)
        starts = find_run_starts(self.sets[left])
        for start, end in zip(starts, [*starts[1:], len(left)]):
            set_id = self.sets[left[start]]
            left_ranks = self.ranks[self.offsets[set_id] : self.offsets[set_id + 1]]
            lengths = self.remaining[right[start:end]]
            in_left_set[left_ranks] = True
            is_common = in_left_set[
                self.ranks[concat_ranges(right[start:end], lengths)]
            ]
            in_left_set[left_ranks] = False
            overlap[start:end] = row_sums(is_common, lengths_to_offsets(lengths))
        is_similar = overlap >= self._needed(left, right)
        return self.sets[left[is_similar]], self.sets[right[is_similar]]

    def _needed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.threshold.needed_overlap(self.sizes[left], self.sizes[right])
