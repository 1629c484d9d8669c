"""Approximate search with Myers' bit-parallel edit distance (Myers, 1999).

Each column of the distance matrix is encoded as two bit vectors, ``vp`` and ``vn``, that mark its
positive and negative vertical deltas. The same update works on Python integers, for patterns of any
length, and on arrays of 64-bit words, for many short patterns at once.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

WORD_BITS = 64


class Match(NamedTuple):
    start: int
    end: int
    distance: int


def _advance_column(match_mask, vp, vn, carry_in=0):
    """Advance one symbol and return the vertical (vp, vn) and horizontal (hp, hn) delta vectors."""
    diagonal_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
    hp = vn | ~(diagonal_zero | vp)
    hn = vp & diagonal_zero
    hp_shifted = (hp << 1) | carry_in
    return (hn << 1) | ~(diagonal_zero | hp_shifted), hp_shifted & diagonal_zero, hp, hn


def _iter_distances(pattern: Sequence, text: Sequence, anchored: bool) -> Iterator[int]:
    """Yield the minimum edit distance from the pattern to a substring ending at each position.

    If ``anchored`` is true, the substring must be a prefix of the text.
    """
    symbol_masks: dict = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << (len(pattern) - 1)
    vp, vn, distance = full_mask, 0, len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        vp, vn, hp, hn = _advance_column(
            match_mask, vp & full_mask, vn & full_mask, anchored
        )
        distance += bool(hp & last_bit) - bool(hn & last_bit)
        yield distance


def approximate_matches(
    pattern: Sequence, text: Sequence, max_errors: int
) -> list[Match]:
    """Find the substrings of ``text`` within ``max_errors`` edits of a non-empty pattern.

    When matches end too close together to be separate occurrences, the lowest distance is kept.
    """
    match_ends: list[tuple[int, int]] = []
    for end, distance in enumerate(_iter_distances(pattern, text, anchored=False), 1):
        if distance > max_errors:
            continue
        if not match_ends or end - match_ends[-1][0] >= len(pattern) - max_errors:
            match_ends.append((end, distance))
        elif distance < match_ends[-1][1]:
            match_ends[-1] = (end, distance)

    matches = []
    for end, distance in match_ends:
        reversed_text = text[max(0, end - len(pattern) - distance) : end][::-1]
        length = (
            list(_iter_distances(pattern[::-1], reversed_text, anchored=True)).index(
                distance
            )
            + 1
        )
        matches.append(Match(end - length, end, distance))
    return matches


def min_edit_distances(
    patterns: np.ndarray, lengths: np.ndarray, texts: np.ndarray
) -> np.ndarray:
    """Return each row's minimum edit distance from its pattern to any substring of its text.

    ``patterns`` and ``texts`` are symbol matrices. Pattern ``i`` is the first ``lengths[i]``
    symbols of its row, which holds at most 64.
    """
    last_bit = np.uint64(1) << (lengths - 1).astype(np.uint64)
    vp = ~np.zeros(len(texts), np.uint64)
    vn = np.zeros(len(texts), np.uint64)
    distance = min_distance = lengths
    is_match = np.zeros((len(texts), WORD_BITS), bool)
    for symbols in texts.T:
        np.equal(patterns, symbols[:, None], out=is_match[:, : patterns.shape[1]])
        match_mask = np.packbits(is_match, bitorder="little").view("<u8")
        vp, vn, hp, hn = _advance_column(match_mask, vp, vn)
        distance = distance + (hp & last_bit > 0) - (hn & last_bit > 0)
        min_distance = np.minimum(min_distance, distance)
    return min_distance
