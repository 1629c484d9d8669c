"""Overlap and size bounds for a Jaccard similarity threshold, in exact integer arithmetic."""

from fractions import Fraction

import numpy as np


class JaccardThreshold:
    def __init__(self, similarity: float):
        ratio = Fraction(similarity).limit_denominator(10**6)
        if not 0 < ratio <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        self._part, self._whole = ratio.as_integer_ratio()

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap between a set of this size and any similar set."""
        return -(-size * self._part // self._whole)

    def needed_overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the overlap required for two sets of these sizes to meet the threshold."""
        return -(-(size + other_size) * self._part // (self._part + self._whole))

    def reach(self, size: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Return the maximum size of a similar set, given an overlap of at most ``remaining``.

        Checking each set's size against the other's bound implements the length filter at their
        first elements and the positional filter at later ones.
        """
        return remaining * (self._part + self._whole) // self._part - size
