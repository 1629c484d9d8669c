"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dimlake.llm.support.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    find_true_runs,
    unpack,
)

WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64) + _HASH_INCREMENT
    for shift, multiplier in zip((30, 27), _HASH_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    offsets = lengths_to_offsets(chunk_counts)
    chunk_indices = concat_ranges(0, chunk_counts)
    padded = np.append(data, np.zeros(8, np.uint8))
    sliding_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    chunks = sliding_view[np.repeat(starts, chunk_counts) + 8 * chunk_indices]
    chunks[offsets[1:] - 1] <<= (8 * (-lengths & 7)).astype(np.uint64)
    chunk_hashes = mix64(chunks + chunk_indices.astype(np.uint64) * _HASH_INCREMENT)
    return mix64(
        np.add.reduceat(chunk_hashes, offsets[:-1]) + lengths.astype(np.uint64)
    )


class Words:
    """The words (maximal runs of bytes not in ``separators``) of a batch, indexed across all texts.

    ``data`` holds the newline-terminated texts, and ``text_offsets`` their byte boundaries.
    Per word, ``starts`` and ``ends`` give its byte range, ``texts`` the index of its text,
    ``positions`` its index within that text, and ``remaining`` the number of words left in that
    text, including itself. ``offsets`` holds the text boundaries as word indices.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, fold_case: bool = False
    ):
        texts = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        self.data, self.text_offsets = unpack(
            pc.ascii_lower(texts) if fold_case else texts
        )
        self.in_word = ~self.bytes_among(separators)
        self.starts, self.ends = find_true_runs(self.in_word)
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)
        self.texts = offsets_to_row_indices(self.offsets)
        self.positions = concat_ranges(0, self.counts)
        self.remaining = self.counts[self.texts] - self.positions
        self._hashes = None

    def __len__(self) -> int:
        return len(self.starts)

    def bytes_among(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``data`` that are in ``byte_set``."""
        lookup_table = bytes(byte in byte_set for byte in range(256))
        return np.frombuffer(self.data.tobytes().translate(lookup_table), bool)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within one text."""
        return np.flatnonzero(self.remaining >= width)

    def hashes(
        self, starts: np.ndarray, widths: np.ndarray | int, seed: int = 0
    ) -> np.ndarray:
        """Return 64-bit rolling hashes of word sequences. ``seed`` selects the hash function."""
        if self._hashes is None:
            self._hashes = hash_spans(self.data, self.starts, self.ends)
        base = int(mix64(np.array([seed]))[0]) | 1
        powers = np.cumprod(np.full(len(self), base, np.uint64))
        inverse_powers = np.cumprod(np.full(len(self), pow(base, -1, 2**64), np.uint64))
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self._hashes * powers, out=prefix_sums[1:])
        return mix64(
            (prefix_sums[starts + widths] - prefix_sums[starts])
            * inverse_powers[starts]
        )
