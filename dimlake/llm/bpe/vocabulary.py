"""Vectorized byte-pair encoding of text batches using forced-boundary splitting.

If a pair of adjacent bytes does not occur in any vocabulary token, no merge can join them. Pieces
are split at every such pair. The resulting fragments are independent, so each merge step runs on
all fragments at once, and their token IDs are concatenated.
"""

import json
import os
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from dimlake.llm.bpe.pieces import PreTokenizer, byte_alphabet, token_bytes
from dimlake.llm.support.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    to_lists,
    find_true_runs,
    unpack,
)

_TOMBSTONE = -1


class Vocabulary:
    """A byte-level BPE tokenizer built from a JSON config in the ``tokenizers`` library format."""

    def __init__(self, config_json: str):
        config = json.loads(config_json)
        _require_supported(config)
        model = config["model"]
        token_to_id = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self._split = PreTokenizer(config)
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.size = max((token_to_id | self.special_ids).values()) + 1

        self._inner_ids = np.array([token_to_id[byte] for byte in byte_alphabet()])
        self._final_ids = np.array(
            [token_to_id[byte + word_suffix] for byte in byte_alphabet()]
        )
        regular_tokens = [
            token for token in token_to_id if token not in self.special_ids
        ]
        self._joinable = _build_byte_pair_table(
            [token_bytes(t.removesuffix(word_suffix)) for t in regular_tokens]
        )

        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        merge_table = np.array(
            [(token_to_id[a], token_to_id[b], token_to_id[a + b]) for a, b in merges],
            np.int64,
        )
        left, right, self._merged = merge_table.reshape(-1, 3).T
        _validate_merge_order(left, right, self._merged, self.size)
        self._ranks = pd.Index(left * self.size + right)

        self._spaced = config["decoder"] is None
        id_to_bytes = [b""] * self.size
        for token, token_id in (token_to_id | self.special_ids).items():
            is_literal = self._spaced or token in self.special_ids
            id_to_bytes[token_id] = token.encode() if is_literal else token_bytes(token)
        self._spellings = pa.array(id_to_bytes, pa.binary())

    def encode(self, texts: pa.Array, special_tokens: bool = True) -> pa.ListArray:
        """Encode texts to IDs. If ``special_tokens`` is False, treat such tokens as plain text."""
        pieces, special_ids, piece_offsets = [], [], [0]
        for text in texts.to_pylist():
            first, *rest = self._special.split(text) if special_tokens else [text]
            pieces += self._split(first)
            for special_token, following_text in zip(rest[0::2], rest[1::2]):
                special_ids.append([self.special_ids[special_token]])
                pieces += [None, *self._split(following_text)]
            piece_offsets.append(len(pieces))

        pieces = pa.array(pieces, pa.string()).dictionary_encode()
        encoded = self._encode_pieces(pieces.dictionary)
        indices = pieces.indices.fill_null(_TOMBSTONE).to_numpy().copy()
        indices[indices == _TOMBSTONE] = len(encoded) + np.arange(len(special_ids))
        ids = pa.concat_arrays([encoded, pa.array(special_ids, encoded.type)]).take(
            indices
        )
        return to_lists(ids.values, ids.offsets.to_numpy()[piece_offsets])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode ID lists to text, skipping null and unknown IDs. Null lists give empty strings."""
        flat_ids = ids.flatten().fill_null(_TOMBSTONE).to_numpy()
        is_valid = (flat_ids >= 0) & (flat_ids < self.size)
        lengths = row_sums(
            is_valid, lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        )
        tokens = to_lists(
            self._spellings.take(flat_ids[is_valid]), lengths_to_offsets(lengths)
        )
        joined = pc.binary_join(tokens, b" " if self._spaced else b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def fragment_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a boolean mask marking the first byte of each fragment."""
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = ~self._joinable[data[:-1], data[1:]]
        is_start[offsets] = True
        return is_start[:-1]

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = unpack(pieces)
        ids = self._inner_ids[data]
        last_positions = offsets[offsets > 0] - 1
        ids[last_positions] = self._final_ids[data[last_positions]]
        self._merge_fragments(ids, self.fragment_starts(data, offsets))
        keep_mask = ids != _TOMBSTONE
        return to_lists(
            ids[keep_mask].astype(np.int32),
            lengths_to_offsets(row_sums(keep_mask, offsets)),
        )

    def _merge_fragments(self, ids: np.ndarray, is_start: np.ndarray) -> None:
        """Apply BPE merges in place. Each pass merges every active fragment's lowest-rank pair."""
        no_merge_rank = len(self._merged)
        positions = np.arange(len(ids))
        while len(positions):
            symbols = ids[positions]
            ranks = self._ranks.get_indexer(symbols[:-1] * self.size + symbols[1:])
            ranks = np.append(
                np.where(is_start[1:] | (ranks < 0), no_merge_rank, ranks),
                no_merge_rank,
            )
            starts = np.flatnonzero(is_start)
            min_ranks = np.minimum.reduceat(ranks, starts).repeat(
                np.diff(starts, append=len(ranks))
            )
            is_active = min_ranks != no_merge_rank
            # Pairs overlap in a run of identical symbols, so merge only every other pair.
            run_starts, run_ends = find_true_runs(is_active & (ranks == min_ranks))
            pair_counts = (run_ends - run_starts + 1) // 2
            merge_idx = run_starts.repeat(pair_counts) + 2 * concat_ranges(
                0, pair_counts
            )
            ids[positions[merge_idx]], ids[positions[merge_idx + 1]] = (
                self._merged[ranks[merge_idx]],
                _TOMBSTONE,
            )
            is_active[merge_idx + 1] = False
            positions = positions[is_active]
            is_start = is_start[is_active]


def read_vocabulary(filename: str, directory: str | None = None) -> Vocabulary:
    """Load a tokenizer JSON file from ``directory`` (default: ``$TOKENIZER_DIR``).

    The file is only needed on the machine that submits the job.
    """
    return Vocabulary(
        Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text("utf-8")
    )


def _build_byte_pair_table(tokens: list[bytes]) -> np.ndarray:
    """Build a boolean lookup table of the byte pairs that are adjacent in at least one token."""
    data, offsets = unpack(pa.array(tokens, pa.binary()))
    pair_starts = np.delete(np.arange(len(data)), offsets[1:] - 1)
    table = np.zeros((256, 256), bool)
    table[data[pair_starts], data[pair_starts + 1]] = True
    return table


def _require_supported(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or any(token[flag] for token in added_tokens for flag in unsupported_flags)
        or any(token["normalized"] and config["normalizer"] for token in added_tokens)
        or (config["decoder"] and config["decoder"]["type"] != "ByteLevel")
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _validate_merge_order(
    left: np.ndarray, right: np.ndarray, merged: np.ndarray, vocab_size: int
):
    """Check that no merge depends on a token produced by a later merge.

    Merging all occurrences of a pair at once is only safe if it cannot create a lower-rank pair.
    """
    ranks = np.arange(len(merged))
    creation_ranks = np.full(vocab_size, -1)
    np.maximum.at(creation_ranks, merged, ranks)
    if (np.maximum(creation_ranks[left], creation_ranks[right]) >= ranks).any():
        raise ValueError("a merge uses a token that only a later merge makes")
