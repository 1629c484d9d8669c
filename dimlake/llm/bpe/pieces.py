"""Normalization and pre-tokenization, the tokenizer steps that run before BPE merges."""

import json
import re
import unicodedata
from collections.abc import Callable
from functools import partial

import regex
from tokenizers import Tokenizer

# Default split pattern for byte-level tokenizers that do not define their own.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u021f]")


def byte_alphabet() -> str:
    """Return the characters that represent bytes 0-255 in a byte-level vocabulary."""
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes) for c in characters
    )


_CHAR_TO_BYTE = {ord(character): byte for byte, character in enumerate(byte_alphabet())}


def token_bytes(token: str) -> bytes:
    """Convert a byte-level vocabulary token to its raw bytes."""
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")


class PreTokenizer:
    """Normalizes text and splits it into pieces. BPE merges never cross piece boundaries."""

    def __init__(self, config: dict):
        normalizers = _get_steps(config["normalizer"], "normalizers")
        self._normalizers = [_build_normalizer(step) for step in normalizers]
        pre_tokenizers = _get_steps(config["pre_tokenizer"], "pretokenizers")
        self._pattern = regex.compile(_pattern(pre_tokenizers))
        sections = {name: config[name] for name in ("normalizer", "pre_tokenizer")}
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._library = Tokenizer.from_str(
            json.dumps({**sections, "model": empty_model})
        )

    def __call__(self, text: str) -> list[str]:
        if not text.isascii() and any(
            map(_is_after_unicode_3_2, set(_NON_LATIN_PATTERN.findall(text)))
        ):
            return self._split_by_library(text)
        for normalize in self._normalizers:
            text = normalize(text)
        return self._pattern.findall(text)

    def _split_by_library(self, text: str) -> list[str]:
        """Pre-tokenize with ``tokenizers`` to match its Unicode tables. Several times slower."""
        if self._library.normalizer:
            text = self._library.normalizer.normalize_str(text)
        pieces = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [token_bytes(piece).decode() for piece, _ in pieces]


def _is_after_unicode_3_2(character: str) -> bool:
    """Check if a character is unassigned in Unicode 3.2, so libraries may handle it differently."""
    return unicodedata.ucd_3_2_0.category(character) == "Cn"


def _get_steps(section: dict | None, steps_key: str) -> list[dict]:
    if section is None:
        return []
    return section[steps_key] if section["type"] == "Sequence" else [section]


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # Tokenizers lowercase per character, so the Greek final-sigma rule must not apply.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": replacement}:
            return partial(
                regex.compile(pattern).sub, replacement.replace("\\", "\\\\")
            )
    raise ValueError(f"unsupported normalizer: {step}")


def _pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")
