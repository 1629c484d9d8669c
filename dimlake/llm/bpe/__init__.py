"""Byte-pair encoding (BPE) and decoding of documents using forced-boundary splitting.

``pieces`` normalizes and pre-tokenizes text, ``vocabulary`` encodes and decodes token IDs, and
``columns`` exposes encoding and decoding as Spark column functions.
"""

from dimlake.llm.bpe.columns import decode, encode, round_trip, tokenize
from dimlake.llm.bpe.vocabulary import Vocabulary, read_vocabulary

__all__ = [
    "Vocabulary",
    "decode",
    "encode",
    "read_vocabulary",
    "round_trip",
    "tokenize",
]
