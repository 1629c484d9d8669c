import json
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dimlake.llm import bpe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support.results import assert_rows, get_shuffle_exchanges

EDGE_CASE_FRAGMENTS = [
    "  ",
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|> </w> 'S 'll aaa ΑΣ".split(),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request, tokenizer_dir):
    reference = Tokenizer.from_file(f"{tokenizer_dir}/{request.param}")
    return bpe.read_vocabulary(request.param, tokenizer_dir), reference


def assert_matches_reference_tokenizer(vocabulary, reference, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        text for text, a, b in zip(texts, ids.to_pylist(), expected) if a != b
    ] == []
    assert vocabulary.decode(ids).to_pylist() == reference.decode_batch(expected, False)


@settings(deadline=None)
@given(
    texts=st.lists(
        st.lists(st.text() | st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_for_arbitrary_text(both, texts):
    assert_matches_reference_tokenizer(*both, texts)


def test_encode_and_decode_match_reference_for_first_two_unicode_planes(both):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 997),
    ]
    assert_matches_reference_tokenizer(
        *both, [f"A{c}\u0323 {c}{c}1" for c in map(chr, code_points)]
    )


def test_encode_and_decode_match_reference_for_long_text_without_spaces(both):
    letters = "".join(generate_random_words(random.Random(1), 3000))
    assert_matches_reference_tokenizer(
        *both, ["a" * 100_001, "ab" * 5000 + "a", "!?" * 3000, "7" * 999, letters]
    )


def test_fragments_split_only_at_byte_pairs_absent_from_vocabulary(word_vocabulary):
    data = np.frombuffer(b"the\x01cat", np.uint8)
    starts = word_vocabulary.fragment_starts(data, np.array([0, len(data)]))
    assert np.flatnonzero(starts).tolist() == [0, 3, 4]


def test_handles_edge_case_rows(documents, both):
    vocabulary, reference = both
    long_text = " ".join(generate_random_words(random.Random(2), 100_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (9, "twice"),
        (9, "twice"),
        (10, long_text),
    ]
    expected = [
        (doc_id, len(ids), ids, reference.decode(ids, skip_special_tokens=False))
        for doc_id, text in rows
        for ids in [reference.encode(text or "", add_special_tokens=False).ids]
    ]
    assert_rows(
        bpe.tokenize(with_conflicting_columns(documents(rows)), vocabulary), expected
    )
    assert bpe.tokenize(documents([]), vocabulary).count() == 0


def test_byte_level_vocabulary_round_trips_corpus_without_shuffle(
    corpus, tokenizer_dir
):
    vocabulary = bpe.read_vocabulary("byte_bpe_50k.json", tokenizer_dir)
    decoded_col = bpe.decode(bpe.encode("text", vocabulary), vocabulary)
    result = corpus("documents", "sf0.001").select("text", decoded_col)
    assert all(text == decoded for text, decoded in result.collect())
    assert get_shuffle_exchanges(result) == []


def test_null_and_unknown_ids_are_skipped(frame, word_vocabulary):
    ids_df = frame("ids array<int>", [(None,), ([],), ([320, None, -5, 10**6, 320],)])
    assert_rows(
        ids_df.select(bpe.decode("ids", word_vocabulary)),
        [("",), ("",), ("a</w> a</w>",)],
    )


@pytest.mark.parametrize(
    "change",
    [
        {"normalizer": {"type": "Strip"}},
        {"pre_tokenizer": None},
        {"decoder": {"type": "Fuse"}},
    ],
)
def test_rejects_unsupported_tokenizer_definition(tokenizer_dir, change):
    definition = json.loads(Path(tokenizer_dir, "word_bpe_49k.json").read_text("utf-8"))
    with pytest.raises(ValueError, match="supported"):
        bpe.Vocabulary(json.dumps(definition | change))
