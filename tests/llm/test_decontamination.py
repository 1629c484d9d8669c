"""The benchmark items in this file are synthetic, and their misspellings are intentional."""

import random
import re
import sys
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dimlake.llm import decontamination
from dimlake.llm.decontamination import drop_contaminated, find_benchmark_items
from dimlake.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edit_distance,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support.results import assert_rows

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = "Which river flows through Große Straße, and where does it end?"


@pytest.mark.parametrize(
    "error_rate, block_characters", [(0.1, 10**6), (0.25, 100), (0.02, 10**6)]
)
def test_item_matches_iff_within_max_edit_distance(
    documents, frame, error_rate, block_characters
):
    rng = random.Random(1)
    items = [
        " ".join(generate_random_words(rng, length, 300))
        for length in (2, 6, 12, 20, 40)
    ]
    texts = []
    for item in items * 16:
        characters = list(item)
        for _ in range(rng.randrange(int(2.5 * error_rate * len(item)) + 2)):
            pos = rng.randrange(len(characters))
            characters[pos : pos + rng.randrange(2)] = rng.choices(
                "bak ", k=rng.randrange(2)
            )
        padding = [generate_random_words(rng, rng.randrange(4), 300) for _ in range(2)]
        texts.append(" ".join([*padding[0], *"".join(characters).split(), *padding[1]]))

    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for distance in [edit_distance(f" {item} ", f" {text} ", anywhere=True)]
        if distance <= error_rate * (len(item) + 2)
    ]
    assert 20 < len(expected) < len(texts)
    benchmark = frame(ITEMS_SCHEMA, enumerate(items))
    result = find_benchmark_items(
        documents(texts), benchmark, error_rate, block_characters
    )
    grouped_matches = result.selectExpr("doc_id", "inline(matches)").groupBy(
        "doc_id", "item_id"
    )
    assert_rows(grouped_matches.min("distance"), expected)


def test_matching_ignores_case_and_punctuation_and_reports_original_offsets(
    documents, frame
):
    uppercase = "WHICH RIVER!! FLOWS\nTHROUGH GROSSE STRASSE | AND WHERE DOES IT END"
    misspelt = "Which rivr flows trough Große Straße, and where does it end"
    text = f"İ 😀 {uppercase}... and again: {misspelt}?"
    [row] = find_benchmark_items(
        documents([text]), frame(ITEMS_SCHEMA, [(7, QUESTION)])
    ).collect()
    actual = [
        (text[start:end], item_id, distance)
        for start, end, item_id, distance in row.matches
    ]
    assert actual == [(uppercase, 7, 0), (misspelt, 7, 2)]


def test_batch_normalization_preserves_text_boundaries():
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    edge_cases = [text or "" for text in EDGE_CASE_TEXTS]
    for texts in (
        [],
        [""],
        [*edge_cases, "?!", "a", "_b", ".c.", *edge_cases],
        ["x".join(characters), "ẞ"],
    ):
        cleaned_texts = (" ".join(re.findall(r"\w+", text)) for text in texts)
        assert decontamination._normalize_texts(texts) == [
            f" {text} ".casefold() for text in cleaned_texts
        ]


def test_skips_alignment_when_text_shares_only_a_phrase(monkeypatch):
    align_spy = Mock(wraps=decontamination.approximate_matches)
    monkeypatch.setattr(decontamination, "approximate_matches", align_spy)
    texts = [
        "Which river flows through my town? I could not say, to be frank.",
        QUESTION,
    ]
    matches_per_text = decontamination._PigeonholeIndex([(7, QUESTION)], 0.1).search(
        pa.array(texts)
    )
    assert [len(matches) for matches in matches_per_text] == [0, 1]
    assert align_spy.call_count == 1


@settings(deadline=None)
@given(
    st.text("abcdef", min_size=1, max_size=80),
    st.lists(st.integers(0, 80)),
    st.randoms(),
)
def test_count_filter_has_no_false_negatives(item, edit_positions, rng):
    characters = list(item)
    for pos in edit_positions:
        characters[pos : pos + rng.randrange(2)] = rng.choices(
            "axy", k=rng.randrange(2)
        )
    text = "".join(characters)
    assert decontamination._passes_count_filter(
        text, item, edit_distance(item, text, anywhere=True)
    )


def test_item_split_across_adjacent_documents_is_not_matched(documents, frame):
    docs = (
        documents([QUESTION[:31], QUESTION[31:]])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert drop_contaminated(docs, frame(ITEMS_SCHEMA, [(7, QUESTION)])).count() == 2


def test_handles_edge_case_rows(documents, frame):
    items = [
        *[(1, QUESTION)] * 2,
        (2, QUESTION),
        (None, "nameless item"),
        (3, None),
        (4, "?"),
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (9, "clean, under the id of another"),
        (None, "clean"),
    ]
    rows = [*clean_rows, *[(9, QUESTION)] * 2, (None, "A nameless item.")]
    docs = with_conflicting_columns(
        documents([*rows, (10, "river " * 10**5 + QUESTION)])
    )
    benchmark = with_conflicting_columns(frame(ITEMS_SCHEMA, items))
    assert_rows(
        find_benchmark_items(docs, benchmark).select("doc_id", "matches.item_id"),
        [
            *[(n, []) for n, _ in clean_rows],
            *[(9, [1, 2])] * 2,
            (None, [None]),
            (10, [1, 2]),
        ],
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_returns_clean_and_duplicate_rows_without_rescanning_input(documents, frame):
    rows = [
        (1, None),
        (None, ""),
        *[(2, "clean"), (None, f"{QUESTION} A nameless item.")] * 2,
    ]
    docs = materialize(documents(rows), "documents")
    benchmark = frame(
        ITEMS_SCHEMA,
        [(1, QUESTION), (2, "nameless item"), (3, QUESTION), (4, QUESTION)],
    )
    result = find_benchmark_items(docs, benchmark, block_characters=80)
    expected = [(1, []), (None, []), *[(2, []), (None, [1, 3, 4, 2])] * 2]
    assert_rows(result.select("doc_id", "matches.item_id"), expected)
    assert not set(result.inputFiles()) & set(docs.inputFiles())


def test_handles_empty_corpus_and_empty_benchmark(documents, frame):
    assert (
        find_benchmark_items(
            documents([]), frame(ITEMS_SCHEMA, [(1, QUESTION)])
        ).count()
        == 0
    )
    assert_rows(
        find_benchmark_items(documents([QUESTION]), frame(ITEMS_SCHEMA, [])), [(0, [])]
    )
