import random

import pytest

from dimlake.llm.substrings import difference_cover, remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support.results import in_order


def reference_substring_dedup(rows, window):
    def sliding_windows(words):
        return [
            (start, tuple(words[start : start + window]))
            for start in range(len(words) - window + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for _, passage in sliding_windows(words_of(text)):
            first_doc_ids.setdefault(passage, doc_id)
    for doc_id, text in {(doc_id, text or "") for doc_id, text in rows}:
        words = words_of(text)
        removed_positions = {
            pos
            for start, passage in sliding_windows(words)
            if doc_id is not None and first_doc_ids[passage] < doc_id
            for pos in range(start, start + window)
        }
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        yield doc_id, remaining_words, len(words), sorted(removed_positions)


def assert_matches_reference(result_df, rows, window):
    actual = []
    for row in result_df.collect():
        removed_positions = [
            pos for start, length in row.removed for pos in range(start, start + length)
        ]
        assert row.n_removed == len(removed_positions)
        actual.append((row.doc_id, words_of(row.text), row.n_words, removed_positions))
    assert in_order(actual) == in_order(reference_substring_dedup(rows, window))


def test_difference_cover_is_complete_and_within_size_bound():
    assert difference_cover(7) == [0, 1, 3]
    for period in range(1, 80):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
        assert len(cover) <= (2 * period) ** 0.5 + 1.5


def test_removes_window_length_duplicates_at_any_offset_and_keeps_shorter_ones(
    documents,
):
    rng, rows = random.Random(1), []
    for length in (12, 13):
        for offsets in [(a, b) for a in range(7) for b in range(7)]:
            passage = generate_random_words(rng, length)
            for offset in offsets:
                words = (
                    generate_random_words(rng, offset)
                    + passage
                    + generate_random_words(rng, offset % 3)
                )
                rows.append((len(rows), " ".join(words)))
    result_df = remove_repeated_passages(documents(rows), block_bytes=3000)
    assert sorted(row.n_removed for row in result_df.collect()) == [0] * 147 + [13] * 49


@pytest.mark.parametrize("window, period", [(13, None), (6, 6), (5, 1)])
def test_dedup_matches_brute_force_on_small_vocabulary(documents, window, period):
    rng = random.Random(window)
    vocab_size = 2 if window > 10 else 5
    doc_ids = rng.sample(range(-(2**62), 2**62, 2**40), 120)
    rows = [
        (doc_id, " ".join(generate_random_words(rng, rng.randrange(60), vocab_size)))
        for doc_id in doc_ids
    ]
    result_df = remove_repeated_passages(
        documents(rows), window, period, block_bytes=1000
    )
    assert_matches_reference(result_df, rows, window)


def test_preserves_whitespace_between_remaining_words(documents):
    rows = ["b c d", " a\tb c\nd  e\n\nf b c d\n"]
    result_df = remove_repeated_passages(documents(rows), window=3).orderBy("doc_id")
    assert [row.text for row in result_df.collect()] == ["b c d", " a\te\n\nf "]


def test_dedup_matches_brute_force_on_edge_cases(documents):
    rng = random.Random(2)
    long_text, passage, other_passage = (
        " ".join(generate_random_words(rng, n)) for n in (150_000, 20, 20)
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, long_text),
        (11, f"{long_text[-500:]} end"),
        (None, passage),
        (20, f"{passage} {passage}"),
        (20, f"{passage} tied"),
        *[(21, f"{other_passage} {passage}")] * 3,
        *[(doc_id, other_passage) for doc_id in range(100, 400)],
    ]
    result_df = remove_repeated_passages(
        with_conflicting_columns(documents(rows)), block_bytes=200_000
    )
    assert_matches_reference(result_df, rows, 13)


def test_handles_empty_input_and_null_text_and_rejects_period_above_window(documents):
    assert remove_repeated_passages(documents([])).count() == 0
    assert remove_repeated_passages(documents([None])).first() == (0, "", 0, 0, [])
    with pytest.raises(ValueError, match="period"):
        remove_repeated_passages(documents([]), window=5, period=6)
