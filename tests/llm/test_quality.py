import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dimlake.llm.quality import (
    Rules,
    assess_quality,
    drop_low_quality,
    train_quality_model,
)
from dimlake.llm.quality.classifier import platt_scaling
from dimlake.llm.quality.features import N_FEATURES, compute_margins, sparse_vectors
from dimlake.llm.support.words import Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support.results import assert_rows, get_shuffle_exchanges

TEXTS = st.lists(st.text("ab#é😀 \n\r", max_size=60), min_size=1, max_size=5)
WEIGHTS = np.random.default_rng(1).normal(size=N_FEATURES)


def reference_quality_counts(text, width=8):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    repeated_positions = {start + n for start in repeat_starts for n in range(width)}
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_quality_model(corpus("documents"), corpus("labels"))


@settings(deadline=None)
@given(TEXTS)
def test_counts_match_python_reference(texts):
    counts = Rules(repeat_window=2).counts(Words(pa.array(texts)))
    assert list(zip(*counts.values())) == [
        reference_quality_counts(text, 2) for text in texts
    ]


@settings(deadline=None)
@given(TEXTS)
def test_scoring_is_batch_independent_and_uses_training_features(texts):
    expected_margins = pytest.approx(
        [compute_margins(Words(pa.array([text])), WEIGHTS)[0] for text in texts]
    )
    batch = Words(pa.array(texts))
    assert compute_margins(batch, WEIGHTS) == expected_margins
    assert [
        WEIGHTS[features] @ values for features, values in sparse_vectors(batch)
    ] == expected_margins


def test_platt_scaling_recovers_true_sigmoid_parameters():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=20_000)
    labels = rng.random(len(scores)) < 1 / (1 + np.exp(1 - 3 * scores))
    assert platt_scaling(scores, labels.astype(float)) == pytest.approx(
        (3, -1), abs=0.15
    )
    assert 0 < platt_scaling(np.array([-1.0, 1.0]), np.array([0.0, 1.0]))[0] < 1


def test_model_is_accurate_and_calibrated_on_held_out_documents(corpus, model):
    assert get_shuffle_exchanges(assess_quality(corpus("documents"), model)) == []
    holdout_df = corpus("documents", "sf0.1").join(
        corpus("documents"), "text", "left_anti"
    )
    rows = (
        assess_quality(holdout_df, model)
        .join(corpus("labels", "sf0.1"), "doc_id")
        .collect()
    )
    rows = [row for row in rows if not row.base_failed]
    for label in (0, 1):
        assert (
            np.mean([row.kept == label for row in rows if row.quality == label]) >= 0.95
        )
    assert np.mean([(row.probability - row.quality) ** 2 for row in rows]) < 0.02


def test_handles_edge_case_rows(documents, corpus, model):
    prose = corpus("documents").join(corpus("labels").filter("quality = 1"), "doc_id")
    prose = prose.filter("n_chars > 2000").orderBy("doc_id").first().text
    long_text = " ".join(generate_random_words(random.Random(1), 200_000, 5))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose),
        (9, prose),
        (9, prose),
        (10, long_text),
    ]
    docs = with_conflicting_columns(documents(rows))
    expected = [
        (n, *reference_quality_counts(text), text != prose, text == prose)
        for n, text in rows
    ]
    assert_rows(assess_quality(docs, model).drop("probability"), expected)

    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert_rows(
        filtered_df.select("doc_id", "kept"),
        [(None, "extra"), (9, "extra"), (9, "extra")],
    )
    assert assess_quality(documents([]), model).count() == 0


@pytest.mark.parametrize(
    "labels, probability",
    [
        ([], 1 / 2),
        ([(0, 1), (0, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 7), (None, 0)], 3 / 4),
    ],
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(
    documents, frame, labels, probability
):
    docs = documents(
        [" ".join(generate_random_words(random.Random(n), 30)) for n in range(5)]
    )
    labels = frame("doc_id long, quality int", labels)
    model = train_quality_model(
        with_conflicting_columns(docs), with_conflicting_columns(labels)
    )
    for row in assess_quality(docs, model).collect():
        assert row.kept and row.probability == pytest.approx(probability)


def test_fits_with_one_example_per_class(documents, frame):
    words = generate_random_words(random.Random(1), 30)
    docs = documents([" ### ".join(words), " ".join(words)])
    model = train_quality_model(
        docs, frame("doc_id long, quality int", [(0, 0), (1, 1)])
    )
    assert_rows(drop_low_quality(docs, model).select("doc_id"), [(1,)])
