"""All credentials in this file are fake test data."""

import random
import re
from string import ascii_letters, ascii_uppercase, digits

import pytest
from pyspark.sql.functions import col

from dimlake.llm.secrets import labelled_strings, scan_secrets, train_randomness_model
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support.results import get_executed_plan, in_order, get_shuffle_exchanges

ASSIGNMENT_PATTERN = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 8),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]+)", 32),
]
IDENTIFIERS = """
    getElementsByTagName NullPointerException MAX_RETRY_ATTEMPTS internationalization
    spark/sql/functions AbstractSingletonProxyFactoryBean background-repeat-style
    photo_2020-06-30_001 4111111111111111 Donaudampfschifffahrt unsupported_operation
""".split()


def find_known_secrets(text, group=1):
    matches = [
        (match.start(group), rule_index, kind, match.end(group))
        for rule_index, (kind, pattern, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def assert_known_secrets(result, rows):
    actual = [
        (row.doc_id, [secret[:3] for secret in row.secrets if secret.kind != "random"])
        for row in result.collect()
    ]
    assert in_order(actual) == in_order(
        (doc_id, find_known_secrets(text)) for doc_id, text in rows
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_randomness_model(labelled_strings(corpus("documents")))


def test_known_pattern_offsets_match_python_reference(documents, model):
    rng = random.Random(1)
    parts = [
        "token",
        "API_Key",
        "paſſword",
        " : ",
        '"',
        "AKIA",
        "Z9" * 6,
        "0af" * 6,
        *"= 😀\n",
    ]
    rows = [(n, "".join(rng.choices(parts, k=40))) for n in range(1500)]
    assert len(
        {kind for _, text in rows for kind, *_ in find_known_secrets(text)}
    ) == len(REFERENCE_RULES)
    assert_known_secrets(scan_secrets(documents(rows), model), rows)


def test_detects_unseen_random_keys_and_ignores_unseen_identifiers(documents, model):
    rng = random.Random(2)
    alphabets = [ascii_letters + digits, digits + "abcdef", ascii_uppercase + "234567"]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randrange(20, 31)))
        for alphabet in alphabets * 100
    ]
    texts = [f"é {value}." for value in keys + IDENTIFIERS]
    detected_secrets = {
        texts[row.doc_id][secret.start : secret.end]
        for row in scan_secrets(documents(texts), model).collect()
        for secret in row.secrets
    }
    assert detected_secrets <= set(keys)
    assert len(detected_secrets) >= 0.97 * len(keys)


def test_scan_ignores_long_prose_words_and_avoids_python_udfs_and_shuffles(
    corpus, model
):
    result = scan_secrets(corpus("documents", "sf0.001"), model)
    for row in result.collect():
        rule_spans = {
            (secret.start, secret.end)
            for secret in row.secrets
            if secret.kind != "random"
        }
        assert {(secret.start, secret.end) for secret in row.secrets} == rule_spans
    assert get_shuffle_exchanges(result) == []
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result))


def test_randomness_scores_follow_training_labels(frame):
    samples = [
        ("abab" * 50, True),
        ("cdcd" * 50, False),
        (None, True),
        ("", False),
        ("ab", None),
    ]
    model = train_randomness_model(frame("value string, is_random boolean", samples))
    scores_df = frame("value string", [("ababab",), ("cdcdcd",)]).select(
        model.score(col("value"))
    )
    assert [score > 0 for (score,) in scores_df.collect()] == [True, False]


def test_handles_edge_case_rows(documents):
    repeated_secrets = "é password=hunter2hunter2 " * 20_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, repeated_secrets),
        *[(9, "secret:12345678")] * 2,
        (10, "f" * 300_000),
    ]
    docs = with_conflicting_columns(documents(rows))
    model = train_randomness_model(labelled_strings(docs, 200))
    assert_known_secrets(scan_secrets(docs, model), rows)


def test_handles_empty_input(documents):
    model = train_randomness_model(labelled_strings(documents([]), 200))
    assert scan_secrets(documents([]), model).count() == 0
