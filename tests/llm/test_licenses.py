import random
import re

import pytest

from dimlake.llm.licenses import Template, scan_licenses
from dimlake.llm.licenses.templates import NOTICES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edit_distance,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support.results import assert_rows


def collect_matches_by_id(result):
    return {row.doc_id: row.matches for row in result.collect()}


def test_edited_template_matches_iff_within_max_edit_distance(documents):
    rng = random.Random(1)
    templates = [generate_random_words(rng, length, 12) for length in (8, 10, 25, 60)]
    texts = []
    for words in templates * 40:
        words = list(words)
        for _ in range(rng.randrange(len(words) // 2)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = generate_random_words(
                rng, rng.randrange(2), 12
            )
        prefix = generate_random_words(rng, rng.randrange(30), 12)
        suffix = generate_random_words(rng, 5, 12)
        texts.append(prefix + words + suffix)

    docs = documents(map(" ".join, texts))
    for template in templates:
        result = scan_licenses(docs, [Template("own", " ".join(template))])
        for doc_id, matches in collect_matches_by_id(result).items():
            distance = edit_distance(template, texts[doc_id], anywhere=True)
            expected_score = (
                1 - distance / len(template) if 5 * distance <= len(template) else None
            )
            assert (
                max((match.score for match in matches), default=None) == expected_score
            )


def test_labels_reflowed_and_edited_notices_correctly(documents):
    texts = []
    for notice in NOTICES:
        words = notice.text.upper().split()
        texts.append(
            "\n * ".join(["Header", *words[:3], "added", *words[3:7], *words[8:]])
        )
    for doc_id, matches in collect_matches_by_id(
        scan_licenses(documents(texts))
    ).items():
        [match] = [match for match in matches if match.words > 8]
        assert (match.label, match.first_word) == (NOTICES[doc_id].label, 1)
        assert 0.8 <= match.score < 1


def test_finds_all_whole_word_matches_of_short_license_names(documents):
    texts = [
        "CC-BY cc by_nc",
        "gnu lesser general public license",
        "submit license, mit licensé",
    ]
    matches_by_id = collect_matches_by_id(scan_licenses(documents(texts)))
    assert {
        n: [(m.first_word, m.label) for m in matches]
        for n, matches in matches_by_id.items()
    } == {
        0: [(0, "cc-by"), (2, "cc-by"), (2, "cc-by-nc")],
        1: [(0, "lgpl")],
        2: [],
    }


def test_handles_edge_case_rows(documents):
    bsd_notice = next(notice.text for notice in NOTICES if notice.label == "bsd")
    rows = [
        *[(n, text, 0) for n, text in enumerate(EDGE_CASE_TEXTS)],
        (None, "MIT License", 1),
        *[(9, "Apache License", 1)] * 2,
        (9, "other text, same id", 0),
        (10, "word " * 200_000 + "cc by " * 5000, 5000),
        (11, f"{bsd_notice} " * 300, 300),
    ]
    result = scan_licenses(
        with_conflicting_columns(documents([row[:2] for row in rows]))
    )
    word_pattern = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
    expected = [
        (n, len(word_pattern.findall(text or "")), n_matches)
        for n, text, n_matches in rows
    ]
    assert_rows(result.selectExpr("doc_id", "n_words", "size(matches)"), expected)


def test_handles_empty_input_and_rejects_template_without_words(documents):
    assert scan_licenses(documents([])).count() == 0
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(documents([]), [Template("blank", "...")])
