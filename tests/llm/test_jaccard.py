import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from dimlake.llm.jaccard import drop_near_duplicates, similar_documents
from dimlake.llm.jaccard.filters import PackedCores
from dimlake.llm.jaccard.threshold import JaccardThreshold
from dimlake.llm.support.arrays import lengths_to_offsets, pack
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    generate_random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support.results import assert_rows


def reference_duplicate_groups(rows, width, similarity):
    def build_shingles(words):
        starts = range(max(len(words) - width + 1, 1))
        return {tuple(words[start : start + width]) for start in starts if words}

    shingle_sets = [build_shingles(words_of(ascii_lower(text))) for _, text in rows]
    components = [{n} for n in range(len(rows))]
    degrees = [0] * len(rows)
    threshold = Fraction(str(similarity))
    for (a, left), (b, right) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    for (doc_id, _), shingles, component, degree in zip(
        rows, shingle_sets, components, degrees
    ):
        ids = {rows[member][0] for member in component} - {None}
        yield doc_id, len(shingles), min(ids, default=None), degree


def apply_random_edits(rng, words, n_edits, vocabulary_size):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = generate_random_words(
            rng, rng.randrange(2), vocabulary_size
        )
    return words


@pytest.mark.parametrize("width, similarity", [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_finds_all_similar_pairs_when_clusters_span_many_tiles(
    documents, width, similarity
):
    rng, texts = random.Random(width), []
    for cluster_size, length in [
        (150, 90),
        (40, 300),
        (30, 12),
        *[(3, 60)] * 30,
        *[(2, 2)] * 10,
    ]:
        base = generate_random_words(rng, length, 400)
        texts += [
            apply_random_edits(rng, base, rng.randrange(5), 3)
            for _ in range(cluster_size)
        ]
    rows = list(zip(rng.sample(range(10**6), len(texts)), map(" ".join, texts)))
    result = similar_documents(
        documents(rows), width, similarity, 20_000, tile_bytes=60_000
    )
    assert_rows(result, reference_duplicate_groups(rows, width, similarity))


def test_long_chain_of_near_duplicates_forms_one_connected_component(documents):
    words = generate_random_words(random.Random(1), 400)
    rows = [(n * 37 % 101, " ".join(words[3 * n : 3 * n + 80])) for n in range(101)]
    result = similar_documents(documents(rows), 3, 0.9, tile_bytes=40_000)
    assert {row.component_id for row in result.collect()} == {0}


def test_threshold_is_inclusive_and_shared_core_does_not_imply_match(documents):
    rng = random.Random(1)
    core_a, core_b, core_c = (generate_random_words(rng, n) for n in (9, 8, 9))
    texts = [core_a, [*core_a, "x"], [*core_a, "y"], core_b, [*core_b, "z"]]
    texts += [[*core_c, "v"], [*core_c, "w"]]
    assert_rows(
        similar_documents(documents(map(" ".join, texts)), 1, 0.9).drop("n_shingles"),
        [(0, 0, 2), (1, 0, 1), (2, 0, 1), (3, 3, 0), (4, 4, 0), (5, 5, 0), (6, 6, 0)],
    )


def test_each_filter_prunes_a_pair_that_passes_earlier_filters():
    base = list(range(10, 30))
    token_sets = {
        "base": base,
        "similar": [*base[:-1], 99],
        "no common prefix token": [1, 2, 3, 4, 5, *base[5:]],
        "too long": [*base, *range(50, 56)],
        "first common token too late": [6, 7, 8, *base[3:]],
        "suffix lies elsewhere": [10, *range(60, 79)],
    }
    sizes = np.array([len(tokens) for tokens in token_sets.values()])
    cores = PackedCores(
        pack(np.concatenate([*token_sets.values()]), lengths_to_offsets(sizes)),
        sizes,
        JaccardThreshold(0.8),
    )

    def get_set_names(positions):
        return [list(token_sets)[index] for index in cores.sets[positions]]

    [candidates] = cores.candidates(before=np.minimum(np.arange(len(token_sets)), 1))
    assert get_set_names(candidates[0]) == ["similar", "suffix lies elsewhere"]
    assert get_set_names(cores.filter_by_suffix(*candidates)[0]) == ["similar"]


def test_handles_edge_case_rows(documents):
    rng = random.Random(2)
    long_text, text, null_id_text = (
        " ".join(generate_random_words(rng, n)) for n in (100_000, 50, 50)
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (20, long_text),
        (21, f"{long_text} and more"),
        *[(30, text)] * 3,
        (30, "another text under that id"),
        (31, text.upper().replace(" ", "\n")),
        (None, f"{text} more"),
        (None, null_id_text),
        *[(n, f"{text} serial{n}") for n in range(100, 200)],
    ]
    result = similar_documents(with_conflicting_columns(documents(rows)))
    assert_rows(result, reference_duplicate_groups(rows, 5, 0.8))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(documents):
    text = " ".join(generate_random_words(random.Random(3), 50))
    rows = [
        *[(5, text)] * 2,
        (7, f"{text} more"),
        (None, text),
        (8, None),
        (9, ""),
        (None, "a"),
    ]
    docs = with_conflicting_columns(documents(rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(5, text), (8, None), (9, ""), (None, "a")]
    assert_rows(
        deduplicated_df.select("doc_id", "text", "key"),
        [(*row, "extra") for row in expected],
    )


def test_handles_empty_input_and_rejects_invalid_similarity(documents):
    assert similar_documents(documents([])).count() == 0
    with pytest.raises(ValueError, match="similarity"):
        similar_documents(documents([]), similarity=0)
