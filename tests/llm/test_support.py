import itertools
import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from dimlake.llm.support.components import connected_components, union_edges
from dimlake.llm.support.documents import sanitize_text
from dimlake.llm.support.edit_distance import approximate_matches, min_edit_distances
from dimlake.llm.support.expressions import running_totals
from dimlake.llm.support.joins import bitmap_prefilter
from dimlake.llm.support.sampling import bounded_sample
from dimlake.llm.support.words import Words
from dimlake.workspace import materialize, scratch
from tests.llm.support import edit_distance, words_of
from tests.support.results import (
    assert_rows,
    collect_sorted_rows,
    get_shuffle_exchanges,
)


@settings(deadline=None)
@given(st.lists(st.text("ab\x00é \n", max_size=40), max_size=6))
def test_window_hashes_are_equal_iff_words_are_equal(texts):
    words = Words(pa.array(["cut off", *texts], pa.string())[1:])
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    bigrams = [
        bigram for text in texts for bigram in itertools.pairwise(words_of(text))
    ]
    hashes = words.hashes(words.window_starts(2), 2).tolist()
    assert (
        len(set(bigrams))
        == len(set(hashes))
        == len(set(zip(bigrams, hashes, strict=True)))
    )


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=120))
def test_bit_parallel_search_matches_reference_edit_distance(pattern, text):
    min_distance = edit_distance(pattern, text, anywhere=True)
    max_edits = len(pattern) // 2
    matches = approximate_matches(pattern, text, max_edits)
    assert min((m.distance for m in matches), default=None) == (
        min_distance if min_distance <= max_edits else None
    )
    assert all(
        edit_distance(pattern, text[m.start : m.end]) == m.distance for m in matches
    )

    prefix = pattern[:64]
    code_points = [np.array([[*map(ord, value)]]) for value in (prefix, text)]
    distances = min_edit_distances(
        code_points[0], np.array([len(prefix)]), code_points[1]
    )
    assert distances.tolist() == [edit_distance(prefix, text, anywhere=True)]


def test_union_edges_uses_smallest_node_as_root():
    roots = union_edges(np.arange(7), np.array([5, 3, 4]), np.array([4, 1, 3]))
    assert union_edges(roots, np.array([6]), np.array([2])).tolist() == [
        0,
        1,
        2,
        1,
        1,
        1,
        2,
    ]


def test_connected_components_on_path_and_star_graphs(spark, frame):
    path_nodes = random.Random(1).sample(range(60), 60)
    edges = [
        *itertools.pairwise(path_nodes),
        *((500, n) for n in range(100, 140)),
        (900, 900),
    ]
    with scratch(spark, "test") as store:
        roots_df = connected_components(frame("a long, b long", edges * 2), store)
        non_root_nodes = [*range(1, 60), *range(101, 140), 500]
        assert_rows(
            roots_df, [(node, 0 if node < 60 else 100) for node in non_root_nodes]
        )


def test_bitmap_prefilter_has_no_false_negatives_and_shuffles_only_bitmap(spark):
    df = spark.range(5000).select("id", xxhash64("id").alias("hash"))
    matching_df = df.filter("id % 50 = 0")
    hashes_df = materialize(matching_df.select("hash"), "hashes")
    assert_rows(bitmap_prefilter(df, hashes_df), collect_sorted_rows(matching_df))
    assert (
        set(collect_sorted_rows(matching_df))
        < set(collect_sorted_rows(bitmap_prefilter(df, hashes_df, words=3)))
        < set(collect_sorted_rows(df))
    )
    assert get_shuffle_exchanges(bitmap_prefilter(df, hashes_df)) == [
        "hashpartitioning"
    ]


def test_running_totals_across_array_lengths(frame):
    arrays_df = frame("values array<int>", [([*range(3, 3 + n)],) for n in range(40)])
    for values, totals in arrays_df.select(
        "values", running_totals(col("values"))
    ).collect():
        assert totals == list(itertools.accumulate(values))


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        collect_sorted_rows(bounded_sample(spark.range(0, 5000, 1, n), "id", 50))
        for n in (1, 7)
    )
    assert single_partition == multi_partition and len(single_partition) == 50
    assert bounded_sample(spark.range(20), "id", 50).count() == 20


def test_sanitize_text_replaces_invalid_utf8(spark):
    invalid_df = spark.range(1).selectExpr("string(X'61FF62') AS text")
    assert invalid_df.select(sanitize_text()).first()[0] == "a\ufffdb"
