"""Test the pipeline on a small synthetic corpus with data for each stage to filter out."""

import random

import pytest

import corpus_pipeline
from dimlake.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_random_words,
    make_near_duplicate,
    with_conflicting_columns,
)
from tests.support.results import in_order

CLEAN_DOC_IDS = range(40)
JUNK_DOC_IDS = range(100, 120)
EDGE_CASE_DOC_IDS = range(200, 200 + len(EDGE_CASE_TEXTS))
COPY, NEAR_COPY, LEAK, ONLY_BOILERPLATE, LONG = range(300, 305)


def write_tables(frame, folder, docs, labels, items):
    docs = frame("doc_id long, text string", docs).selectExpr(
        "*", "bigint(length(text)) n_chars"
    )
    with_conflicting_columns(docs).write.parquet(f"{folder}/documents.parquet")
    frame("doc_id long, quality int", labels).write.parquet(f"{folder}/labels.parquet")
    frame("item_id long, text string", items).write.parquet(
        f"{folder}/benchmark.parquet"
    )


@pytest.fixture
def prose(frame, folder):
    rng = random.Random(1)
    text_by_id = {
        n: " ".join(generate_random_words(rng, 80))
        for n in [*CLEAN_DOC_IDS, *JUNK_DOC_IDS, LEAK, None]
    }
    text_by_id[LONG] = " ".join(generate_random_words(rng, 100_000))
    item = " ".join(generate_random_words(rng, 15))
    docs = [
        *[(n, f"{text_by_id[n]}\nlike mail {n}") for n in CLEAN_DOC_IDS],
        *[(n, text_by_id[n].replace(" ", "### ")) for n in JUNK_DOC_IDS],
        *zip(EDGE_CASE_DOC_IDS, EDGE_CASE_TEXTS),
        (3, f"{text_by_id[3]}\nlike mail 3"),
        (None, text_by_id[None]),
        (COPY, text_by_id[1]),
        (NEAR_COPY, f"{text_by_id[2]} lobe"),
        (LEAK, f"{text_by_id[LEAK]} {item[:40]}{item[42:]}"),
        (
            ONLY_BOILERPLATE,
            "\n".join(f"like mail {word}1" for word in generate_random_words(rng, 20)),
        ),
        (LONG, text_by_id[LONG]),
    ]
    labels = [
        (n, int(n in CLEAN_DOC_IDS)) for n in [*CLEAN_DOC_IDS[:30], *JUNK_DOC_IDS[:15]]
    ]
    write_tables(frame, folder, docs, labels, [(1, item), (2, None)])
    return text_by_id


def test_each_stage_drops_only_expected_documents(spark, folder, prose):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    dropped_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, folder), name)
        assert output_df.dtypes == docs.dtypes
        dropped_df = docs.select("doc_id").exceptAll(output_df.select("doc_id"))
        dropped_ids_by_stage[name] = {row.doc_id for row in dropped_df.collect()}
        docs = output_df
    assert dropped_ids_by_stage == {
        "quality_rules": {*JUNK_DOC_IDS, *EDGE_CASE_DOC_IDS},
        "line_dedup": {ONLY_BOILERPLATE},
        "jaccard_join": {3, COPY, NEAR_COPY},
        "decontamination": {LEAK},
    }
    assert docs.filter("n_chars != length(text) OR key != 'extra'").isEmpty()


def test_pipeline_writes_tokens_for_clean_documents(spark, folder, prose):
    corpus_pipeline.main([folder, f"{folder}/tokens"])
    rows = spark.read.parquet(f"{folder}/tokens").collect()
    texts = [
        (row.doc_id, row.decoded.replace(" ", "").replace("</w>", " ")) for row in rows
    ]
    assert in_order(texts) == in_order(
        (n, f"{prose[n]} ") for n in [*CLEAN_DOC_IDS, LONG, None]
    )
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in rows)


def get_retained_words(spark, frame, folder, texts, items=()):
    """Run the pipeline with added negative training examples; return retained words by doc_id."""
    rng = random.Random(0)
    negative_examples = ["### ".join(generate_random_words(rng, 80)) for _ in range(20)]
    docs = list(enumerate([*texts, *negative_examples]))
    labels = [(n, int(n < len(texts))) for n, _ in docs]
    write_tables(frame, folder, docs, labels, list(enumerate(items)))
    rows = corpus_pipeline.run(spark, folder).collect()
    return {
        row.doc_id: row.decoded.replace(" ", "").replace("</w>", " ").split()
        for row in rows
    }


def test_keeps_first_of_many_near_duplicates_with_prose_intact(spark, frame, folder):
    rng = random.Random(2)
    originals = [" ".join(generate_random_words(rng, 80)) for _ in range(20)]
    originals.append(
        "\n".join(
            " ".join(generate_random_words(rng, n_words)) for n_words in (23, 147, 60)
        )
    )
    near_duplicates = [
        make_near_duplicate(rng, originals[-1], 2 + n % 3) for n in range(300)
    ]
    texts = [
        f"{text}\nlike mail {n}"
        for n, text in enumerate([*originals, *near_duplicates])
    ]
    assert get_retained_words(spark, frame, folder, texts) == dict(
        enumerate(map(str.split, originals))
    )


def test_detects_contamination_after_inner_lines_are_stripped(
    spark, frame, documents, folder
):
    rng = random.Random(3)

    def generate_prose(n_words):
        return " ".join(generate_random_words(rng, n_words))

    item_line_lengths = [(12, 30, 12), (5, 30, 5), (3, 30, 4, 30, 3), (12, 30, 30)]
    items = [
        "\n".join(map(generate_prose, line_lengths))
        for line_lengths in item_line_lengths
    ]
    clean_texts = [
        generate_prose(80),
        f"{generate_prose(80)} {items[1].splitlines()[0]} {generate_prose(80)}",
    ]
    contaminated_texts = [
        f"{generate_prose(80)} {item} {generate_prose(80)}"
        for item in items[:2] * 12 + items[2:3] * 2
    ]
    contaminated_texts += [f"{generate_prose(160)} {items[3]}" for _ in range(12)]
    write_tables(frame, folder, [], [], list(enumerate(items)))
    stripped_df = corpus_pipeline.strip_boilerplate(
        spark, documents([*clean_texts, *contaminated_texts]), folder
    )
    retained_rows = corpus_pipeline.decontaminate(spark, stripped_df, folder).collect()
    assert sorted(retained_rows) == list(enumerate(clean_texts))


def test_empty_tables(spark, frame, folder):
    write_tables(frame, folder, [], [], [])
    assert corpus_pipeline.run(spark, folder).count() == 0
