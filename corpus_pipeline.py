"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last return the ``documents`` columns. See the underlying operators for how nulls,
empty and long texts, ties, duplicate rows, empty tables and extra columns are handled.

Run it with ``spark-submit corpus_pipeline.py DATA OUTPUT``.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    explode,
    length,
    lit,
    regexp_count,
    size,
    split,
)

from dimlake.functions.sql import once
from dimlake.llm import bpe, decontamination, jaccard, line_templates, quality
from dimlake.llm.support.documents import read_corpus_table, sanitize_text
from dimlake.session import build_session
from dimlake.workspace import materialize, scratch

TOKENIZER = "word_bpe_49k.json"

# Shorter fragments, such as "Which of the following is true?", do not indicate contamination.
MIN_FRAGMENT_WORDS = 8


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or by a classifier trained on ``labels``."""
    model = quality.train_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return quality.drop_low_quality(docs, model)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match recurring templates, then drop documents that are left blank.

    ``n_chars`` is recomputed if the column is present.
    """
    stripped = line_templates.drop_recurring_lines(docs).filter(
        sanitize_text().rlike(r"\S")
    )
    if "n_chars" not in docs.columns:
        return stripped
    return stripped.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster, at 0.8 Jaccard similarity on five-word shingles."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item or a fragment of one."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs, _with_item_fragments(benchmark))


def _with_item_fragments(benchmark: DataFrame) -> DataFrame:
    """Return the benchmark items plus the fragments that could survive boilerplate removal.

    A fragment is any single line, or the first and last lines with or without the short lines
    between them.
    """

    def count_tokens(text: Column) -> Column:
        return regexp_count(text, lit(r"\S+"))

    def is_boundary(line: Column, index: Column) -> Column:
        return (index == 0) | (index == size("lines") - 1)

    def is_boundary_or_short(line: Column, index: Column) -> Column:
        return is_boundary(line, index) | (
            count_tokens(line) < line_templates.TemplateTree().long_line
        )

    lines = F.filter(split(sanitize_text(), "\n"), lambda line: count_tokens(line) > 0)
    joined = [
        array_join(F.filter("lines", predicate), "\n")
        for predicate in (is_boundary, is_boundary_or_short)
    ]
    fragments = (
        benchmark.select("item_id", once(lines=lines))
        .filter("size(lines) > 1")
        .select("item_id", explode(array_union("lines", array(joined))).alias("text"))
        .filter(regexp_count("text", lit(r"(?U)\w+")) >= MIN_FRAGMENT_WORDS)
    )
    return benchmark.select("item_id", sanitize_text().alias("text")).union(fragments)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens``, ``token_ids`` and ``decoded``."""
    return bpe.tokenize(docs, bpe.read_vocabulary(TOKENIZER))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared folder and read back by the next,
    so losing an executor recomputes at most part of one stage. Only the final output is retained.
    """
    *cleaning_stages, (final_name, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with scratch(spark, "corpus") as store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="the new folder that gets the tokens, as Parquet"
    )
    args = parser.parse_args(argv)
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
