"""Apply a quality model to full texts, in Arrow batches and without a shuffle."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from dimlake.llm.quality.classifier import QualityModel
from dimlake.llm.quality.rules import COUNTS_SCHEMA
from dimlake.llm.support.arrays import to_structs
from dimlake.llm.support.documents import doc_id, make_text_udf
from dimlake.llm.support.words import Words

MIN_PROBABILITY = 0.5


def assess_quality(
    docs: DataFrame, model: QualityModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return ``doc_id``, five counts, ``base_failed``, ``kept`` and ``probability`` for each row.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols`` (characters in ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line) and ``n_repeat_words`` (words in n-grams repeated within the text).
    A text is kept if it passes the rules and the model scores it at least ``min_probability``.

    Null or empty texts have zero counts and fail the default rules. Long texts are not truncated.
    Rows are scored independently, so duplicate rows and null ids are preserved. Other columns are
    ignored, and empty input produces empty output.
    """
    assessed = docs.select(
        doc_id(), _build_assessment_column(model, min_probability).alias("assessment")
    )
    return assessed.select("doc_id", "assessment.*")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Filter to the rows that ``assess_quality`` marks as kept, leaving all columns unchanged."""
    return docs.filter(_build_assessment_column(model, min_probability)["kept"])


def _build_assessment_column(model: QualityModel, min_probability: float) -> Column:
    def assess(texts: pa.Array) -> pa.StructArray:
        words = Words(texts)
        counts = model.rules.counts(words)
        probability = model.probabilities(words)
        failed = model.rules.failed(counts)
        passed = ~failed & (probability >= min_probability)
        return to_structs(
            **counts, base_failed=failed, kept=passed, probability=probability
        )

    return_type = f"struct<{COUNTS_SCHEMA}, base_failed boolean, kept boolean, probability double>"
    return make_text_udf(assess, return_type)("text")
