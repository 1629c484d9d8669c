"""Detect licenses using n-gram diagonal voting.

Each word n-gram in a document is joined to its positions in the templates and votes for a
*diagonal*: its position in the text minus its position in the template. An exact match puts all its
votes on one diagonal, and each inserted or deleted word shifts later votes to an adjacent one.
Nearby diagonals are therefore merged into bands, and spans with enough votes are aligned with the
template. The q-gram lemma guarantees that no match within the error budget is missed.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lag,
    posexplode,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from dimlake.llm.licenses.templates import TEMPLATES, Template
from dimlake.llm.support.arrays import to_lists, to_structs
from dimlake.llm.support.documents import (
    doc_id,
    join_findings,
    row_key,
    make_text_udf,
    sanitize_text,
    text_slices,
)
from dimlake.llm.support.edit_distance import approximate_matches
from dimlake.llm.support.words import ASCII_NON_ALPHANUMERIC, Words
from dimlake.operators.joins import MAX_BROADCAST_KEYS
from dimlake.sources.tables import create_local_df
from dimlake.workspace import materialize

NGRAM_WORDS = 3

# Shorter templates must match exactly: a single word distinguishes the GPL from the Lesser GPL.
MIN_FUZZY_MATCH_WORDS = 8

_MATCHES_SCHEMA = "array<struct<first_word long, words long, template int, label string, score double>>"
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


class _CompiledTemplate(NamedTuple):
    """A tokenized template with its error budget and n-gram size."""

    label: str
    words: list[bytes]
    max_errors: int
    gram_words: int

    @property
    def least_votes(self) -> int:
        """Minimum number of matching n-grams, given that each edit invalidates at most n."""
        return len(self.words) - self.gram_words + 1 - self.gram_words * self.max_errors


class _LicenseMatch(NamedTuple):
    first_word: int
    words: int
    template: int
    label: str
    score: float


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, similarity: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the template ``matches`` in text order for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Each
    match has a zero-based ``first_word``, a length in ``words``, the ``template`` index and
    ``label``, and a ``score`` of at least ``similarity``. The score is one minus the ratio of
    word-level edit distance to template length. Templates of fewer than eight words must match
    exactly. When longer templates match the same span, only the best-scoring matches are returned.

    Null and empty texts have no words or matches, and long texts are not truncated. Each row gets
    the result for its own text, even if its id is null or duplicated. Other columns are ignored.
    Empty input produces empty output.
    """
    if not 0 < similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    patterns = [_pattern(template, similarity) for template in templates]
    docs = docs.select("doc_id", "text")
    spans = materialize(_find_candidate_spans(docs, patterns), "license_spans")
    docs, spans_col = join_findings(docs, spans)
    matches_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))

    def verify_batch(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
        matches = [
            _verify_candidates(text.as_py(), text_spans, patterns) if text_spans else []
            for text, text_spans in zip(texts.cast(pa.binary()), spans.to_pylist())
        ]
        n_words = Words(texts, ASCII_NON_ALPHANUMERIC).counts
        return to_structs(n_words=n_words, matches=pa.array(matches, matches_type))

    scan_udf = make_text_udf(
        verify_batch, f"struct<n_words: long, matches: {_MATCHES_SCHEMA}>"
    )
    return docs.select(doc_id(), scan_udf("text", spans_col).alias("scan")).select(
        "doc_id", "scan.*"
    )


def _pattern(template: Template, similarity: float) -> _CompiledTemplate:
    words = _WORD.findall(template.text.encode().lower())
    if not words:
        raise ValueError(f"a template of {template.label} has no words")
    allow_fuzzy = len(words) >= MIN_FUZZY_MATCH_WORDS
    max_errors = int(round(len(words) * (1 - similarity), 9)) if allow_fuzzy else 0
    ngram_size = min(NGRAM_WORDS, len(words) // (max_errors + 1))
    return _CompiledTemplate(template.label, words, max_errors, ngram_size)


def _hash_ngrams(words: Words, ngram_size: int) -> pa.ListArray:
    starts = words.window_starts(ngram_size)
    hashes = words.hashes(starts, ngram_size).view(np.int64)
    return to_lists(hashes, np.searchsorted(starts, words.offsets))


def _find_candidate_spans(
    docs: DataFrame, patterns: list[_CompiledTemplate]
) -> DataFrame:
    """Return, per row key, the diagonal ranges that meet a template's vote threshold."""
    ngram_sizes = sorted({pattern.gram_words for pattern in patterns})

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                words = Words(
                    batch["text"][chunk], ASCII_NON_ALPHANUMERIC, fold_case=True
                )
                for ngram_size in ngram_sizes:
                    columns = {
                        "key": batch["key"][chunk],
                        "grams": _hash_ngrams(words, ngram_size),
                    }
                    yield pa.record_batch(columns)

    ngrams = (
        docs.select(row_key().alias("key"), sanitize_text().alias("text"))
        .mapInArrow(
            hash_batches, "key struct<doc_id: long, text_hash: long>, grams array<long>"
        )
        .select("key", posexplode("grams").alias("word", "gram"))
    )
    group_cols = ["key", "template", "max_errors", "least_votes"]
    diagonals = (
        ngrams.join(_build_template_ngrams(docs, patterns), "gram")
        .groupBy(*group_cols, expr("word - place AS diagonal"))
        .agg(count("*").alias("votes"))
    )
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(window) > col("max_errors")
    span = struct(
        "template", F.min("diagonal").alias("low"), F.max("diagonal").alias("high")
    )
    return (
        diagonals.withColumn("apart", is_new_band)
        .withColumn("band", count_if("apart").over(window))
        .groupBy(*group_cols, "band")
        .agg(span.alias("span"), F.sum("votes").alias("votes"))
        .where("votes >= least_votes")
        .groupBy("key")
        .agg(collect_list("span").alias("spans"))
    )


def _build_template_ngrams(
    docs: DataFrame, patterns: list[_CompiledTemplate]
) -> DataFrame:
    rows = [
        (ngram, position, template_index, pattern.max_errors, pattern.least_votes)
        for template_index, pattern in enumerate(patterns)
        for words in [Words(pa.array([b" ".join(pattern.words)]))]
        for position, ngram in enumerate(
            _hash_ngrams(words, pattern.gram_words)[0].as_py()
        )
    ]
    schema = "gram long, place int, template int, max_errors int, least_votes int"
    ngrams = create_local_df(docs.sparkSession, rows, schema)
    return broadcast(ngrams) if len(rows) <= MAX_BROADCAST_KEYS else ngrams


def _verify_candidates(
    text: bytes, spans: list[dict], patterns: list[_CompiledTemplate]
) -> list[_LicenseMatch]:
    words = _WORD.findall(text.lower())
    name_matches, notice_matches = set(), set()
    for span in spans:
        pattern = patterns[span["template"]]
        pattern_length = len(pattern.words)
        offset = max(0, span["low"] - pattern.max_errors)
        span_words = words[offset : span["high"] + pattern_length + pattern.max_errors]
        for start, end, errors in approximate_matches(
            pattern.words, span_words, pattern.max_errors
        ):
            score = 1 - errors / pattern_length
            match = _LicenseMatch(
                offset + start, end - start, span["template"], pattern.label, score
            )
            (
                notice_matches
                if pattern_length >= MIN_FUZZY_MATCH_WORDS
                else name_matches
            ).add(match)
    return sorted([*name_matches, *_suppress_overlaps(notice_matches, len(words))])


def _suppress_overlaps(
    matches: set[_LicenseMatch], n_words: int
) -> list[_LicenseMatch]:
    """Drop matches whose middle word is covered by a higher-scoring match."""
    best_scores = np.zeros(n_words)
    for match in sorted(matches, key=lambda match: match.score):
        best_scores[match.first_word : match.first_word + match.words] = match.score
    return [
        match
        for match in matches
        if match.score >= best_scores[match.first_word + match.words // 2]
    ]
