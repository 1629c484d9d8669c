"""Predefined queries that run the corpus operators on the full tables of a data directory.

Each returns one flat row per document or page, with digests in place of large outputs, so that runs
are easy to compare. A ``<NAME>_SQL`` constant is a naive DuckDB reference implementation of the
columns that do not depend on a model; the tests compare it with the Spark result.
"""

import hashlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrow_udf,
    col,
    concat_ws,
    expr,
    lit,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    transform,
    trim,
)

from dimlake.llm import bpe, jaccard, licenses, quality, secrets, warc
from dimlake.llm.decontamination import find_benchmark_items
from dimlake.llm.line_templates import find_recurring_lines
from dimlake.llm.secrets.scan import KNOWN_PATTERNS, RANDOM_TOKEN_PATTERN
from dimlake.llm.substrings import remove_repeated_passages
from dimlake.llm.support.documents import doc_id, read_corpus_table
from dimlake.workspace import make_unique_folder_path

TOKENIZER = "word_bpe_49k.json"

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_SQL = f"""(
    SELECT doc_id, translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS text
    FROM documents)"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and list their captures in index order."""
    path = make_unique_folder_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), path)
    return warc.capture_histories(
        warc.read_archives(spark, path, payloads=False)
    ).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "position", "capture_number"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INT + 1]
        FOR i IN range(1, 160, 5)], '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
"""


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and, separately, its mentions of major license families."""
    scanned = licenses.scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    mentions = F.filter(
        "matches", lambda match: match["template"] < len(licenses.LICENSE_NAMES)
    )
    return scanned.withColumn("names", mentions).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(names)) AS n_base",
        "array_min(names.first_word) AS first_word",
        "array_max(names.first_word) AS last_word",
        "array_join(sort_array(array_distinct(names.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0) AS score",
    )


LICENSE_LABELS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM {_LOWER_SQL}),
phrases(phrase, label) AS (
    VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'),
        ('cc by', 'cc-by'), ('mit license', 'mit')),
places AS (
    SELECT doc_id, label, unnest([
        i FOR i IN range(len(words))
        IF words[i + 1:i + len(split(phrase, ' '))] = split(phrase, ' ')]) AS place
    FROM texts, phrases)
SELECT doc_id, len(any_value(words)) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages; return each document's removed word count and a digest of the rest."""
    deduped = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=13
    )
    words = trim(regexp_replace("text", r"\s{2,}|[^\S ]", " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2(words, 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS start,
        unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, len(words) - 11)]) AS run
    FROM texts),
repeats AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 13)) AS place FROM repeats),
numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM numbered ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""

    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids, decoded = batch.flatten()
            packed = (row.values.to_numpy().astype("<u4") for row in ids)
            columns = {
                "n_tokens": ids.value_lengths(),
                "ids_sha256": [hashlib.sha256(row).hexdigest() for row in packed],
                "decoded_sha256": [
                    hashlib.sha256(row.as_buffer()).hexdigest() for row in decoded
                ],
            }
            yield pa.record_batch(columns).to_struct_array()

    return_type = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    round_trip = bpe.round_trip("text", bpe.read_vocabulary(TOKENIZER))
    digests = arrow_udf(compute_digests, return_type)(round_trip).alias("digests")
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select(doc_id(), digests).select("doc_id", "digests.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose 3-word shingles have Jaccard similarity >= 0.9."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard.similar_documents(docs, shingle_words=3, similarity=0.9)


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM {_LOWER_SQL}),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i + 1:i + 3], ' ') FOR i IN range(greatest(len(words) - 2, 1))
    ]) AS shingle
    FROM texts WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached
GROUP BY doc_id
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the ``labels`` table and assess every document with it."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = quality.train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return quality.assess_quality(docs, model)


QUALITY_VERDICTS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS_SQL} AS words,
        [l FOR l IN split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
        unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS passage
    FROM texts),
repeats AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(start, start + 8)) FROM repeats),
counted AS (SELECT doc_id, count(*) AS n FROM covered GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN counted USING (doc_id)
"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of known kinds.

    A span covers the full match, so for an assignment it includes the credential's name.
    """
    kinds = lit([spec.kind for spec in (*KNOWN_PATTERNS, RANDOM_TOKEN_PATTERN)])

    def to_sortable_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = secret["match_start"]
        span = concat_ws(":", kind, start, secret["end"])
        return struct(start, array_position(kinds, kind), span.alias("span"))

    def format_spans(matches: Column) -> Column:
        return array_join(sort_array(transform(matches, to_sortable_span))["span"], ",")

    docs = read_corpus_table(spark, data_dir, "documents")
    model = secrets.train_randomness_model(secrets.labelled_strings(docs))
    known_secrets = F.filter(
        "secrets", lambda secret: secret["kind"] != RANDOM_TOKEN_PATTERN.kind
    )
    counts = [
        expr(
            f"bigint(size(filter(secrets, s -> s.kind = '{spec.kind}'))) AS n_{spec.kind}"
        )
        for spec in KNOWN_PATTERNS
    ]
    return secrets.scan_secrets(docs, model).select(
        "doc_id",
        *counts,
        sha2(format_spans(known_secrets), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped boilerplate lines and its remaining text."""
    cleaned = find_recurring_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_lines", "bigint(size(dropped)) AS n_dropped", "text"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items and list matches as ``item:start:end:distance``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scanned = find_benchmark_items(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    match_expr = (
        "concat_ws(':', coalesce(string(m.item_id), ''), m.start, m.end, m.distance)"
    )
    return scanned.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "bigint(size(array_distinct(matches.item_id))) AS n_items",
        "array_min(matches.distance) AS min_distance",
        f"array_join(transform(matches, m -> {match_expr}), ',') AS matches",
    )
