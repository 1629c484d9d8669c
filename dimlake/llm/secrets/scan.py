"""Find secrets and their offsets with a single per-row expression, without a shuffle."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    exists,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from dimlake.functions.sql import once
from dimlake.llm.secrets.markov import RandomnessModel, log_likelihood_ratio
from dimlake.llm.support.documents import doc_id, sanitize_text
from dimlake.llm.support.expressions import let, running_totals

MIN_LOG_RATIO = 12.0


class SecretPattern(NamedTuple):
    """Regex for one kind of secret. ``group`` captures the secret and must end the match."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Credential assignments, cloud access key ids, and long hexadecimal keys.
KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)
RANDOM_TOKEN_PATTERN = SecretPattern("random", r"[A-Za-z0-9+/_-]{16,}={0,2}")


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``secrets``, sorted by start offset and then by kind.

    Each secret has a ``kind``, a ``start`` and an exclusive ``end`` (zero-based, in code points),
    and the model's ``log_ratio``. Known patterns are reported regardless of score. Any run of 16 or
    more key characters is reported as ``random`` if its ratio is at least ``min_log_ratio``. Kinds
    are matched independently (leftmost, non-overlapping), so one string may match several.

    ``match_start`` is the offset of the full match. For an assignment it points to the credential's
    name, while ``start`` points to its value. For the other kinds the two are equal.

    Null or empty texts have no secrets, and long texts are not truncated. Rows are scanned
    independently, so duplicate rows and null ids are preserved. Other columns are ignored, and
    empty input produces empty output.
    """
    thresholds = {spec: float("-inf") for spec in KNOWN_PATTERNS} | {
        RANDOM_TOKEN_PATTERN: min_log_ratio
    }

    def find_all_secrets(table: Column) -> Column:
        matches = [
            _find_pattern_matches(col("text"), spec, rank, table, thresholds[spec])
            for rank, spec in enumerate(thresholds)
        ]
        return sort_array(concat(*matches))["secret"]

    texts = docs.select(doc_id(), sanitize_text().alias("text"))
    return texts.select("doc_id", once(secrets=let(model.table(), find_all_secrets)))


def _find_pattern_matches(
    text: Column, spec: SecretPattern, rank: int, table: Column, min_log_ratio: float
) -> Column:
    def score_match(match: Column) -> Column:
        value = regexp_extract(match, spec.pattern, spec.group) if spec.group else match
        return struct(
            length(match).alias("matched"),
            length(value).alias("length"),
            log_likelihood_ratio(value, table).alias("log_ratio"),
        )

    def is_secret(match: Column) -> Column:
        return (match["length"] >= spec.min_length) & (
            match["log_ratio"] >= min_log_ratio
        )

    def to_sortable_secret(match: Column, end: Column) -> Column:
        start = (end - match["length"]).alias("start")
        kind = lit(spec.kind).alias("kind")
        log_ratio = match["log_ratio"].alias("log_ratio")
        match_start = (end - match["matched"]).alias("match_start")
        secret = struct(kind, start, end.alias("end"), log_ratio, match_start).alias(
            "secret"
        )
        return when(is_secret(match), struct(start, lit(rank).alias("rank"), secret))

    def locate_secrets(matches: Column) -> Column:
        """Compute offsets from cumulative gap and match lengths, as no built-in returns them."""
        gaps = F.slice(split(text, spec.pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + match["matched"]
        )
        located = array_compact(
            zip_with(matches, running_totals(lengths), to_sortable_secret)
        )
        return when(exists(matches, is_secret), located).otherwise(array())

    return let(
        transform(regexp_extract_all(text, lit(spec.pattern), 0), score_match),
        locate_secrets,
    )
