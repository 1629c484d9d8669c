"""Remove boilerplate lines by template mining, using only built-in Spark functions.

Lines are parsed with a fixed-depth tree, as in the Drain log parser (He et al., 2017). Words
containing digits are masked first. Each line is then assigned to a *leaf* by its token count and
leading tokens. Within a leaf, tokens with low support at their position are replaced with ``<*>``.
Unlike an online parser, this uses aggregate counts, so the result is independent of row order.

The tree is built in two passes. The first counts distinct texts and finds near-duplicate
candidates. The second counts each near-duplicate cluster (``family``) once, so that its shared
content is not mistaken for boilerplate.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from dimlake.functions.sql import once
from dimlake.llm.support.documents import doc_id, join_findings, row_key, sanitize_text
from dimlake.llm.support.expressions import let
from dimlake.llm.support.joins import bitmap_prefilter
from dimlake.llm.support.near_copies import (
    NEAR_DUPLICATE_THRESHOLD,
    RELATED_THRESHOLD,
    compute_shingle_overlap,
    cluster_by_similarity,
)
from dimlake.workspace import Store, materialize, scratch, staged

WILDCARD = "<*>"

_WORD_WITH_DIGIT = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*"
_UNMASKED_LETTER = r"(?<![A-Za-z0-9])[A-Za-z]++(?![0-9])|[\p{L}&&[^A-Za-z]]"
_IRREGULAR_WHITESPACE = ("  ", "\t", "\x0b", "\f", "\r")
_FORM_KEY = ["leaf", "form"]
_LINE_KEY = ["key", "number"]


class TemplateTree(NamedTuple):
    """Parse tree settings and frequency thresholds for recurring templates.

    The first ``depth`` tokens select the leaf, and ``similarity`` is the minimum fraction of
    constant tokens in a template. A template is recurring if it matches lines in at least
    ``min_documents`` distinct texts. A line of at least ``long_line`` tokens is also recurring if
    it appears verbatim in two unrelated texts. Near duplicates count as one text.
    """

    min_documents: int = 10
    depth: int = 2
    similarity: float = 0.6
    long_line: int = 5


def recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each recurring ``template`` with ``n_documents``, its count of distinct texts."""
    with scratch(docs.sparkSession, "lines") as store:
        _, templates, recurring = _parse(docs, tree, store)
        template_texts = templates.select("template_id", "template").distinct()
        return materialize(
            template_texts.join(recurring, "template_id").drop("template_id"),
            "templates",
        )


def find_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_lines``, ``dropped`` line numbers and cleaned ``text``.

    Lines are split on line feeds and numbered from 0. Tokens are split on ASCII whitespace. Every
    line matching a recurring template is removed, including the first occurrence. Blank lines are
    kept, and lines without letters, such as rows of numbers, are matched without masking. Exact and
    near duplicates, including duplicate rows, count as one document. They do not cause each other's
    lines to be removed and are left for document-level deduplication.

    Long lines that appear verbatim in two unrelated texts are also removed, with two exceptions. If
    such lines make up at least half of a text, it is treated as their source or an excerpt: it
    keeps them and is excluded from the count. Related texts lose such a line only if all of them
    contain it, which preserves their similarity.

    Null texts stay null, and both null and empty texts have zero lines. Long texts and lines are
    not truncated. Each row gets the result for its own text, even if its id is null or duplicated.
    Other columns are ignored. Empty input produces empty output.
    """
    docs, dropped_col = join_findings(
        docs.select("doc_id", "text"), _find_lines_to_drop(docs, tree)
    )
    text = col("text").cast("string")
    n_lines = when(text != "", _count_occurrences(text, "\n") + 1).otherwise(0)
    return docs.select(
        doc_id(),
        n_lines.cast("long").alias("n_lines"),
        coalesce(dropped_col, array()).alias("dropped"),
        _remove_lines(col(dropped_col)).alias("text"),
    )


def drop_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Clean ``text`` as in ``find_recurring_lines``, preserving all rows and columns."""
    docs, dropped_col = join_findings(docs, _find_lines_to_drop(docs, tree))
    return docs.withColumn("text", _remove_lines(col(dropped_col))).drop(dropped_col)


def _find_lines_to_drop(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    with scratch(docs.sparkSession, "lines") as store:
        matched_lines, _, recurring = _parse(docs, tree, store)
        dropped = matched_lines.join(recurring, "template_id", "left_semi").groupBy(
            "key"
        )
        dropped = materialize(
            dropped.agg(expr("sort_array(collect_set(number)) lines")), "lines"
        )
    # This table grows with the corpus but is tiny compared to the texts. A shuffle hash join avoids
    # sorting the texts.
    return dropped.hint("shuffle_hash")


def _parse(docs: DataFrame, tree: TemplateTree, store: Store) -> tuple[DataFrame, ...]:
    """Return matched line positions, template texts and document counts of recurring templates.

    Counts are materialized before being joined back, so Spark can split skewed join partitions
    caused by very frequent lines.
    """
    below_minimum = tree.min_documents < 2 or tree.depth < 0 or tree.long_line < 1
    if below_minimum or not 0 < tree.similarity <= 1:
        raise ValueError(f"impossible settings: {tree}")

    def find_frequent_keys(df: DataFrame, key_col: str, doc_col: str) -> DataFrame:
        doc_counts = df.groupBy(key_col).agg(
            count_distinct(doc_col).alias("n_documents")
        )
        return store(doc_counts.filter(col("n_documents") >= tree.min_documents))

    lines = _split_lines(docs, tree.depth)
    is_long = col("gaps") + 1 >= tree.long_line
    line_hash = when(is_long, xxhash64("leaf", "spaced")).alias("wording")
    line_bytes = octet_length("spaced").alias("size")
    # The parsed lines are as large as the corpus, so release them once the needed subsets are stored.
    with staged(
        lines.select("*", line_hash, line_bytes).drop("gaps"), "parsed"
    ) as parsed:
        long_lines = parsed.filter("wording IS NOT NULL").drop("leaf", "spaced")
        shared_lines = store(_filter_shared_lines(long_lines, "key.text_hash", store))
        frequent_leaves = find_frequent_keys(parsed, "leaf", "key.text_hash").select(
            "leaf"
        )
        masked_lines = store(
            bitmap_prefilter(parsed, frequent_leaves)
            .join(frequent_leaves, "leaf", "left_semi")
            .select(
                "key",
                "length",
                "number",
                "leaf",
                once(masked=_mask_variables(col("spaced"))),
            )
            .withColumn("form", xxhash64("masked"))
        )
    doc_count = count_distinct("key.text_hash").alias("documents")
    forms = store(masked_lines.groupBy(*_FORM_KEY, "masked").agg(doc_count))
    candidate_templates = store(_extract_templates(forms, tree, store).drop("template"))
    # Collapsing near duplicates can only lower support, so skip leaves with no first-pass template.
    leaves = store(candidate_templates.select("leaf").distinct())
    candidate_lines = store(
        masked_lines.drop("masked").join(leaves, "leaf", "left_semi")
    )
    postings = _build_line_postings(
        candidate_lines.join(candidate_templates, _FORM_KEY), "template_id"
    )
    pairs = compute_shingle_overlap(
        docs,
        store(postings.union(_build_line_postings(shared_lines, "wording"))),
        store,
    )

    candidate_lines = store(
        _with_family(
            candidate_lines,
            cluster_by_similarity(NEAR_DUPLICATE_THRESHOLD, pairs, store),
        )
    )
    counts = candidate_lines.groupBy(_FORM_KEY).agg(
        count_distinct("family").alias("documents")
    )
    forms = store(
        forms.drop("documents")
        .join(leaves, "leaf", "left_semi")
        .join(counts, _FORM_KEY)
    )
    templates = store(_extract_templates(forms, tree, store))
    matched_lines = store(
        candidate_lines.join(templates, _FORM_KEY).select(
            *_LINE_KEY, "template_id", "family"
        )
    )
    recurring = find_frequent_keys(matched_lines, "template_id", "family")

    recurring_lines = matched_lines.join(recurring, "template_id", "left_semi").select(
        _LINE_KEY
    )
    remaining_lines = store(
        shared_lines.distinct().join(recurring_lines.distinct(), _LINE_KEY, "left_anti")
    )
    verbatim_lines, verbatim_counts = _find_verbatim_lines(
        remaining_lines, cluster_by_similarity(RELATED_THRESHOLD, pairs, store), store
    )
    return (
        store(matched_lines.drop("family").union(verbatim_lines)),
        templates.select("template_id", "template").union(
            lines.select(line_hash, "spaced")
        ),
        store(recurring.union(verbatim_counts)),
    )


def _find_verbatim_lines(
    lines: DataFrame, clusters: DataFrame, store: Store
) -> tuple[DataFrame, ...]:
    """Return long lines eligible for removal, and counts of hashes shared by unrelated texts."""
    shared_lines = store(
        _filter_shared_lines(store(_with_family(lines, clusters)), "family", store)
    )
    shared_bytes = shared_lines.groupBy("key", "length").agg(
        F.sum("size").alias("size")
    )
    eligible_lines = store(
        shared_lines.join(shared_bytes.filter("2 * size < length"), "key", "left_semi")
    )
    text_count = count_distinct("key.text_hash").alias("holders")
    counts_by_cluster = store(
        eligible_lines.groupBy("wording", "family").agg(text_count)
    )
    other_member_counts = store(
        clusters.groupBy("family").agg(count("*").alias("others"))
    )
    cluster_wide_lines = store(
        counts_by_cluster.join(other_member_counts, "family", "left").filter(
            "holders > coalesce(others, 0)"
        )
    )
    return (
        eligible_lines.join(
            cluster_wide_lines, ["wording", "family"], "left_semi"
        ).select(*_LINE_KEY, "wording"),
        counts_by_cluster.groupBy("wording")
        .agg(count("*").alias("n_documents"))
        .filter("n_documents > 1"),
    )


def _filter_shared_lines(lines: DataFrame, doc_col: str, store: Store) -> DataFrame:
    """Keep lines whose hash (``wording``) occurs with more than one value of ``doc_col``."""
    hashes = lines.groupBy("wording").agg(
        (F.min(doc_col) != F.max(doc_col)).alias("shared")
    )
    return lines.join(
        store(hashes.filter("shared")).hint("shuffle_hash"), "wording", "left_semi"
    )


def _build_line_postings(lines: DataFrame, id_col: str) -> DataFrame:
    return lines.select(col(id_col).alias("line_id"), "key.text_hash", "length")


def _with_family(lines: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = lines.join(clusters, col("key.text_hash") == col("text_hash"), "left")
    return joined.withColumn("family", coalesce("family", "key.text_hash")).drop(
        "text_hash"
    )


def _split_lines(docs: DataFrame, depth: int) -> DataFrame:
    """Split documents into non-blank lines and assign each line to a ``leaf``.

    ``spaced`` is the whitespace-normalized line, and ``gaps`` is its number of spaces. Masking
    preserves the token count, so the leaf only requires it when the leading tokens contain a digit.
    """
    line, normalized = col("line"), col("spaced")
    needs_normalization = reduce(or_, map(line.contains, _IRREGULAR_WHITESPACE))
    collapsed = when(
        needs_normalization, regexp_replace(line, r"\s{2,}|[^\S ]", " ")
    ).otherwise(line)
    prefix, masked_prefix = (
        substring_index(text, " ", depth)
        for text in (normalized, _mask_variables(normalized))
    )
    leaf = xxhash64(
        "gaps", when(prefix.rlike("[0-9]"), masked_prefix).otherwise(prefix)
    )
    return (
        docs.select(row_key().alias("key"), sanitize_text().alias("text"))
        .withColumn("length", octet_length("text"))
        .select(
            "key", "length", posexplode(split("text", "\n")).alias("number", "line")
        )
        .select("key", "length", "number", once(spaced=trim(collapsed)))
        .filter("spaced != ''")
        .select("*", once(gaps=_count_occurrences(normalized, " ")))
        .select("*", once(leaf=leaf))
    )


def _mask_variables(line: Column) -> Column:
    """Replace words containing digits with the wildcard, unless no letters would remain."""
    is_maskable = line.rlike("[0-9]") & line.rlike(_UNMASKED_LETTER)
    return when(
        is_maskable, regexp_replace(line, _WORD_WITH_DIGIT, WILDCARD)
    ).otherwise(line)


def _extract_templates(forms: DataFrame, tree: TemplateTree, store: Store) -> DataFrame:
    """Extract a template for each form (distinct masked line) with enough frequent tokens.

    A token's support is the number of lines in the leaf that contain it at the same position. The
    top k tokens by support are constant, where k is the count required by ``tree.similarity``. Any
    other token with at least half the support of the k-th is also constant.
    """
    n_tokens = once(width=_count_occurrences(col("masked"), " ") + 1)
    tokens = forms.select("*", n_tokens).select("*", posexplode(split("masked", " ")))
    tokens = tokens.withColumn("cell", xxhash64("leaf", "pos", "col"))
    support_counts = tokens.groupBy("cell").agg(F.sum("documents").alias("support"))
    support_counts = store(support_counts.filter(col("support") >= tree.min_documents))
    min_constants_sql = f"int(ceil(width * {tree.similarity}BD))"
    # Collect only frequent tokens, then fill the gaps between constant tokens with wildcards.
    gap_size_sql = "t.pos - coalesce(get(constants, n - 1).pos, -1) - 1"
    segments_sql = f"transform(constants, (t, n) -> repeat('{WILDCARD} ', {gap_size_sql}) || t.col)"
    suffix_sql = f"repeat(' {WILDCARD}', width - element_at(constants, -1).pos - 1)"
    return (
        tokens.join(support_counts.hint("shuffle_hash"), "cell")
        .groupBy(*_FORM_KEY, "width")
        .agg(collect_list(struct("pos", "col", "support")).alias("tokens"))
        .filter(f"size(tokens) >= {min_constants_sql}")
        .select(
            "*",
            once(
                weakest=f"element_at(sort_array(tokens.support, false), {min_constants_sql})"
            ),
        )
        .select(
            "*",
            once(constants="sort_array(filter(tokens, t -> 2 * t.support >= weakest))"),
        )
        .selectExpr(
            *_FORM_KEY, f"array_join({segments_sql}, ' ') || {suffix_sql} AS template"
        )
        .withColumn("template_id", xxhash64("template"))
    )


def _count_occurrences(text: Column, character: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(character)))


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    cleaned_text = let(split(sanitize_text(), "\n"), join_remaining_lines)
    return when(line_numbers.isNull(), col("text").cast("string")).otherwise(
        cleaned_text
    )
