"""Cluster near-duplicate texts that share a line, using only built-in Spark functions.

Each text is compared with the shortest and longest text containing each of its lines, so candidate
pairs grow linearly with the lines instead of quadratically with cluster size. Neither of those
texts has to be the original: Jaccard distance is a metric, so two copies that are each 80% similar
to an original are at least 60% similar to each other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from dimlake.functions.sql import once
from dimlake.llm.support.components import connected_components
from dimlake.llm.support.documents import row_key, sanitize_text
from dimlake.llm.support.joins import bitmap_prefilter
from dimlake.workspace import Store

SHINGLE_WORDS = 3
NEAR_DUPLICATE_THRESHOLD = 0.6

# Texts of equal length reach this Jaccard similarity when they overlap by about half.
RELATED_THRESHOLD = 0.3


def compute_shingle_overlap(
    docs: DataFrame, line_index: DataFrame, store: Store
) -> DataFrame:
    """Return (``text_hash``, ``other``) pairs with their ``shared`` and ``total`` shingle counts.

    ``line_index`` is an inverted index from ``line_id`` to the ``text_hash`` and ``length`` of the
    texts containing that line. Pairs are skipped if one text is over twice as long as the other.
    """
    sort_key = struct("length", "text_hash")
    extremes = store(
        line_index.groupBy("line_id").agg(
            array(F.min(sort_key), F.max(sort_key)).alias("ends")
        )
    )
    pairs = store(
        line_index.join(extremes, "line_id")
        .select("text_hash", "length", explode("ends").alias("other"))
        .filter("text_hash != other.text_hash")
        .filter("length <= 2L * other.length AND other.length <= 2L * length")
        .selectExpr("text_hash", "other.text_hash AS other")
        .groupBy(least("text_hash", "other"), greatest("text_hash", "other"))
        .agg(F.min("text_hash").alias("text_hash"), F.max("other").alias("other"))
        .select("text_hash", "other")
    )
    candidate_hashes = store(
        pairs.selectExpr("explode(array(text_hash, other)) AS text_hash").distinct()
    )
    texts = docs.select(once(text_hash=row_key()["text_hash"], text=sanitize_text()))
    shingle_sets = store(
        bitmap_prefilter(texts, candidate_hashes)
        .dropDuplicates(["text_hash"])
        .join(candidate_hashes.hint("shuffle_hash"), "text_hash", "left_semi")
        .select("text_hash", once(words=array_remove(split(lower("text"), r"\s+"), "")))
        .select(
            col("text_hash").alias("holder"), _shingles(col("words")).alias("shingles")
        )
    )
    # Both joins reuse one shuffle of the shingle sets. In the second, Spark splits partitions
    # skewed by large clusters.
    return store(
        pairs.hint("shuffle_hash")
        .join(shingle_sets.toDF("text_hash", "own"), "text_hash")
        .join(shingle_sets.toDF("other", "theirs"), "other")
        .select("*", once(shared="size(array_intersect(own, theirs))"))
        .selectExpr(
            "text_hash", "other", "shared", "size(own) + size(theirs) - shared AS total"
        )
    )


def cluster_by_similarity(
    threshold: float, pairs: DataFrame, store: Store
) -> DataFrame:
    """Cluster texts connected by pairs with a Jaccard similarity of at least ``threshold``.

    Returns ``text_hash`` and ``family``, the cluster's smallest hash, for every clustered text
    except the one with that smallest hash.
    """
    edges = pairs.filter(f"shared >= {threshold}BD * total").select(
        "text_hash", "other"
    )
    return connected_components(edges, store).toDF("text_hash", "family")


def _shingles(words: Column) -> Column:
    def hash_shingle(first_word: Column, start: Column) -> Column:
        return xxhash64(
            first_word, *(get(words, start + i) for i in range(1, SHINGLE_WORDS))
        )

    first_words = F.slice(words, 1, greatest(size(words) - SHINGLE_WORDS + 1, lit(1)))
    return array_distinct(transform(first_words, hash_shingle))
