"""Cluster near-duplicate documents by Jaccard similarity.

Documents are reduced to distinct texts and then to equivalence classes (``kind``). The classes are
clustered, and the results are joined back to the documents.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, monotonically_increasing_id

from dimlake.llm.jaccard.prefix_join import TILE_BYTES, link_similar_sets
from dimlake.llm.jaccard.shingles import profile_texts, text_digest
from dimlake.llm.jaccard.threshold import JaccardThreshold
from dimlake.llm.support.blocks import BLOCK_BYTES
from dimlake.llm.support.components import connected_components
from dimlake.llm.support.documents import row_key
from dimlake.workspace import Store, materialize, scratch, make_unique_name

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8


def similar_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Link all documents whose shingle sets have at least the given Jaccard similarity.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. ``block_bytes`` and ``tile_bytes`` only tune
    memory use.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in its connected component) and ``n_links`` (the number of other rows directly linked to it).

    Null texts and texts without words have no shingles or links. Duplicate rows are treated like
    any other exact duplicates. Links are based on text, so rows with duplicate or null ids are
    evaluated separately, and a component with only null ids has a null ``component_id``. Other
    columns are ignored. Empty input produces empty output.
    """
    groups = _compute_groups(docs, shingle_words, similarity, block_bytes, tile_bytes)
    return groups.select("key.doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Rows with the same id and text are deduplicated. Different texts that tie for the smallest id
    are all kept, as are texts without words. See ``similar_documents`` for the matching rules.
    """
    key_col = make_unique_name("key")
    representatives = (
        _compute_groups(docs, shingle_words, similarity, BLOCK_BYTES, TILE_BYTES)
        .filter("key.doc_id <=> component_id")
        .select(col("key").alias(key_col))
    )
    retained_docs = docs.withColumn(key_col, row_key()).join(
        representatives, key_col, "left_semi"
    )
    return retained_docs.dropDuplicates([key_col]).drop(key_col)


def _compute_groups(
    docs: DataFrame,
    shingle_words: int,
    similarity: float,
    block_bytes: int,
    tile_bytes: int,
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    threshold = JaccardThreshold(similarity)
    with scratch(docs.sparkSession, "jaccard") as store:
        doc_digests = store(
            docs.select(row_key().alias("key"), text_digest().alias("digest"))
        )
        profiles = profile_texts(docs, shingle_words, threshold, block_bytes)
        profiles = store(profiles.withColumn("node", monotonically_increasing_id()))
        distinct_texts = (
            doc_digests.groupBy("digest")
            .agg(F.min("key.doc_id").alias("first_copy"), count("*").alias("copies"))
            .join(profiles.drop("prefix", "core"), "digest")
        )
        text_classes = store(
            distinct_texts.filter("home IS NOT NULL")
            .groupBy("kind", "alike")
            .agg(
                F.min("node").alias("node"),
                F.sum("copies").alias("weight"),
                F.min("first_copy").alias("first_id"),
            )
        )
        sets = profiles.join(text_classes.select("node", "weight"), "node")
        links = store(link_similar_sets(sets, threshold, tile_bytes, store))
        # Materialize first: Spark can only split a skewed digest across tasks when both sides of
        # the join are plain tables.
        results = distinct_texts.join(
            _find_connected_kinds(text_classes, links, store), "kind", "left"
        )
        results = store(results.drop("kind", "node", "home"))
        groups = doc_digests.join(results, "digest").selectExpr(
            "key",
            "size AS n_shingles",
            "if(size = 0, key.doc_id, coalesce(component_id, first_copy)) AS component_id",
            "if(size = 0, 0, if(alike, weight, copies) - 1 + coalesce(partners, 0)) AS n_links",
        )
        return materialize(groups, "similar_documents")


def _find_connected_kinds(
    text_classes: DataFrame, links: DataFrame, store: Store
) -> DataFrame:
    """Return the equivalence classes whose texts share a component, with its ``component_id``.

    A class qualifies if its texts are similar to each other or linked to another class.
    """
    roots = connected_components(links.select("node", "root"), store)
    linked_classes = store(
        text_classes.join(
            links.groupBy("node").agg(F.sum("partners").alias("partners")),
            "node",
            "left",
        )
        .filter("alike OR partners > 0")
        .join(roots, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    components = store(
        linked_classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return linked_classes.join(components, "root").select(
        "kind", "weight", "partners", "component_id"
    )
