"""Prefix-filtered similarity join whose task size is independent of near-duplicate cluster size.

Each set is assigned to one *tile*, a partition of bounded size that usually also holds its near
duplicates. Large clusters are salted across several tiles. A join on prefix tokens finds each set's
candidate tiles, and the set is shuffled once to each resulting tile pair. Two sets are compared
only in the group for their two tiles, so each pair is verified once and no table of pairs is
materialized.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    pmod,
    xxhash64,
)

from dimlake.llm.jaccard.filters import LINKS_SCHEMA, link_tile_pair
from dimlake.llm.jaccard.threshold import JaccardThreshold
from dimlake.workspace import Store

TILE_BYTES = 2**21

# Minimum size counted for each set in a tile, which bounds the comparisons per tile pair.
_MIN_SET_BYTES = 2**12


def link_similar_sets(
    sets: DataFrame, threshold: JaccardThreshold, tile_bytes: int, store: Store
) -> DataFrame:
    """Return ``node``, ``root`` and ``partners`` for each tile pair in which a set has links.

    ``sets`` contains text profiles, each with a unique ``node`` and a ``weight``.
    """

    def compare_tiles(tile_pair: tuple, group: pa.Table) -> pa.Table:
        return link_tile_pair(group, tile_pair[0] == tile_pair[1], threshold)

    tiled_sets = store(_assign_tiles(sets, tile_bytes, store))
    return (
        tiled_sets.select("node", "tile", "size", "weight", "core")
        .join(_find_candidate_tiles(tiled_sets), "node")
        .withColumns({"low": least("tile", "host"), "high": greatest("tile", "host")})
        .groupBy("low", "high")
        .applyInArrow(compare_tiles, LINKS_SCHEMA)
    )


def _assign_tiles(sets: DataFrame, tile_bytes: int, store: Store) -> DataFrame:
    load = F.sum(greatest(8 * col("size"), lit(_MIN_SET_BYTES))) / tile_bytes
    cluster_loads = store(sets.groupBy("home").agg(load.alias("load")))
    n_tiles = math.ceil(cluster_loads.agg(F.sum("load")).first()[0] or 1)
    salt = pmod(xxhash64("node"), ceil("load"))
    tile = pmod(pmod(xxhash64("home"), lit(n_tiles)) + salt, lit(n_tiles))
    return sets.join(cluster_loads, "home").select(
        "node", tile.alias("tile"), "size", "weight", "prefix", "core"
    )


def _find_candidate_tiles(tiled_sets: DataFrame) -> DataFrame:
    """For each set, find tiles where another set shares a prefix token within the size bounds."""
    postings = tiled_sets.select("node", "tile", "size", inline("prefix"))
    tile_stats = postings.groupBy("token", col("tile").alias("host")).agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        count("*").alias("sets"),
    )
    return (
        postings.join(tile_stats, "token")
        .filter(
            "least_size <= reach AND size <= most_reach AND (host != tile OR sets > 1)"
        )
        .select("node", "host")
        .distinct()
    )
