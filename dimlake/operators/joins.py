"""Join helpers: size-checked broadcasts, key range pruning, point-in-time joins and ``NOT IN``."""

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    date_diff,
    explode,
    expr,
    isnotnull,
    lit,
    octet_length,
    sequence,
    when,
)

from dimlake.functions.sql import identifier, string_literal

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_BROADCAST_KEYS = 2_000_000

_LOSSLESS_STRING_TYPES = re.compile(r"\w*int|decimal.*|date|timestamp_ntz|string")
_RANGE_BIN_DAYS = 32
_LONG_INTERVAL_DAYS = 366
_WILDCARD_BIN = -1


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``df`` if its measured size is at most ``max_bytes``.

    Triggers a Spark job. Useful when Spark greatly overestimates the size, such as after an
    aggregation, and would otherwise shuffle the entire other side of the join.
    """
    row_text = concat_ws("", *[col(name).cast("string") for name in df.columns])
    size_bytes = df.agg(
        F.sum(octet_length(row_text) + 8 * (len(df.columns) + 1))
    ).first()[0]
    return broadcast(df) if (size_bytes or 0) <= max_bytes else df


def key_range_predicate(keys_df: DataFrame, dtypes: Collection[tuple[str, str]]) -> str:
    """Build a min/max predicate for data skipping that covers every key in ``keys_df``.

    Only columns with the same name and supported scalar type in ``dtypes`` are bounded. Computing
    the bounds triggers a Spark job.
    """
    key_types = {
        identifier(name): sql_type
        for name, sql_type in keys_df.dtypes
        if (name, sql_type) in dtypes and _LOSSLESS_STRING_TYPES.fullmatch(sql_type)
    }
    stats_exprs = [
        f"struct(string(min({c})), string(max({c})), any(isnull({c})))"
        for c in key_types
    ]
    conditions = ["true"]
    for (column, sql_type), (*bounds, has_null) in zip(
        key_types.items(), keys_df.selectExpr(*stats_exprs, "count(*)").first()
    ):
        low, high = (
            "NULL" if bound is None else f"CAST({string_literal(bound)} AS {sql_type})"
            for bound in bounds
        )
        null_clause = f" OR {column} IS NULL" if has_null else ""
        conditions.append(f"({column} >= {low} AND {column} <= {high}{null_clause})")
    return " AND ".join(conditions)


def join_valid_at(
    events_df: DataFrame, versions_df: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Point-in-time join events to versions on ``key`` and ``valid_from <= date_col <= valid_to``.

    Joining on the key alone would compare all of a key's events with all its versions. Instead,
    short-lived versions go into each 32-day bin they overlap, and those lasting a year or more into
    a wildcard bin. An event joins to its own bin and the wildcard bin, so it is compared with at
    most 32 short-lived versions plus one per year of history, however often its key changed.
    """

    def date_bin(column: str) -> Column:
        return expr(
            f"CAST(date_diff({column}, DATE '0001-01-01') div {_RANGE_BIN_DAYS} AS int)"
        )

    is_long_interval = date_diff("valid_to", "valid_from") >= _LONG_INTERVAL_DAYS
    version_bins = when(is_long_interval, array(lit(_WILDCARD_BIN))).otherwise(
        sequence(date_bin("valid_from"), date_bin("valid_to"))
    )
    return (
        events_df.withColumn(
            "_slot", explode(array(lit(_WILDCARD_BIN), date_bin(date_col)))
        )
        .join(versions_df.withColumn("_slot", explode(version_bins)), [key, "_slot"])
        .filter(f"{date_col} BETWEEN valid_from AND valid_to")
        .drop("_slot")
    )


def not_in(df: DataFrame, column: str, values_df: DataFrame) -> DataFrame:
    """Filter with SQL ``NOT IN`` semantics: any null in ``values_df`` excludes all rows.

    Spark's own ``NOT IN`` always broadcasts the subquery, regardless of size. This uses a regular
    anti join and derives the null semantics from the total and non-null counts.
    """
    values_df = values_df.toDF("_value")
    counts = values_df.agg(
        expr("named_struct('all', count(*), 'known', count(_value))")
    ).scalar()
    passes_null_check = (counts["all"] == 0) | (
        (counts["all"] == counts["known"]) & isnotnull(column)
    )
    return df.filter(passes_null_check).join(
        values_df.distinct(), col(column) == col("_value"), "left_anti"
    )
