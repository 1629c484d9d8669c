"""Consecutive global row numbers without shuffling the table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from dimlake.workspace import Store, materialize


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, store: Store | None = None
) -> DataFrame:
    """Prepend ``output_col``, a 1-based row number in the given order.

    Rows are range-partitioned, numbered within each partition and offset by the preceding row
    count. The sorted rows are materialized first, so the counts and offsets refer to the same
    partitions even if executors are lost in between. For a temporary result, pass the ``store``
    from ``scratch`` so that the materialized copy is cleaned up.
    """
    sorted_df = df.orderBy(*order_by).withColumns(
        {"_range": spark_partition_id(), "_position": monotonically_increasing_id()}
    )
    materialized_df = store(sorted_df) if store else materialize(sorted_df, "numbering")
    # One row per shuffle partition, which bounds both the window and the broadcast.
    partition_stats_df = materialized_df.groupBy("_range").agg(
        count("*").alias("rows"), F.max("_position").alias("last_position")
    )
    cumulative_count = F.sum("rows").over(Window.orderBy("_range"))
    offsets_df = partition_stats_df.select(
        "_range", (cumulative_count - col("last_position")).alias("_shift")
    )
    return materialized_df.join(broadcast(offsets_df), "_range").select(
        expr("_position + _shift").alias(output_col), *df.columns
    )
