"""Common analytical queries on a dimensional model: rankings, subtotals, comparisons and trends."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    grouping_id,
    lit,
    row_number,
    spark_partition_id,
    try_divide,
)

from dimlake.functions.sql import alias_columns

_RANKING_BUCKETS = 1024


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``.

    Each group is first ranked within buckets based on the input partition ID. Only the top ``n``
    rows per bucket reach the final ranking, so groups can be arbitrarily large for any ``n``.
    """

    def take_top_n(
        candidates_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates_df.withColumn("place", rank).filter(col("place") <= n)

    bucketed_df = df.withColumn("_share", spark_partition_id() % _RANKING_BUCKETS)
    return take_top_n(take_top_n(bucketed_df, [*keys, "_share"]).drop("_share"), keys)


def drill_down(
    df: DataFrame, levels: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate additive measures at every level of a hierarchy; ``depth`` 0 is the grand total.

    Subtotals are rolled up from the leaf aggregates to avoid expanding the input once per level.
    """
    leaf_df = df.groupBy(*levels).agg(*alias_columns(measures))
    depth = len(levels) - bit_count(grouping_id())
    sums = [
        F.sum(name).cast(leaf_df.schema[name].dataType).alias(name) for name in measures
    ]
    rollup_df = leaf_df.rollup(*levels).agg(depth.alias("depth"), *sums)
    return rollup_df.select("depth", *levels, *measures)


def drill_across(
    facts: Sequence[tuple[DataFrame, Sequence[str]]], keys: Sequence[str]
) -> DataFrame:
    """Sum the measures of several ``(fact table, measure names)`` pairs by conformed attributes.

    The fact tables are unioned instead of joined to avoid fan-out. A group missing from a fact
    table gets 0 for that table's measures.
    """
    projected_dfs = [df.select(*keys, *measures) for df, measures in facts]
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), projected_dfs
    )
    sums = [
        coalesce(F.sum(measure.name), lit(0)).cast(measure.dataType).alias(measure.name)
        for measure in union_df.drop(*keys).schema
    ]
    return union_df.groupBy(*keys).agg(*sums)


def year_over_year(
    totals_df: DataFrame, keys: Sequence[str], year_col: str, measure: str
) -> DataFrame:
    """Add ``previous``, ``change`` and ``change_pct`` to totals with one row per key and year.

    All three are null if the preceding year is missing; there is no fallback to an earlier year.
    """
    prior_year_window = Window.partitionBy(*keys).orderBy(year_col).rangeBetween(-1, -1)
    change = (col(measure) - col("previous")).cast(totals_df.schema[measure].dataType)
    change_pct = try_divide(100 * change.cast("double"), col("previous").cast("double"))
    with_previous_df = totals_df.withColumn(
        "previous", F.first(measure).over(prior_year_window)
    )
    return with_previous_df.withColumns({"change": change, "change_pct": change_pct})


def linear_trend(
    df: DataFrame, keys: Sequence[str], period_col: str, measure: str, periods: range
) -> DataFrame:
    """Fit a least-squares line to each series' totals over ``periods``.

    Returns the ``slope`` and the ``intercept`` at the first period. Missing periods count as 0
    without gap filling: the fit needs only two sums, which stay exact until the final calculation.
    """
    first = periods[0]
    last = periods[-1]
    n = len(periods)
    if n < 2:
        raise ValueError("a line needs at least two periods")
    twice_centered_period = (2 * col(period_col) - (first + last)).cast("decimal(6,0)")
    sums_df = (
        df.filter(col(period_col).between(first, last))
        .groupBy(*keys)
        .agg(
            F.sum(measure).cast("double").alias("total"),
            F.sum(twice_centered_period * col(measure)).cast("double").alias("moment"),
        )
    )
    slope = 6 * col("moment") / (n * (n * n - 1))
    intercept = col("total") / n - slope * (n - 1) / 2
    return sums_df.select(*keys, slope.alias("slope"), intercept.alias("intercept"))
