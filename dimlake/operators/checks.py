"""Data quality checks. Each returns a DataFrame of results; ``require`` raises on failures."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr, lag, lit

from dimlake.errors import CheckFailed
from dimlake.sources.tables import union_all

_MAX_FAILURE_EXAMPLES = 5


def require(results_df: DataFrame, description: str, condition: str = "passed") -> None:
    """Raise ``CheckFailed`` with sample failures unless ``condition`` is true for every row."""
    failures = results_df.filter(f"NOT ({condition}) <=> true").take(
        _MAX_FAILURE_EXAMPLES
    )
    if failures:
        raise CheckFailed(f"{description}: {[row.asDict() for row in failures]}")


def require_count(description: str, actual: int, expected: int) -> None:
    """Raise ``CheckFailed`` unless two row counts are equal."""
    if actual != expected:
        raise CheckFailed(f"{description}: {actual} rows instead of {expected}")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def check_row_counts(
    actual: Mapping[str, DataFrame], expected: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconcile each table's row count against the source table of the same name."""
    return (
        row_counts(expected)
        .withColumnRenamed("row_count", "expected_rows")
        .join(
            row_counts(actual).withColumnRenamed("row_count", "actual_rows"),
            "table_name",
            "full",
        )
        .selectExpr("*", "expected_rows <=> actual_rows AS matches")
    )


def check_calendar(
    calendar_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Check that ``full_date`` has every day from ``start_date`` to ``end_date`` exactly once."""
    expected_days = (end_date - start_date).days + 1
    return calendar_df.selectExpr(
        "count(*) AS row_count",
        "count(DISTINCT full_date) AS distinct_days",
        "min(full_date) AS first_date",
        "max(full_date) AS last_date",
    ).selectExpr(
        "*",
        f"row_count = {expected_days} AND distinct_days = {expected_days} "
        f"AND first_date = DATE '{start_date}' AND last_date = DATE '{end_date}' AS passed",
    )


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Check key uniqueness, reporting ``row_count`` and the number of ``repeated_keys``."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("copies"))
        .selectExpr(
            "coalesce(sum(copies), 0) AS row_count",
            "count_if(copies > 1) AS repeated_keys",
        )
        .selectExpr("*", "repeated_keys = 0 AS passed")
    )


def check_foreign_key(
    child_df: DataFrame, parent_df: DataFrame, on: Mapping[str, str], weight: str = "1"
) -> DataFrame:
    """Check referential integrity by counting orphan child rows and their distinct keys.

    ``on`` maps the child's columns to the parent's unique key. The child is aggregated by key
    before the join, so each task shuffles only one row per hot key. For pre-aggregated input,
    ``weight`` names the count column.
    """
    parent_keys_df = parent_df.select(
        [col(parent_col).alias(child_col) for child_col, parent_col in on.items()]
    )
    return (
        child_df.groupBy(*on)
        .agg(expr(f"sum({weight}) AS child_rows"))
        .join(parent_keys_df.withColumn("found", lit(True)), list(on), "left")
        .selectExpr(
            "coalesce(sum(child_rows), 0) AS checked_rows",
            "coalesce(sum(child_rows) FILTER (WHERE found IS NULL), 0) AS orphan_rows",
            "count_if(found IS NULL) AS orphan_keys",
        )
        .selectExpr("*", "orphan_rows = 0 AS passed")
    )


def check_scd2(
    dimension_df: DataFrame, members_df: DataFrame, key: str, weight: str = "1"
) -> DataFrame:
    """Check that each SCD type 2 member has exactly one current version and no overlaps.

    With versions ordered by start and end, one overlaps if it starts on or before the previous end.
    Identical intervals are aggregated first to keep heavily duplicated members cheap. For
    pre-aggregated input, ``weight`` names the count column.
    """
    version_window = Window.partitionBy(key).orderBy("valid_from", "valid_to")
    member_stats_df = (
        dimension_df.groupBy(key, "valid_from", "valid_to")
        .agg(
            expr(f"sum({weight}) AS copies"),
            expr(f"sum(IF(is_current, {weight}, 0)) AS current_copies"),
        )
        .withColumn("previous_end", lag("valid_to").over(version_window))
        .groupBy(key)
        .agg(
            expr("sum(copies) AS versions"),
            expr("sum(current_copies) AS current_versions"),
            expr(
                "count_if(valid_from <= previous_end) "
                "+ sum(IF(valid_from <= valid_to, copies - 1, 0)) AS overlapping"
            ),
        )
    )
    return (
        member_stats_df.join(
            members_df.select(key, lit(True).alias("is_member")), key, "full"
        )
        .selectExpr(
            "count(versions) AS members",
            "coalesce(sum(versions), 0) AS total_rows",
            "coalesce(sum(current_versions), 0) AS current_rows",
            "coalesce(sum(versions - current_versions), 0) AS historical_rows",
            "count_if(is_member AND coalesce(current_versions, 0) = 0) AS without_current",
            "count_if(current_versions > 1) AS multiple_current",
            "coalesce(sum(overlapping), 0) AS overlapping_rows",
        )
        .selectExpr(
            "*", "without_current + multiple_current + overlapping_rows = 0 AS passed"
        )
    )


def compare_group_counts(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare row counts per group before and after a change, including groups with null keys."""
    return (
        before_df.select(*keys, lit(False).alias("is_after"))
        .union(after_df.select(*keys, lit(True)))
        .groupBy(*keys)
        .agg(
            expr("count_if(NOT is_after) AS rows_before"),
            expr("count_if(is_after) AS rows_after"),
        )
        .selectExpr("*", "rows_after - rows_before AS row_change")
    )
