"""The merge key, partitioning and CDC rules for web sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, max_by, trunc, year

from dimlake.functions.dates import in_years
from dimlake.lake import Partitioning
from dimlake.operators.changes import (
    DELETE,
    INSERT,
    UPDATE,
    ChangeRule,
    MergeClause,
    build_change_batch,
)
from dimlake.operators.checks import compare_group_counts

SALE_KEY = ["ws_order_number", "ws_item_sk"]
SALE_TIME = "ws_sales_time"
BY_SALE_YEAR = Partitioning(SALE_TIME, "year")

# Merge clauses for a CDC batch. Unmatched source rows are inserted regardless of their operation.
# Matched target rows are left unchanged unless the operation is D or U.
CDC_MERGE_CLAUSES = (
    MergeClause(DELETE, "source.operation = 'D'"),
    MergeClause(UPDATE, "source.operation = 'U'"),
    MergeClause(INSERT),
)


def correction_batch(sales: DataFrame) -> DataFrame:
    """Build a CDC batch of corrections.

    The batch updates warehouse 10 to 16 for 2000, inserts all 2001 sales and deletes warehouse 9's
    sales for 1999.
    """
    warehouse = col("ws_warehouse_sk")
    rules = [
        ChangeRule(
            "U",
            in_years(SALE_TIME, 2000) & (warehouse == 10),
            {"ws_warehouse_sk": "16"},
        ),
        ChangeRule("I", in_years(SALE_TIME, 2001)),
        ChangeRule("D", in_years(SALE_TIME, 1999) & (warehouse == 9)),
    ]
    return build_change_batch(sales, rules)


def merge_conflicts(changes: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the duplicate keys in each nightly batch, with the latest change for each key."""
    group_columns = ["batch_date", *SALE_KEY]
    return (
        changes.groupBy(*group_columns, "change_id", "operation")
        .agg(count("*").alias("copies"))
        .groupBy(group_columns)
        .agg(
            F.sum("copies").alias("source_rows"),
            count("*").alias("distinct_changes"),
            F.max("change_id").alias("last_change_id"),
            max_by("operation", "change_id").alias("last_operation"),
        )
        .filter("source_rows > 1")
        .join(sales.selectExpr(*SALE_KEY, "true AS found"), SALE_KEY, "left")
        .selectExpr(
            *group_columns,
            f"* EXCEPT ({', '.join(group_columns)}, found)",
            "found <=> true AS in_target",
        )
    )


def merge_effect(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare row counts per sale year and warehouse before and after a merge."""
    before, after = (
        df.withColumn("sale_year", year(SALE_TIME)) for df in (before, after)
    )
    return compare_group_counts(before, after, ["sale_year", "ws_warehouse_sk"])


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Return line count, distinct orders and revenue per month; null sale times form one group."""
    return sales.groupBy(trunc(SALE_TIME, "month").alias("sale_month")).agg(
        count("*").alias("line_count"),
        count_distinct("ws_order_number").alias("num_orders"),
        expr("sum(ws_quantity * ws_sales_price) AS revenue"),
    )
