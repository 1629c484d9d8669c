"""Partitions and files of the versioned sales table: pruning, inventories and compaction."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from dimlake.lake import Partitioning, inspection, maintenance
from dimlake.plans.web_sales import BY_SALE_YEAR, SALE_TIME, monthly_totals
from dimlake.queries.row_changes import create_sales_table, create_merged_sales_table


def pruned_range_read(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2000, 1, 1),
    end: date = date(2000, 2, 1),
) -> DataFrame:
    """Count orders and lines in a time range, plus rows in the scanned partitions and the table."""
    table = create_sales_table(spark, data_dir)
    scanned_df = table.read(partitions=BY_SALE_YEAR.partitions_between(start, end))
    return (
        table.read_range(SALE_TIME, start, end)
        .selectExpr(
            "count(DISTINCT ws_order_number) AS num_orders", "count(*) AS line_count"
        )
        .withColumn("partition_rows", scanned_df.selectExpr("count(*)").scalar())
        .withColumn("table_rows", lit(table.snapshot().total_rows).cast("bigint"))
    )


PRUNED_RANGE_READ_SQL = """
SELECT count(DISTINCT ws_order_number) FILTER (month = '2000-01') AS num_orders,
       count(*) FILTER (month = '2000-01') AS line_count,
       count(*) FILTER (month LIKE '2000-%') AS partition_rows, count(*) AS table_rows
FROM (SELECT *, strftime(ws_sales_time, '%Y-%m') AS month FROM web_sales)"""


def change_partitioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Switch the sales from yearly to monthly partitions and run the unchanged monthly report."""
    table = create_sales_table(spark, data_dir)
    maintenance.change_partitioning(table, Partitioning(SALE_TIME, "month"))
    return monthly_totals(table.read())


CHANGE_PARTITIONING_SQL = """
SELECT date_trunc('month', ws_sales_time)::DATE AS sale_month, count(*) AS line_count,
       count(DISTINCT ws_order_number) AS num_orders, sum(ws_quantity * ws_sales_price) AS revenue
FROM web_sales GROUP BY ALL"""


def table_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data and delete files after the nightly merges, with row counts and sizes."""
    files = inspection.table_files(create_merged_sales_table(spark, data_dir))
    return files.withColumnRenamed("partition", "sale_year")


def table_partition_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows, sale time range and files per version and year to show merge fragmentation."""
    stats = inspection.get_partition_stats(
        create_merged_sales_table(spark, data_dir), SALE_TIME
    )
    return stats.withColumnsRenamed(
        {"partition": "sale_year", "lowest": "first_sale", "highest": "last_sale"}
    )


def compact_partitions(
    spark: SparkSession, data_dir: str, year: int = 2000
) -> DataFrame:
    """Compact one yearly partition and compare each year's row and file counts before and after."""
    table = create_merged_sales_table(spark, data_dir)
    version_before = table.version
    version_after = maintenance.compact(table, partitions={year}).version
    row_stats = (
        table.read(version_before)
        .selectExpr("*", "false AS is_after")
        .union(table.read(version_after).selectExpr("*", "true"))
        .groupBy(F.year(SALE_TIME).alias("sale_year"))
        .agg(
            expr("count_if(NOT is_after) AS rows_before"),
            expr("count_if(is_after) AS rows_after"),
            expr(
                "coalesce(sum(ws_quantity) FILTER (WHERE is_after), 0) AS quantity_total"
            ),
        )
    )
    file_counts = (
        inspection.file_groups(table)
        .groupBy("partition")
        .agg(
            expr(f"sum(IF(version = {version_before}, file_count, 0)) AS files_before"),
            expr(f"sum(IF(version = {version_after}, file_count, 0)) AS files_after"),
        )
    )
    return row_stats.join(file_counts, expr("sale_year <=> partition")).selectExpr(
        "sale_year",
        f"sale_year <=> {year} AS compacted",
        "* EXCEPT (sale_year, partition)",
    )
