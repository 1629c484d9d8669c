"""Aggregate queries: counts and totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, count_if, lit, year

from dimlake.functions.money import total
from dimlake.operators.checks import row_counts
from dimlake.plans.star import NET_REVENUE
from dimlake.queries.loading import ORDER_SYSTEM_TABLES
from dimlake.sources.tables import read_table


def order_book_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, first and last order dates, and total quoted price."""
    return read_table(spark, data_dir, "oltp_orders").agg(
        count("*").alias("orders"),
        F.min("o_orderdate").alias("first_order"),
        F.max("o_orderdate").alias("last_order"),
        F.sum("o_totalprice").alias("quoted_total"),
    )


ORDER_BOOK_TOTALS_SQL = """
SELECT count(*) AS orders, min(o_orderdate) AS first_order, max(o_orderdate) AS last_order,
       sum(o_totalprice)::DECIMAL(25,2) AS quoted_total
FROM oltp_orders"""


def shipping_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count, quantity and net revenue by shipping mode and return flag."""
    return (
        read_table(spark, data_dir, "oltp_lineitem")
        .groupBy("l_shipmode", "l_returnflag")
        .agg(
            count("*").alias("lines"),
            F.sum("l_quantity").alias("quantity"),
            total(NET_REVENUE).alias("net_revenue"),
        )
    )


SHIPPING_SUMMARY_SQL = """
SELECT l_shipmode, l_returnflag, count(*) AS lines, sum(l_quantity)::DECIMAL(25,2) AS quantity,
       sum(l_extendedprice::DECIMAL(20,2) * (1 - l_discount))::DECIMAL(28,4) AS net_revenue
FROM oltp_lineitem GROUP BY ALL"""


def web_sales_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count web sales rows per yearly partition."""
    sales = read_table(spark, data_dir, "web_sales")
    sale_year = year("ws_sales_time").alias("sale_year")
    return sales.groupBy(sale_year).agg(count("*").alias("lines"))


WEB_SALES_PER_YEAR_SQL = """
SELECT year(ws_sales_time)::INT AS sale_year, count(*) AS lines FROM web_sales GROUP BY ALL"""


def warehouse_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and exact distinct item count per warehouse."""
    return (
        read_table(spark, data_dir, "web_sales")
        .groupBy("ws_warehouse_sk")
        .agg(count("*").alias("lines"), count_distinct("ws_item_sk").alias("items"))
    )


WAREHOUSE_ASSORTMENT_SQL = """
SELECT ws_warehouse_sk, count(*) AS lines, count(DISTINCT ws_item_sk) AS items
FROM web_sales GROUP BY ALL"""


def operations_per_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts, updates, deletes and unknown operations in each nightly CDC batch."""
    operation = coalesce("operation", lit(""))
    return (
        read_table(spark, data_dir, "web_sales_changes")
        .groupBy("batch_date")
        .agg(
            count_if(operation == "I").alias("inserts"),
            count_if(operation == "U").alias("updates"),
            count_if(operation == "D").alias("deletes"),
            count_if(~operation.isin("I", "U", "D")).alias("others"),
        )
    )


OPERATIONS_PER_NIGHT_SQL = """
SELECT batch_date, count(*) FILTER (operation = 'I') AS inserts,
       count(*) FILTER (operation = 'U') AS updates, count(*) FILTER (operation = 'D') AS deletes,
       count(*) - inserts - updates - deletes AS others
FROM web_sales_changes GROUP BY batch_date"""


def repeated_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order line keys with their row counts."""
    return (
        read_table(spark, data_dir, "oltp_lineitem")
        .groupBy("l_orderkey", "l_linenumber")
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )


REPEATED_ORDER_LINES_SQL = """
SELECT l_orderkey, l_linenumber, count(*) AS copies FROM oltp_lineitem
GROUP BY ALL HAVING count(*) > 1"""


def mirror_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each order system table."""
    return row_counts(
        {name: read_table(spark, data_dir, name) for name in ORDER_SYSTEM_TABLES}
    )


MIRROR_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in ORDER_SYSTEM_TABLES
)
