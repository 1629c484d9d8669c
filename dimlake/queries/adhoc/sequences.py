"""Queries that depend on row order: window functions, sorting and top-N."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, date_diff, desc, lag, lead

from dimlake.functions.dates import month_index, month_start
from dimlake.operators.numbering import number_rows
from dimlake.operators.periods import collapse_runs
from dimlake.sources.tables import read_table


def chronological_order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to orders by ascending order date."""
    orders = read_table(spark, data_dir, "oltp_orders").select(
        "o_orderdate", "o_orderkey"
    )
    return number_rows(orders, orders.columns, "order_sk")


CHRONOLOGICAL_ORDER_NUMBERS_SQL = """
SELECT row_number() OVER (ORDER BY o_orderdate, o_orderkey) AS order_sk, o_orderdate, o_orderkey
FROM oltp_orders"""


def days_between_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between each customer's consecutive distinct order dates."""
    dates = (
        read_table(spark, data_dir, "oltp_orders")
        .select("o_custkey", "o_orderdate")
        .distinct()
    )
    prev_date = lag("o_orderdate").over(
        Window.partitionBy("o_custkey").orderBy("o_orderdate")
    )
    return dates.withColumn("days_since_previous", date_diff("o_orderdate", prev_date))


DAYS_BETWEEN_ORDERS_SQL = """
WITH days AS (SELECT DISTINCT o_custkey, o_orderdate FROM oltp_orders)
SELECT d.*, (d.o_orderdate - e.o_orderdate)::INT AS days_since_previous
FROM days d ASOF LEFT JOIN days e ON e.o_custkey = d.o_custkey AND d.o_orderdate > e.o_orderdate"""


def next_segment_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each distinct segment change date with the customer's next change date."""
    history = read_table(spark, data_dir, "customer_history")
    next_date = lead("valid_from").over(
        Window.partitionBy("c_custkey").orderBy("valid_from")
    )
    return (
        history.select("c_custkey", "valid_from")
        .distinct()
        .withColumn("next_change", next_date)
    )


NEXT_SEGMENT_CHANGE_SQL = """
WITH days AS (SELECT DISTINCT c_custkey, valid_from FROM customer_history)
SELECT d.*, n.valid_from AS next_change
FROM days d ASOF LEFT JOIN days n ON n.c_custkey = d.c_custkey AND d.valid_from < n.valid_from"""


def ordering_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's runs of consecutive single-order or multi-order months."""
    customer_months = (
        read_table(spark, data_dir, "oltp_orders")
        .groupBy("o_custkey", month_index("o_orderdate").alias("first_period"))
        .agg((count("*") > 1).alias("several_orders"))
        .withColumn("last_period", col("first_period"))
    )
    return collapse_runs(customer_months, "o_custkey", ["several_orders"]).select(
        "o_custkey",
        "several_orders",
        month_start("first_period").alias("first_month"),
        month_start("last_period").alias("last_month"),
    )


ORDERING_STREAKS_SQL = """
SELECT o_custkey, several_orders, min(month) AS first_month, max(month) AS last_month
FROM (SELECT *, year(month) * 12 + month(month)
                - row_number() OVER (PARTITION BY o_custkey, several_orders ORDER BY month)
                AS island
      FROM (SELECT o_custkey, date_trunc('month', o_orderdate)::DATE AS month,
                   count(*) > 1 AS several_orders
            FROM oltp_orders GROUP BY 1, 2))
GROUP BY o_custkey, several_orders, island"""


def price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products sorted by brand, then by descending retail price."""
    products = read_table(spark, data_dir, "oltp_product")
    prices = products.select("p_brand", "p_retailprice", "p_partkey", "p_name")
    return prices.orderBy("p_brand", desc("p_retailprice"), "p_partkey")


PRICE_LIST_SQL = """
SELECT p_brand, p_retailprice, p_partkey, p_name FROM oltp_product ORDER BY 1, 2 DESC, 3"""


def customer_preview(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the web customers with the lowest keys as a deterministic preview."""
    return (
        read_table(spark, data_dir, "web_customer")
        .orderBy("c_customer_sk")
        .limit(limit)
    )


CUSTOMER_PREVIEW_SQL = "SELECT * FROM web_customer ORDER BY c_customer_sk LIMIT 10"


def largest_orders(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the top orders by quoted total price, breaking ties by lowest order key."""
    orders = read_table(spark, data_dir, "oltp_orders")
    order_prices = orders.select(
        "o_orderkey", "o_custkey", "o_orderdate", "o_totalprice"
    )
    return order_prices.orderBy(desc("o_totalprice"), "o_orderkey").limit(limit)


LARGEST_ORDERS_SQL = """
SELECT o_orderkey, o_custkey, o_orderdate, o_totalprice FROM oltp_orders
ORDER BY o_totalprice DESC, o_orderkey LIMIT 20"""
