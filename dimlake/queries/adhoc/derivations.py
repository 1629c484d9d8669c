"""Queries that derive columns from dates, timestamps, strings and monetary amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    count,
    date_format,
    date_sub,
    dayofmonth,
    expr,
    isnull,
    lit,
    quarter,
    substr,
    substring,
    translate,
    trim,
    trunc,
    weekofyear,
    year,
)

from dimlake.functions.dates import (
    date_from_key,
    date_key,
    elapsed_ms,
    weekday_from_sunday,
)
from dimlake.functions.money import format_amount, percent_of, round_to_cents
from dimlake.queries.common_sql import format_brazilian_amount, percent
from dimlake.sources.tables import read_table


def order_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract date parts for each order, including orders outside the date dimension's range."""
    return read_table(spark, data_dir, "oltp_orders").select(
        "o_orderkey",
        year("o_orderdate").alias("year"),
        quarter("o_orderdate").alias("quarter"),
        F.month("o_orderdate").alias("month"),
        dayofmonth("o_orderdate").alias("day"),
        weekofyear("o_orderdate").alias("week_of_year"),
        weekday_from_sunday("o_orderdate").alias("day_of_week"),
    )


ORDER_CALENDAR_PARTS_SQL = """
SELECT o_orderkey, year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month,
       day(d)::INT AS day, week(d)::INT AS week_of_year, dayofweek(d)::INT AS day_of_week
FROM (SELECT o_orderkey, o_orderdate AS d FROM oltp_orders)"""


def shipments_by_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines shipped per day, with both the date dimension key and the ship date."""
    return (
        read_table(spark, data_dir, "oltp_lineitem")
        .groupBy(date_key("l_shipdate").alias("date_sk"))
        .agg(count("*").alias("lines"))
        .withColumn("ship_date", date_from_key("date_sk"))
    )


SHIPMENTS_BY_DATE_KEY_SQL = """
SELECT strftime(l_shipdate, '%Y%m%d')::INT AS date_sk, count(*) AS lines, l_shipdate AS ship_date
FROM oltp_lineitem GROUP BY ALL"""


def orders_by_month_and_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per month and weekday, with labels formatted for reporting."""
    formats = {"year_month": "yyyy-MM", "month_name": "MMMM", "day_name": "EEEE"}
    return (
        read_table(spark, data_dir, "oltp_orders")
        .groupBy(
            [
                date_format("o_orderdate", fmt).alias(name)
                for name, fmt in formats.items()
            ]
        )
        .agg(count("*").alias("orders"))
    )


ORDERS_BY_MONTH_AND_WEEKDAY_SQL = """
SELECT strftime(o_orderdate, '%Y-%m') AS year_month, monthname(o_orderdate) AS month_name,
       dayname(o_orderdate) AS day_name, count(*) AS orders
FROM oltp_orders GROUP BY ALL"""


def arrivals_by_ship_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by ship month and the month they were loaded into the data warehouse."""
    return (
        read_table(spark, data_dir, "oltp_lineitem")
        .groupBy(
            trunc("l_shipdate", "month").alias("ship_month"),
            trunc("loaded_on", "month").alias("arrival_month"),
        )
        .agg(count("*").alias("lines"))
    )


ARRIVALS_BY_SHIP_MONTH_SQL = """
SELECT date_trunc('month', l_shipdate)::DATE AS ship_month,
       date_trunc('month', loaded_on)::DATE AS arrival_month, count(*) AS lines
FROM oltp_lineitem GROUP BY ALL"""


def order_activity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last dates each order counts toward its customer's active status."""
    month = trunc("o_orderdate", "month")
    return read_table(spark, data_dir, "oltp_orders").select(
        "o_orderkey",
        (month + expr("INTERVAL 1 MONTH")).alias("counts_from"),
        date_sub(add_months(month, 13), 1).alias("counts_until"),
    )


ORDER_ACTIVITY_WINDOWS_SQL = """
SELECT o_orderkey, last_day(o_orderdate) + 1 AS counts_from,
       last_day(o_orderdate + INTERVAL 1 YEAR) AS counts_until
FROM oltp_orders"""


def statement_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of each logged statement in milliseconds.

    Running statements are measured up to the latest start time in the log.
    """
    query_log = read_table(spark, data_dir, "query_log")
    end_time = coalesce("endtime", query_log.agg(F.max("starttime")).scalar())
    return query_log.select(
        "query_id",
        isnull("endtime").alias("is_running"),
        elapsed_ms("starttime", end_time).alias("elapsed_ms"),
    )


STATEMENT_DURATIONS_SQL = """
SELECT query_id, endtime IS NULL AS is_running,
       (epoch_us(coalesce(endtime, max(starttime) OVER ())) - epoch_us(starttime)) // 1000
           AS elapsed_ms
FROM query_log"""


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer labels and split phone numbers into country code and national number."""
    return read_table(spark, data_dir, "oltp_customer").select(
        "c_custkey",
        concat(trim("c_name"), lit(" / "), trim("c_mktsegment")).alias("label"),
        substring("c_phone", 1, 2).alias("country_code"),
        translate(substr("c_phone", lit(3)), "-() ", "").alias("national_number"),
    )


CUSTOMER_DIRECTORY_SQL = """
SELECT c_custkey, trim(c_name, ' ') || ' / ' || trim(c_mktsegment, ' ') AS label,
       left(c_phone, 2) AS country_code,
       regexp_replace(substr(c_phone, 3), '[-() ]', '', 'g') AS national_number
FROM oltp_customer"""


def printed_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each customer's balance using the Brazilian number format."""
    customers = read_table(spark, data_dir, "oltp_customer")
    return customers.select(
        "c_custkey", format_amount("c_acctbal").alias("balance_text")
    )


PRINTED_BALANCES_SQL = f"""
SELECT c_custkey, {format_brazilian_amount("c_acctbal")} AS balance_text FROM oltp_customer"""


def offer_markups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stock value and retail markup over cost for each supplier offer."""
    offers, products = (
        read_table(spark, data_dir, t) for t in ("oltp_partsupp", "oltp_product")
    )
    return offers.join(products, expr("ps_partkey = p_partkey")).select(
        "ps_partkey",
        "ps_suppkey",
        round_to_cents("ps_supplycost * ps_availqty").alias("stock_value"),
        percent_of("p_retailprice - ps_supplycost", "ps_supplycost").alias(
            "markup_pct"
        ),
    )


OFFER_MARKUPS_SQL = f"""
SELECT ps_partkey, ps_suppkey,
       (ps_supplycost::DECIMAL(20,2) * ps_availqty)::DECIMAL(28,2) AS stock_value,
       {percent("p_retailprice - ps_supplycost", "ps_supplycost", 2)} AS markup_pct
FROM oltp_partsupp JOIN oltp_product ON p_partkey = ps_partkey"""


def web_sales_in_warehouse_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast web sales to the warehouse's decimal and date types; prices that overflow become null."""
    return read_table(spark, data_dir, "web_sales").selectExpr(
        "CAST(ws_order_number AS string) AS order_code",
        "ws_item_sk",
        "CAST(ws_quantity AS decimal(15,2)) AS quantity",
        "try_cast(ws_sales_price AS decimal(15,2)) AS unit_price",
        "ws_sales_time::date AS sale_date",
    )


WEB_SALES_IN_WAREHOUSE_TYPES_SQL = """
SELECT ws_order_number::VARCHAR AS order_code, ws_item_sk, ws_quantity::DECIMAL(15,2) AS quantity,
       try_cast(ws_sales_price::VARCHAR AS DECIMAL(15,2)) AS unit_price,
       ws_sales_time::DATE AS sale_date
FROM web_sales"""
