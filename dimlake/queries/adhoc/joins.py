"""Ad hoc queries that join tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    map_from_entries,
    sequence,
    struct,
    trunc,
)

from dimlake.functions.money import total
from dimlake.operators.joins import join_valid_at, not_in
from dimlake.operators.scd import scd2_as_of
from dimlake.plans.dimensions import FIRST_DAY, LAST_DAY, dim_customer_history, dim_date
from dimlake.plans.mirror import Mirror
from dimlake.plans.star import NET_REVENUE, Star
from dimlake.queries.common_sql import (
    CUSTOMER_VERSIONS,
    IN_CALENDAR,
    SALES,
    historic_segment,
)
from dimlake.sources.tables import read_table


def margin_by_supplier_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum net revenue and supply cost per supplier nation, for lines with a matching offer."""
    mirror = Mirror.read(spark, data_dir)
    offers = read_table(spark, data_dir, "oltp_partsupp")
    offer_totals = mirror.lineitem.groupBy("l_partkey", "l_suppkey").agg(
        total(NET_REVENUE).alias("net"),
        F.sum("l_quantity").cast("decimal(20,2)").alias("units"),
    )
    return (
        offer_totals.join(
            offers, expr("l_partkey = ps_partkey AND l_suppkey = ps_suppkey")
        )
        .join(mirror.supplier, expr("ps_suppkey = s_suppkey"))
        .join(mirror.nation, expr("s_nationkey = n_nationkey"))
        .groupBy(col("n_name").alias("nation"))
        .agg(
            total("net").alias("net_revenue"),
            total("units * ps_supplycost").alias("supply_cost"),
        )
    )


MARGIN_BY_SUPPLIER_NATION_SQL = """
SELECT n_name AS nation,
       sum(l_extendedprice::DECIMAL(20,2) * (1 - l_discount))::DECIMAL(28,4) AS net_revenue,
       sum(l_quantity::DECIMAL(20,2) * ps_supplycost)::DECIMAL(28,4) AS supply_cost
FROM oltp_lineitem JOIN oltp_partsupp ON l_partkey = ps_partkey AND l_suppkey = ps_suppkey
JOIN oltp_supplier ON s_suppkey = l_suppkey JOIN nation ON n_nationkey = s_nationkey
GROUP BY ALL"""


def quarterly_revenue_by_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum net revenue per quarter, region and manufacturer using a star join."""
    star = Star.of(Mirror.read(spark, data_dir))
    return (
        star.fact.join(dim_date(spark), "date_sk")
        .join(star.dimensions.geography, "geography_sk")
        .join(star.dimensions.product, "product_sk")
        .groupBy("year_quarter", "region", "manufacturer")
        .agg(total("net_revenue").alias("net_revenue"))
    )


QUARTERLY_REVENUE_BY_MANUFACTURER_SQL = f"""
WITH {SALES}
SELECT order_year || '-Q' || quarter(o_orderdate) AS year_quarter, r_name AS region,
       p_mfgr AS manufacturer, sum(net)::DECIMAL(28,4) AS net_revenue
FROM sales JOIN oltp_product ON p_partkey = l_partkey WHERE {IN_CALENDAR} GROUP BY ALL"""


def orders_with_segment_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its customer's segment as of the order date, dropping unmatched orders."""
    mirror = Mirror.read(spark, data_dir)
    history = read_table(spark, data_dir, "customer_history")
    orders = mirror.orders.selectExpr(
        "o_orderkey", "o_custkey AS customer_key", "o_orderdate"
    )
    versions = dim_customer_history(mirror.customer, history)
    joined = join_valid_at(orders, versions, "customer_key", "o_orderdate")
    return joined.select(*orders.columns, "segment")


ORDERS_WITH_SEGMENT_AT_ORDER_TIME_SQL = f"""
SELECT o_orderkey, c_custkey AS customer_key, o_orderdate, {historic_segment()} AS segment
FROM (FROM oltp_orders JOIN oltp_customer ON c_custkey = o_custkey) s
WHERE year(o_orderdate) >= 1900"""


def _orders_per_customer_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "oltp_orders")
        .groupBy("o_custkey", trunc("o_orderdate", "month").alias("order_month"))
        .agg(count("*").alias("orders"))
    )


_CUSTOMER_MONTHS_CTE = """monthly AS (
    SELECT o_custkey, date_trunc('month', o_orderdate)::DATE AS order_month, count(*) AS orders
    FROM oltp_orders GROUP BY ALL
)"""


def orders_in_preceding_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders in the preceding twelve months for each customer and order month.

    A range window frame gives the same result as a left range join, without the self-join.
    """
    return _orders_per_customer_month(spark, data_dir).selectExpr(
        "*",
        "coalesce(sum(orders) OVER (PARTITION BY o_custkey ORDER BY order_month RANGE BETWEEN "
        "INTERVAL 12 MONTHS PRECEDING AND INTERVAL 1 MONTH PRECEDING), 0) AS orders_before",
    )


ORDERS_IN_PRECEDING_YEAR_SQL = f"""
WITH {_CUSTOMER_MONTHS_CTE}
SELECT m.*, coalesce(sum(e.orders), 0)::BIGINT AS orders_before
FROM monthly m LEFT JOIN monthly e ON e.o_custkey = m.o_custkey
     AND date_diff('month', e.order_month, m.order_month) BETWEEN 1 AND 12
GROUP BY ALL"""


def supplier_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines shipped per supplier for every month in the date dimension, zero-filling gaps."""
    months = sequence(lit(FIRST_DAY), lit(LAST_DAY), expr("INTERVAL 1 MONTH"))
    suppliers = read_table(spark, data_dir, "oltp_supplier")
    shipment_counts = (
        read_table(spark, data_dir, "oltp_lineitem")
        .groupBy(
            expr("l_suppkey AS s_suppkey"), trunc("l_shipdate", "month").alias("month")
        )
        .count()
        .filter("month IS NOT NULL")
        .groupBy("s_suppkey")
        .agg(
            map_from_entries(collect_list(struct("month", "count"))).alias("per_month")
        )
    )
    return (
        suppliers.join(shipment_counts, "s_suppkey", "left")
        .withColumn("month", explode(months))
        .selectExpr("s_suppkey", "month", "coalesce(per_month[month], 0) AS lines")
    )


SUPPLIER_MONTH_GRID_SQL = """
SELECT s_suppkey, month, count(l_suppkey) AS lines
FROM (SELECT s_suppkey,
             unnest(range(DATE '1992-01-01', DATE '1999-01-01', INTERVAL 1 MONTH))::DATE AS month
      FROM oltp_supplier)
LEFT JOIN oltp_lineitem ON l_suppkey = s_suppkey AND date_trunc('month', l_shipdate) = month
GROUP BY ALL"""


def customers_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with at least one order."""
    buyers = read_table(spark, data_dir, "oltp_orders").selectExpr(
        "o_custkey AS c_custkey"
    )
    customers = read_table(spark, data_dir, "oltp_customer").select(
        "c_custkey", "c_name"
    )
    return customers.join(buyers.distinct(), "c_custkey", "left_semi")


CUSTOMERS_WITH_ORDERS_SQL = """
SELECT c_custkey, c_name FROM oltp_customer
WHERE c_custkey IN (SELECT o_custkey FROM oltp_orders)"""


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with no matching line items."""
    lines = read_table(spark, data_dir, "oltp_lineitem").selectExpr(
        "l_orderkey AS o_orderkey"
    )
    orders = read_table(spark, data_dir, "oltp_orders").select(
        "o_orderkey", "o_orderdate"
    )
    return orders.join(lines.distinct(), "o_orderkey", "left_anti")


ORDERS_WITHOUT_LINES_SQL = """
SELECT o_orderkey, o_orderdate FROM oltp_orders
WHERE NOT EXISTS (FROM oltp_lineitem WHERE l_orderkey = o_orderkey)"""


def customers_never_reclassified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with no records in the segment history."""
    history_keys = read_table(spark, data_dir, "customer_history").select("c_custkey")
    customers = read_table(spark, data_dir, "oltp_customer").select(
        "c_custkey", "c_mktsegment"
    )
    return not_in(customers, "c_custkey", history_keys)


CUSTOMERS_NEVER_RECLASSIFIED_SQL = """
SELECT c_custkey, c_mktsegment FROM oltp_customer
WHERE c_custkey NOT IN (SELECT c_custkey FROM customer_history)"""


def revenue_by_segment_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum net revenue by the customer's segment at order time and their latest segment.

    Joins to the historical version on the surrogate key, then to the current version on the
    natural key.
    """
    star = Star.of(
        Mirror.read(spark, data_dir), read_table(spark, data_dir, "customer_history")
    )
    versions = star.dimensions.customer
    latest_segments = scd2_as_of(versions).selectExpr(
        "customer_key", "segment AS latest_segment"
    )
    return (
        star.fact.groupBy("customer_sk")
        .agg(total("net_revenue").alias("net_revenue"))
        .join(versions, "customer_sk")
        .join(latest_segments, "customer_key")
        .groupBy("segment", "latest_segment")
        .agg(total("net_revenue").alias("net_revenue"))
    )


REVENUE_BY_SEGMENT_MOVE_SQL = f"""
WITH {SALES}, {CUSTOMER_VERSIONS}
SELECT segment, latest_segment, sum(net)::DECIMAL(28,4) AS net_revenue
FROM (SELECT net, {historic_segment()} AS segment,
             (SELECT v.segment FROM versions v WHERE customer_key = s.c_custkey AND is_current)
                 AS latest_segment
      FROM sales s WHERE order_year >= 1900)
GROUP BY ALL"""
