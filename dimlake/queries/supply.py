"""Order fulfilment, stock cover, and inferred product and supplier dimension members."""

from pyspark.sql import DataFrame, SparkSession

from dimlake.jobs.arrivals import load_fulfilment_snapshot
from dimlake.plans import audits, supply
from dimlake.plans.dimensions import LAST_DAY
from dimlake.plans.mirror import Mirror
from dimlake.plans.star import Star
from dimlake.queries.common_sql import SALES
from dimlake.sources.tables import read_table
from dimlake.workspace import make_unique_folder_path


def order_fulfilment_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build an accumulating snapshot of each order's milestones and lead times."""
    orders = load_fulfilment_snapshot(
        Mirror.read(spark, data_dir), make_unique_folder_path(spark, "fulfilment")
    )
    return supply.with_lead_times(orders.read())


ORDER_FULFILMENT_SNAPSHOT_SQL = """
SELECT o_orderkey AS order_number, o_custkey AS customer_key, o_orderdate AS order_date,
       min(l_shipdate) AS first_ship_date, max(l_shipdate) AS last_ship_date,
       max(l_receiptdate) AS last_receipt_date, max(loaded_on) AS last_loaded_on,
       count(*) AS line_count, count(*) FILTER (l_receiptdate > l_commitdate) AS late_lines,
       count(*) FILTER (l_returnflag = 'R') AS returned_lines,
       sum(l_extendedprice::DECIMAL(20,2) * (1 - l_discount))::DECIMAL(28,4) AS net_revenue,
       (first_ship_date - o_orderdate)::INT AS days_to_ship,
       (last_receipt_date - o_orderdate)::INT AS days_to_receive
FROM oltp_orders JOIN oltp_lineitem ON l_orderkey = o_orderkey
GROUP BY 1, 2, 3"""


def stock_cover(
    spark: SparkSession, data_dir: str, year: int = LAST_DAY.year
) -> DataFrame:
    """Return stock on hand, units sold in ``year`` and days of cover for each brand."""
    inventory = read_table(spark, data_dir, "oltp_partsupp")
    return supply.stock_cover(Star.of(Mirror.read(spark, data_dir)), inventory, year)


STOCK_COVER_SQL = f"""
WITH {SALES}, stock AS (
    SELECT p_mfgr, p_brand, sum(ps_availqty) AS units,
           sum(ps_supplycost::DECIMAL(20,2) * ps_availqty) AS worth
    FROM oltp_partsupp JOIN oltp_product ON p_partkey = ps_partkey GROUP BY ALL
), sold AS (
    SELECT p_mfgr, p_brand, sum(l_quantity) AS quantity
    FROM sales JOIN oltp_product ON p_partkey = l_partkey WHERE order_year = 1998 GROUP BY ALL
)
SELECT p_mfgr AS manufacturer, p_brand AS brand, coalesce(units, 0)::BIGINT AS stock_units,
       coalesce(worth, 0)::DECIMAL(28,2) AS stock_value,
       coalesce(quantity, 0)::DECIMAL(28,2) AS sold_units,
       if(sold_units > 0, 365 * stock_units::DOUBLE / sold_units::DOUBLE, NULL) AS days_of_cover
FROM stock FULL JOIN sold USING (p_mfgr, p_brand)"""


def inferred_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product and supplier keys found only in order lines, with the revenue for each."""
    return audits.missing_members(Mirror.read(spark, data_dir))


INFERRED_MEMBERS_SQL = " UNION ALL ".join(
    f"""SELECT '{dimension}' AS dimension, {foreign_key} AS member_key, count(*) AS line_count,
               sum(l_extendedprice::DECIMAL(20,2) * (1 - l_discount))::DECIMAL(28,4) AS net_revenue,
               min(loaded_on) AS first_seen
        FROM oltp_lineitem WHERE {foreign_key} NOT IN (SELECT {primary_key} FROM oltp_{dimension})
        GROUP BY ALL"""
    for dimension, foreign_key, primary_key in (
        ("product", "l_partkey", "p_partkey"),
        ("supplier", "l_suppkey", "s_suppkey"),
    )
)
