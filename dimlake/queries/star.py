"""Full and incremental loads of the sales star schema's dimension and fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from dimlake.jobs import star_load
from dimlake.jobs.arrivals import arrival_report, load_arrivals
from dimlake.plans.mirror import Mirror
from dimlake.plans.star import FACT_COLUMNS
from dimlake.queries.common_sql import SALES, VERSION_KEY, historic_segment
from dimlake.sources.catalog import Namespace
from dimlake.sources.tables import read_table, union_all
from dimlake.workspace import make_unique_folder_path


def dim_date_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and validate the date dimension, and count the orders on each date."""
    calendar = star_load.load_calendar(Namespace.scratch(spark, "star"))
    daily_counts = (
        read_table(spark, data_dir, "oltp_orders").groupBy("o_orderdate").count()
    )
    return calendar.join(
        daily_counts, expr("full_date = o_orderdate"), "left"
    ).selectExpr(*calendar.columns, "coalesce(count, 0) AS order_count")


DIM_DATE_BUILD_SQL = """
SELECT strftime(d, '%Y%m%d')::INT AS date_sk, d::DATE AS full_date, year(d)::SMALLINT AS year,
       quarter(d)::SMALLINT AS quarter, month(d)::SMALLINT AS month, monthname(d) AS month_name,
       day(d)::SMALLINT AS day, dayofweek(d)::SMALLINT AS day_of_week, dayname(d) AS day_name,
       isodow(d) >= 6 AS is_weekend, week(d)::SMALLINT AS week_of_year,
       year(d) || '-Q' || quarter(d) AS year_quarter,
       (SELECT count(*) FROM oltp_orders WHERE o_orderdate = d::DATE) AS order_count
FROM generate_series(DATE '1992-01-01', DATE '1998-12-31', INTERVAL 1 DAY) days(d)"""


def star_dimensions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four dimension tables and union their members under a common schema."""
    dimensions = star_load.load_dimensions(
        Mirror.read(spark, data_dir), Namespace.scratch(spark, "star")
    )
    member_dfs = [
        dimensions.customer.selectExpr(
            "'customer'", "customer_sk", "name", "segment", "balance", "nation_key"
        ),
        dimensions.product.selectExpr(
            "'product'", "product_sk", "name", "brand", "retail_price", "NULL"
        ),
        dimensions.supplier.selectExpr(
            "'supplier'", "supplier_sk", "name", "NULL", "balance", "nation_key"
        ),
        dimensions.geography.selectExpr(
            "'geography'", "geography_sk", "nation", "region", "NULL", "nation_key"
        ),
    ]
    columns = (
        "dimension",
        "member_sk",
        "member_name",
        "member_group",
        "amount",
        "nation_key",
    )
    return union_all(df.toDF(*columns) for df in member_dfs)


STAR_DIMENSIONS_LOAD_SQL = """
SELECT 'customer' AS dimension, c_custkey AS member_sk, c_name AS member_name,
       c_mktsegment AS member_group, c_acctbal AS amount, c_nationkey AS nation_key
FROM oltp_customer
UNION ALL SELECT 'product', p_partkey, p_name, p_brand, p_retailprice, NULL FROM oltp_product
UNION ALL SELECT 'supplier', s_suppkey, s_name, NULL, s_acctbal, s_nationkey FROM oltp_supplier
UNION ALL SELECT 'geography', n_nationkey, n_name, r_name, NULL, n_nationkey
          FROM nation JOIN region ON r_regionkey = n_regionkey"""


def star_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and return its fact table: one row per sale, with keys and measures."""
    star = star_load.load_star(
        Mirror.read(spark, data_dir), Namespace.scratch(spark, "star")
    )
    return star.fact.select(FACT_COLUMNS).drop("order_date")


STAR_FACT_LOAD_SQL = f"""
WITH {SALES}
SELECT date_sk, c_custkey AS customer_sk, l_partkey AS product_sk, l_suppkey AS supplier_sk,
       c_nationkey AS geography_sk, l_orderkey AS order_number, l_linenumber AS line_number,
       l_quantity AS quantity, l_extendedprice AS extended_price, l_discount AS discount,
       l_tax AS tax, l_extendedprice::DECIMAL(18,4) AS gross_revenue,
       net::DECIMAL(18,4) AS net_revenue, taxed::DECIMAL(18,4) AS taxed_revenue,
       l_returnflag AS return_flag, l_linestatus AS line_status, l_shipdate AS ship_date,
       l_receiptdate AS receipt_date
FROM sales"""


def history_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema with SCD type 2 customers and join each sale to its customer version."""
    mirror = Mirror.read(spark, data_dir)
    history = read_table(spark, data_dir, "customer_history")
    star = star_load.load_history_star(
        mirror, history, Namespace.scratch(spark, "history_star")
    )
    return star.fact.join(star.dimensions.customer, "customer_sk").select(
        "order_number",
        "line_number",
        "date_sk",
        "customer_key",
        "version_no",
        "customer_sk",
        "segment",
        "geography_sk",
        "net_revenue",
    )


HISTORY_STAR_LOAD_SQL = f"""
WITH {SALES}, versioned AS (
    SELECT *, c_custkey AS customer_key, {historic_segment()} AS segment,
           (SELECT 1 + count(DISTINCT valid_from) FROM customer_history h
            WHERE h.c_custkey = s.c_custkey AND valid_from > DATE '1900-01-01'
              AND valid_from <= o_orderdate)::INT AS version_no
    FROM sales s WHERE order_year >= 1900
)
SELECT l_orderkey AS order_number, l_linenumber AS line_number, date_sk, customer_key, version_no,
       {VERSION_KEY} AS customer_sk, segment, c_nationkey AS geography_sk,
       net::DECIMAL(18,4) AS net_revenue
FROM versioned"""


def fact_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table by arrival year and report what each batch added per order month."""
    return arrival_report(
        load_arrivals(
            Mirror.read(spark, data_dir), make_unique_folder_path(spark, "fact")
        )
    )


FACT_INCREMENTAL_LOAD_SQL = f"""
WITH {SALES}, added AS (
    SELECT year(loaded_on)::INT AS load_year, date_trunc('month', o_orderdate)::DATE AS month,
           count(*) AS added_lines, sum(net)::DECIMAL(28,4) AS added_revenue
    FROM sales GROUP BY ALL
)
SELECT a.load_year, a.month AS order_month, a.added_lines, a.added_revenue,
       sum(b.added_lines)::BIGINT AS total_lines,
       sum(b.added_revenue)::DECIMAL(28,4) AS total_revenue
FROM added a JOIN added b ON b.month = a.month AND b.load_year <= a.load_year
GROUP BY ALL"""
