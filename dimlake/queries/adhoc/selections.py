"""Row-level queries: projections, filters and subqueries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from dimlake.functions.dates import in_years
from dimlake.functions.money import percent_of
from dimlake.plans.activity import STANDARD_RULE
from dimlake.plans.star import NET_REVENUE
from dimlake.queries.common_sql import percent
from dimlake.sources.tables import read_table


def order_line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross and net revenue for each order line, tagged with the formula version."""
    return read_table(spark, data_dir, "oltp_lineitem").selectExpr(
        "l_orderkey AS order_number",
        "l_linenumber AS line_number",
        "l_extendedprice AS gross_revenue",
        f"{NET_REVENUE} AS net_revenue",
        "'v1' AS formula_version",
    )


ORDER_LINE_AMOUNTS_SQL = """
SELECT l_orderkey AS order_number, l_linenumber AS line_number, l_extendedprice AS gross_revenue,
       (l_extendedprice - l_extendedprice::DECIMAL(20,2) * l_discount)::DECIMAL(18,4)
           AS net_revenue,
       'v1' AS formula_version
FROM oltp_lineitem"""


def implausible_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines received before shipment, fully discounted, or negative without a return flag."""
    lines = read_table(spark, data_dir, "oltp_lineitem")
    is_negative_non_return = (lines.l_extendedprice < 0) & ~(lines.l_returnflag == "R")
    return lines.filter(
        (lines.l_receiptdate < lines.l_shipdate)
        | (lines.l_discount >= 1)
        | is_negative_non_return
    ).select(
        "l_orderkey", "l_linenumber", "l_extendedprice", "l_discount", "l_returnflag"
    )


IMPLAUSIBLE_LINES_SQL = """
SELECT l_orderkey, l_linenumber, l_extendedprice, l_discount, l_returnflag FROM oltp_lineitem
WHERE l_receiptdate < l_shipdate OR l_discount >= 1
   OR l_extendedprice < 0 AND l_returnflag != 'R'"""


def web_sales_of_year(
    spark: SparkSession, data_dir: str, year: int = 2000
) -> DataFrame:
    """Filter web sales to one calendar year using a half-open timestamp range."""
    return read_table(spark, data_dir, "web_sales").filter(
        in_years("ws_sales_time", year)
    )


WEB_SALES_OF_YEAR_SQL = "SELECT * FROM web_sales WHERE year(ws_sales_time) = 2000"


def segment_changes_in_period(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(1996, 1, 1),
    end_date: date = date(1998, 12, 31),
) -> DataFrame:
    """Return segment changes that took effect within an inclusive date range."""
    return read_table(spark, data_dir, "customer_history").filter(
        col("valid_from").between(start_date, end_date)
    )


SEGMENT_CHANGES_IN_PERIOD_SQL = """
SELECT * FROM customer_history WHERE year(valid_from) IN (1996, 1997, 1998)"""


def sales_of_warehouses(
    spark: SparkSession, data_dir: str, warehouse_keys: tuple[int, ...] = (5, 6, 10, 11)
) -> DataFrame:
    """Return web sales fulfilled by any of the given warehouses."""
    return read_table(spark, data_dir, "web_sales").filter(
        col("ws_warehouse_sk").isin(*warehouse_keys)
    )


SALES_OF_WAREHOUSES_SQL = (
    "SELECT * FROM web_sales WHERE ws_warehouse_sk IN (5, 6, 10, 11)"
)


def malformed_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose email address is malformed or outside the ``.example`` domain."""
    email = col("c_email_address")
    is_valid = email.like("_%@_%._%") & ~email.like("% %") & email.ilike("%.example")
    accounts = read_table(spark, data_dir, "web_customer")
    return accounts.filter(~is_valid).select("c_customer_sk", email)


MALFORMED_ADDRESSES_SQL = r"""
SELECT c_customer_sk, c_email_address FROM web_customer
WHERE NOT regexp_full_match(c_email_address, '[^ ]+@[^ ]+\.(?i:example)')"""


def contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with an email address, using the first non-null name as the greeting."""
    return (
        read_table(spark, data_dir, "web_customer")
        .filter(isnotnull("c_email_address"))
        .select(
            "c_customer_sk",
            "c_email_address",
            coalesce("c_first_name", "c_last_name", lit("customer")).alias("greeting"),
            isnull("c_last_name").alias("lacks_last_name"),
        )
    )


CONTACT_LIST_SQL = """
SELECT c_customer_sk, c_email_address, coalesce(c_first_name, c_last_name, 'customer') AS greeting,
       c_last_name IS NULL AS lacks_last_name
FROM web_customer WHERE c_email_address IS NOT NULL"""


def customer_credit_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify customers as blocked (balance too low to count as active), in debt or in credit."""
    balance = col("c_acctbal")
    standing = (
        when(balance <= STANDARD_RULE.balance_above, "blocked")
        .when(balance < 0, "in_debt")
        .otherwise("in_credit")
    )
    customers = read_table(spark, data_dir, "oltp_customer")
    return customers.select("c_custkey", balance, standing.alias("standing"))


CUSTOMER_CREDIT_STANDING_SQL = """
SELECT c_custkey, c_acctbal,
       if(c_acctbal >= 0, 'in_credit', if(c_acctbal > -5000, 'in_debt', 'blocked')) AS standing
FROM oltp_customer"""


def changes_without_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered web sales change records."""
    return read_table(spark, data_dir, "web_sales_changes").distinct()


CHANGES_WITHOUT_REDELIVERIES_SQL = (
    "SELECT DISTINCT ON (change_id) * FROM web_sales_changes"
)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, repeat and one-time customers by year of first order."""
    return spark.sql(
        """
        WITH buyers AS (
            SELECT o_custkey, year(min(o_orderdate)) AS first_year, count(*) AS orders
            FROM {orders} GROUP BY o_custkey
        ), cohorts AS (
            SELECT first_year, count(*) AS customers, count_if(orders > 1) AS repeat_customers
            FROM buyers GROUP BY first_year
        )
        SELECT *, customers - repeat_customers AS one_time_customers FROM cohorts
        """,
        orders=read_table(spark, data_dir, "oltp_orders"),
    )


CUSTOMER_COHORTS_SQL = """
SELECT first_year, count(*) AS customers, count(*) FILTER (n > 1) AS repeat_customers,
       count(*) FILTER (n = 1) AS one_time_customers
FROM (SELECT min(year(o_orderdate))::INT AS first_year, count(*) AS n
      FROM oltp_orders GROUP BY o_custkey)
GROUP BY ALL"""


def segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's customer count and percentage of all customers."""
    customers = read_table(spark, data_dir, "oltp_customer")
    total_customers = customers.agg(count("*")).scalar()
    return (
        customers.groupBy(col("c_mktsegment").alias("segment"))
        .agg(count("*").alias("customers"))
        .withColumn("share_pct", percent_of("customers", total_customers))
    )


SEGMENT_SHARES_SQL = f"""
SELECT c_mktsegment AS segment, count(*) AS customers,
       {percent("count(*)", "sum(count(*)) OVER ()", 2)} AS share_pct
FROM oltp_customer GROUP BY c_mktsegment"""
