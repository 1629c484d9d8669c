"""Customer activity queries: the status dimension, the monthly snapshot and related reports."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from dimlake.functions.dates import in_years, month_index_range
from dimlake.jobs.customer_activity import (
    backfill_monthly_snapshot,
    load_status_dimension,
)
from dimlake.jobs.lapse_model import score_customers
from dimlake.plans import activity
from dimlake.plans.activity import FIRST_STATUS_YEAR, LAST_STATUS_YEAR
from dimlake.plans.dimensions import dim_customer
from dimlake.plans.mirror import Mirror
from dimlake.plans.star import order_totals, sale_lines
from dimlake.queries.common_sql import SALES
from dimlake.sources.catalog import Namespace
from dimlake.workspace import materialize

STATUS_MONTHS = month_index_range(FIRST_STATUS_YEAR, LAST_STATUS_YEAR)

# Join the full customer-month grid to sales from the preceding twelve months.
_ACTIVITY_STATUS_CTES = f"""{SALES}, grid AS (
    SELECT *, c_custkey IN (SELECT c_custkey FROM sales) AS is_buyer,
           unnest(generate_series(DATE '1993-01-01', DATE '1998-12-01', INTERVAL 1 MONTH))::DATE
               AS first_day
    FROM oltp_customer
), judged AS (
    SELECT g.c_custkey, first_day, is_buyer, count(DISTINCT l_orderkey) AS orders_12m,
           coalesce(sum(net), 0) AS revenue_12m,
           orders_12m > 0 AND g.c_acctbal > -5000 AS is_active
    FROM grid g LEFT JOIN sales s ON s.c_custkey = g.c_custkey
         AND date_diff('month', o_orderdate, first_day) BETWEEN 1 AND 12
    GROUP BY g.c_custkey, g.c_acctbal, first_day, is_buyer
)"""


def _build_monthly_snapshot(
    mirror: Mirror, months: range, orders: DataFrame | None = None
) -> DataFrame:
    orders = order_totals(mirror) if orders is None else orders
    runs = activity.activity_runs(orders, dim_customer(mirror.customer), months)
    return activity.monthly_snapshot(runs, months)


def customer_status_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each customer's active and inactive intervals into an SCD Type 2 dimension."""
    return load_status_dimension(
        Mirror.read(spark, data_dir), Namespace.scratch(spark, "star")
    )


CUSTOMER_STATUS_DIMENSION_SQL = f"""
WITH {_ACTIVITY_STATUS_CTES}, islands AS (
    SELECT *, row_number() OVER (PARTITION BY c_custkey ORDER BY first_day)
              - row_number() OVER (PARTITION BY c_custkey, is_active ORDER BY first_day) AS island
    FROM judged
), runs AS (
    SELECT c_custkey, is_active, island, min(first_day) AS valid_from, max(first_day) AS last_month,
           max(first_day) = DATE '1998-12-01' AS is_current
    FROM islands GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY c_custkey, valid_from) AS status_sk, c_custkey AS customer_key,
       c_name AS name, c_mktsegment AS segment, c_acctbal AS balance, c_nationkey AS nation_key,
       is_active, valid_from, if(is_current, DATE '9999-12-31', last_day(last_month)) AS valid_to,
       is_current
FROM runs JOIN oltp_customer USING (c_custkey)"""


def customer_monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the monthly snapshot of all buyers one year at a time, and read it back."""
    return backfill_monthly_snapshot(
        Mirror.read(spark, data_dir), Namespace.scratch(spark, "star")
    )


CUSTOMER_MONTHLY_BACKFILL_SQL = f"""
WITH {_ACTIVITY_STATUS_CTES}
SELECT strftime(first_day, '%Y%m%d')::INT AS date_sk, c_custkey AS customer_sk, is_active,
       orders_12m::INT AS orders_12m, round(revenue_12m, 2)::DECIMAL(18,2) AS revenue_12m
FROM judged WHERE is_buyer"""


def active_on_date(
    spark: SparkSession, data_dir: str, day: date = date(1996, 6, 1)
) -> DataFrame:
    """Count customers active on ``day`` in both the status dimension and the monthly snapshot."""
    mirror = Mirror.read(spark, data_dir)
    months = month_index_range(day.year, day.year)
    order_revenue = order_totals(mirror).select(
        "customer_key", "order_date", "net_revenue"
    )
    orders = materialize(order_revenue, "order_totals")
    status = activity.status_intervals(orders, dim_customer(mirror.customer), months)
    return activity.active_on_date(
        status, _build_monthly_snapshot(mirror, months, orders), day
    )


ACTIVE_ON_DATE_SQL = f"WITH {_ACTIVITY_STATUS_CTES} " + " UNION ALL ".join(
    f"""SELECT '{model}' AS model, DATE '1996-06-01' AS status_date,
               count(*) FILTER (is_active) AS active_customers,
               count(*) FILTER (NOT is_active) AS inactive_customers
        FROM judged WHERE first_day = DATE '1996-06-01' AND {predicate}"""
    for model, predicate in (
        ("status_dimension", "true"),
        ("monthly_snapshot", "is_buyer"),
    )
)


def active_by_month(
    spark: SparkSession, data_dir: str, first_year: int = 1996, last_year: int = 1998
) -> DataFrame:
    """Count active customers per month from ``first_year`` through ``last_year``."""
    months = month_index_range(first_year, last_year)
    return activity.active_by_month(
        _build_monthly_snapshot(Mirror.read(spark, data_dir), months)
    )


ACTIVE_BY_MONTH_SQL = f"""
WITH {_ACTIVITY_STATUS_CTES}
SELECT strftime(first_day, '%Y-%m') AS year_month, count(*) FILTER (is_active) AS active_customers
FROM judged WHERE is_buyer AND year(first_day) >= 1996 GROUP BY ALL"""


def active_shipped_by_month(
    spark: SparkSession, data_dir: str, year: int = 1997, segment: str = "AUTOMOBILE"
) -> DataFrame:
    """Count customers in ``segment`` who had goods shipped while active, per ship month."""
    mirror = Mirror.read(spark, data_dir)
    mirror = replace(
        mirror, customer=mirror.customer.filter(col("c_mktsegment") == segment)
    )
    date_filter = in_years("order_date", year - 1, year) | in_years("ship_date", year)
    month_columns = [
        trunc(name, "month").alias(name) for name in ("order_date", "ship_date")
    ]
    sales = (
        sale_lines(mirror)
        .filter(date_filter)
        .select("customer_key", *month_columns)
        .distinct()
    )
    sales = materialize(sales, "sale_months")
    customers = dim_customer(mirror.customer)
    status = activity.status_intervals(sales, customers, month_index_range(year, year))
    return activity.active_shipped_by_month(sales, status, year)


ACTIVE_SHIPPED_BY_MONTH_SQL = f"""
WITH {_ACTIVITY_STATUS_CTES}
SELECT first_day AS ship_month, count(DISTINCT s.c_custkey) AS active_customers
FROM sales s JOIN judged j ON j.c_custkey = s.c_custkey
     AND first_day = date_trunc('month', l_shipdate)
WHERE is_active AND year(l_shipdate) = 1997 AND c_mktsegment = 'AUTOMOBILE' GROUP BY ALL"""


def long_term_active(
    spark: SparkSession, data_dir: str, min_months: int = 24
) -> DataFrame:
    """Count customers who were active in at least ``min_months`` months."""
    mirror = Mirror.read(spark, data_dir)
    customers = dim_customer(mirror.customer)
    runs = activity.activity_runs(order_totals(mirror), customers, STATUS_MONTHS)
    return activity.long_term_active(runs, min_months)


LONG_TERM_ACTIVE_SQL = f"""
WITH {_ACTIVITY_STATUS_CTES}
SELECT count(*) FILTER (months >= 24) AS long_term_customers
FROM (SELECT c_custkey, count(*) FILTER (is_active) AS months FROM judged GROUP BY ALL)"""


def customer_lapse_model(
    spark: SparkSession, data_dir: str, year: int = LAST_STATUS_YEAR
) -> DataFrame:
    """Predict churn probability (no purchases in ``year``) for customers active that January."""
    return score_customers(
        Mirror.read(spark, data_dir), Namespace.scratch(spark, "star"), year
    )
