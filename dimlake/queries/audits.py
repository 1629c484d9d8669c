"""Data quality and usage audits for the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimlake.jobs.statistics import collect_statistics, read_statistics
from dimlake.plans import audits, query_log
from dimlake.plans.mirror import Mirror, order_attributes
from dimlake.plans.star import Star, order_totals
from dimlake.queries.common_sql import SALES
from dimlake.sources.catalog import Namespace
from dimlake.sources.schemas import TABLES
from dimlake.sources.tables import read_table, table_path
from dimlake.workspace import materialize


def declared_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows for each of the mirror's unenforced foreign keys."""
    partsupp = read_table(spark, data_dir, "oltp_partsupp")
    history = read_table(spark, data_dir, "customer_history")
    mirror = Mirror.read(spark, data_dir)
    references = materialize(audits.line_references(mirror.lineitem), "line_references")
    return audits.key_audit(mirror, references, partsupp, history)


DECLARED_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, count(*) AS checked_rows,
               count(*) FILTER (orphan) AS orphan_rows,
               count(DISTINCT k) FILTER (orphan) AS orphan_keys, orphan_rows = 0 AS passed
        FROM (SELECT k, NOT EXISTS (FROM (SELECT {parent}) p(k) WHERE p.k = c.k) AS orphan
              FROM (SELECT {child}) c(k))"""
    for name, child, parent in (
        ("line_order", "l_orderkey FROM oltp_lineitem", "o_orderkey FROM oltp_orders"),
        ("line_product", "l_partkey FROM oltp_lineitem", "p_partkey FROM oltp_product"),
        (
            "line_supplier",
            "l_suppkey FROM oltp_lineitem",
            "s_suppkey FROM oltp_supplier",
        ),
        (
            "line_partsupp",
            "[l_partkey, l_suppkey] FROM oltp_lineitem",
            "[ps_partkey, ps_suppkey] FROM oltp_partsupp",
        ),
        (
            "order_customer",
            "o_custkey FROM oltp_orders",
            "c_custkey FROM oltp_customer",
        ),
        (
            "history_customer",
            "c_custkey FROM customer_history",
            "c_custkey FROM oltp_customer",
        ),
        (
            "customer_nation",
            "c_nationkey FROM oltp_customer",
            "n_nationkey FROM nation",
        ),
        (
            "supplier_nation",
            "s_nationkey FROM oltp_supplier",
            "n_nationkey FROM nation",
        ),
    )
)


def fact_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the grain of both sales fact tables, counting dropped and duplicate order lines."""
    mirror = Mirror.read(spark, data_dir)
    history = read_table(spark, data_dir, "customer_history")
    return audits.grain_check(
        mirror, {"type1": Star.of(mirror), "type2": Star.of(mirror, history)}
    )


FACT_GRAIN_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{model}' AS model, count(*) AS source_rows, count(*) FILTER (loss = 0) AS fact_rows,
               count(*) FILTER (loss = 1) AS no_order, count(*) FILTER (loss = 2) AS no_customer,
               count(*) FILTER (loss = 3) AS no_product, count(*) FILTER (loss = 4) AS no_supplier,
               count(*) FILTER (loss = 5) AS no_nation,
               count(*) FILTER (loss = 0 AND nth_copy = 2) AS repeated_keys,
               fact_rows = source_rows AND repeated_keys = 0 AS grain_ok
        FROM (SELECT row_number() OVER (PARTITION BY l_orderkey, l_linenumber) AS nth_copy,
                     CASE WHEN o_orderkey IS NULL THEN 1
                          WHEN c_custkey IS NULL OR {missing_version_predicate} THEN 2
                          WHEN l_partkey NOT IN (SELECT p_partkey FROM oltp_product) THEN 3
                          WHEN l_suppkey NOT IN (SELECT s_suppkey FROM oltp_supplier) THEN 4
                          WHEN c_nationkey NOT IN (SELECT n_nationkey FROM nation) THEN 5
                          ELSE 0 END AS loss
              FROM oltp_lineitem LEFT JOIN oltp_orders ON o_orderkey = l_orderkey
                                 LEFT JOIN oltp_customer ON c_custkey = o_custkey)"""
    for model, missing_version_predicate in (
        ("type1", "false"),
        ("type2", "year(o_orderdate) < 1900"),
    )
)


def scan_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rows scanned and joins: normalized vs. star, view vs. aggregate, full vs. pruned."""
    mirror = Mirror.read(spark, data_dir)
    web_sales = read_table(spark, data_dir, "web_sales")
    monthly_df = materialize(
        audits.count_sales_per_month(order_totals(mirror)), "sales_per_month"
    )
    return audits.scan_volume(mirror, monthly_df, web_sales, year=1997, web_year=2000)


SCAN_VOLUME_SQL = f"""
WITH {SALES}, sizes AS (
    SELECT (SELECT count(*) FROM oltp_customer) + (SELECT count(*) FROM nation) AS dimensions
)
SELECT 'normalized' AS access_path, dimensions + (SELECT count(*) FROM oltp_lineitem)
       + (SELECT count(*) FROM oltp_orders) + (SELECT count(*) FROM region) AS rows_touched,
       4 AS join_count FROM sizes
UNION ALL SELECT 'star', dimensions + 2557 + (SELECT count(*) FROM sales), 3 FROM sizes
UNION ALL SELECT 'view_1997',
                 dimensions + 365 + (SELECT count(*) FROM sales WHERE order_year = 1997), 3
          FROM sizes
UNION ALL SELECT 'aggregate_1997', count(DISTINCT (order_month, r_name, c_mktsegment)), 0
          FROM sales WHERE order_year = 1997
UNION ALL SELECT 'lake_full', count(*), 0 FROM web_sales
UNION ALL SELECT 'lake_pruned', count(*), 0 FROM web_sales WHERE year(ws_sales_time) = 2000"""


def analyze_table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect column statistics for orders and order lines, and read them from the catalog."""
    namespace = Namespace.scratch(spark, "mirror")
    tables = ("oltp_orders", "oltp_lineitem")
    for table in tables:
        namespace.register(table, TABLES[table].ddl, table_path(data_dir, table))
    collect_statistics(namespace, tables)
    return read_statistics(namespace, tables)


_DASHBOARD_QUERIES = """lowered AS (
    SELECT *, translate(querytxt, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
    FROM query_log WHERE userid > 1
), classed AS (
    SELECT *, (epoch_us(endtime) - epoch_us(starttime)) // 1000 AS duration_ms,
           CASE WHEN contains(t, 'mv_dashboard') THEN 'aggregate'
                WHEN contains(t, 'dim_customer') AND contains(t, 'dim_geography') THEN 'fact'
           END AS strategy
    FROM lowered WHERE NOT contains(t, 'explain') AND strategy IS NOT NULL
)"""


def query_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest dashboard queries in the log's last hour, with their access strategy."""
    log_df = read_table(spark, data_dir, "query_log")
    return query_log.latest_dashboard_queries(
        log_df, now=log_df.agg(F.max("starttime")).scalar()
    )


QUERY_LOG_REPORT_SQL = f"""
WITH {_DASHBOARD_QUERIES}
SELECT query_id, (row_number() OVER (ORDER BY starttime DESC, query_id DESC))::INT AS recency,
       strategy, starttime, duration_ms, left(querytxt, 80) AS snippet
FROM classed WHERE starttime > (SELECT max(starttime) FROM query_log) - INTERVAL 1 HOUR
QUALIFY recency <= 20"""


def query_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly median and tail dashboard latency for aggregate and fact table queries."""
    return query_log.hourly_latency(read_table(spark, data_dir, "query_log"))


HOURLY_DURATIONS_SQL = f"""
WITH {_DASHBOARD_QUERIES}
SELECT strategy, date_trunc('hour', starttime), list(duration_ms)
FROM classed WHERE endtime IS NOT NULL GROUP BY ALL"""


def order_json_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order's JSON attributes into typed columns and flag whether the JSON is valid."""
    return order_attributes(read_table(spark, data_dir, "oltp_orders"))
