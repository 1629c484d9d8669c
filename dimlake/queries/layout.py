"""Physical layouts of the sales fact table and their effect on query performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, year

from dimlake.functions.money import total
from dimlake.jobs import layout
from dimlake.jobs.star_load import FACT, load_star
from dimlake.operators import distribution
from dimlake.plans.mirror import Mirror
from dimlake.plans.star import Star, fact_sales
from dimlake.queries.common_sql import SALES
from dimlake.sources.catalog import Namespace
from dimlake.sources.tables import union_all


def fact_recluster_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recluster the fact table by date, promote it and roll back, returning totals per stage."""
    namespace = Namespace.scratch(spark, "star")

    def get_totals(stage: str) -> DataFrame:
        # A DataFrame stays bound to the files the table name resolved to when it was created.
        keys = (
            lit(stage).alias("stage"),
            year("order_date").alias("order_year"),
            "geography_sk",
        )
        measures = count("*").alias("line_count"), total("net_revenue").alias(
            "net_revenue"
        )
        return namespace.read(FACT).groupBy(*keys).agg(*measures)

    namespace.save(
        FACT, fact_sales(Mirror.read(spark, data_dir)), layout.CUSTOMER_JOIN_LAYOUT
    )
    original_totals = get_totals("original")
    layout.promote_table(
        namespace, FACT, layout.rebuild(namespace, FACT, layout.DASHBOARD_LAYOUT)
    )
    rebuilt_totals = get_totals("rebuilt")
    layout.roll_back(namespace, FACT)
    return union_all([original_totals, rebuilt_totals, get_totals("rolled_back")])


FACT_RECLUSTER_SWAP_SQL = f"""
WITH {SALES}
SELECT unnest(['original', 'rebuilt', 'rolled_back']) AS stage, *
FROM (SELECT order_year, c_nationkey AS geography_sk, count(*) AS line_count,
             sum(net)::DECIMAL(28,4) AS net_revenue
      FROM sales GROUP BY ALL)"""


def recluster_interleaved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-order the fact table by date and customer, and return count and min/max stats per zone."""
    namespace = Namespace.scratch(spark, "star")
    namespace.save(FACT, fact_sales(Mirror.read(spark, data_dir)))
    rebuilt_table = layout.rebuild_interleaved(
        namespace, FACT, ["order_date", "customer_sk"]
    )
    return (
        namespace.read(rebuilt_table)
        .groupBy("zone")
        .agg(
            count("*").alias("line_count"),
            F.min("order_date").alias("min_date"),
            F.max("order_date").alias("max_date"),
            F.min("customer_sk").alias("min_customer"),
            F.max("customer_sk").alias("max_customer"),
        )
    )


RECLUSTER_INTERLEAVED_SQL = f"""
WITH {SALES}, banded AS (
    SELECT o_orderdate, c_custkey,
           16 * (o_orderdate - min(o_orderdate) OVER ())
               // (max(o_orderdate) OVER () - min(o_orderdate) OVER () + 1) AS d,
           16 * (c_custkey::HUGEINT - min(c_custkey) OVER ())
               // (max(c_custkey::HUGEINT) OVER () - min(c_custkey) OVER () + 1) AS c
    FROM sales
)
SELECT ((d & 8) * 16 + (c & 8) * 8 + (d & 4) * 8 + (c & 4) * 4
        + (d & 2) * 4 + (c & 2) * 2 + (d & 1) * 2 + (c & 1))::INT AS zone,
       count(*) AS line_count, min(o_orderdate) AS min_date, max(o_orderdate) AS max_date,
       min(c_custkey) AS min_customer, max(c_custkey) AS max_customer
FROM banded GROUP BY ALL"""


def colocated_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the fact and customer tables on the join key, and summarize sales per customer."""
    mirror = Mirror.read(spark, data_dir)
    namespace = Namespace.scratch(spark, "star")
    layout.store_colocated(
        Star.of(mirror),
        namespace,
        max_fact_rows=mirror.lineitem.count(),
        max_customer_rows=layout.count_lines_per_customer(mirror),
    )
    return layout.colocated_statements(namespace)


COLOCATED_CUSTOMER_REVENUE_SQL = f"""
WITH {SALES}
SELECT c_custkey AS customer_sk, c_name AS name, c_mktsegment AS segment,
       count(DISTINCT l_orderkey) AS order_count, count(*) AS line_count,
       sum(net)::DECIMAL(28,4) AS net_revenue, min(o_orderdate) AS first_order,
       max(o_orderdate) AS last_order
FROM sales GROUP BY ALL"""


def distribution_skew(
    spark: SparkSession, data_dir: str, num_slices: int = 4
) -> DataFrame:
    """Measure fact table skew with customer, product, order or date as the distribution key."""
    distribution_keys = {
        "customer": "customer_sk",
        "product": "product_sk",
        "order": "order_number",
        "date": "date_sk",
    }
    fact_df = fact_sales(Mirror.read(spark, data_dir))
    return distribution.distribution_skew(fact_df, distribution_keys, num_slices)


DISTRIBUTION_SKEW_SQL = f"""
WITH {SALES}, placed AS (
    SELECT unnest(['customer', 'product', 'order', 'date']) AS distribution_key,
           unnest([c_custkey, l_partkey, l_orderkey, date_sk]) & 3 AS slice, true AS is_sale
    FROM sales
), counted AS (
    SELECT distribution_key, slice::INT AS slice, count(is_sale) AS row_count
    FROM (SELECT unnest(['customer', 'product', 'order', 'date']) AS distribution_key, slice
          FROM range(4) slices(slice))
    LEFT JOIN placed USING (distribution_key, slice) GROUP BY ALL
)
SELECT *, max(row_count) OVER same / nullif(min(row_count) OVER same, 0) AS skew_ratio,
       2 * max(row_count) OVER same > 3 * min(row_count) OVER same AS is_skewed
FROM counted WINDOW same AS (PARTITION BY distribution_key)"""


def layout_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure median dashboard latency on the original fact, reclustered fact and aggregate."""
    namespace = Namespace.scratch(spark, "star")
    load_star(Mirror.read(spark, data_dir), namespace, layout.CUSTOMER_JOIN_LAYOUT)
    return layout.benchmark_dashboard(namespace)
