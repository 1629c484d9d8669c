"""Roll out a new net revenue formula alongside the old one and measure its impact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from dimlake.jobs.metric_rollout import backfill_commission, publish_revenue_views
from dimlake.jobs.star_load import FACT
from dimlake.lake import LakeTable
from dimlake.plans import metrics
from dimlake.plans.dimensions import dim_supplier
from dimlake.plans.mirror import Mirror
from dimlake.plans.star import fact_sales
from dimlake.queries.common_sql import IN_CALENDAR, SALES, percent
from dimlake.sources.catalog import Namespace
from dimlake.sources.tables import read_table, union_all
from dimlake.workspace import make_unique_folder_path


def supplier_commission_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add and backfill the supplier dimension's commission, and count suppliers per rate."""
    supplier_df = dim_supplier(read_table(spark, data_dir, "oltp_supplier"))
    suppliers = LakeTable.create_from(
        supplier_df, make_unique_folder_path(spark, "dim_supplier")
    )
    backfill_commission(suppliers)
    return (
        suppliers.read().groupBy("commission").agg(count("*").alias("supplier_count"))
    )


SUPPLIER_COMMISSION_BACKFILL_SQL = """
SELECT ((s_suppkey % 10 + 3) * 0.01)::DECIMAL(5,4) AS commission, count(*) AS supplier_count
FROM oltp_supplier GROUP BY ALL"""


def metric_version_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one view per formula version over the fact table and return their union."""
    mirror = Mirror.read(spark, data_dir)
    namespace = Namespace.scratch(spark, "star")
    namespace.save(FACT, fact_sales(mirror))
    suppliers = LakeTable.create_from(
        dim_supplier(mirror.supplier), namespace.path("dim_supplier")
    )
    backfill_commission(suppliers)
    return union_all(publish_revenue_views(namespace, suppliers).values())


METRIC_VERSION_ROLLOUT_SQL = f"""
WITH {SALES}
SELECT unnest(['v1', 'v2']) AS formula_version, date_sk, c_custkey AS customer_sk,
       l_partkey AS product_sk, l_suppkey AS supplier_sk, c_nationkey AS geography_sk,
       l_orderkey AS order_number, l_linenumber AS line_number, l_quantity AS quantity,
       unnest([net::DECIMAL(24,8), net_v2]) AS net_revenue
FROM sales"""


def metric_total_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total net revenue under the old and new formulas, and the difference."""
    return metrics.total_impact(
        metrics.order_totals_with_v2(Mirror.read(spark, data_dir))
    )


METRIC_TOTAL_IMPACT_SQL = f"""
WITH {SALES}
SELECT unnest(['v1', 'v2', 'difference']) AS series,
       round(unnest([v1, v2, v2 - v1]), 2)::DECIMAL(28,2) AS amount
FROM (SELECT sum(net)::DECIMAL(34,8) AS v1, sum(net_v2)::DECIMAL(34,8) AS v2 FROM sales)"""


def metric_yearly_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly drop in net revenue under the new formula, as an amount and percentage."""
    return metrics.yearly_impact(
        metrics.order_totals_with_v2(Mirror.read(spark, data_dir))
    )


METRIC_YEARLY_IMPACT_SQL = f"""
WITH {SALES}
SELECT order_year, round(v1, 2)::DECIMAL(28,2) AS revenue_v1,
       round(v2, 2)::DECIMAL(28,2) AS revenue_v2, round(v1 - v2, 2)::DECIMAL(28,2) AS gap,
       {percent("v1 - v2", "v1", 2)} AS gap_pct
FROM (SELECT order_year, sum(net)::DECIMAL(34,8) AS v1, sum(net_v2)::DECIMAL(34,8) AS v2
      FROM sales WHERE {IN_CALENDAR} GROUP BY ALL)"""
