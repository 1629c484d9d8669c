"""Run the same revenue query on the OLTP mirror and both star schemas, and reconcile results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from dimlake.plans import anchor
from dimlake.plans.anchor import RevenueFilter
from dimlake.plans.mirror import Mirror
from dimlake.plans.star import Star
from dimlake.queries.common_sql import (
    SALES,
    format_brazilian_amount,
    historic_segment,
    percent,
)
from dimlake.sources.tables import read_table

_REGIONAL_REVENUE_COLUMNS = """r_name AS region, round(sum(net), 2)::DECIMAL(28,2) AS net_revenue,
    count(*) AS line_count, count(DISTINCT c_custkey) AS customer_count"""

_REGIONAL_REVENUE_CTES = f"""{SALES}, on_mirror AS (
    SELECT {_REGIONAL_REVENUE_COLUMNS}
    FROM (SELECT *, l_extendedprice::DECIMAL(20,2) * (1 - l_discount) AS net FROM oltp_lineitem),
         oltp_orders, oltp_customer, nation, region
    WHERE l_orderkey = o_orderkey AND o_custkey = c_custkey AND c_nationkey = n_nationkey
      AND n_regionkey = r_regionkey AND year(o_orderdate) = 1995 AND c_mktsegment = 'AUTOMOBILE'
    GROUP BY ALL
), on_star AS (
    SELECT {_REGIONAL_REVENUE_COLUMNS} FROM sales WHERE order_year = 1995 AND c_mktsegment = 'AUTOMOBILE'
    GROUP BY ALL
), on_history_star AS (
    SELECT {_REGIONAL_REVENUE_COLUMNS} FROM sales s WHERE order_year = 1995 AND {historic_segment()} = 'AUTOMOBILE'
    GROUP BY ALL
)"""


def _mirror_and_history_star(spark: SparkSession, data_dir: str) -> tuple[Mirror, Star]:
    mirror = Mirror.read(spark, data_dir)
    return mirror, Star.of(mirror, read_table(spark, data_dir, "customer_history"))


def anchor_oltp(
    spark: SparkSession, data_dir: str, year: int = 1995, segment: str = "AUTOMOBILE"
) -> DataFrame:
    """Return a segment's regional sales metrics from the mirror, by descending net revenue."""
    revenue_filter = RevenueFilter(year, segment)
    revenue_df = anchor.regional_revenue_from_mirror(
        Mirror.read(spark, data_dir), revenue_filter
    )
    return revenue_df.orderBy(desc("net_revenue"), "region")


ANCHOR_OLTP_SQL = f"WITH {_REGIONAL_REVENUE_CTES} SELECT * FROM on_mirror ORDER BY net_revenue DESC, region"


def _mirror_comparison_sql(cte_name: str) -> str:
    return f"""WITH {_REGIONAL_REVENUE_CTES}
        SELECT s.*, m.net_revenue AS mirror_revenue,
               (s.net_revenue - m.net_revenue)::DECIMAL(28,2) AS difference,
               {percent("s.net_revenue - m.net_revenue", "m.net_revenue", 4)} AS difference_pct
        FROM {cte_name} s JOIN on_mirror m USING (region)"""


def anchor_star(
    spark: SparkSession, data_dir: str, year: int = 1995, segment: str = "AUTOMOBILE"
) -> DataFrame:
    """Compare SCD type 1 star revenue with the mirror; they differ by lines dropped on load."""
    revenue_filter = RevenueFilter(year, segment)
    mirror = Mirror.read(spark, data_dir)
    return anchor.compare_with_mirror(mirror, Star.of(mirror), revenue_filter)


ANCHOR_STAR_SQL = _mirror_comparison_sql("on_star")


def anchor_scd2(
    spark: SparkSession, data_dir: str, year: int = 1995, segment: str = "AUTOMOBILE"
) -> DataFrame:
    """Compare SCD type 2 star revenue, by segment as of the order date, with the mirror."""
    revenue_filter = RevenueFilter(year, segment)
    mirror, scd2_star = _mirror_and_history_star(spark, data_dir)
    return anchor.compare_with_mirror(mirror, scd2_star, revenue_filter)


ANCHOR_SCD2_SQL = _mirror_comparison_sql("on_history_star")


def anchor_reconcile(
    spark: SparkSession, data_dir: str, year: int = 1995, segment: str = "AUTOMOBILE"
) -> DataFrame:
    """Build both star schemas from the mirror and reconcile regional revenue across all three."""
    revenue_filter = RevenueFilter(year, segment)
    mirror, scd2_star = _mirror_and_history_star(spark, data_dir)
    return anchor.reconcile(mirror, Star.of(mirror), scd2_star, revenue_filter)


ANCHOR_RECONCILE_SQL = f"""
WITH {_REGIONAL_REVENUE_CTES}
SELECT region, a.net_revenue AS n1_oltp, b.net_revenue AS n2_star, c.net_revenue AS n3_scd2,
       (n2_star - n1_oltp)::DECIMAL(28,2) AS star_diff,
       (n3_scd2 - n1_oltp)::DECIMAL(28,2) AS scd2_diff,
       {percent("scd2_diff", "n1_oltp", 4)} AS scd2_pct,
       if(star_diff != 0, 'review_load', if(scd2_diff = 0, 'all_equal', 'expected')) AS verdict
FROM on_mirror a JOIN on_star b USING (region) JOIN on_history_star c USING (region)"""


def anchor_summary(
    spark: SparkSession,
    data_dir: str,
    year: int = 1995,
    segment: str = "AUTOMOBILE",
    region: str = "AMERICA",
) -> DataFrame:
    """Build a five-line executive summary of a region's revenue by current vs. as-of segment."""
    revenue_filter = RevenueFilter(year, segment)
    mirror, scd2_star = _mirror_and_history_star(spark, data_dir)
    return anchor.executive_summary(mirror, scd2_star, revenue_filter, region)


ANCHOR_SUMMARY_SQL = f"""
WITH {_REGIONAL_REVENUE_CTES}, figures AS (
    SELECT (SELECT net_revenue FROM on_mirror WHERE region = 'AMERICA') AS a,
           (SELECT net_revenue FROM on_history_star WHERE region = 'AMERICA') AS b
), amounts(line_no, wording, amount, unit) AS (
    SELECT 2, 'By the segment that customers have today', a, '' FROM figures
    UNION ALL SELECT 3, 'By the segment that they had when they ordered', b, '' FROM figures
    UNION ALL SELECT 4, 'The second differs from the first by', {percent("b - a", "a", 2)}, '%'
              FROM figures
)
SELECT line_no, {format_brazilian_amount("amount")} AS amount_text,
       wording || ': ' || coalesce(amount_text || unit, 'not available') AS line_text
FROM amounts
UNION ALL SELECT 1, NULL, 'Net revenue of segment AUTOMOBILE in AMERICA, 1995'
UNION ALL SELECT 5, NULL, 'Recommendation: report past years by the segment at order time, '
                          || 'because that figure does not move when customers are reclassified.'"""
