"""Build, refresh and check the freshness of materialized revenue aggregates."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dimlake.jobs.aggregates import MirrorSalesSource, aggregate_status, refresh_all
from dimlake.jobs.customer_changes import overwrite_segments
from dimlake.jobs.versioned_star import VersionedStar
from dimlake.lake import LakeTable
from dimlake.lake.aggregates import FULL, StoredAggregate
from dimlake.plans import revenue
from dimlake.plans.dimensions import dim_customer
from dimlake.plans.mirror import Mirror
from dimlake.plans.revenue import DASHBOARD, DASHBOARD_KEYS, MONTHLY_REVENUE_V2
from dimlake.plans.star import order_totals
from dimlake.queries.common_sql import DASHBOARD_COLUMNS, IN_CALENDAR, SALES
from dimlake.sources.catalog import Namespace
from dimlake.sources.tables import read_table, union_all
from dimlake.workspace import make_unique_folder_path


def dashboard_aggregate_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the dashboard aggregate, recording its source versions."""
    definition = replace(DASHBOARD, refresh_mode=FULL)
    aggregate = StoredAggregate(
        spark, make_unique_folder_path(spark, definition.name), definition
    )
    aggregate.refresh(MirrorSalesSource(spark, data_dir))
    return aggregate.read()


DASHBOARD_AGGREGATE_BUILD_SQL = f"""
WITH {SALES} SELECT {DASHBOARD_COLUMNS} FROM sales WHERE {IN_CALENDAR} GROUP BY ALL"""


def mv_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return net revenue after commission by month, region and segment."""
    definition = replace(MONTHLY_REVENUE_V2, refresh_mode=FULL)
    aggregate = StoredAggregate(
        spark, make_unique_folder_path(spark, definition.name), definition
    )
    aggregate.refresh(MirrorSalesSource(spark, data_dir))
    return aggregate.read()


MV_MONTHLY_REVENUE_SQL = f"""
WITH {SALES}
SELECT order_year, order_month, r_name AS region, c_mktsegment AS segment,
       sum(net_v2)::DECIMAL(34,8) AS revenue_v2, count(*) AS line_count
FROM sales WHERE {IN_CALENDAR} GROUP BY ALL"""


def mv_refresh_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the aggregate after SCD type 1 segment updates reclassify past sales."""
    star_dir = make_unique_folder_path(spark, "star")
    customer_df = dim_customer(read_table(spark, data_dir, "oltp_customer"))
    customer_table = LakeTable.create_from(customer_df, f"{star_dir}/dim_customer")
    sales_source = MirrorSalesSource(spark, data_dir, customer_table)
    view = StoredAggregate(
        spark, f"{star_dir}/dashboard", replace(DASHBOARD, refresh_mode=FULL)
    )
    view.refresh(sales_source)
    before_df = view.read().selectExpr(
        *DASHBOARD_KEYS, "line_count AS previous_line_count"
    )

    overwrite_segments(customer_table, read_table(spark, data_dir, "customer_history"))
    view.refresh(sales_source)
    after_df = view.read().drop("taxed_revenue", "quantity")
    return after_df.join(before_df, list(DASHBOARD_KEYS), "left").fillna(
        {"previous_line_count": 0}
    )


MV_REFRESH_FULL_SQL = f"""
WITH {SALES}, newest AS (
    SELECT c_custkey, last(mktsegment_new ORDER BY valid_from, change_id) AS newest_segment
    FROM customer_history GROUP BY ALL
), earlier AS (
    SELECT {DASHBOARD_COLUMNS} FROM sales GROUP BY ALL
), refreshed AS (
    SELECT {DASHBOARD_COLUMNS}
    FROM (SELECT s.* REPLACE (coalesce(newest_segment, c_mktsegment) AS c_mktsegment)
          FROM sales s LEFT JOIN newest USING (c_custkey))
    WHERE {IN_CALENDAR} GROUP BY ALL
)
SELECT r.* EXCLUDE (taxed_revenue, quantity), coalesce(e.line_count, 0) AS previous_line_count
FROM refreshed r LEFT JOIN earlier e USING (order_year, order_month, region, segment)"""


def mv_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of two aggregates after the build, a fact append and a refresh of one."""
    initial_batch, late_batch = Mirror.read(spark, data_dir).split_by_arrival(
        date(1998, 1, 1)
    )
    star_dir = make_unique_folder_path(spark, "star")
    star = VersionedStar.load(initial_batch, star_dir)
    monthly, dashboard = (
        StoredAggregate(spark, f"{star_dir}/{definition.name}", definition)
        for definition in (MONTHLY_REVENUE_V2, DASHBOARD)
    )

    def get_status(stage: str) -> DataFrame:
        return aggregate_status([monthly, dashboard], star).select(
            lit(stage).alias("stage"), "*"
        )

    refresh_all([monthly, dashboard], star)
    status_after_build = get_status("built")
    star.fact.append(star.sales_of(late_batch))
    status_after_append = get_status("appended")
    dashboard.refresh(star)
    return union_all([status_after_build, status_after_append, get_status("refreshed")])


MV_STATUS_SQL = f"""
WITH {SALES}, counted AS (
    SELECT *, if(year(loaded_on) < 1998, 1, 2) AS added_in FROM sales WHERE {IN_CALENDAR}
)
SELECT *, source_version != reflected_version AS is_stale, true AS auto_refresh,
       'incremental' AS refresh_mode,
       (SELECT count(DISTINCT (order_year, order_month, r_name, c_mktsegment)) FROM counted
        WHERE added_in <= reflected_version) AS group_count,
       (SELECT count(*) FROM counted WHERE added_in <= reflected_version) AS covered_lines
FROM (VALUES ('built', 'mv_monthly_revenue', 1, 1), ('built', 'mv_dashboard', 1, 1),
             ('appended', 'mv_monthly_revenue', 2, 1), ('appended', 'mv_dashboard', 2, 1),
             ('refreshed', 'mv_monthly_revenue', 2, 1), ('refreshed', 'mv_dashboard', 2, 2))
     stages(stage, mv_name, source_version, reflected_version)"""


def approx_customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per region and month, then roll them up to estimate distinct customers."""
    sketches = revenue.customer_sketches(order_totals(Mirror.read(spark, data_dir)))
    stored_sketches = Namespace.scratch(spark, "star").save(
        "customer_sketches", sketches
    )
    return revenue.customers_per_period(stored_sketches)
