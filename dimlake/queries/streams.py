"""Streaming jobs that run until all available source files have been processed."""

from pyspark.sql import DataFrame, SparkSession

from dimlake.jobs.customer_changes import init_customer_history
from dimlake.jobs.web_sales import load_sales
from dimlake.lake.aggregates import StoredAggregate
from dimlake.plans.mirror import Mirror
from dimlake.plans.revenue import DASHBOARD
from dimlake.queries.common_sql import (
    CUSTOMER_VERSIONS,
    DASHBOARD_COLUMNS,
    IN_CALENDAR,
    SALES,
    WEB_SALE_COLUMNS,
    parsed_lines,
)
from dimlake.sources.schemas import ORDERS
from dimlake.sources.tables import read_table, stream_table
from dimlake.streaming import upkeep
from dimlake.streaming.ingest import ingest_lines
from dimlake.workspace import make_unique_folder_path


def stream_ingest_files(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Ingest order files into a typed table as they land, processing each line exactly once."""
    lines = stream_table(spark, data_dir, "landing_lines", files_per_batch)
    orders = lines.filter("dataset = 'orders'").drop("dataset")
    return ingest_lines(orders, ORDERS, make_unique_folder_path(spark, "orders")).rows


STREAM_INGEST_FILES_SQL = f"""
SELECT * EXCLUDE (dataset, fault) FROM {parsed_lines("orders")} WHERE fault IS NULL"""


def stream_apply_changes(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Apply a CDC stream to the web sales table, handling out-of-order changes."""
    sales = read_table(spark, data_dir, "web_sales")
    base_dir = make_unique_folder_path(spark, "web_shop")
    table = load_sales(sales, f"{base_dir}/web_sales", track_changes=True)
    changes = stream_table(spark, data_dir, "web_sales_changes", files_per_batch)
    upkeep.apply_sale_changes(changes, table, f"{base_dir}/inbox")
    return table.read()


STREAM_APPLY_CHANGES_SQL = f"""
WITH deciding AS (
    SELECT * FROM web_sales_changes WHERE operation IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (PARTITION BY ws_order_number, ws_item_sk ORDER BY change_id DESC) = 1
)
SELECT {WEB_SALE_COLUMNS}, change_id AS last_change_id FROM deciding WHERE operation != 'D'
UNION ALL SELECT *, NULL FROM web_sales ANTI JOIN deciding USING (ws_order_number, ws_item_sk)"""


def stream_refresh_dashboard(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Incrementally refresh the materialized dashboard aggregate as order lines arrive."""
    base_dir = make_unique_folder_path(spark, "star")
    dashboard = StoredAggregate(spark, f"{base_dir}/{DASHBOARD.name}", DASHBOARD)
    lines = stream_table(spark, data_dir, "oltp_lineitem", files_per_batch)
    upkeep.refresh_aggregate_incrementally(
        lines, Mirror.read(spark, data_dir), dashboard, f"{base_dir}/inbox"
    )
    return dashboard.read()


STREAM_REFRESH_DASHBOARD_SQL = f"""
WITH {SALES} SELECT {DASHBOARD_COLUMNS} FROM sales WHERE {IN_CALENDAR} GROUP BY ALL"""


def stream_scd2_maintain(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Maintain the SCD type 2 customer dimension from a stream with late and duplicate changes."""
    base_dir = make_unique_folder_path(spark, "history_star")
    customers = read_table(spark, data_dir, "oltp_customer")
    dimension = init_customer_history(customers, f"{base_dir}/dim_customer")
    history = stream_table(spark, data_dir, "customer_history", files_per_batch)
    upkeep.maintain_customer_history(history, dimension, f"{base_dir}/inbox")
    return dimension.read().select(
        "customer_key", "segment", "valid_from", "valid_to", "is_current"
    )


STREAM_SCD2_MAINTAIN_SQL = f"""
WITH {CUSTOMER_VERSIONS}
SELECT customer_key, segment, valid_from, valid_to, is_current FROM versions"""
