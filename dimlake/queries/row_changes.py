"""Row-level updates, deletes and merges on the web sales table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dimlake.functions.dates import in_years
from dimlake.jobs import web_sales as jobs
from dimlake.lake import LakeTable
from dimlake.lake.maintenance import compact
from dimlake.operators.changes import latest_per_key, merge_into
from dimlake.plans import web_sales as plans
from dimlake.queries.common_sql import NIGHTLY_STATES, WEB_SALE_COLUMNS
from dimlake.sources.catalog import Namespace
from dimlake.sources.tables import read_table, table_path
from dimlake.workspace import make_unique_folder_path


def create_sales_table(spark: SparkSession, data_dir: str) -> LakeTable:
    """Create a versioned table with all web sales as version 1."""
    return jobs.load_sales(
        read_table(spark, data_dir, "web_sales"),
        make_unique_folder_path(spark, "web_sales"),
    )


def create_merged_sales_table(spark: SparkSession, data_dir: str) -> LakeTable:
    """Call ``create_sales_table``, then merge each nightly change batch as a new version."""
    table = create_sales_table(spark, data_dir)
    jobs.merge_nights(table, table_path(data_dir, "web_sales_changes"))
    return table


def lake_update_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update lines of more than 50 units to a single lot at the line total, in one commit."""
    table = create_sales_table(spark, data_dir)
    assignments = {"ws_quantity": "1", "ws_sales_price": "ws_sales_price * ws_quantity"}
    table.update(assignments, where="ws_quantity > 50")
    return table.read()


LAKE_UPDATE_ROWS_SQL = """
SELECT * REPLACE (if(w.ws_quantity > 50, 1, w.ws_quantity) AS ws_quantity,
                  w.ws_sales_price * if(w.ws_quantity > 50, w.ws_quantity, 1) AS ws_sales_price)
FROM web_sales w"""


def lake_delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete warehouse 9's 1999 sales. Data files are immutable, so version 1 still has them."""
    table = create_sales_table(spark, data_dir)
    table.delete(in_years(plans.SALE_TIME, 1999) & (col("ws_warehouse_sk") == 9))
    return table.read()


LAKE_DELETE_ROWS_SQL = """
SELECT * FROM web_sales WHERE (year(ws_sales_time) = 1999 AND ws_warehouse_sk = 9) IS NOT TRUE"""


def change_batch_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales correction batch with I/U/D operation flags and write it as a table."""
    batch = plans.correction_batch(read_table(spark, data_dir, "web_sales"))
    return jobs.store_change_batch(
        batch, make_unique_folder_path(spark, "change_batch")
    ).read()


CHANGE_BATCH_BUILD_SQL = """
SELECT * REPLACE (16 AS ws_warehouse_sk), 'U' AS operation
FROM web_sales w WHERE year(ws_sales_time) = 2000 AND w.ws_warehouse_sk = 10
UNION ALL SELECT *, 'I' FROM web_sales WHERE year(ws_sales_time) = 2001
UNION ALL SELECT *, 'D' FROM web_sales WHERE year(ws_sales_time) = 1999 AND ws_warehouse_sk = 9"""


def web_sales_merge_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pre-2001 sales, merge the correction batch, validate the result, and compact."""
    sales = read_table(spark, data_dir, "web_sales")
    base_dir = make_unique_folder_path(spark, "web_shop")
    table = jobs.load_sales(
        sales.filter("ws_sales_time < '2001-01-01'"), f"{base_dir}/web_sales"
    )
    batch = jobs.store_change_batch(
        plans.correction_batch(sales), f"{base_dir}/change_batch"
    )
    jobs.merge_change_batch(table, batch)
    compact(table)
    return table.read()


WEB_SALES_MERGE_LIFECYCLE_SQL = """
SELECT * REPLACE (if(year(ws_sales_time) = 2000 AND w.ws_warehouse_sk = 10, 16, w.ws_warehouse_sk)
                  AS ws_warehouse_sk)
FROM web_sales w
WHERE year(ws_sales_time) <= 2001
  AND (year(ws_sales_time) = 1999 AND w.ws_warehouse_sk = 9) IS NOT TRUE"""


def merge_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first nightly merge's row counts per year and warehouse without writing."""
    sales = read_table(spark, data_dir, "web_sales")
    changes = read_table(spark, data_dir, "web_sales_changes")
    first_batch = changes.filter(
        col("batch_date") == changes.agg(F.min("batch_date")).scalar()
    )
    source = latest_per_key(first_batch, plans.SALE_KEY, ["change_id"])
    return plans.merge_effect(
        sales, merge_into(sales, source, plans.SALE_KEY, plans.CDC_MERGE_CLAUSES)
    )


MERGE_DRY_RUN_SQL = f"""
WITH {NIGHTLY_STATES}
SELECT sale_year, ws_warehouse_sk, count(*) FILTER (version = 1) AS rows_before,
       count(*) FILTER (version = least(2, (FROM latest))) AS rows_after,
       rows_after - rows_before AS row_change
FROM live WHERE version <= 2 GROUP BY 1, 2"""


def nightly_change_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the nightly change batches in order and return each row with its last change ID."""
    sales = read_table(spark, data_dir, "web_sales")
    base_dir = make_unique_folder_path(spark, "web_shop")
    batches_path = jobs.partition_changes_by_night(
        read_table(spark, data_dir, "web_sales_changes"), f"{base_dir}/nights"
    )
    table = jobs.load_sales(sales, f"{base_dir}/web_sales", track_changes=True)
    jobs.merge_nights(table, batches_path)
    return table.read()


NIGHTLY_CHANGE_MERGE_SQL = f"""
WITH {NIGHTLY_STATES} SELECT {WEB_SALE_COLUMNS}, last_change_id FROM live WHERE is_latest"""


def merge_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate merge keys within each nightly change batch."""
    changes = read_table(spark, data_dir, "web_sales_changes")
    return plans.merge_conflicts(changes, read_table(spark, data_dir, "web_sales"))


MERGE_CONFLICT_REPORT_SQL = """
SELECT *, EXISTS (FROM web_sales w WHERE w.ws_order_number = c.ws_order_number
                                     AND w.ws_item_sk = c.ws_item_sk) AS in_target
FROM (SELECT batch_date, ws_order_number, ws_item_sk, count(*) AS source_rows,
             count(DISTINCT change_id) AS distinct_changes, max(change_id) AS last_change_id,
             last(operation ORDER BY change_id) AS last_operation
      FROM web_sales_changes GROUP BY ALL HAVING count(*) > 1) c"""


def merge_effect_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts per sale year and warehouse before and after all nightly merges."""
    table = create_merged_sales_table(spark, data_dir)
    return plans.merge_effect(table.read(1), table.read())


MERGE_EFFECT_CHECK_SQL = f"""
WITH {NIGHTLY_STATES}
SELECT sale_year, ws_warehouse_sk, count(*) FILTER (version = 1) AS rows_before,
       count(*) FILTER (is_latest) AS rows_after, rows_after - rows_before AS row_change
FROM live WHERE version = 1 OR is_latest GROUP BY 1, 2"""


def warehouse_orders_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders for four warehouses through a catalog view on the versioned table."""
    namespace = Namespace.scratch(spark, "shop")
    return jobs.publish_warehouse_view(
        create_sales_table(spark, data_dir), namespace, (5, 6, 10, 11)
    )


WAREHOUSE_ORDERS_VIEW_SQL = """
SELECT ws_warehouse_sk, count(DISTINCT ws_order_number) AS num_orders
FROM web_sales WHERE ws_warehouse_sk IN (5, 6, 10, 11) GROUP BY ALL"""
