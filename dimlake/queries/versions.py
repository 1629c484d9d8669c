"""Time travel, history and schema evolution of versioned tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_substr

from dimlake.lake import LakeTable, inspection, maintenance
from dimlake.operators.checks import require_count
from dimlake.plans.web_sales import SALE_KEY
from dimlake.queries.common_sql import NIGHTLY_STATES, WEB_SALE_COLUMNS
from dimlake.queries.row_changes import create_merged_sales_table
from dimlake.sources.schemas import WEB_CUSTOMER
from dimlake.sources.tables import read_table, union_all
from dimlake.workspace import make_unique_folder_path

logger = logging.getLogger(__name__)


def customer_lake_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customers, update and delete one row, evolve the schema, and read all three versions."""
    customers = read_table(spark, data_dir, "web_customer")
    table = LakeTable.create(
        spark, make_unique_folder_path(spark, "web_customer"), WEB_CUSTOMER.ddl
    )
    load_commit = table.append(customers)
    require_count("loaded customers", table.read().count(), customers.count())
    logger.debug(
        "preview: %s", table.read().select("c_customer_sk", "c_customer_id").take(10)
    )

    assignments = {
        "c_last_name": lit("John"),
        "c_email_address": lit("john@post.example"),
    }
    update_commit = table.update(assignments, where="c_customer_sk = 15")
    delete_commit = table.delete("c_customer_sk = 15")
    table.rename_column("c_email_address", "email")
    table.add_column("c_birth_date", "int")

    return union_all(
        table.read(commit.version, current_schema=True).selectExpr(
            f"{commit.version} AS version", "*"
        )
        for commit in (load_commit, update_commit, delete_commit)
    )


CUSTOMER_LAKE_LIFECYCLE_SQL = """
SELECT version, c_customer_sk, c_customer_id, c_first_name,
       if(version = 2 AND c_customer_sk = 15, 'John', c_last_name) AS c_last_name,
       if(version = 2 AND c_customer_sk = 15, 'john@post.example', c_email_address) AS email,
       NULL::INT AS c_birth_date
FROM (SELECT *, unnest([1, 2, 3]) AS version FROM web_customer)
WHERE version < 3 OR c_customer_sk != 15"""


def drop_column_readd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and re-add the email column; the old values remain visible only in version 1."""
    customers = read_table(spark, data_dir, "web_customer")
    table = LakeTable.create_from(
        customers, make_unique_folder_path(spark, "web_customer")
    )
    table.drop_column("c_email_address")
    table.add_column("c_email_address", "string")
    table.update({"c_email_address": lit("unknown")}, where="c_last_name IS NULL")
    v1_emails = table.read(1).selectExpr(
        "c_customer_sk", "c_email_address AS first_version_email"
    )
    return table.read().join(v1_emails, "c_customer_sk")


DROP_COLUMN_READD_SQL = """
SELECT * REPLACE (if(c_last_name IS NULL, 'unknown', NULL) AS c_email_address),
       c.c_email_address AS first_version_email
FROM web_customer c"""


def read_version_as_of(
    spark: SparkSession, data_dir: str, version: int = 3
) -> DataFrame:
    """Read the sales table as of ``version``, capped at the latest version."""
    table = create_merged_sales_table(spark, data_dir)
    return table.read(min(version, table.version))


READ_VERSION_AS_OF_SQL = f"""
WITH {NIGHTLY_STATES} SELECT {WEB_SALE_COLUMNS} FROM live WHERE version = least(3, (FROM latest))"""


def table_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales table's history after the initial load, nightly merges and a compaction."""
    table = create_merged_sales_table(spark, data_dir)
    maintenance.compact(table)
    return (
        inspection.table_history(LakeTable(spark, table.path))
        .withColumn(
            "batch", regexp_substr("batch", lit(r"\d{4}-\d\d-\d\d")).cast("date")
        )
        .withColumnRenamed("batch", "batch_date")
        .drop("is_readable")
    )


def diff_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new values of sales changed between the initial load and the last merge."""
    columns = {
        "quantity": "ws_quantity",
        "price": "ws_sales_price",
        "warehouse": "ws_warehouse_sk",
        "time": "ws_sales_time",
    }
    return inspection.diff_versions(
        create_merged_sales_table(spark, data_dir), SALE_KEY, since=1
    ).selectExpr(
        *SALE_KEY,
        "change_type",
        *[
            f"{side}.{c} AS {side}_{name}"
            for name, c in columns.items()
            for side in ("old", "new")
        ],
    )


DIFF_VERSIONS_SQL = f"""
WITH {NIGHTLY_STATES}
SELECT ws_order_number, ws_item_sk,
       CASE WHEN a.version IS NULL THEN 'inserted' WHEN b.version IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_type,
       a.ws_quantity AS old_quantity, b.ws_quantity AS new_quantity,
       a.ws_sales_price AS old_price, b.ws_sales_price AS new_price,
       a.ws_warehouse_sk AS old_warehouse, b.ws_warehouse_sk AS new_warehouse,
       a.ws_sales_time AS old_time, b.ws_sales_time AS new_time
FROM (FROM live WHERE version = 1) a
FULL JOIN (FROM live WHERE is_latest) b USING (ws_order_number, ws_item_sk)
WHERE change_type != 'updated' OR (old_quantity, old_price, old_warehouse, old_time)
      IS DISTINCT FROM (new_quantity, new_price, new_warehouse, new_time)"""


def expire_versions(
    spark: SparkSession, data_dir: str, keep_last: int = 2
) -> DataFrame:
    """Expire all but the last ``keep_last`` versions; list each version with totals if readable."""
    table = create_merged_sales_table(spark, data_dir)
    maintenance.expire_versions(table, keep_last)
    totals = union_all(
        table.read(snapshot.version).selectExpr(
            f"{snapshot.version} AS version",
            "count(*) AS row_count",
            "coalesce(sum(ws_quantity), 0) AS quantity_total",
        )
        for snapshot in table.log.retained()
    )
    versions = inspection.table_history(table).select("version", "is_readable")
    return versions.join(totals, "version", "left")


EXPIRE_VERSIONS_SQL = f"""
WITH {NIGHTLY_STATES}
SELECT version, is_readable, if(is_readable, count(ws_item_sk), NULL) AS row_count,
       if(is_readable, coalesce(sum(ws_quantity), 0), NULL)::BIGINT AS quantity_total
FROM (SELECT version, version >= (FROM latest) - 1 AS is_readable
      FROM (SELECT 1 AS version UNION ALL SELECT version FROM nights))
LEFT JOIN live USING (version)
GROUP BY version, is_readable"""
