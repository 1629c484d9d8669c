"""Maintain web sales in a versioned table and publish views on it."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from dimlake.errors import CheckFailed
from dimlake.lake import LakeTable
from dimlake.lake.maintenance import compact_if_due
from dimlake.lake.publishing import publish, unpublish
from dimlake.operators import checks
from dimlake.plans.web_sales import (
    BY_SALE_YEAR,
    CDC_MERGE_CLAUSES,
    SALE_KEY,
    merge_effect,
)
from dimlake.sources.catalog import Namespace
from dimlake.sources.schemas import WEB_SALES_CHANGES

logger = logging.getLogger(__name__)

SALES_TABLE = "web_sales"
WAREHOUSE_VIEW = "orders_by_warehouse"
NIGHT_PREFIX = "night "


def load_sales(sales: DataFrame, path: str, track_changes: bool = False) -> LakeTable:
    """Load sales as version 1 of a table partitioned by sale year, unless already loaded.

    With ``track_changes``, a ``last_change_id`` column records the last change applied to each row.
    """
    if track_changes:
        sales = sales.selectExpr("*", "bigint(NULL) AS last_change_id")
    return LakeTable.create_from(sales, path, BY_SALE_YEAR, {"sort_by": list(SALE_KEY)})


def partition_changes_by_night(changes: DataFrame, output_dir: str) -> str:
    """Write a backlog of changes partitioned by ``batch_date`` and return the output directory."""
    changes.write.partitionBy("batch_date").parquet(output_dir)
    return output_dir


def merge_nights(table: LakeTable, changes_dir: str) -> list[date]:
    """Merge pending nightly CDC batches in date order, committing one version per batch.

    Each batch is deduplicated by key, keeping the highest ``change_id``. A batch is recorded in the
    commit that applies it, so it is applied exactly once across restarts. The job fails if a batch
    arrives out of order or has grown since it was merged. Returns the merged batch dates.
    """
    changes = table.spark.read.schema(WEB_SALES_CHANGES.ddl).parquet(changes_dir)
    # Safe to collect: one row per batch date, regardless of the number of changes.
    received = dict(changes.groupBy("batch_date").count().collect())
    applied = {
        date.fromisoformat(batch[:10]): int(batch.split()[1])
        for batch in table.applied_batches(NIGHT_PREFIX)
    }
    if modified := sorted(
        day for day in applied if received.get(day, 0) > applied[day]
    ):
        raise CheckFailed(f"the file of {modified[0]} has grown since it was merged")
    pending = sorted(received.keys() - applied)
    if pending and applied and pending[0] < max(applied):
        raise CheckFailed(
            f"the file of {pending[0]} arrived after {max(applied)} was merged"
        )
    if pending:
        batch_ids = [f"{NIGHT_PREFIX}{day}: {received[day]} changes" for day in pending]
        cases = " ".join(
            f"WHEN DATE '{day}' THEN '{name}'" for day, name in zip(pending, batch_ids)
        )
        pending_df = changes.filter(col("batch_date") >= pending[0]).selectExpr(
            "* EXCEPT (change_id, batch_date)",
            "change_id AS last_change_id",
            f"CASE batch_date {cases} END AS night",
        )
        snapshot = table.merge_batches(
            pending_df,
            SALE_KEY,
            CDC_MERGE_CLAUSES,
            "night",
            batch_ids,
            newest_by="last_change_id",
        )
        logger.info(
            "merged %d nights, up to version %d", len(batch_ids), snapshot.version
        )
        compact_if_due(table)
    return pending


def store_change_batch(batch: DataFrame, path: str) -> LakeTable:
    """Write a CDC batch partitioned by sale year and log its row count per operation."""
    table = LakeTable.create_from(batch, path, BY_SALE_YEAR)
    counts = (
        table.read().select([count_if(col("operation") == op) for op in "IUD"]).first()
    )
    logger.info("change batch: %d inserts, %d updates, %d deletes", *counts)
    return table


def merge_change_batch(table: LakeTable, batch: LakeTable) -> DataFrame:
    """Merge a stored batch idempotently and return before/after row counts per year and warehouse.

    The net change in these counts must match the row count change recorded by the commit.
    """
    before = table.snapshot()
    after = table.merge(
        batch.read(), SALE_KEY, CDC_MERGE_CLAUSES, batch=f"{batch.path}@{batch.version}"
    )
    row_counts = merge_effect(table.read(before.version), table.read(after.version))
    checks.require(
        row_counts.selectExpr("coalesce(sum(row_change), 0) AS net_change"),
        "rows per year and warehouse after the merge",
        f"net_change = {after.total_rows - before.total_rows}",
    )
    return row_counts


def publish_warehouse_view(
    table: LakeTable, namespace: Namespace, warehouses: Sequence[int]
) -> DataFrame:
    """Publish the table and a view of distinct order counts for the given warehouses."""
    publish(table, namespace, SALES_TABLE)
    return namespace.create_view(
        WAREHOUSE_VIEW,
        f"""SELECT ws_warehouse_sk, count(DISTINCT ws_order_number) AS num_orders
            FROM {namespace.qualified(SALES_TABLE)}
            WHERE ws_warehouse_sk IN ({", ".join(str(int(code)) for code in warehouses)})
            GROUP BY ws_warehouse_sk""",
    )


def drop_warehouse_view(namespace: Namespace) -> None:
    """Drop the view and the published table if they exist, without deleting the data files."""
    unpublish(namespace, WAREHOUSE_VIEW)
    unpublish(namespace, SALES_TABLE)
