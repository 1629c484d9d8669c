"""Streaming jobs that incrementally update web sales, the customer dimension and the dashboard.

These jobs keep their state in tables and use no watermark, so late-arriving rows are never dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from dimlake.jobs.customer_changes import merge_segment_changes
from dimlake.lake import LakeTable
from dimlake.lake.aggregates import StoredAggregate
from dimlake.lake.maintenance import compact_if_due
from dimlake.operators.changes import (
    DELETE,
    INSERT,
    UPDATE,
    MergeClause,
    latest_per_key,
)
from dimlake.parallel import parallel_map
from dimlake.plans.mirror import Mirror
from dimlake.plans.star import LINE_PRICING_COLUMNS, order_totals
from dimlake.plans.web_sales import SALE_KEY
from dimlake.streaming.inbox import AVAILABLE_NOW, TriggerConfig, apply_batches

_IS_VALID_OPERATION = "coalesce(operation IN ('I', 'U', 'D'), false)"
_IS_NEWER = "coalesce(source.last_change_id > target.last_change_id, true)"
_CDC_MERGE_CLAUSES = (
    MergeClause(DELETE, f"{_IS_NEWER} AND source.operation = 'D'"),
    MergeClause(UPDATE, _IS_NEWER),
    MergeClause(INSERT, "source.operation != 'D'"),
)


def apply_sale_changes(
    changes_df: DataFrame,
    sales: LakeTable,
    folder: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Merge each CDC micro-batch into ``sales`` as one version, keeping the latest change per key.

    Changes are ordered by ``change_id``, so the table needs a ``last_change_id`` column. Deleted
    rows lose that value, so deletes are also recorded in a tombstone table to stop an older change
    from reinserting the row. Changes whose operation is not I, U or D are written to the table
    ``<folder>/quarantine``, which is returned.
    """
    spark = sales.spark
    tombstone_schema = changes_df.select(*SALE_KEY, "change_id").schema
    tombstones = LakeTable.create(spark, f"{sales.path}/deleted_keys", tombstone_schema)
    quarantine = LakeTable.create(spark, f"{folder}/quarantine", changes_df.schema)

    def merge_batch(batch_df: DataFrame, batch_name: str) -> None:
        valid_df = batch_df.filter(_IS_VALID_OPERATION)
        source_df = _get_latest_changes(
            valid_df, tombstones.read_matching(valid_df.select(SALE_KEY))
        )
        deletes_by_key = valid_df.filter("operation = 'D'").groupBy(SALE_KEY)
        appends = {
            tombstones: deletes_by_key.agg(F.max("change_id").alias("change_id")),
            quarantine: batch_df.filter(f"NOT {_IS_VALID_OPERATION}"),
        }
        parallel_map(
            spark, lambda table: table.append(appends[table], batch=batch_name), appends
        )
        sales.merge(
            source_df, SALE_KEY, _CDC_MERGE_CLAUSES, unique_keys=True, batch=batch_name
        )
        for table in (tombstones, quarantine, sales):
            compact_if_due(table)

    apply_batches(
        changes_df, folder, merge_batch, sales.snapshot().last_number, trigger
    )
    return quarantine.read()


def _get_latest_changes(changes_df: DataFrame, tombstones_df: DataFrame) -> DataFrame:
    deletes_df = tombstones_df.withColumn("operation", lit("D"))
    candidates_df = changes_df.unionByName(deletes_df, allowMissingColumns=True)
    latest_df = latest_per_key(candidates_df, SALE_KEY, ["change_id"])
    return latest_df.withColumnRenamed("change_id", "last_change_id")


def maintain_customer_history(
    history_df: DataFrame,
    dimension: LakeTable,
    folder: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Merge each micro-batch of segment changes into an SCD Type 2 customer dimension table."""

    def merge_batch(batch_df: DataFrame, batch_name: str) -> None:
        merge_segment_changes(dimension, batch_df, batch_name)
        compact_if_due(dimension)

    apply_batches(
        history_df, folder, merge_batch, dimension.snapshot().last_number, trigger
    )


def refresh_aggregate_incrementally(
    lines_df: DataFrame,
    mirror: Mirror,
    aggregate: StoredAggregate,
    folder: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Join each micro-batch of order lines to the mirror and apply it to a materialized aggregate.

    The mirror's other tables are static: files added to them are not picked up until the next run.
    """

    def aggregate_batch(batch_df: DataFrame, batch_name: str) -> None:
        sales_df = order_totals(mirror.for_batch(batch_df))
        if (applied_versions := aggregate.reflected_versions()) is None:
            aggregate.rebuild(sales_df, {"batches": 1}, batch_name)
        else:
            versions = {"batches": applied_versions.get("batches", 0) + 1}
            aggregate.apply(sales_df.withColumn("sign", lit(1)), versions, batch_name)

    pricing_df = lines_df.select(LINE_PRICING_COLUMNS)
    received_df = apply_batches(
        pricing_df, folder, aggregate_batch, aggregate.last_number, trigger
    )
    if aggregate.reflected_versions() is None:
        aggregate.rebuild(order_totals(mirror.for_batch(received_df)), {"batches": 0})
