"""Apply segment changes to stored customer dimensions and the fact rows that reference them."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, year

from dimlake.functions.money import total
from dimlake.lake import LakeTable
from dimlake.operators.changes import INSERT, UPDATE, MergeClause
from dimlake.operators.joins import join_valid_at
from dimlake.operators.sampling import reclassify_sample
from dimlake.operators.scd import get_latest_attributes, scd2_rebuild_versions
from dimlake.plans.dimensions import (
    CUSTOMER_SCD_CONFIG,
    SEGMENTS,
    dim_customer_history,
    segment_changes,
)
from dimlake.sources.export import read_export, write_delimited
from dimlake.sources.schemas import TABLES
from dimlake.sources.tables import create_local_df
from dimlake.workspace import materialize


def overwrite_segments(dimension: LakeTable, history: DataFrame) -> None:
    """Apply each customer's latest segment in one commit (SCD type 1), keeping other attributes."""
    latest_segments = get_latest_attributes(
        segment_changes(history), CUSTOMER_SCD_CONFIG
    )
    update_clause = MergeClause(UPDATE, "NOT source.segment <=> target.segment")
    dimension.merge(
        latest_segments, ["customer_key"], [update_clause], unique_keys=True
    )


def init_customer_history(customer: DataFrame, path: str) -> LakeTable:
    """Create the SCD type 2 customer dimension with no change history, if it does not exist."""
    empty_history = create_local_df(
        customer.sparkSession, [], TABLES["customer_history"].ddl
    )
    versions = dim_customer_history(customer, empty_history)
    return LakeTable.create_from(
        versions, path, properties={"sort_by": ["customer_key"]}
    )


def merge_segment_changes(
    dimension: LakeTable, history: DataFrame, batch: str | None = None
) -> None:
    """Merge changes, including late-arriving ones, into the SCD type 2 dimension in one commit."""
    changes = segment_changes(history)
    affected_versions = dimension.read_matching(changes.select("customer_key"))
    rebuilt_versions = scd2_rebuild_versions(
        affected_versions, changes, CUSTOMER_SCD_CONFIG
    )
    clauses = [MergeClause(UPDATE), MergeClause(INSERT)]
    dimension.merge(
        rebuilt_versions, ["customer_sk"], clauses, unique_keys=True, batch=batch
    )


def restate_sales(fact: LakeTable, dimension: LakeTable, since: int) -> DataFrame:
    """Update the surrogate keys of sales loaded against version ``since`` of an SCD2 dimension.

    Only sales that reference changed customer versions are checked, and only those that now match
    a different version are rewritten. The update is a single commit and is idempotent. Returns the
    line count and revenue that changed segment, per customer and year.
    """
    until = dimension.version
    batch = f"customer versions {since} to {until}"
    base_version = next(
        (s.version - 1 for s in fact.log.history() if s.batch == batch), fact.version
    )
    dimension_changes = dimension.changes(since, until)
    old_versions = dimension_changes.filter("sign < 0").selectExpr(
        "customer_sk", "customer_key", "segment AS old_segment"
    )
    new_versions = dimension_changes.filter("sign > 0").selectExpr(
        "customer_key",
        "customer_sk AS new_sk",
        "segment AS new_segment",
        "valid_from",
        "valid_to",
    )
    # Pre-aggregate to one row per customer and day to limit skew in the join.
    daily_sales = (
        fact.read(base_version)
        .groupBy("customer_sk", "order_date")
        .agg(count("*").alias("line_count"), total("net_revenue").alias("net_revenue"))
        .join(old_versions, "customer_sk")
    )
    restated = materialize(
        join_valid_at(daily_sales, new_versions, "customer_key", "order_date").filter(
            "new_sk != customer_sk OR NOT new_segment <=> old_segment"
        ),
        "restatement",
    )
    update_sk = MergeClause(UPDATE, assignments={"customer_sk": "source.new_sk"})
    rekeyed = restated.filter("new_sk != customer_sk").select(
        "customer_sk", "order_date", "new_sk"
    )
    fact.merge(
        rekeyed,
        ["customer_sk", "order_date"],
        [update_sk],
        unique_keys=True,
        batch=batch,
    )
    return (
        restated.filter("NOT new_segment <=> old_segment")
        .groupBy(
            "customer_key",
            year("order_date").alias("order_year"),
            "old_segment",
            "new_segment",
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            total("net_revenue").alias("net_revenue"),
        )
    )


def reclassify_customers(
    customer: DataFrame,
    output_dir: str,
    fraction: float = 0.05,
    seed: int = 42,
    first_day: date = date(1996, 1, 1),
    last_day: date = date(1998, 12, 31),
) -> DataFrame:
    """Assign a deterministic sample of customers to other segments to test the impact on reports.

    Writes the changes to ``<output_dir>/customer_history`` and all customers with their updated
    segments to ``<output_dir>/customer``, both as delimited text. Returns the changes as read back
    from the export.
    """
    changes = reclassify_sample(
        customer,
        "c_custkey",
        "c_mktsegment",
        SEGMENTS,
        fraction=fraction,
        first_day=first_day,
        last_day=last_day,
        seed=seed,
    ).toDF("c_custkey", "mktsegment_old", "mktsegment_new", "valid_from")
    write_delimited(changes, f"{output_dir}/customer_history", mode="overwrite")
    exported = read_export(
        customer.sparkSession, f"{output_dir}/customer_history", changes.schema
    )

    updated = customer.join(exported, "c_custkey", "left").withColumn(
        "c_mktsegment", coalesce("mktsegment_new", "c_mktsegment")
    )
    write_delimited(
        updated.select(customer.columns), f"{output_dir}/customer", mode="overwrite"
    )
    return exported
