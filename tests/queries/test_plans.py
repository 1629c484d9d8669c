"""Tests that query plans scale to large tables and skewed keys."""

import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import desc, expr

from dimlake import queries
from dimlake.operators.analytics import top_n_per_group
from dimlake.plans import activity, audits
from dimlake.plans.dimensions import Dimensions
from dimlake.plans.mirror import Mirror
from dimlake.plans.star import Star, fact_sales
from dimlake.sources.layout import Layout
from dimlake.sources.tables import read_table
from dimlake.workspace import materialize
from tests.support.results import (
    get_executed_plan,
    list_parquet_files,
    collect_sorted_rows,
    get_shuffle_exchanges,
)

REPORTS = [
    "anchor_reconcile",
    "anchor_summary",
    "executive_dashboard",
    "revenue_drill_down",
    "top_products_per_region",
    "segment_attribution_drift",
    "active_on_date",
    "active_shipped_by_month",
    "fact_grain_check",
    "declared_key_audit",
    "distribution_skew",
    "query_log_report",
    "order_json_attributes",
    "merge_dry_run",
    "customers_never_reclassified",
    "supplier_month_grid",
]

# Lower the thresholds so that Spark treats the test tables as large.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.mark.parametrize("name", REPORTS)
def test_reports_broadcast_only_geography_and_avoid_python_udfs(
    spark, datasets, settings, name
):
    settings(LARGE_TABLE_CONF)
    plan = (
        queries.discover_queries()[name](spark, datasets["small"])
        ._jdf.queryExecution()
        .executedPlan()
    )
    broadcast_keys = re.findall(r"BroadcastHashJoin \[(\w+)", plan.toString())
    assert set(broadcast_keys) <= {"nation_key", "geography_sk"}
    assert not re.search("NestedLoop|Cartesian|Python|Pandas", plan.toString())


def test_anchor_query_pushes_down_filters_and_prunes_columns(spark, datasets, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(
        queries.discover_queries()["anchor_oltp"](spark, datasets["small"])
    )
    assert "LessThan(o_orderdate,1996-01-01)" in plan
    assert "EqualTo(c_mktsegment,AUTOMOBILE)" in plan
    lineitem_columns = (
        "l_orderkey:bigint,l_extendedprice:decimal(15,2),l_discount:decimal(15,2)"
    )
    assert f"struct<{lineitem_columns}>" in plan


@pytest.mark.parametrize(
    "name", ["declared_key_audit", "active_on_date", "active_shipped_by_month"]
)
def test_multi_part_report_reads_single_materialized_summary(spark, datasets, name):
    files = queries.discover_queries()[name](spark, datasets["small"]).inputFiles()
    assert not any("oltp_lineitem" in file for file in files)
    assert len({file.rpartition("/")[0] for file in files if "/part-" in file}) == 1


def hot(df, key_column, selector_column):
    skewed_key = expr(f"IF({selector_column} % 3 = 0, 1, {key_column})")
    return materialize(df.repartition(8).withColumn(key_column, skewed_key), "hot")


def get_skew_join_keys(df):
    return set(re.findall(r"Join\(skew=true\) \[(\w+)#", get_executed_plan(df)))


@pytest.mark.parametrize("keeps_history", [False, True])
def test_skewed_customer_and_product_keys_use_skew_joins(
    spark, datasets, settings, keeps_history
):
    mirror = Mirror.read(spark, datasets["medium"])
    mirror = replace(
        mirror,
        orders=hot(mirror.orders, "o_custkey", "o_orderkey"),
        lineitem=hot(mirror.lineitem, "l_partkey", "l_orderkey"),
    )
    history_df = (
        read_table(spark, datasets["medium"], "customer_history")
        if keeps_history
        else None
    )
    expected = collect_sorted_rows(
        fact_sales(mirror, Dimensions.of(mirror, history_df))
    )

    settings(LARGE_TABLE_CONF)
    fact_df = fact_sales(mirror, Dimensions.of(mirror, history_df))
    assert {"customer_key", "l_partkey"} <= get_skew_join_keys(fact_df)
    assert collect_sorted_rows(fact_df) == expected


def test_grain_check_of_stored_stars_uses_single_scan_and_skew_join(
    spark, datasets, settings
):
    mirror = Mirror.read(spark, datasets["medium"])
    mirror = replace(mirror, lineitem=hot(mirror.lineitem, "l_partkey", "l_orderkey"))
    full_dims = Dimensions.of(mirror)
    models = {
        "whole": full_dims,
        "fewer products": replace(
            full_dims, product=full_dims.product.where("product_key % 2 = 0")
        ),
        "fewer nations": replace(
            full_dims, geography=full_dims.geography.where("nation_key > 5")
        ),
    }
    stars = {
        model: Star(materialize(fact_sales(mirror, dimensions), "fact"), dimensions)
        for model, dimensions in models.items()
    }

    settings(LARGE_TABLE_CONF)
    audit_df = audits.grain_check(mirror, stars)
    assert "l_partkey" in get_skew_join_keys(audit_df)
    assert get_executed_plan(audit_df).count("FileScan parquet [l_orderkey") == 1
    rows_by_model = {row.model: row for row in audit_df.collect()}
    for row in rows_by_model.values():
        unmatched_count = sum(
            row[name] for name in audit_df.columns if name.startswith("no_")
        )
        assert (
            row.fact_rows + unmatched_count
            == row.source_rows
            == mirror.lineitem.count()
        )
    assert (
        rows_by_model["fewer products"].no_product > rows_by_model["whole"].no_product
    )
    assert rows_by_model["fewer nations"].no_nation > rows_by_model["whole"].no_nation


def test_small_batch_filters_mirror_to_referenced_rows(spark, datasets):
    mirror = Mirror.read(spark, datasets["medium"])
    batch_df = mirror.lineitem.where("loaded_on BETWEEN '1995-03-01' AND '1995-03-10'")
    filtered = mirror.for_batch(batch_df)
    for df in (filtered.orders, filtered.customer, filtered.product, filtered.supplier):
        assert 0 < df.count() <= batch_df.count()
        assert get_shuffle_exchanges(df) == []
    assert collect_sorted_rows(fact_sales(filtered)) == collect_sorted_rows(
        fact_sales(replace(mirror, lineitem=batch_df))
    )
    assert mirror.for_batch(mirror.lineitem).orders is mirror.orders


def test_skewed_distribution_key_is_written_by_multiple_tasks(
    spark, namespace, settings
):
    settings(LARGE_TABLE_CONF)
    namespace.save(
        "t",
        spark.range(0, 50_000, 1, 8).selectExpr("id", "id div 50000 AS k"),
        Layout("k"),
    )
    assert len(list_parquet_files(namespace.folder)) >= 8


@pytest.mark.parametrize("n", [3, 1500])
def test_top_n_ranks_skewed_group_in_two_stages(spark, n):
    df = spark.range(0, 40_000, 1, 8).selectExpr(
        "int(id = 0) AS k", "id * 7919 % 40000 AS v"
    )
    top_df = top_n_per_group(df, ["k"], [desc("v")], n)
    assert sorted(top_df.collect(), key=lambda row: (row.k, row.place)) == [
        (0, 40_000 - rank, rank) for rank in range(1, n + 1)
    ] + [(1, 0, 1)]
    final_keys, partial_keys = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", get_executed_plan(top_df)
    )
    assert "_share" in partial_keys and "_share" not in final_keys


def test_monthly_snapshot_expands_period_ranges_without_shuffle(spark):
    ranges_df = spark.range(9).selectExpr(
        "id AS customer_sk",
        "0 AS first_period",
        "99 AS last_period",
        "1 AS orders",
        "1 AS revenue",
        "true AS is_active",
    )
    assert get_shuffle_exchanges(activity.monthly_snapshot(ranges_df, range(12))) == []
