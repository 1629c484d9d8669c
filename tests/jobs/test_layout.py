import re
from dataclasses import replace
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit, regexp_extract

from dimlake.errors import CheckFailed, DimlakeError
from dimlake.jobs import layout
from dimlake.plans.mirror import Mirror
from dimlake.plans.star import FACT_COLUMNS, Star
from dimlake.queries.layout import (
    COLOCATED_CUSTOMER_REVENUE_SQL,
    colocated_customer_revenue,
)
from dimlake.sources.layout import Layout
from tests.support.results import (
    assert_rows,
    get_executed_plan,
    list_parquet_files,
    run_sql,
)


def read_column_per_file(folder, column):
    return [
        pq.read_table(path)[column].to_pylist() for path in list_parquet_files(folder)
    ]


def capture_executed_plans(spark, job):
    """Run ``job`` and return the text of every physical plan it executes."""

    def get_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return {
            run.executionId(): run
            for run in map(executions.apply, range(executions.size()))
        }

    prior_executions = get_executions()
    job()
    return [
        run.physicalPlanDescription()
        for run_id, run in get_executions().items()
        if run_id not in prior_executions
    ]


def test_rebuilt_table_is_promoted_and_rolled_back_by_name(spark, namespace):
    original_files = namespace.save(
        "t", spark.range(99).selectExpr("id % 5 AS k", "-id AS v")
    ).inputFiles()
    with pytest.raises(DimlakeError, match="no backup"):
        layout.roll_back(namespace, "t")
    rebuilt = layout.rebuild(namespace, "t", Layout("k", ("v",)))
    assert all(
        values == sorted(values)
        for values in read_column_per_file(namespace.path(rebuilt), "v")
    )

    layout.promote_table(namespace, "t", rebuilt)
    assert all(rebuilt in file for file in namespace.read("t").inputFiles())
    assert namespace.read("t_backup").inputFiles() == original_files
    assert namespace.details("t")["statistics"]["num_rows"] == 99

    layout.roll_back(namespace, "t")
    assert namespace.read("t").inputFiles() == original_files


def test_interleaved_files_cover_contiguous_zones_and_split_skewed_zone(
    spark, namespace, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    namespace.save(
        "t",
        spark.range(4000).selectExpr("id", "id % 2 * id % 97 a", "id % 2 * id % 89 b"),
    )
    rebuilt = layout.rebuild_interleaved(namespace, "t", ["a", "b"], spread_by=["id"])
    zones_per_file = sorted(
        read_column_per_file(namespace.path(rebuilt), "zone"),
        key=lambda z: (z[0], z[-1]),
    )
    assert all(
        a <= b for a, b in pairwise(zone for zones in zones_per_file for zone in zones)
    )
    assert max(map(len, zones_per_file)) < 1000


def test_interleaved_rebuild_distributes_duplicate_rows_across_tasks(
    spark, namespace, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    namespace.save("t", spark.range(4000).selectExpr("1 AS a", "1 AS b"))
    rebuilt = layout.rebuild_interleaved(namespace, "t", ["a", "b"])
    assert max(map(len, read_column_per_file(namespace.path(rebuilt), "zone"))) < 1000


def test_second_promotion_preserves_first_backup(spark, namespace):
    namespace.save("t", spark.range(9))
    for _ in range(2):
        layout.promote_table(
            namespace, "t", layout.rebuild(namespace, "t", Layout("id"))
        )
    assert [namespace.read(table).count() for table in namespace.tables()] == [9, 9, 9]


def test_overwriting_promoted_table_preserves_backup(spark, namespace):
    namespace.save("t", spark.range(99))
    layout.promote_table(namespace, "t", layout.rebuild(namespace, "t", Layout("id")))
    assert namespace.save("t", spark.range(5)).count() == 5
    layout.roll_back(namespace, "t")
    assert namespace.read("t").count() == 99


def test_dashboard_layout_range_partitions_files_by_date(
    spark, datasets, namespace, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    fact_df = Star.of(Mirror.read(spark, datasets["small"])).fact
    namespace.save("t", fact_df, layout.CUSTOMER_JOIN_LAYOUT)
    rebuilt = layout.rebuild(namespace, "t", layout.DASHBOARD_LAYOUT)
    days_per_file = sorted(read_column_per_file(namespace.path(rebuilt), "date_sk"))
    assert len(days_per_file) == 8
    assert all(
        a <= b for a, b in pairwise(day for days in days_per_file for day in days)
    )


def test_skewed_customer_spans_buckets_and_only_subtotals_are_shuffled(
    spark, datasets, namespace
):
    mirror = Mirror.read(spark, datasets["small"])
    layout.store_colocated(
        Star.of(mirror), namespace, mirror.lineitem.count(), rows_per_bucket=100
    )
    fact_df = namespace.read("fact_sales").selectExpr(
        "customer_sk", "_metadata.file_name"
    )
    hot_key = (
        fact_df.groupBy("customer_sk")
        .count()
        .orderBy("count", ascending=False)
        .first()[0]
    )
    assert fact_df.filter(fact_df.customer_sk == hot_key).distinct().count() > 2

    statements_df = layout.colocated_statements(namespace)
    above_join, below_join = get_executed_plan(statements_df).split("SortMergeJoin")
    assert (above_join.count("Exchange"), below_join.count("Exchange")) == (1, 0)
    assert below_join.count("Bucketed: true") == 2
    assert_rows(
        statements_df, run_sql(datasets["small"], COLOCATED_CUSTOMER_REVENUE_SQL)
    )


def test_colocated_fact_is_computed_only_once(spark, datasets):
    plans = capture_executed_plans(
        spark, lambda: colocated_customer_revenue(spark, datasets["odd"])
    )
    assert sum("oltp_product" in plan for plan in plans) == 1


def test_computed_bucket_key_is_stored_but_not_shuffled(spark, namespace):
    df = spark.range(99).selectExpr("nullif(id, 7) AS a", "id % 3 AS b")
    key_sql = "concat_ws('/', a, b)"
    bucket_layout = Layout("a_and_b", ("a_and_b",), buckets=4, key_sql=key_sql)
    plans = capture_executed_plans(
        spark, lambda: namespace.save("t", df, bucket_layout)
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", "".join(plans))
    assert shuffle_inputs and "a_and_b" not in "".join(shuffle_inputs)

    namespace.save(
        "u",
        df.withColumn("a_and_b", expr(key_sql)),
        replace(bucket_layout, key_sql=None),
    )
    bucket_id = regexp_extract("_metadata.file_name", r"_(\d+)\.", 1).cast("int")
    actual_df, expected_df = (
        namespace.read(table).select("*", bucket_id) for table in "tu"
    )
    assert_rows(actual_df, expected_df.collect())


def test_salted_keys_of_same_customer_map_to_distinct_buckets(spark, mirror, namespace):
    fact_df = spark.range(4000).selectExpr(
        "id % 20 AS customer_sk", "id AS order_number"
    )
    customers_df = fact_df.select("customer_sk").distinct()
    star = Star(fact_df, replace(Star.of(mirror).dimensions, customer=customers_df))
    layout.store_colocated(star, namespace, 4000, rows_per_bucket=250)
    bucket_id = regexp_extract("_metadata.file_name", r"_(\d+)\.", 1)
    salted_df = namespace.read("dim_customer").select("customer_sk", bucket_id)
    assert salted_df.distinct().count() == salted_df.count() >= 80


def test_customer_with_few_orders_but_many_lines_is_salted(spark, datasets, namespace):
    mirror = Mirror.read(spark, datasets["small"])
    order_counts_df = Star.of(mirror).orders().groupBy("customer_sk").count()
    customer_sk = (
        order_counts_df.filter("count >= 4")
        .orderBy("count", "customer_sk")
        .first()
        .customer_sk
    )
    orders_df = mirror.orders.filter(f"o_custkey = {customer_sk}").selectExpr(
        "o_orderkey AS l_orderkey"
    )
    extra_lines_df = (
        mirror.lineitem.join(orders_df, "l_orderkey")
        .crossJoin(spark.range(50))
        .drop("id")
    )
    mirror = replace(mirror, lineitem=mirror.lineitem.unionByName(extra_lines_df))

    line_counts = layout.count_lines_per_customer(mirror)
    layout.store_colocated(
        Star.of(mirror), namespace, mirror.lineitem.count(), 500, line_counts
    )
    fact_df = namespace.read("fact_sales").filter(f"customer_sk = {customer_sk}")
    assert fact_df.select("customer_share").distinct().count() > 1


@pytest.mark.parametrize("kept_lines", ["true", "false"])
def test_colocated_tables_handle_nulls_duplicates_and_empty_input(
    mirror, namespace, kept_lines
):
    def add_null_copies(df, column):
        return df.union(df.withColumn(column, lit(None)))

    lines_df = add_null_copies(
        add_null_copies(mirror.lineitem, "l_discount"), "l_orderkey"
    ).filter(kept_lines)
    mirror = replace(
        mirror,
        lineitem=lines_df.union(lines_df),
        orders=add_null_copies(mirror.orders, "o_custkey"),
        customer=add_null_copies(mirror.customer, "c_custkey"),
    )
    star = Star.of(mirror)
    line_counts = layout.count_lines_per_customer(mirror)
    layout.store_colocated(
        star, namespace, mirror.lineitem.count(), max_customer_rows=line_counts
    )
    assert_rows(namespace.read("fact_sales").select(FACT_COLUMNS), star.fact.collect())

    aggregations = [count_distinct("order_number"), count("*"), F.sum("net_revenue")]
    sales_df = star.fact.join(star.dimensions.customer, "customer_sk")
    expected_df = sales_df.groupBy("customer_sk", "name", "segment").agg(
        *aggregations, F.min("order_date"), F.max("order_date")
    )
    assert_rows(layout.colocated_statements(namespace), expected_df.collect())


def test_benchmark_rejects_queries_with_different_results(spark):
    with pytest.raises(CheckFailed, match="different answers"):
        layout.benchmark_queries(
            spark, {"a": lambda: spark.range(2), "b": lambda: spark.range(1, 3)}, 5, 1
        )
