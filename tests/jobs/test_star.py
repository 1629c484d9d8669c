from dataclasses import replace
from datetime import date

import pytest

from dimlake.errors import CheckFailed, DimlakeError
from dimlake.jobs import customer_changes
from dimlake.jobs.aggregates import MirrorSalesSource
from dimlake.jobs.arrivals import (
    load_fulfilment_snapshot,
    arrival_report,
    load_arrivals,
)
from dimlake.jobs.versioned_star import VersionedStar
from dimlake.lake import LakeTable
from dimlake.plans.anchor import RevenueFilter, compare_with_mirror
from dimlake.plans.dimensions import Dimensions
from dimlake.plans.mirror import Mirror
from dimlake.plans.star import fact_sales
from dimlake.plans.supply import with_lead_times
from dimlake.queries.aggregates import MV_MONTHLY_REVENUE_SQL
from dimlake.queries.star import FACT_INCREMENTAL_LOAD_SQL
from dimlake.queries.supply import ORDER_FULFILMENT_SNAPSHOT_SQL
from dimlake.sources.export import read_export
from tests.support import odd_tables
from tests.support.results import assert_rows, collect_sorted_rows, run_sql


def test_fact_uses_surrogate_keys_from_dimensions(mirror):
    dimensions = Dimensions.of(mirror)
    rekeyed = {
        role: df.withColumn(f"{role}_sk", df[f"{role}_sk"] + 1000)
        for role, df in vars(dimensions).items()
    }
    keys = [f"{role}_sk" for role in rekeyed]
    expected_df = fact_sales(mirror).selectExpr(*[f"{key} + 1000" for key in keys])
    assert_rows(
        fact_sales(mirror, Dimensions(**rekeyed)).select(keys),
        collect_sorted_rows(expected_df),
    )


def test_incremental_arrival_loads_match_full_load(mirror, folder):
    early_mirror, _ = mirror.split_by_arrival(date(1998, 1, 1))
    assert load_arrivals(early_mirror, folder).version == 2
    assert load_arrivals(mirror, folder).version == 4
    fact = load_arrivals(mirror, folder)
    assert fact.version == 4
    assert_rows(fact.read(), collect_sorted_rows(fact_sales(mirror)))


def test_restated_fact_matches_rebuild_from_merged_dimension(mirror, odd_table, folder):
    history_df = odd_table("customer_history")
    initial_dims = Dimensions.of(mirror, history_df.filter("year(loaded_on) < 1998"))
    dimension = LakeTable.create_from(initial_dims.customer, f"{folder}/customer")
    fact = LakeTable.create_from(fact_sales(mirror, initial_dims), f"{folder}/fact")
    customer_changes.merge_segment_changes(dimension, history_df)

    restatements = collect_sorted_rows(
        customer_changes.restate_sales(fact, dimension, since=1)
    )
    assert_rows(
        fact.read(),
        collect_sorted_rows(
            fact_sales(mirror, replace(initial_dims, customer=dimension.read()))
        ),
    )
    assert 0 < fact.snapshot().updated_rows < fact.snapshot().total_rows

    assert_rows(customer_changes.restate_sales(fact, dimension, since=1), restatements)
    assert fact.version == 2


def test_reclassified_customers_are_written_with_new_segments(spark, mirror, folder):
    changes = customer_changes.reclassify_customers(
        mirror.customer, folder, fraction=0.5
    ).collect()
    new_segments = {change.c_custkey: change.mktsegment_new for change in changes}
    assert new_segments
    assert_rows(
        read_export(spark, f"{folder}/customer", mirror.customer.schema),
        [
            (*c[:6], new_segments.get(c.c_custkey, c.c_mktsegment), c.c_comment)
            for c in mirror.customer.collect()
        ],
    )


def test_catch_up_rejects_fact_created_by_full_load(mirror, folder):
    with pytest.raises(DimlakeError, match="which lines"):
        VersionedStar.load(mirror, folder).catch_up(mirror, date(1998, 1, 1))


def test_late_arriving_lines_are_merged_into_existing_orders(mirror, datasets, folder):
    early_mirror, _ = mirror.split_by_arrival(date(1998, 1, 1))
    initial_version = load_fulfilment_snapshot(early_mirror, folder).version
    for _ in range(2):
        orders = load_fulfilment_snapshot(mirror, folder)
    assert any(
        snapshot.updated_rows for snapshot in orders.log.history()[initial_version:]
    )
    expected = run_sql(datasets["odd"], ORDER_FULFILMENT_SNAPSHOT_SQL)
    assert_rows(with_lead_times(orders.read()), expected)


def test_incremental_loads_with_mid_year_cutoff_match_full_load(
    spark, datasets, folder
):
    data_dir = datasets["small"]
    mirror = Mirror.read(spark, datasets["small"])
    for source in (mirror.split_by_arrival(date(1997, 6, 15))[0], mirror):
        orders = load_fulfilment_snapshot(source, f"{folder}/orders")
        fact = load_arrivals(source, f"{folder}/fact")
    assert_rows(
        with_lead_times(orders.read()), run_sql(data_dir, ORDER_FULFILMENT_SNAPSHOT_SQL)
    )
    assert_rows(arrival_report(fact), run_sql(data_dir, FACT_INCREMENTAL_LOAD_SQL))
    assert collect_sorted_rows(fact.read()) == collect_sorted_rows(fact_sales(mirror))

    backdated_mirror = replace(
        mirror, lineitem=mirror.lineitem.union(mirror.lineitem.limit(1))
    )
    with pytest.raises(CheckFailed, match="more lines arrived"):
        load_arrivals(backdated_mirror, fact.path)


def test_overwriting_parquet_table_changes_only_its_version(spark, mirror, folder):
    source = MirrorSalesSource(spark, odd_tables.write(folder, odd_tables.GEOGRAPHY))
    old_versions = source.versions()
    assert source.versions() == old_versions
    mirror.orders.write.parquet(f"{folder}/oltp_orders.parquet", mode="overwrite")
    changed = [
        name
        for name, version in source.versions().items()
        if version != old_versions[name]
    ]
    assert changed == ["oltp_orders"]
