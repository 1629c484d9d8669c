from datetime import date
from itertools import pairwise

import pytest

from dimlake.errors import VersionUnavailable
from dimlake.lake import LakeTable, Partitioning, inspection, maintenance
from dimlake.lake.publishing import publish, unpublish
from dimlake.sources.files import TempFolderManager
from tests.support.results import assert_rows, list_parquet_files, collect_sorted_rows


@pytest.fixture
def fragmented(table):
    table.update({"v": "'changed'"})
    table.delete("k = 2")
    return table


def get_live_files(table):
    return inspection.table_files(table).select("partition", "content", "file_path")


def test_compaction_rewrites_only_selected_partition(fragmented):
    expected = collect_sorted_rows(fragmented.read())
    other_files = collect_sorted_rows(
        get_live_files(fragmented).filter("NOT partition <=> 2000")
    )
    assert maintenance.compact(fragmented, {2000}).operation == "replace"

    assert_rows(fragmented.read(), expected)
    assert_rows(
        get_live_files(fragmented).filter("NOT partition <=> 2000"), other_files
    )
    assert_rows(
        get_live_files(fragmented).filter("partition = 2000").select("content"),
        [("data",)],
    )


def test_repeated_compaction_writes_no_files(fragmented):
    maintenance.compact(fragmented)
    compacted_files = list_parquet_files(fragmented.path)
    maintenance.compact(fragmented)
    assert list_parquet_files(fragmented.path) == compacted_files


def test_large_partition_is_compacted_into_evenly_sized_files(spark, folder):
    table = LakeTable.create_from(
        spark.range(0, 30_000, 1, 12).selectExpr("md5(string(id)) v"), folder
    )
    total_bytes = table.store.size(table.snapshot().segments).bytes
    maintenance.compact(table, target_file_bytes=total_bytes // 3 + 1)
    row_counts = [file.row_count for file in inspection.table_files(table).collect()]
    assert row_counts == pytest.approx([10_000] * 3, rel=0.05)


def test_compaction_preserves_row_order_within_each_file(spark, folder):
    table = LakeTable.create_from(spark.range(0, 4000, 1, 4), folder)
    table.delete("id % 1000 = 999")
    maintenance.compact(table)
    ids = [row.id for row in table.read().collect()]
    assert len(table.read().inputFiles()) == 1
    assert sum(next_id != prev_id + 1 for prev_id, next_id in pairwise(ids)) == 3


def test_table_properties_control_compaction_threshold(fragmented):
    assert maintenance.partitions_to_compact(fragmented) == set()
    fragmented.set_properties({"min_delete_files": 2})
    assert maintenance.partitions_to_compact(fragmented) == {2000}


def test_small_files_are_compacted_unless_partition_is_much_larger(spark, table, rows):
    table.set_properties({"min_small_files": 3})
    large_df = spark.range(50_000).selectExpr(
        "int(id) k", "md5(string(id)) v", "DATE '1999-01-01' day"
    )
    table.append(large_df)
    for key in (5, 6):
        table.append(rows((key, "e", date(1999, 1, 1)), (key, "e", date(2000, 1, 1))))
        maintenance.compact_if_due(table)

    snapshot = table.snapshot()
    assert [s.operation for s in table.log.history()[-3:]] == [
        "append",
        "append",
        "replace",
    ]
    assert [len(snapshot.select(partitions={year})) for year in (1999, 2000)] == [4, 1]


def test_range_read_prunes_by_month_after_partitioning_change(table, loaded):
    maintenance.change_partitioning(table, Partitioning("day", "month"))
    (file,) = table.read_range("day", date(2000, 1, 1), date(2000, 12, 1)).inputFiles()
    assert "_partition=200001" in file
    assert_rows(table.read(), loaded)
    assert (
        table.read_range("day", date(2000, 1, 1), date(2000, 12, 1), version=1).count()
        == 1
    )


def test_expiry_deletes_files_and_purges_old_values(fragmented):
    expected = {
        version: collect_sorted_rows(fragmented.read(version)) for version in (2, 3)
    }
    expiry = maintenance.expire_versions(fragmented, keep_last=2)

    assert expiry.removed and not expiry.left
    assert {
        version: collect_sorted_rows(fragmented.read(version)) for version in (2, 3)
    } == expected
    stored_df = fragmented.store.scan(
        fragmented.store.stored_segments(), fragmented.snapshot().columns
    )
    assert_rows(stored_df.select("v").distinct(), [("changed",)])
    with pytest.raises(VersionUnavailable, match="expired"):
        fragmented.read(1)


def test_expiry_deletes_files_of_table_reopened_in_same_run(spark, fragmented):
    expiry = maintenance.expire_versions(LakeTable(spark, fragmented.path), keep_last=1)
    assert expiry.removed and not expiry.left


def test_expiry_reports_but_retains_files_from_other_runs(
    spark, fragmented, monkeypatch
):
    monkeypatch.setattr(TempFolderManager, "_claimed", set())
    original_files = list_parquet_files(fragmented.path)
    expiry = maintenance.expire_versions(LakeTable(spark, fragmented.path), keep_last=1)
    assert expiry.left and not expiry.removed
    assert original_files.items() <= list_parquet_files(fragmented.path).items()
    assert not any(
        path in file for path in expiry.left for file in fragmented.read().inputFiles()
    )


@pytest.mark.parametrize(
    ("part", "step"), [("log", "start_from"), ("store", "remove_if_own")]
)
def test_interrupted_expiry_leaves_retained_versions_readable(
    fragmented, monkeypatch, part, step
):
    def interrupt(*args):
        raise InterruptedError

    expected = collect_sorted_rows(fragmented.read())
    monkeypatch.setattr(getattr(fragmented, part), step, interrupt)
    with pytest.raises(InterruptedError):
        maintenance.expire_versions(fragmented, keep_last=1)
    assert_rows(fragmented.read(), expected)

    monkeypatch.undo()
    assert maintenance.expire_versions(fragmented, keep_last=1).removed
    assert_rows(fragmented.read(), expected)


def test_published_view_reflects_table_changes_until_unpublished(
    spark, table, namespace
):
    publish(table, namespace, "sales")
    writer = LakeTable(spark, table.path)
    for apply_change in (
        lambda: writer.delete("k = 1"),
        lambda: writer.add_column("rate", "int", default="3"),
        lambda: maintenance.compact(writer),
        lambda: maintenance.expire_versions(writer, keep_last=1),
    ):
        apply_change()
        assert_rows(namespace.read("sales"), collect_sorted_rows(table.read()))
    assert len(namespace.tables()) == 2

    unpublish(namespace, "sales")
    writer.delete("k = 2")
    assert namespace.tables() == []
    assert table.read().count() == 2


def test_range_query_on_published_table_prunes_partitions(
    spark, table, loaded, namespace
):
    publish(table, namespace, "sales")
    table.delete("k = 3")
    for file in list_parquet_files(table.path):
        if "_partition=2000" not in str(file):
            file.write_text("spoiled for this test, so that opening it fails")
    session = spark.newSession()
    session.catalog.setCurrentDatabase(namespace.name)
    assert_rows(
        session.sql("FROM sales_between('2000-01-01', '2001-01-01')"), loaded[1:2]
    )
