from datetime import date, datetime, timedelta

import pytest

from dimlake.errors import CommitConflict, MissingInput, VersionUnavailable
from dimlake.lake import LakeTable, inspection
from dimlake.operators.changes import INSERT, UPDATE, MergeClause
from tests.support.results import assert_rows, get_executed_plan, list_parquet_files

UPSERT = [MergeClause(UPDATE), MergeClause(INSERT)]


def test_new_table_has_no_rows_files_or_history(spark, folder):
    table = LakeTable.create(spark, folder, "k int, v string")
    assert table.read().dtypes == [("k", "int"), ("v", "string")]
    for df in (
        table.read(),
        inspection.table_files(table),
        inspection.table_history(table),
    ):
        assert df.isEmpty()
    with pytest.raises(MissingInput):
        LakeTable(spark, f"{folder}/elsewhere").read()


def test_update_and_delete_only_add_files_and_preserve_earlier_versions(table, loaded):
    original_files = list_parquet_files(table.path)
    original_df = table.read()
    table.update({"v": "v || '!'"}, where="v != 'b'")
    table.delete("v = 'b'")

    assert_rows(table.read().select("k", "v"), [(1, "a!"), (3, None), (4, "d!")])
    assert_rows(table.read(1), loaded)
    assert_rows(original_df, loaded)
    assert original_files.items() < list_parquet_files(table.path).items()
    assert all(path.name.endswith(".zstd.parquet") for path in original_files)
    assert_rows(
        inspection.table_history(table).drop("batch", "made_current_at", "is_readable"),
        [
            (1, None, "append", 4, 0, 0, 4),
            (2, 1, "overwrite", 0, 2, 0, 4),
            (3, 2, "overwrite", 0, 0, 1, 3),
        ],
    )


def test_time_travel_selects_latest_version_as_of_timestamp(table):
    first = table.snapshot()
    second = table.delete("false")
    one_microsecond = timedelta(microseconds=1)
    assert table.log.version_at(second.committed_at) == 2
    assert (
        table.log.version_at(second.committed_at.replace(tzinfo=None) - one_microsecond)
        == 1
    )
    with pytest.raises(VersionUnavailable):
        table.read_as_of(first.committed_at - one_microsecond)
    with pytest.raises(VersionUnavailable):
        table.read(3)


def test_range_read_prunes_partitions_and_excludes_rows_updated_out_of_range(table):
    table.update({"day": "DATE '1999-01-01'"}, where="k = 3")
    year_2000_df = table.read_range("day", date(2000, 1, 1), datetime(2001, 1, 1))
    assert_rows(year_2000_df.select("k"), [(2,)])
    assert all("_partition=2000" in file for file in year_2000_df.inputFiles())
    assert table.read().columns == ["k", "v", "day"]
    assert "Join" not in get_executed_plan(table.read(partitions={1999, None}))


def test_batch_is_idempotent_after_reopening_table(spark, table, rows):
    table.append(rows((5, "e", None)), batch="monday")
    reopened = LakeTable(spark, table.path)
    reopened.append(rows((5, "e", None)), batch="monday")
    reopened.merge(rows((6, "f", None)), ["k"], UPSERT, batch="monday")
    assert (reopened.version, reopened.read().count()) == (2, 5)


def test_failed_merge_commits_nothing(table, rows, loaded):
    with pytest.raises(Exception, match="the merge source repeats"):
        table.merge(rows((1, "x", None), (1, "y", None)), ["k"], UPSERT)
    assert table.version == 1
    assert_rows(table.read(), loaded)


def test_concurrent_write_raises_commit_conflict(spark, table, rows, monkeypatch):
    original_write = table.store.write

    def write_after_concurrent_commit(*args):
        LakeTable(spark, table.path).delete("k > 1")
        return original_write(*args)

    monkeypatch.setattr(table.store, "write", write_after_concurrent_commit)
    with pytest.raises(CommitConflict):
        table.append(rows((5, "e", None)))
    assert_rows(table.read().select("k"), [(1,)])


def test_version_diff_reads_only_changed_data(table, rows):
    table.append(rows((5, "short-lived", None), (6, "new", None)))
    table.update({"v": "IF(k = 1, 'changed', v)"}, where="k <= 3")
    table.delete("k IN (4, 5)")
    diff_df = inspection.diff_versions(table, ["k"], since=1)
    assert_rows(
        diff_df.select("k", "change_type", "old.v", "new.v"),
        [
            (1, "updated", "a", "changed"),
            (4, "deleted", "d", None),
            (6, "inserted", None, "new"),
        ],
    )
    assert not any("_version=1" in file for file in diff_df.inputFiles())


def test_schema_changes_are_metadata_only(table, frame):
    original_files = list_parquet_files(table.path)
    table.rename_column("day", "sold")
    table.drop_column("v")
    table.add_column("v", "int", default="7")
    assert list_parquet_files(table.path) == original_files

    table.append(frame("k int, v int", [(5, None)]))
    table.append(frame("sold date, k int", [(date(2001, 1, 1), 6)]))
    table.update({"k": "10"}, where="k = 1")
    assert_rows(
        table.read().select("k", "v"), [(5, None), *[(k, 7) for k in (10, 2, 3, 4, 6)]]
    )
    assert table.read(1).columns == ["k", "v", "day"]
    assert table.read(1, current_schema=True).columns == ["k", "sold", "v"]
    assert (
        len(table.read_range("sold", date(2001, 1, 1), date(2002, 1, 1)).inputFiles())
        == 1
    )


def test_merge_inserts_default_for_column_missing_from_source(table, rows):
    table.add_column("rate", "int", default="7")
    table.update({"rate": "8"}, where="k = 1")
    table.merge(rows((1, "x", None), (5, "new", None)), ["k"], UPSERT)
    assert_rows(
        table.read().filter("k IN (1, 5)").select("k", "rate"), [(1, 8), (5, 7)]
    )


def test_backfill_updates_all_rows_without_delete_files(table, loaded):
    snapshot = table.backfill({"v": "string(k)"})
    assert (snapshot.updated_rows, snapshot.total_rows) == (4, 4)
    assert_rows(table.read().select("v"), [("1",), ("2",), ("3",), ("4",)])
    assert "Join" not in get_executed_plan(table.read())
    table.restore(1)
    assert_rows(table.read(), loaded)


def test_merge_batches_requires_ordering_column_for_duplicate_keys(table, frame):
    backlog_df = frame(
        "k int, v string, batch string", [(9, "b", "one"), (9, "a", "one")]
    )
    with pytest.raises(Exception, match="the merge source repeats"):
        table.merge_batches(backlog_df, ["k"], UPSERT, "batch", ["one"])
    table.merge_batches(backlog_df, ["k"], UPSERT, "batch", ["one"], newest_by="v")
    assert_rows(table.read().filter("k = 9"), [(9, "b", None)])


@pytest.mark.parametrize(
    "change",
    [
        lambda table: table.add_column("V", "int"),
        lambda table: table.add_column("_row", "int"),
        lambda table: table.rename_column("k", "v"),
        lambda table: table.drop_column("day"),
        lambda table: table.drop_column("unknown"),
        lambda table: table.append(table.spark.range(1)),
    ],
)
def test_rejects_changes_incompatible_with_schema(table, change):
    with pytest.raises(ValueError):
        change(table)
    assert table.version == 1
