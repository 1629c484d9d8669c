"""Test that retrying a task after a mid-write failure does not affect rows, counts or row IDs."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from dimlake.lake import LakeTable, Partitioning
from dimlake.lake.segments import ROW_ID, SegmentStore
from dimlake.operators.changes import INSERT, UPDATE, MergeClause
from tests.support.results import assert_rows


@pytest.fixture
def deaths(monkeypatch, tmp_path):
    """Fail the first attempt of every write task and return a function that counts the failures."""
    marker_dir = tmp_path / "deaths"
    marker_dir.mkdir()

    @udf("boolean")
    def fail_first_attempt(row_id):
        task = TaskContext.get()
        if task.attemptNumber() == 0 and row_id % 2**33 == 3:
            (marker_dir / str(task.taskAttemptId())).touch()
            raise InterruptedError
        return True

    original_write = SegmentStore.write

    def flaky_write(store, df, *args):
        return original_write(
            store, df.filter(fail_first_attempt.asNondeterministic()("_row")), *args
        )

    monkeypatch.setattr(SegmentStore, "write", flaky_write)
    return lambda: len(list(marker_dir.iterdir()))


def test_load_and_merge_recover_from_task_failures(spark, folder, deaths):
    def create_df(start, end, value):
        return spark.range(start, end, 1, 4).selectExpr(
            "id", f"'{value}' AS v", "make_date(2000 + id % 2, 1, 1) AS day"
        )

    table = LakeTable.create_from(
        create_df(0, 100, "old"), f"{folder}/t", Partitioning("day", "year")
    )
    assert deaths() == 4
    snapshot = table.merge(
        create_df(60, 120, "new"), ["id"], [MergeClause(UPDATE), MergeClause(INSERT)]
    )
    assert deaths() > 4

    assert (snapshot.inserted_rows, snapshot.updated_rows, snapshot.total_rows) == (
        20,
        40,
        120,
    )
    assert_rows(table.read().groupBy("v").count(), [("old", 60), ("new", 60)])
    live_df = table.store.live_rows(snapshot.segments, snapshot.columns)
    assert live_df.select(ROW_ID).distinct().count() == 120
