from datetime import date

import pytest

from dimlake.errors import CheckFailed
from dimlake.jobs import web_sales
from dimlake.queries.row_changes import NIGHTLY_CHANGE_MERGE_SQL
from tests.support.results import assert_matches_sql


@pytest.fixture
def run(odd_table, folder):
    """Return a function that starts a new nightly job run on the changes matching a predicate."""

    def run_job(predicate):
        batches_path = f"{folder}/nights"
        changes_df = odd_table("web_sales_changes").filter(predicate)
        changes_df.write.partitionBy("batch_date").parquet(
            batches_path, mode="overwrite"
        )
        table = web_sales.load_sales(
            odd_table("web_sales"), f"{folder}/sales", track_changes=True
        )
        return table, web_sales.merge_nights(table, batches_path)

    return run_job


def test_each_run_merges_only_new_batches(run, datasets):
    assert run("day(batch_date) = 2")[1] == [date(2003, 1, 2)]
    assert run("true")[1] == [date(2003, 1, 3), date(2003, 1, 4)]
    table, merged_dates = run("true")
    assert (table.version, merged_dates) == (4, [])
    assert_matches_sql(
        table.read().toArrow(), datasets["odd"], NIGHTLY_CHANGE_MERGE_SQL
    )


def test_rejects_out_of_order_batch(run):
    run("day(batch_date) != 3")
    with pytest.raises(CheckFailed, match="2003-01-03 arrived after 2003-01-04"):
        run("true")


def test_rejects_new_rows_in_already_merged_batch(run, odd_table):
    max_id_df = (
        odd_table("web_sales_changes")
        .filter("day(batch_date) = 2")
        .agg({"change_id": "max"})
    )
    run(f"day(batch_date) = 2 AND change_id < {max_id_df.first()[0]}")
    with pytest.raises(CheckFailed, match="2003-01-02 has grown"):
        run("true")


def test_warehouse_view_is_not_materialized_and_drop_is_idempotent(run, namespace):
    table, _ = run("false")
    assert web_sales.publish_warehouse_view(table, namespace, [11]).first() == (11, 2)
    assert namespace.details(web_sales.WAREHOUSE_VIEW)["type"] == "VIEW"
    for _ in range(2):
        web_sales.drop_warehouse_view(namespace)
    assert namespace.tables() == []
