"""Test that batch cost depends on the affected data, not on table size or history length."""

from dimlake.lake import LakeTable
from dimlake.lake.snapshot import format_batch_name
from dimlake.sources.files import Folder
from tests.support.results import get_executed_plan


def test_lookup_pushes_down_key_range_to_skip_sorted_data(spark, folder, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )
    unsorted_df = spark.range(0, 200_000, 1, 1).selectExpr("id * 7919 % 200000 AS k")
    table = LakeTable.create_from(unsorted_df, folder, properties={"sort_by": ["k"]})
    matched_df = table.read_matching(spark.range(500, 510).toDF("k"))
    assert "GreaterThanOrEqual(k,500), LessThanOrEqual(k,509)" in get_executed_plan(
        matched_df
    )

    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 10 <= scan.metrics().apply("numOutputRows").value() <= 20_000


def test_numbered_batch_is_idempotent_without_scanning_history(
    spark, table, rows, monkeypatch
):
    table.append(rows((5, "e", None)), batch=format_batch_name("feed", 10))
    for number in range(30):
        table.set_properties({"note": number})

    read_calls, read_text = [], Folder.read_text
    monkeypatch.setattr(
        Folder, "read_text", lambda *args: read_calls.append(args) or read_text(*args)
    )
    reopened = LakeTable(spark, table.path)
    for series, number in [
        ("feed", 9),
        ("feed", 10),
        ("feed", 11),
        ("other", 1),
        ("feed", 11),
    ]:
        reopened.append(
            rows((6, series, None)), batch=format_batch_name(series, number)
        )
    assert len(read_calls) == 3
    assert reopened.read().filter("k = 6").count() == 2
