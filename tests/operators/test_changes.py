import pytest
from pyspark.sql.functions import col

from dimlake.operators import changes
from dimlake.operators.changes import DELETE, INSERT, UPDATE, ChangeRule, MergeClause
from dimlake.plans.web_sales import CDC_MERGE_CLAUSES
from tests.support.results import assert_rows, get_executed_plan


def test_merge_handles_each_cdc_operation_on_matched_and_unmatched_keys(frame):
    operations = ["D", "U", "I", "u", None]
    target_df = frame("k int, v string", [(k, "old") for k in range(6)])
    source_df = frame(
        "k int, v string, operation string",
        [
            (base + n, "new", operation)
            for base in (0, 10)
            for n, operation in enumerate(operations)
        ],
    )
    assert_rows(
        changes.merge_into(target_df, source_df, ["k"], CDC_MERGE_CLAUSES),
        [
            (1, "new"),
            *[(k, "old") for k in range(2, 6)],
            *[(k, "new") for k in range(10, 15)],
        ],
    )


def test_merge_applies_first_matching_clause_using_source_and_target_columns(frame):
    target_df = frame(
        "k int, stock int, note string", [(1, 5, "a"), (2, 5, "b"), (None, 5, "c")]
    )
    source_df = frame("k int, moved int", [(1, -5), (2, 3), (3, 4), (4, -1), (None, 9)])
    clauses = [
        MergeClause(DELETE, col("target.stock") + col("source.moved") == 0),
        MergeClause(UPDATE, assignments={"stock": "target.stock + source.moved"}),
        MergeClause(
            INSERT, "source.moved > 0", {"k": "source.k", "stock": col("source.moved")}
        ),
    ]
    assert_rows(
        changes.merge_into(target_df, source_df, ["k"], clauses),
        [(2, 8, "b"), (3, 4, None), (None, 5, "c"), (None, 9, None)],
    )


def test_merge_rejects_duplicate_source_keys(frame):
    source_df = frame("k int, v int", [(1, 1), (1, 2)])
    merged_df = changes.merge_into(
        frame("k int, v int", [(1, 0)]), source_df, ["k"], [MergeClause(UPDATE)]
    )
    with pytest.raises(Exception, match='the merge source repeats {"k":1}'):
        merged_df.collect()


def test_updates_read_original_values_and_null_conditions_leave_rows_unchanged(frame):
    df = frame("a int, b int", [(1, 2), (None, 3), (5, 4)])
    assert_rows(
        changes.update_rows(df, {"a": "b", "b": "a"}, "a < b"),
        [(2, 1), (None, 3), (5, 4)],
    )
    assert_rows(changes.delete_rows(df, "a < b"), [(None, 3), (5, 4)])
    with pytest.raises(ValueError, match="unknown columns"):
        changes.update_rows(df, {"c": "1"})


def test_change_batch_applies_first_matching_rule(frame):
    rules = [ChangeRule("U", "a > 2", {"a": "a * 10"}), ChangeRule("D", "a > 1")]
    df = frame("a int", [(1,), (2,), (3,), (None,)])
    assert_rows(changes.build_change_batch(df, rules), [(2, "D"), (30, "U")])


def test_latest_per_key_preserves_nulls_and_uses_partial_aggregation(frame):
    df = frame(
        "k int, id int, v string",
        [(1, 1, "old"), (1, 2, None), (1, 2, None), (2, 1, "x")],
    )
    latest_df = changes.latest_per_key(df, ["k"], ["id"])
    assert_rows(latest_df, [(1, 2, None), (2, 1, "x")])
    assert "partial_max" in get_executed_plan(latest_df)
