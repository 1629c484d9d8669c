"""Update, delete and merge operations on DataFrames.

``update_rows``, ``delete_rows`` and ``merge_into`` return the full resulting table. The
``*_actions`` functions return only the row-level changes, which a versioned table commits.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    first,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from dimlake.functions.sql import Expression, as_column, identifier, once

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

Assignments = Mapping[str, Expression]


@dataclass(frozen=True)
class MergeClause:
    """One ``WHEN`` clause of a merge: insert for unmatched rows, update or delete for matched.

    Expressions reference columns as ``source.x`` and ``target.x``. If assignments are omitted,
    every column present on both sides is copied from the source.
    """

    action: str
    condition: Expression = "true"
    assignments: Assignments | None = None

    def __post_init__(self) -> None:
        if self.action not in (INSERT, UPDATE, DELETE):
            raise ValueError(f"unknown merge action {self.action!r}")

    @property
    def match_sql(self) -> str:
        return "target IS NULL" if self.action == INSERT else "target IS NOT NULL"

    def values(
        self, target_columns: Sequence[str], source_columns: Sequence[str]
    ) -> Assignments:
        """Return the assignments, defaulting to the source value of every shared column."""
        if self.assignments is not None:
            return self.assignments
        return {
            c: f"source.{identifier(c)}" for c in target_columns if c in source_columns
        }


@dataclass(frozen=True)
class ChangeRule:
    """A rule that tags rows matching ``condition`` with ``operation`` and applies ``overrides``."""

    operation: str
    condition: Expression
    overrides: Assignments = field(default_factory=dict)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by``.

    Uses an aggregate rather than a window, so each task shuffles only one row per hot key.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(df.columns)


def assert_unique_keys(source_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the same rows with a lazy assertion that fails the job on a duplicate key."""
    error_message_sql = f"'the merge source repeats ' || to_json(struct({', '.join(map(identifier, keys))}))"
    return (
        source_df.groupBy(*keys)
        .agg(
            count("*").alias("_copies"),
            first(struct(source_df.columns)).alias("_first"),
        )
        .filter(f"assert_true(_copies = 1, {error_message_sql}) IS NULL")
        .select("_first.*")
    )


def build_change_batch(df: DataFrame, rules: Sequence[ChangeRule]) -> DataFrame:
    """Tag rows with their first matching rule's ``operation`` in one pass; drop unmatched rows."""
    rule_exprs = [
        when(
            as_column(rule.condition),
            _build_assignment_struct(df.schema, rule.overrides).withField(
                "operation", lit(rule.operation)
            ),
        )
        for rule in rules
    ]
    matches_any_rule = reduce(or_, [as_column(rule.condition) for rule in rules])
    return df.filter(matches_any_rule).select(inline(array(coalesce(*rule_exprs))))


def update_rows(
    df: DataFrame, assignments: Assignments, condition: Expression = "true"
) -> DataFrame:
    """Return all rows, with the assignments applied where the condition is true.

    The condition and all assignments are evaluated against the pre-update values.
    """
    conditional_assignments = {
        name: when(as_column(condition), as_column(value)).otherwise(col(name))
        for name, value in assignments.items()
    }
    return df.select(
        _build_assignment_struct(df.schema, conditional_assignments).alias("row")
    ).select("row.*")


def delete_rows(df: DataFrame, condition: Expression) -> DataFrame:
    """Return the rows for which the condition is false or null."""
    return df.filter(~as_column(condition).eqNullSafe(True))


def merge_into(
    target_df: DataFrame,
    source_df: DataFrame,
    on: Sequence[str],
    clauses: Sequence[MergeClause],
) -> DataFrame:
    """Return the target after applying the first matching clause for each source row.

    The job fails on duplicate source keys, because the result would be ambiguous.
    """
    decisions_df = _evaluate_clauses(
        target_df,
        assert_unique_keys(source_df, on),
        on,
        clauses,
        "full",
        null_safe=False,
    )
    merged_df = decisions_df.selectExpr(
        "IF(decision IS NULL, target, decision.after) AS row"
    )
    return merged_df.filter("row IS NOT NULL").select("row.*")


def update_actions(
    df: DataFrame, assignments: Assignments, condition: Expression
) -> DataFrame:
    """Return the ``action`` and the ``before`` and ``after`` images of each updated row."""
    return df.filter(as_column(condition)).select(
        lit(UPDATE).alias("action"),
        struct("*").alias("before"),
        _build_assignment_struct(df.schema, assignments).alias("after"),
    )


def merge_actions(
    target_df: DataFrame,
    source_df: DataFrame,
    on: Sequence[str],
    clauses: Sequence[MergeClause],
    null_safe: bool = False,
) -> DataFrame:
    """Return the ``action`` and the ``before`` and ``after`` images of each row a merge affects.

    Source keys must be unique. With ``null_safe``, null keys match each other.
    """
    # Unlike an outer join, an inner join lets Spark split a skewed key on the target side.
    join_type = (
        "left" if any(clause.action == INSERT for clause in clauses) else "inner"
    )
    return (
        _evaluate_clauses(target_df, source_df, on, clauses, join_type, null_safe)
        .filter("decision IS NOT NULL")
        .selectExpr("decision.action", "target AS before", "decision.after")
    )


def sequential_merge_actions(
    target_df: DataFrame,
    source_df: DataFrame,
    on: Sequence[str],
    clauses: Sequence[MergeClause],
    step: str,
    steps: Sequence[int],
    newest_by: str | None = None,
) -> DataFrame:
    """Compute per-key changes from successive merges, one for each of ``steps`` in column ``step``.

    Returns the initial row as ``before`` and an ``actions`` array, each entry with its ``step``,
    ``action`` and ``after`` image. Within a step, rows are deduplicated by key, keeping the highest
    ``newest_by``; without that column a duplicate key is an error.

    Each step sees the result of the previous one, but the source is shuffled and the target joined
    only once: a key's source rows, at most one per step, are folded over its target row. The fold
    is a SQL lambda, so the clauses must use SQL strings.
    """
    if newest_by is None:
        source_df, newest_by = assert_unique_keys(source_df, [*on, step]), step
    row_sql = f"struct({', '.join(map(identifier, source_df.columns))})"
    latest_per_step_sql = ", ".join(
        f"max_by({row_sql}, {newest_by}) FILTER (WHERE {step} = {n})" for n in steps
    )
    source_by_key_df = source_df.groupBy(*on).agg(
        expr(f"array_compact(array({latest_per_step_sql})) AS arrivals")
    )

    branches_sql = " ".join(
        _case_sql(clause, target_df.schema, source_df.columns, step)
        for clause in clauses
    )
    row_type = ", ".join(
        f"{identifier(name)}: {sql_type}" for name, sql_type in target_df.dtypes
    )
    fold_sql = f"""aggregate(
        arrivals,
        CAST(array() AS array<struct<step: int, action: string, after: struct<{row_type}>>>),
        (done, source) -> done || array_compact(transform(
            array(IF(size(done) = 0, before, element_at(done, -1).after)),
            target -> CASE {branches_sql} END)))"""
    return (
        _join_target(source_by_key_df, target_df, on, "left", null_safe=False)
        .withColumnRenamed("target", "before")
        .select("before", once(actions=fold_sql))
        .filter("size(actions) > 0")
    )


def key_join_condition(
    left: str, right: str, on: Sequence[str], null_safe: bool = False
) -> Column:
    """Build the equi-join condition between two aliased DataFrames or struct columns."""
    equality_op = "<=>" if null_safe else "="
    return expr(
        " AND ".join(
            f"{left}.{k} {equality_op} {right}.{k}" for k in map(identifier, on)
        )
    )


def _join_target(
    source_df: DataFrame,
    target_df: DataFrame,
    on: Sequence[str],
    join_type: str,
    null_safe: bool,
) -> DataFrame:
    """Join ``source_df`` to the target, adding the matching row as the ``target`` struct."""
    target_struct_df = target_df.selectExpr(
        *map(identifier, on), "struct(*) AS target"
    ).alias("stored")
    join_condition = key_join_condition("arriving", "stored", on, null_safe)
    return source_df.alias("arriving").join(target_struct_df, join_condition, join_type)


def _evaluate_clauses(
    target_df: DataFrame,
    source_df: DataFrame,
    on: Sequence[str],
    clauses: Sequence[MergeClause],
    join_type: str,
    null_safe: bool,
) -> DataFrame:
    """Return each ``target`` row with the ``decision`` of the first matching clause, or null."""
    decisions = []
    for clause in clauses:
        after = _build_assignment_struct(
            target_df.schema,
            clause.values(target_df.columns, source_df.columns),
            "target.",
        )
        decision = struct(
            lit(clause.action).alias("action"),
            (lit(None) if clause.action == DELETE else after).alias("after"),
        )
        match_condition = expr(f"source IS NOT NULL AND {clause.match_sql}")
        decisions.append(when(match_condition & as_column(clause.condition), decision))
    source_struct_df = source_df.selectExpr(*map(identifier, on), "struct(*) AS source")
    joined_df = _join_target(source_struct_df, target_df, on, join_type, null_safe)
    return joined_df.select("target", once(decision=coalesce(*decisions)))


def _case_sql(
    clause: MergeClause, schema: StructType, source_columns: Sequence[str], step: str
) -> str:
    """Render a merge clause as one branch of a SQL ``CASE`` expression."""
    values = _resolve_assignments(
        schema, clause.values(schema.names, source_columns), "target."
    )
    if not all(
        isinstance(expression, str) for expression in (clause.condition, *values)
    ):
        raise TypeError("the clauses for a backlog must be SQL text")
    after_sql = "NULL" if clause.action == DELETE else f"struct({', '.join(values)})"
    return (
        f"WHEN {clause.match_sql} AND ({clause.condition}) "
        f"THEN struct(source.{step} AS step, '{clause.action}' AS action, {after_sql} AS after)"
    )


def _build_assignment_struct(
    schema: StructType, assignments: Assignments, prefix: str = ""
) -> Column:
    return struct(
        [
            as_column(value)
            for value in _resolve_assignments(schema, assignments, prefix)
        ]
    )


def _resolve_assignments(
    schema: StructType, assignments: Assignments, prefix: str
) -> list[Expression]:
    """Return one expression per schema column, casting assigned values to the column's type."""
    if unknown_cols := set(assignments) - set(schema.names):
        raise ValueError(f"cannot assign to unknown columns {sorted(unknown_cols)}")
    values = []
    for column in schema:
        name = identifier(column.name)
        sql_type = column.dataType.simpleString()
        value = assignments.get(column.name, prefix + name)
        if isinstance(value, str):
            values.append(f"CAST({value} AS {sql_type}) AS {name}")
        else:
            values.append(value.cast(sql_type).alias(column.name))
    return values
