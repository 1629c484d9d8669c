"""Convert row changes into *entries*, the data and delete records of a commit, and write them.

Row IDs are assigned and entries are counted only after the last shuffle. In that stage only the
task attempt whose files are committed has any effect, so executor failures cannot produce
duplicate row IDs or incorrect counts.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from dimlake.functions.sql import identifier
from dimlake.lake.segments import ROW_ID, SegmentStore
from dimlake.lake.snapshot import DATA, DELETES, Snapshot
from dimlake.operators.changes import DELETE, INSERT, UPDATE

# Entry types produced by each action. An update adds the new row and deletes the old one.
_CONTENT_TYPES_BY_ACTION = {
    INSERT: (DATA,),
    UPDATE: (DATA, DELETES),
    DELETE: (DELETES,),
}

_SALTS_PER_PARTITION = 4


def build_data_entries(
    df: DataFrame, draft: Snapshot, action: str = INSERT
) -> DataFrame:
    """Build data entries for ``df``, versioned by its ``_born`` column or else by the draft."""
    if unknown_columns := set(df.columns) - {*draft.names, "_born"}:
        raise ValueError(f"the table has no columns {sorted(unknown_columns)}")
    version_expr = "_born" if "_born" in df.columns else draft.version
    column_exprs = [
        f"CAST({identifier(c.name) if c.name in df.columns else c.default or 'NULL'} "
        f"AS {c.type}) AS {identifier(c.name)}"
        for c in draft.columns
    ]
    return df.selectExpr(
        *column_exprs,
        f"{version_expr} AS _born",
        "bigint(NULL) AS _row",
        f"{version_expr} AS _version",
        f"'{DATA}' AS _content",
        f"'{action}' AS _action",
    )


def build_delete_entries(df: DataFrame, draft: Snapshot) -> DataFrame:
    """Build delete entries for the existing table rows in ``df``."""
    return df.selectExpr(
        "*",
        f"{draft.version} AS _version",
        f"'{DELETES}' AS _content",
        f"'{DELETE}' AS _action",
    )


def build_action_entries(actions: DataFrame, draft: Snapshot) -> DataFrame:
    """Build entries for the actions of an update or a merge."""
    return _split(actions.selectExpr("*", f"{draft.version} AS _version"), draft)


def write_bulk(
    store: SegmentStore, df: DataFrame, drafts: Sequence[Snapshot], action: str = INSERT
) -> list[Snapshot]:
    """Append rows, shuffling only if each task would otherwise write to many partitions."""
    draft = drafts[0]
    needs_rebalance = (
        draft.partitioning is not None and draft.partitioning.unit != "year"
    )
    entries = _prepare_for_write(
        build_data_entries(df, draft, action), draft, needs_rebalance
    )
    return _write(store, entries, drafts, [action], DATA)


def write_changes(
    store: SegmentStore, entries: DataFrame, draft: Snapshot
) -> list[Snapshot]:
    """Write entries of any type, rebalanced to avoid small files; Spark splits large partitions."""
    return _write(store, _prepare_for_write(entries, draft, gather=True), [draft])


def write_backlog(
    store: SegmentStore, backlog: DataFrame, drafts: Sequence[Snapshot]
) -> list[Snapshot]:
    """Like ``write_changes``, for ``sequential_merge_actions`` with the draft versions as steps.

    A row added in one version and deleted in a later one needs the same row ID in both entries,
    so each key's actions are exploded only after the ID has been assigned.
    """
    draft = drafts[0]
    if draft.partitioning:
        first_partition = draft.partitioning.sql("coalesce(before, actions[0].after)")
        backlog = backlog.withColumn("_partition", expr(first_partition))
    actions = (
        _rebalance(backlog, draft)
        .withColumn("_new_row", monotonically_increasing_id())
        .selectExpr("*", "posexplode(actions) AS (nth, this)")
        .selectExpr(
            "_new_row",
            "this.step AS _version",
            "this.action",
            "IF(nth = 0, before, get(actions, nth - 1).after) AS before",
            "this.after",
        )
    )
    entries = _split(actions, draft).withColumns(
        {"_row": coalesce("_row", "_new_row"), "_partition": expr(draft.partition_sql)}
    )
    return _write(store, entries, drafts)


def _split(actions: DataFrame, draft: Snapshot) -> DataFrame:
    """Explode each action into one entry per content type, passing other columns through."""
    cases = " ".join(
        f"WHEN '{action}' THEN array({', '.join(map(repr, content_types))})"
        for action, content_types in _CONTENT_TYPES_BY_ACTION.items()
    )
    return actions.selectExpr(
        "*", f"explode(CASE action {cases} END) AS _content"
    ).selectExpr(
        "* EXCEPT (action, before, after)",
        "action AS _action",
        *[
            f"IF(_content = '{DATA}', after.{name}, before.{name}) AS {name}"
            for name in map(identifier, (*draft.names, *ROW_ID))
        ],
    )


def _prepare_for_write(entries: DataFrame, draft: Snapshot, gather: bool) -> DataFrame:
    """Add the partition column, rebalance if ``gather`` is set, and assign missing row IDs."""
    entries = entries.selectExpr("*", f"{draft.partition_sql} AS _partition")
    if gather:
        entries = _rebalance(entries, draft)
    return entries.withColumn("_row", coalesce("_row", monotonically_increasing_id()))


def _rebalance(df: DataFrame, draft: Snapshot) -> DataFrame:
    """Shuffle rows by partition and salt; AQE then coalesces or splits the output by size."""
    if not draft.partitioning:
        return df.hint("rebalance")
    salted = df.withColumn("_lane", spark_partition_id() % _SALTS_PER_PARTITION)
    return salted.hint("rebalance", "_partition", "_lane").drop("_lane")


def _write(
    store: SegmentStore,
    entries: DataFrame,
    drafts: Sequence[Snapshot],
    actions: Sequence[str] = tuple(_CONTENT_TYPES_BY_ACTION),
    content: str | None = None,
) -> list[Snapshot]:
    """Write entries in one Spark job, and add segments and row counts to the consecutive drafts."""
    observation = Observation()
    counters = [
        expr(
            f"count_if(_version = {draft.version} AND _action = '{action}' "
            f"AND _content = '{_CONTENT_TYPES_BY_ACTION[action][0]}') AS {action}_{draft.version}"
        )
        for draft in drafts
        for action in actions
    ]
    version = drafts[0].version if len(drafts) == 1 else None
    new_segments = store.write(
        entries.observe(observation, *counters), drafts[0], version, content
    )
    counts = observation.get if new_segments else {}

    snapshots = []
    segments = drafts[0].segments
    total_rows = drafts[0].total_rows
    for draft in drafts:
        inserted, updated, deleted = (
            counts.get(f"{action}_{draft.version}", 0)
            for action in (INSERT, UPDATE, DELETE)
        )
        segments += tuple(
            segment for segment in new_segments if segment.version == draft.version
        )
        total_rows += inserted - deleted
        snapshots.append(
            replace(
                draft,
                segments=segments,
                total_rows=total_rows,
                inserted_rows=inserted,
                updated_rows=updated,
                deleted_rows=draft.deleted_rows + deleted,
            )
        )
    return snapshots
