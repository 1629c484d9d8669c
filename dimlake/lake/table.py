"""A versioned table in which every write is an atomic commit."""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from dimlake.functions.sql import Expression, identifier, once, string_literal
from dimlake.lake import entries, publishing
from dimlake.lake.log import CommitLog
from dimlake.lake.partitioning import Partitioning
from dimlake.lake.segments import ROW_ID, SegmentStore
from dimlake.lake.snapshot import (
    DATA,
    DELETES,
    Partitions,
    Properties,
    Snapshot,
    TableColumn,
    parse_batch_number,
)
from dimlake.operators.changes import (
    INSERT,
    UPDATE,
    Assignments,
    MergeClause,
    sequential_merge_actions,
    merge_actions,
    assert_unique_keys,
    update_actions,
    update_rows,
)
from dimlake.operators.joins import key_range_predicate
from dimlake.workspace import staged

# Maximum number of pending batches per Spark job. Limits the size of the query plan.
BATCHES_PER_PASS = 12


class LakeTable:
    """A versioned table stored in the directory ``path``.

    Storage is append-only, so a DataFrame returned by a read stays pinned to its version, and a
    write stores only the changed rows. Writes that specify a ``batch`` name are idempotent: if
    that batch is already committed, the write is a no-op. Writes return the latest snapshot.
    Batches named with ``format_batch_name`` must arrive in ascending order, and are checked
    without reading the table history.

    Only one writer is supported at a time. A concurrent writer fails with ``CommitConflict`` and
    leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.log = CommitLog(
            spark, path, after_change=lambda: publishing.republish(self)
        )
        self.store = SegmentStore(spark, path)

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partitioning: Partitioning | None = None,
        properties: Properties | None = None,
    ) -> "LakeTable":
        """Create an empty table at version 0, or open the table if it already exists."""
        table = cls(spark, path)
        if not table.log.exists():
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            columns = tuple(
                TableColumn(f.name, f.dataType.simpleString(), f.name) for f in schema
            )
            now = datetime.now(UTC)
            table.log.commit(
                Snapshot(0, "create", now, columns, partitioning, properties or {})
            )
        return table

    @classmethod
    def create_from(
        cls,
        rows: DataFrame,
        path: str,
        partitioning: Partitioning | None = None,
        properties: Properties | None = None,
    ) -> "LakeTable":
        """Create a table and write ``rows`` as version 1. Rerunning is a no-op."""
        table = cls.create(
            rows.sparkSession, path, rows.schema, partitioning, properties
        )
        if table.version == 0:
            table.append(rows)
        return table

    @property
    def version(self) -> int:
        return self.log.latest_version()

    @property
    def properties(self) -> Properties:
        return self.snapshot().properties

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot of a readable version (default: latest)."""
        return self.log.snapshot(version)

    def applied_batches(self, prefix: str = "") -> set[str]:
        """Return the committed batch names that start with ``prefix``, with the prefix removed."""
        names = (
            snapshot.batch
            for snapshot in self.log.history()
            if snapshot.batch is not None
        )
        return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}

    def read(
        self,
        version: int | None = None,
        *,
        partitions: Partitions | None = None,
        current_schema: bool = False,
    ) -> DataFrame:
        """Read a version (default: latest) using either its own schema or the current schema."""
        snapshot = self.snapshot(version)
        columns = self.snapshot().columns if current_schema else snapshot.columns
        return self.store.live_rows(
            snapshot.select(partitions=partitions), columns
        ).drop(*ROW_ID)

    def read_as_of(self, timestamp: datetime) -> DataFrame:
        """Read the latest version committed at or before ``timestamp``."""
        return self.read(self.log.version_at(timestamp))

    def read_range(
        self, column: str, start: date, end: date, version: int | None = None
    ) -> DataFrame:
        """Read rows where ``start <= column < end``, pruning partitions when possible."""
        snapshot = self.snapshot(version)
        partitions = None
        if snapshot.partitioning and snapshot.partitioning.column == column:
            partitions = snapshot.partitioning.partitions_between(start, end)
        lower, upper = (
            f"{'TIMESTAMP_NTZ' if isinstance(bound, datetime) else 'DATE'} '{bound}'"
            for bound in (start, end)
        )
        df = self.read(snapshot.version, partitions=partitions)
        return df.filter(
            f"{identifier(column)} >= {lower} AND {identifier(column)} < {upper}"
        )

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows that match ``keys_df``, skipping data outside its key range."""
        df = self._candidates(self.snapshot(), keys_df).drop(*ROW_ID)
        return df.join(keys_df.distinct(), keys_df.columns, "left_semi").select(
            df.columns
        )

    def read_with_lineage(self) -> DataFrame:
        """Read the current rows with ``added_in``, the version that last wrote each row."""
        return (
            self._live(self.snapshot())
            .withColumnRenamed("_born", "added_in")
            .drop(*ROW_ID)
        )

    def changes(self, since: int, until: int | None = None) -> DataFrame:
        """Return the net changes after ``since``: removed (``sign`` -1) and added (+1) rows.

        An updated row appears with both signs. Only files written after ``since`` are read.
        """
        removed_df, added_df = self._net_changes(
            self.snapshot(since), self.snapshot(until)
        )
        return (
            removed_df.selectExpr("*", "-1 AS sign")
            .union(added_df.selectExpr("*", "1"))
            .drop(*ROW_ID)
        )

    def append(self, rows: DataFrame, *, batch: str | None = None) -> Snapshot:
        """Append rows, resolving columns by name. Missing columns get their default values."""
        if draft := self._draft("append", batch):
            self._commit(entries.write_bulk(self.store, rows, [draft]))
        return self.snapshot()

    def append_batches(
        self, rows: DataFrame, batch_column: str, batches: Sequence[str]
    ) -> Snapshot:
        """Append each pending batch as a separate version, in the given order.

        Pending batches share a single pass over ``rows`` instead of scanning it once per batch.
        """
        for drafts in self._passes("append", batches):
            pending_df = _assign_batch_versions(rows, batch_column, drafts)
            self._commit(entries.write_bulk(self.store, pending_df, drafts))
        return self.snapshot()

    def overwrite(
        self,
        rows: DataFrame,
        *,
        adopt_schema: bool = False,
        batch: str | None = None,
        properties: Properties | None = None,
    ) -> Snapshot:
        """Replace all rows, optionally updating the schema and properties in the same commit."""
        if draft := self._draft("overwrite", batch, properties):
            if adopt_schema:
                draft = draft.with_schema(rows.dtypes)
            draft = replace(
                draft,
                segments=(),
                truncates=True,
                total_rows=0,
                deleted_rows=draft.total_rows,
            )
            self._commit(entries.write_bulk(self.store, rows, [draft]))
        return self.snapshot()

    def update(
        self,
        assignments: Assignments,
        where: Expression = "true",
        *,
        batch: str | None = None,
    ) -> Snapshot:
        """Update rows matching ``where``. All expressions are evaluated on pre-update values."""
        if draft := self._draft("overwrite", batch):
            versioned_assignments = {
                **assignments,
                "_born": str(draft.version),
                "_row": "NULL",
            }
            self._apply(
                draft, update_actions(self._live(draft), versioned_assignments, where)
            )
        return self.snapshot()

    def backfill(self, assignments: Assignments) -> Snapshot:
        """Update all rows by rewriting the table, avoiding a shuffle and any delete files."""
        parent = self.snapshot()
        updated_df = update_rows(self.read(parent.version), assignments)
        draft = replace(parent.successor("overwrite"), segments=(), truncates=True)
        self._commit(entries.write_bulk(self.store, updated_df, [draft], UPDATE))
        return self.snapshot()

    def delete(self, where: Expression, *, batch: str | None = None) -> Snapshot:
        """Delete rows matching ``where``."""
        return self.replace_where(where, None, batch=batch)

    def replace_where(
        self, where: Expression, rows: DataFrame | None, *, batch: str | None = None
    ) -> Snapshot:
        """Delete rows matching ``where`` and insert ``rows`` in a single commit."""
        if draft := self._draft("overwrite", batch):
            self._exchange(draft, self._live(draft).filter(where), rows)
        return self.snapshot()

    def merge(
        self,
        source: DataFrame,
        on: Sequence[str],
        clauses: Sequence[MergeClause],
        *,
        unique_keys: bool = False,
        null_safe: bool = False,
        batch: str | None = None,
        properties: Properties | None = None,
    ) -> Snapshot:
        """Merge ``source`` into the table, applying the first matching clause to each source row.

        Duplicate source keys fail the job, and nothing is committed. Set ``unique_keys`` to skip
        this check when the source is already grouped by the merge key. With ``null_safe``, null
        keys compare as equal. ``properties`` are set in the same commit.
        """
        if draft := self._draft("overwrite", batch, properties):
            source = source if unique_keys else assert_unique_keys(source, on)
            clauses = _resolve_clauses(clauses, source, draft, born=str(draft.version))
            with staged(source, "merge_source") as staged_df:
                target_df = self._candidates(draft, staged_df.select(*on))
                self._apply(
                    draft, merge_actions(target_df, staged_df, on, clauses, null_safe)
                )
        return self.snapshot()

    def merge_batches(
        self,
        source: DataFrame,
        on: Sequence[str],
        clauses: Sequence[MergeClause],
        batch_column: str,
        batches: Sequence[str],
        newest_by: str | None = None,
    ) -> Snapshot:
        """Merge each pending batch as a separate version, in the given order.

        Each batch sees the result of the previous one, but pending batches share one table scan.
        Each batch is deduplicated by key, keeping the row with the highest ``newest_by``. Clauses
        must use SQL strings, and the source should be materialized because its keys may be reread.
        """
        for drafts in self._passes("overwrite", batches):
            pending_df = _assign_batch_versions(source, batch_column, drafts)
            actions = sequential_merge_actions(
                self._candidates(drafts[0], pending_df.select(*on)),
                pending_df,
                on,
                _resolve_clauses(clauses, pending_df, drafts[0], born="source._born"),
                step="_born",
                steps=[draft.version for draft in drafts],
                newest_by=newest_by,
            )
            self._commit(entries.write_backlog(self.store, actions, drafts))
        return self.snapshot()

    def restore(self, version: int) -> Snapshot:
        """Restore an earlier version's rows in a new commit, keeping the current schema."""
        latest = self.snapshot()
        removed_df, added_df = self._net_changes(self.snapshot(version), latest)
        self._exchange(
            latest.successor("overwrite"), added_df, removed_df.drop(*ROW_ID)
        )
        return self.snapshot()

    def add_column(
        self, name: str, sql_type: str, default: str | None = None
    ) -> Snapshot:
        """Append a column to the schema. Existing rows get the SQL constant ``default`` or null."""
        draft = self.snapshot().successor("alter")
        # Evaluate the default now to fail fast; an invalid one would break every later read.
        default_expr = f"CAST({default or 'NULL'} AS {sql_type})"
        sql_type = self.spark.sql(
            f"SELECT typeof({default_expr}), {default_expr} IS NULL"
        ).first()[0]
        column = TableColumn.added(name, sql_type, draft.version, default)
        return self.log.commit(replace(draft, columns=(*draft.columns, column)))

    def rename_column(self, name: str, new_name: str) -> Snapshot:
        """Rename a column from this version onward, without rewriting data files."""
        draft = self._alteration_of(name)
        columns = tuple(
            replace(c, name=new_name) if c.name == name else c for c in draft.columns
        )
        if draft.partitioning and draft.partitioning.column == name:
            draft = replace(
                draft, partitioning=replace(draft.partitioning, column=new_name)
            )
        return self.log.commit(replace(draft, columns=columns))

    def drop_column(self, name: str) -> Snapshot:
        """Drop a column from the current schema. Re-adding it does not restore its values."""
        draft = self._alteration_of(name)
        columns = tuple(column for column in draft.columns if column.name != name)
        return self.log.commit(replace(draft, columns=columns))

    def set_properties(self, properties: Properties) -> Snapshot:
        """Set table properties, such as ``compression``, ``sort_by`` or compaction limits."""
        return self.log.commit(
            self.snapshot().successor("alter", properties=properties)
        )

    def _alteration_of(self, column: str) -> Snapshot:
        latest = self.snapshot()
        if column not in latest.names:
            raise ValueError(f"the table has no column {column}")
        return latest.successor("alter")

    def _draft(
        self, operation: str, batch: str | None, properties: Properties | None = None
    ) -> Snapshot | None:
        """Return a draft snapshot for the next version, or None if the batch is already applied."""
        parent = self.snapshot()
        if parsed_batch := parse_batch_number(batch):
            is_applied = parsed_batch.number <= parent.last_number(parsed_batch.series)
        else:
            is_applied = batch is not None and batch in self.applied_batches()
        return None if is_applied else parent.successor(operation, batch, properties)

    def _passes(
        self, operation: str, batches: Sequence[str]
    ) -> Iterator[list[Snapshot]]:
        """Yield draft snapshots for the pending batches, one list per Spark job."""
        parent = self.snapshot()
        applied = self.applied_batches()
        pending = [batch for batch in batches if batch not in applied]
        for start in range(0, len(pending), BATCHES_PER_PASS):
            drafts = []
            for batch in pending[start : start + BATCHES_PER_PASS]:
                parent = parent.successor(operation, batch)
                drafts.append(parent)
            yield drafts
            parent = self.snapshot(parent.version)

    def _apply(self, draft: Snapshot, actions: DataFrame) -> None:
        self._commit(
            entries.write_changes(
                self.store, entries.build_action_entries(actions, draft), draft
            )
        )

    def _exchange(
        self, draft: Snapshot, removed_df: DataFrame, added_df: DataFrame | None
    ) -> None:
        changes_df = entries.build_delete_entries(removed_df, draft)
        if added_df is not None:
            changes_df = changes_df.unionByName(
                entries.build_data_entries(added_df, draft)
            )
        self._commit(entries.write_changes(self.store, changes_df, draft))

    def _commit(self, snapshots: Sequence[Snapshot]) -> None:
        for snapshot in snapshots:
            self.log.commit(snapshot)

    def _live(self, snapshot: Snapshot) -> DataFrame:
        return self.store.live_rows(snapshot.segments, snapshot.columns)

    def _candidates(self, snapshot: Snapshot, keys_df: DataFrame) -> DataFrame:
        """Return live rows within the key range. Most files are skipped if sorted by key."""
        return self._live(snapshot).filter(
            key_range_predicate(keys_df, snapshot.dtypes)
        )

    def _net_changes(self, old: Snapshot, new: Snapshot) -> tuple[DataFrame, DataFrame]:
        """Return the rows removed and added between two snapshots, using the newer schema."""
        if old.version > new.version:
            raise ValueError(f"version {old.version} comes after version {new.version}")
        snapshots = [self.snapshot(v) for v in range(old.version + 1, new.version + 1)]
        if any(snapshot.truncates for snapshot in snapshots):
            return self.store.live_rows(old.segments, new.columns), self._live(new)
        new_segments = [
            segment
            for snapshot in snapshots
            for segment in snapshot.segments
            if segment.version == snapshot.version and snapshot.operation != "replace"
        ]

        def scan_segments(content: str) -> DataFrame:
            df = self.store.scan(
                [s for s in new_segments if s.content == content], new.columns
            )
            return df.select(*map(identifier, new.names), *ROW_ID)

        added_df = scan_segments(DATA)
        removed_df = scan_segments(DELETES)
        if len(snapshots) > 1:
            transient_df = removed_df.filter(f"_born > {old.version}").select(ROW_ID)
            added_df = added_df.join(transient_df, ROW_ID, "left_anti").select(
                added_df.columns
            )
        return removed_df.filter(f"_born <= {old.version}"), added_df


def _assign_batch_versions(
    rows: DataFrame, batch_column: str, drafts: Sequence[Snapshot]
) -> DataFrame:
    """Filter rows to the drafts' batches and replace the batch column with the draft version."""
    when_clauses = " ".join(
        f"WHEN {string_literal(d.batch)} THEN {d.version}" for d in drafts
    )
    return (
        rows.select("*", once(_batch=col(batch_column).cast("string")))
        .withColumn("_born", expr(f"CASE _batch {when_clauses} END"))
        .filter("_born IS NOT NULL")
        .drop(batch_column, "_batch")
    )


def _resolve_clauses(
    clauses: Sequence[MergeClause], source: DataFrame, draft: Snapshot, born: str
) -> list[MergeClause]:
    """Resolve clause assignments, adding the row version and, for inserts, column defaults."""
    defaults = {c.name: c.default for c in draft.columns if c.default is not None}
    return [
        replace(
            clause,
            assignments={
                **(defaults if clause.action == INSERT else {}),
                **clause.values(draft.names, source.columns),
                "_born": born,
                "_row": "NULL",
            },
        )
        for clause in clauses
    ]
