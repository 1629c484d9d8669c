"""Table maintenance: compaction, repartitioning and version expiration. Row data is unchanged."""

import logging
import math
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, fields, replace
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from dimlake.functions.sql import identifier
from dimlake.lake.inspection import table_files
from dimlake.lake.partitioning import Partitioning
from dimlake.lake.publishing import republish
from dimlake.lake.segments import ROW_ID
from dimlake.lake.snapshot import DATA, DELETES, Partitions, Segment, Snapshot
from dimlake.lake.table import LakeTable
from dimlake.parallel import parallel_map

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CompactionPolicy:
    """Target file size and the per-partition small file and delete file thresholds for compaction.

    Each field is stored as a table property of the same name.
    """

    target_file_bytes: int = 346_870_912
    min_small_files: int = 16
    min_delete_files: int = 16

    @classmethod
    def of(cls, table: LakeTable) -> "CompactionPolicy":
        """Load the policy from the table properties, using defaults for unset values."""
        properties = table.properties
        return cls(
            **{
                f.name: int(properties[f.name])
                for f in fields(cls)
                if f.name in properties
            }
        )

    def as_properties(self) -> Mapping[str, object]:
        return asdict(self)


@dataclass(frozen=True)
class ExpirationResult:
    """Folders that no retained version references, split into removed and left in place."""

    removed: list[str]
    left: list[str]


def compaction_candidates(files_df: DataFrame, policy: CompactionPolicy) -> DataFrame:
    """Return file counts and an ``is_candidate`` compaction flag for each partition.

    ``files_df`` needs ``partition``, ``content`` and ``size_bytes``, as in ``table_files``.
    """
    is_data = f"content = '{DATA}'"
    return (
        files_df.groupBy("partition")
        .agg(
            expr(f"count_if({is_data}) AS data_files"),
            expr(
                f"count_if({is_data} AND size_bytes < {policy.target_file_bytes})"
            ).alias("small_data_files"),
            expr(f"count_if(NOT {is_data}) AS delete_files"),
            expr(f"sum(IF({is_data}, size_bytes, 0)) AS data_bytes"),
        )
        .selectExpr(
            "*",
            f"small_data_files >= {policy.min_small_files} "
            f"OR delete_files >= {policy.min_delete_files} AS is_candidate",
        )
    )


def partitions_to_compact(table: LakeTable) -> set[int | None]:
    """Return the partitions whose live files meet the table's compaction thresholds."""
    file_stats_df = compaction_candidates(
        table_files(table), CompactionPolicy.of(table)
    )
    return {row.partition for row in file_stats_df.filter("is_candidate").collect()}


def compact(
    table: LakeTable,
    partitions: Partitions | None = None,
    target_file_bytes: int | None = None,
) -> Snapshot:
    """Merge small files and apply deletes in the given partitions (default: all) in one commit.

    Partitions with no deletes and no more files than the target size requires are skipped.
    """
    parent = table.snapshot()
    selected = [p for p in parent.partitions if partitions is None or p in partitions]
    return table.log.commit(
        _rewrite_partitions(
            table, parent.successor("replace"), selected, target_file_bytes
        )
    )


def compact_if_due(table: LakeTable, min_changed_ratio: float = 0.1) -> None:
    """Compact partitions fragmented by small commits. Cheap enough to call after every commit.

    A partition is compacted when its data or delete segment count reaches the policy's file
    threshold and the changed bytes are at least ``min_changed_ratio`` of its size. This bounds
    write amplification to a constant factor regardless of partition size.
    """
    snapshot = table.snapshot()
    policy = CompactionPolicy.of(table)

    def needs_compaction(partition: int | None) -> bool:
        data, deletes = (
            snapshot.select(content, {partition}) for content in (DATA, DELETES)
        )
        if (
            len(data) < policy.min_small_files
            and len(deletes) < policy.min_delete_files
        ):
            return False
        sizes = [table.store.size([segment]).bytes for segment in (*data, *deletes)]
        return sum(sizes) - max(sizes) >= min_changed_ratio * sum(sizes)

    if candidates := set(filter(needs_compaction, snapshot.partitions)):
        compact(table, candidates)


def change_partitioning(
    table: LakeTable, partitioning: Partitioning | None
) -> Snapshot:
    """Rewrite the table with a new partition spec in one commit. Queries are unaffected."""
    parent = table.snapshot()
    draft = replace(parent.successor("replace"), partitioning=partitioning)
    live_df = table.store.live_rows(parent.segments, parent.columns).selectExpr(
        "*", f"{draft.partition_sql} AS _partition"
    )
    sorted_df = live_df.hint("rebalance", "_partition").sortWithinPartitions(
        "_partition", *ROW_ID
    )
    new_segments = table.store.write(sorted_df, draft, draft.version, DATA)
    return table.log.commit(replace(draft, segments=tuple(new_segments)))


def expire_versions(
    table: LakeTable, keep_last: int, purge_deleted_rows: bool = True
) -> ExpirationResult:
    """Expire all but the latest ``keep_last`` versions and delete unreferenced files.

    With ``purge_deleted_rows``, partitions that still contain rows deleted in expired versions are
    rewritten without them. The switch to the new files is atomic and precedes any file deletion,
    so retained versions stay readable if the job is interrupted.

    Only folders written by this run are removed, after published views have been refreshed.
    Folders from earlier runs are returned in ``left`` for a lifecycle rule or operator to remove.
    """
    if keep_last < 1:
        raise ValueError("the latest version cannot expire")
    min_version = table.version - keep_last + 1
    if min_version > max(table.log.oldest_version(), 1):
        base = table.snapshot(min_version)
        if purge_deleted_rows:
            base = _rewrite_partitions(
                table, base, {s.partition for s in base.select(DELETES)}, None
            )
        table.log.start_from(base)
    else:
        republish(table)

    snapshots = table.log.retained()
    referenced_segments = {
        segment for snapshot in snapshots for segment in snapshot.segments
    }
    latest_version = snapshots[-1].version if snapshots else 0
    result = ExpirationResult([], [])
    for segment in table.store.stored_segments():
        if segment not in referenced_segments and segment.version <= latest_version:
            locations = (
                result.removed if table.store.remove_if_own(segment) else result.left
            )
            locations.append(table.store.location(segment))
    logger.info(
        "%s: %d folders removed, %d left",
        table.path,
        len(result.removed),
        len(result.left),
    )
    return result


def _rewrite_partitions(
    table: LakeTable,
    snapshot: Snapshot,
    partitions: Collection[int | None],
    target_file_bytes: int | None,
) -> Snapshot:
    """Rewrite the partitions' live rows, one task per output file, and return the updated snapshot.

    Rows are range-partitioned into files by the table's sort order, then by insertion order.
    """
    target_bytes = target_file_bytes or CompactionPolicy.of(table).target_file_bytes
    sort_columns = [*map(identifier, snapshot.sort_by), *ROW_ID]

    def compact_partition(partition: int | None) -> list[Segment]:
        segments = snapshot.select(partitions={partition})
        data_size = table.store.size(snapshot.select(DATA, {partition}))
        num_files = max(
            1, min(data_size.files, math.ceil(data_size.bytes / target_bytes))
        )
        if num_files == data_size.files and not snapshot.select(DELETES, {partition}):
            return segments
        df = table.store.live_rows(segments, snapshot.columns)
        df = df.repartitionByRange(num_files, *sort_columns).sortWithinPartitions(
            *sort_columns
        )
        output_df = df.withColumn("_partition", lit(partition).cast("int"))
        return table.store.write(output_df, snapshot, snapshot.version, DATA)

    unchanged = [
        segment for segment in snapshot.segments if segment.partition not in partitions
    ]
    compacted = chain.from_iterable(
        parallel_map(table.spark, compact_partition, partitions)
    )
    return replace(snapshot, segments=(*unchanged, *compacted))
