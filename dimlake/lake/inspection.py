"""DataFrames for inspecting a versioned table's history, files, partitions and version diffs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from dimlake.functions.sql import identifier
from dimlake.lake.segments import ROW_ID
from dimlake.lake.snapshot import DATA, DELETES
from dimlake.lake.table import LakeTable
from dimlake.operators.statistics import column_statistics
from dimlake.sources.tables import create_local_df


def table_history(table: LakeTable) -> DataFrame:
    """Return one row per committed version, including expired ones, using only the commit log."""
    oldest_version = table.log.oldest_version()
    return create_local_df(
        table.spark,
        [
            (
                snapshot.version,
                snapshot.version - 1 or None,
                snapshot.operation,
                snapshot.batch,
                snapshot.inserted_rows,
                snapshot.updated_rows,
                snapshot.deleted_rows,
                snapshot.total_rows,
                snapshot.committed_at,
                snapshot.version >= oldest_version,
            )
            for snapshot in table.log.history()
        ],
        "version int, parent_version int, operation string, batch string, inserted_rows bigint, "
        "updated_rows bigint, deleted_rows bigint, total_rows bigint, made_current_at timestamp, "
        "is_readable boolean",
    )


def table_files(table: LakeTable, version: int | None = None) -> DataFrame:
    """Return the partition, content type, row count and size of each file in a version."""
    schema_ddl = "file_path string, added_in int, partition int, content string, size_bytes bigint"
    segments = table.snapshot(version).segments
    if not segments:
        return create_local_df(table.spark, [], f"{schema_ddl}, row_count bigint")
    return (
        table.store.scan(segments, [])
        .groupBy(
            expr("_metadata.file_path AS file_path"),
            expr("_version AS added_in"),
            expr("_partition AS partition"),
            expr("_content AS content"),
            expr("_metadata.file_size AS size_bytes"),
        )
        .agg(count("*").alias("row_count"))
    )


def file_groups(table: LakeTable) -> DataFrame:
    """Return the file count and total size for each retained version and partition."""
    snapshots = table.log.retained()
    sizes = {
        s: table.store.size([s]) for s in {s for v in snapshots for s in v.segments}
    }
    groups = [
        (
            snapshot.version,
            partition,
            sum(sizes[s].files for s in snapshot.select(partitions={partition})),
            sum(sizes[s].bytes for s in snapshot.select(partitions={partition})),
        )
        for snapshot in snapshots
        for partition in snapshot.partitions
    ]
    return create_local_df(
        table.spark,
        groups,
        "version int, partition int, file_count bigint, size_bytes bigint",
    )


def get_partition_stats(table: LakeTable, column: str) -> DataFrame:
    """Return ``live_rows``, ``column`` min/max and file stats per retained version and partition.

    All versions are computed in a single pass. Rows are aggregated by segment and the version that
    deleted them, then each version rolls up the groups that are still live in it.
    """
    snapshots = table.log.retained()
    segments = {segment for snapshot in snapshots for segment in snapshot.segments}
    columns = [c for c in table.snapshot().columns if c.name == column]
    deletes_df = table.store.scan(
        [s for s in segments if s.content == DELETES], []
    ).selectExpr(*ROW_ID, "_version AS retired_in")
    segment_stats_df = (
        table.store.scan([s for s in segments if s.content == DATA], columns)
        .join(deletes_df, ROW_ID, "left")
        .groupBy("_version", "_partition", "retired_in")
        .agg(
            count("*").alias("rows"),
            F.min(column).alias("low"),
            F.max(column).alias("high"),
        )
    )
    manifest_df = create_local_df(
        table.spark,
        [
            (v.version, s.version, s.partition)
            for v in snapshots
            for s in v.select(DATA)
        ],
        "in_version int, written_for int, in_partition int",
    )
    return (
        segment_stats_df.join(
            manifest_df, expr("_version = written_for AND _partition <=> in_partition")
        )
        .filter("retired_in IS NULL OR retired_in > in_version")
        .groupBy("in_version", "in_partition")
        .agg(
            F.sum("rows").alias("live_rows"),
            F.min("low").alias("lowest"),
            F.max("high").alias("highest"),
        )
        .join(
            file_groups(table),
            expr("in_version = version AND in_partition <=> partition"),
        )
        .select(
            "version",
            "partition",
            "live_rows",
            "lowest",
            "highest",
            "file_count",
            "size_bytes",
        )
    )


def diff_versions(
    table: LakeTable, key_columns: Sequence[str], since: int, until: int | None = None
) -> DataFrame:
    """Return ``change_type`` and the ``old`` and ``new`` row for each unique key that changed.

    The cost scales with the number of rows changed between the versions, not with the table size.
    """
    changes_df = table.changes(since, until)
    row_struct = f"struct({', '.join(map(identifier, changes_df.columns[:-1]))})"
    return (
        changes_df.groupBy(*key_columns)
        .agg(
            expr(f"first({row_struct}) FILTER (WHERE sign < 0) AS old"),
            expr(f"first({row_struct}) FILTER (WHERE sign > 0) AS new"),
        )
        .filter("NOT old <=> new")
        .selectExpr(
            *map(identifier, key_columns),
            "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' "
            "ELSE 'updated' END AS change_type",
            "old",
            "new",
        )
    )


def analyze(table: LakeTable) -> DataFrame:
    """Compute and return the latest version's column statistics, storing them with the table."""
    version = table.version
    stats_df = column_statistics(table.read(version))
    stats_table = LakeTable.create(
        table.spark, f"{table.path}/statistics", stats_df.schema
    )
    stats_table.overwrite(stats_df, batch=f"version {version}")
    return stats_table.read()
