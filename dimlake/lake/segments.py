"""Parquet storage layer that reads and writes the segments of a versioned table.

Each stored row is identified by the version that inserted it (``_born``) and a number (``_row``).
Deleting or updating a row writes a copy of the old row to a ``deletes`` segment (merge-on-read).
Reading live rows takes a single anti join on a unique, and therefore skew-free, join key, and the
changes between two versions can be read without scanning the rest of the table.
"""

from collections.abc import Iterable, Sequence
from dataclasses import astuple
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from dimlake.functions.sql import identifier
from dimlake.lake.snapshot import DATA, DELETES, Segment, Snapshot, TableColumn
from dimlake.sources.catalog import COMPRESSION
from dimlake.sources.files import FolderSize, TempFolderManager
from dimlake.sources.tables import create_local_df, union_all

ROW_ID = ["_born", "_row"]
SEGMENT_COLUMNS = ["_write", "_version", "_content", "_partition"]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def storage_schema_ddl(columns: Sequence[TableColumn]) -> str:
    """Return the DDL for the physical file schema, followed by the Hive-style partition columns."""
    data_ddl = "".join(
        f"{identifier(column.stored_as)} {column.type}, " for column in columns
    )
    partition_ddl = "_write string, _version int, _content string, _partition int"
    return f"{data_ddl}_born int, _row bigint, {partition_ddl}"


def visible_sql(column: TableColumn) -> str:
    """Return SQL that aliases a physical column to its logical name and applies its default."""
    expr = identifier(column.stored_as)
    if column.default is not None:
        expr = f"IF(_born < {column.added_in}, CAST({column.default} AS {column.type}), {expr})"
    return f"{expr} AS {identifier(column.name)}"


class SegmentStore:
    """Segment storage in the ``rows`` folder of the table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = TempFolderManager(spark, f"{path}/rows")

    @property
    def root(self) -> str:
        return self._folder.root

    def location(self, segment: Segment) -> str:
        return f"{self.root}/{_relative_path(segment)}"

    def size(self, segments: Iterable[Segment]) -> FolderSize:
        sizes = [self._folder.size(_relative_path(segment)) for segment in segments]
        return FolderSize(
            sum(size.files for size in sizes), sum(size.bytes for size in sizes)
        )

    def scan(
        self, segments: Iterable[Segment], columns: Sequence[TableColumn]
    ) -> DataFrame:
        """Read all rows in the segments with ``columns``, ``ROW_ID`` and ``SEGMENT_COLUMNS``."""
        if locations := [self.location(segment) for segment in segments]:
            reader = self.spark.read.schema(storage_schema_ddl(columns)).option(
                "basePath", self.root
            )
            raw_df = reader.parquet(*locations)
        else:
            raw_df = create_local_df(self.spark, [], storage_schema_ddl(columns))
        return raw_df.selectExpr(*map(visible_sql, columns), *ROW_ID, *SEGMENT_COLUMNS)

    def live_rows(
        self, segments: Sequence[Segment], columns: Sequence[TableColumn]
    ) -> DataFrame:
        """Read ``columns`` and ``ROW_ID`` from the segments with deletes applied.

        Partitions without deletes skip the anti join.
        """
        delete_segments = [s for s in segments if s.content == DELETES]
        dirty_partitions = {segment.partition for segment in delete_segments}
        dirty_segments = [
            s for s in segments if s.content == DATA and s.partition in dirty_partitions
        ]
        clean_segments = [
            s
            for s in segments
            if s.content == DATA and s.partition not in dirty_partitions
        ]
        dfs = []
        if clean_segments or not dirty_segments:
            dfs.append(self.scan(clean_segments, columns))
        if dirty_segments:
            deletes_df = self.scan(delete_segments, []).select(ROW_ID)
            dfs.append(
                self.scan(dirty_segments, columns).join(deletes_df, ROW_ID, "left_anti")
            )
        return union_all(dfs).select(
            *[identifier(column.name) for column in columns], *ROW_ID
        )

    def write(
        self,
        df: DataFrame,
        snapshot: Snapshot,
        version: int | None,
        content: str | None,
    ) -> list[Segment]:
        """Write ``df`` to a new folder in the table's sort order, without repartitioning.

        ``df`` must have the snapshot's columns, ``ROW_ID``, ``_version``, ``_content`` and
        ``_partition``. Pass ``version`` and ``content`` when they are constant across all rows to
        avoid sorting by them.
        """
        folder = self._folder.claim("_write=w")
        output_path = f"{self.root}/{folder}"
        partition_columns = SEGMENT_COLUMNS[1:]
        for static_value in takewhile(bool, (version, content)):
            output_path += f"/{partition_columns.pop(0)}={static_value}"
        projection = [
            f"{identifier(c.name)} AS {identifier(c.stored_as)}"
            for c in snapshot.columns
        ]
        compression = snapshot.properties.get("compression", COMPRESSION)
        if snapshot.sort_by:
            df = df.sortWithinPartitions(
                *partition_columns, *map(identifier, snapshot.sort_by)
            )
        output_df = df.selectExpr(*projection, *ROW_ID, *partition_columns)
        output_df.write.parquet(
            output_path, partitionBy=partition_columns, compression=compression
        )
        return self._segments_in(folder)

    def stored_segments(self) -> list[Segment]:
        """List all segments in storage, including those that no version references."""
        return self._segments_in("_write=*")

    def remove_if_own(self, segment: Segment) -> bool:
        """Remove a segment if this run wrote it."""
        return self._folder.remove_if_owned(_relative_path(segment))

    def _segments_in(self, write_glob: str) -> list[Segment]:
        segments = []
        for path in self._folder.matching(
            f"{write_glob}/_version=*/_content=*/_partition=*"
        ):
            write_id, version, content, partition = (
                name.split("=")[1] for name in path.split("/")
            )
            partition = None if partition == _NULL_PARTITION else int(partition)
            segments.append(Segment(write_id, int(version), content, partition))
        return segments


def _relative_path(segment: Segment) -> str:
    values = [_NULL_PARTITION if value is None else value for value in astuple(segment)]
    return "/".join(f"{name}={value}" for name, value in zip(SEGMENT_COLUMNS, values))
