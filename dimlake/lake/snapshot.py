"""Snapshot metadata recorded by each commit: the table's schema, properties and segments."""

import json
import re
from collections.abc import Container, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from typing import NamedTuple

from dimlake.lake.partitioning import Partitioning

# Segment content types: inserted rows, and copies of rows that were deleted or superseded.
DATA, DELETES = "data", "deletes"

Partitions = Container[int | None]
Properties = Mapping[str, object]


class BatchNumber(NamedTuple):
    series: str
    number: int


def format_batch_name(series: str, number: int) -> str:
    """Format the name of a batch in a series with monotonically increasing numbers."""
    return f"{series} #{number}"


def parse_batch_number(batch: str | None) -> BatchNumber | None:
    match = re.fullmatch(r"(.+) #([0-9]+)", batch or "")
    return match and BatchNumber(match[1], int(match[2]))


@dataclass(frozen=True)
class TableColumn:
    """A logical column and its physical name, which is immutable and never reused.

    Rows inserted before version ``added_in`` return the SQL constant ``default``, or null.
    """

    name: str
    type: str
    stored_as: str
    added_in: int = 0
    default: str | None = None

    @classmethod
    def added(
        cls, name: str, sql_type: str, version: int, default: str | None = None
    ) -> "TableColumn":
        """Create a column added in ``version``, with a previously unused physical name."""
        return cls(name, sql_type, f"_v{version}_{name}", version, default)


@dataclass(frozen=True)
class Segment:
    """A folder of Parquet files from a single write for one version, content type and partition."""

    write: str
    version: int
    content: str
    partition: int | None


@dataclass(frozen=True)
class Snapshot:
    """Metadata for one version of a table.

    ``operation`` is ``create``, ``alter`` (metadata only), ``append``, ``overwrite`` (rows changed)
    or ``replace`` (files changed, rows did not). ``truncates`` marks an overwrite that dropped all
    existing rows without writing delete files. ``last_numbers`` holds the highest applied batch
    number for each series.
    """

    version: int
    operation: str
    committed_at: datetime
    columns: tuple[TableColumn, ...]
    partitioning: Partitioning | None = None
    properties: Properties = field(default_factory=dict)
    segments: tuple[Segment, ...] = ()
    total_rows: int = 0
    inserted_rows: int = 0
    updated_rows: int = 0
    deleted_rows: int = 0
    batch: str | None = None
    truncates: bool = False
    last_numbers: Mapping[str, int] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def dtypes(self) -> list[tuple[str, str]]:
        return [(column.name, column.type) for column in self.columns]

    @property
    def sort_by(self) -> list[str]:
        """The sort columns for new files, excluding any that are no longer in the schema."""
        return [
            name for name in self.properties.get("sort_by", ()) if name in self.names
        ]

    @property
    def partitions(self) -> set[int | None]:
        return {segment.partition for segment in self.segments}

    @property
    def partition_sql(self) -> str:
        """The SQL expression for a row's partition value, which is null in unpartitioned tables."""
        return self.partitioning.sql() if self.partitioning else "CAST(NULL AS int)"

    def last_number(self, series: str) -> int:
        """Return the highest applied batch number for ``series``, or -1 if there is none."""
        return self.last_numbers.get(series, -1)

    def select(
        self, content: str | None = None, partitions: Partitions | None = None
    ) -> list[Segment]:
        """Return the snapshot's segments, optionally filtered by content type and partition."""
        return [
            segment
            for segment in self.segments
            if content in (None, segment.content)
            and (partitions is None or segment.partition in partitions)
        ]

    def successor(
        self,
        operation: str,
        batch: str | None = None,
        properties: Properties | None = None,
    ) -> "Snapshot":
        """Return a draft of the next version with no row changes and the earliest valid timestamp."""
        return Snapshot(
            version=self.version + 1,
            operation=operation,
            committed_at=self.committed_at + datetime.resolution,
            columns=self.columns,
            partitioning=self.partitioning,
            properties={**self.properties, **(properties or {})},
            segments=self.segments,
            total_rows=self.total_rows,
            batch=batch,
            last_numbers=dict(
                filter(None, [*self.last_numbers.items(), parse_batch_number(batch)])
            ),
        )

    def with_schema(self, dtypes: Iterable[tuple[str, str]]) -> "Snapshot":
        """Return a copy with the given schema, reusing columns with unchanged name and type."""
        existing = {(column.name, column.type): column for column in self.columns}
        columns = [
            existing.get(dtype) or TableColumn.added(*dtype, self.version)
            for dtype in dtypes
        ]
        return replace(self, columns=tuple(columns))

    def validate(self) -> None:
        """Raise ``ValueError`` if the schema or partition spec would make the table unreadable."""
        names = [name.lower() for name in self.names]
        if (
            not names
            or len(set(names)) < len(names)
            or any(n.startswith("_") for n in names)
        ):
            raise ValueError(
                f"columns need distinct names without a leading underscore: {names}"
            )
        # Exclude timezone-aware timestamps: their partition depends on the writer's session zone.
        time_columns = [
            column.name
            for column in self.columns
            if column.type in ("date", "timestamp_ntz")
        ]
        if self.partitioning and self.partitioning.column not in time_columns:
            raise ValueError(
                f"partitioning needs {self.partitioning.column} as a zoneless time"
            )

    def rebased_on(self, base: "Snapshot") -> "Snapshot":
        """Return a copy that reads all data up to ``base.version`` from the base's segments."""
        inherited_partitions = {
            s.partition for s in self.segments if s.version <= base.version
        }
        newer_segments = [s for s in self.segments if s.version > base.version]
        return replace(
            self,
            segments=(*base.select(partitions=inherited_partitions), *newer_segments),
        )

    def to_json(self) -> str:
        return json.dumps(
            asdict(self) | {"committed_at": self.committed_at.isoformat()}
        )

    @classmethod
    def from_json(cls, text: str) -> "Snapshot":
        record = json.loads(text)
        record["committed_at"] = datetime.fromisoformat(record["committed_at"])
        record["columns"] = tuple(TableColumn(**column) for column in record["columns"])
        record["segments"] = tuple(Segment(**segment) for segment in record["segments"])
        if record["partitioning"]:
            record["partitioning"] = Partitioning(**record["partitioning"])
        return cls(**record)
