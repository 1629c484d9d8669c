"""Publish versioned tables as catalog views so they can be queried with plain SQL."""

import json
import re
from dataclasses import astuple
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from dimlake.functions.sql import identifier
from dimlake.lake.segments import (
    ROW_ID,
    SEGMENT_COLUMNS,
    storage_schema_ddl,
    visible_sql,
)
from dimlake.lake.snapshot import DATA, DELETES, Segment, Snapshot
from dimlake.sources.catalog import Namespace
from dimlake.sources.files import Folder
from dimlake.workspace import make_unique_name

if TYPE_CHECKING:
    from dimlake.lake.table import LakeTable

_PUBLICATION = "publication"


def publish(table: "LakeTable", namespace: Namespace, name: str) -> DataFrame:
    """Publish the table as the view ``name``, refreshed on every commit until it is unpublished.

    A partitioned table also gets the table function ``<name>_between(start, end)``, which prunes
    partitions to that half-open time range; Spark resolves it after ``USE <namespace>``. The
    publication is recorded with the table, so every writer that shares the catalog keeps it up
    to date.
    """
    publication_id = make_unique_name(_PUBLICATION)
    record = json.dumps([namespace.name, namespace.folder, name])
    _publications_folder(table).publish_text(f"{publication_id}.json", record)
    return _publish_latest_version(table, namespace, name, publication_id)


def republish(table: "LakeTable") -> None:
    """Refresh the table's views to the latest version, skipping unpublished or replaced views."""
    publications = _publications_folder(table)
    for file_name in publications.matching("*.json"):
        database, folder, name = json.loads(publications.read_text(file_name))
        namespace = Namespace(table.spark, database, folder)
        properties = (
            namespace.details(name).get("table_properties")
            if namespace.has(name)
            else {}
        )
        if file_name == f"{(properties or {}).get(_PUBLICATION)}.json":
            _publish_latest_version(table, namespace, name, properties[_PUBLICATION])


def unpublish(namespace: Namespace, name: str) -> None:
    """Remove a published table from the catalog if it exists, without deleting its files."""
    if namespace.spark.catalog.databaseExists(identifier(namespace.name)):
        namespace.drop_view(name)
        namespace.spark.sql(
            f"DROP FUNCTION IF EXISTS {namespace.qualified(f'{name}_between')}"
        )
        _drop_file_tables(namespace, name, keep=None)


def _publications_folder(table: "LakeTable") -> Folder:
    return Folder(table.spark, f"{table.path}/publications")


def _publish_latest_version(
    table: "LakeTable", namespace: Namespace, name: str, publication_id: str
) -> DataFrame:
    """Register the latest version's segments as a new external table, then point the view at it.

    Readers always see a consistent version and need only Spark to query it.
    """
    snapshot = table.snapshot()
    file_table = make_unique_name(f"{name}_files")
    namespace.register(
        file_table,
        storage_schema_ddl(snapshot.columns),
        table.store.root,
        partition_by=SEGMENT_COLUMNS,
    )
    namespace.add_partitions(
        file_table,
        {table.store.location(s): _partition_values(s) for s in snapshot.segments},
    )
    source_table = namespace.qualified(file_table)
    function = namespace.qualified(f"{name}_between")
    view = namespace.create_view(
        name, _rows_sql(snapshot, source_table), {_PUBLICATION: publication_id}
    )
    table.spark.sql(f"DROP FUNCTION IF EXISTS {function}")
    if snapshot.partitioning:
        table.spark.sql(
            f"CREATE FUNCTION {function}{_range_function_sql(snapshot, source_table)}"
        )
    _drop_file_tables(namespace, name, keep=file_table)
    return view


def _rows_sql(
    snapshot: Snapshot, file_table: str, partition_filter: str = "true"
) -> str:
    def build_subquery(content: str) -> str:
        return f"(SELECT * FROM {file_table} WHERE _content = '{content}' AND {partition_filter})"

    from_clause = build_subquery(DATA)
    if snapshot.select(DELETES):
        from_clause += (
            f" LEFT ANTI JOIN {build_subquery(DELETES)} USING ({', '.join(ROW_ID)})"
        )
    return f"SELECT {', '.join(map(visible_sql, snapshot.columns))} FROM {from_clause}"


def _range_function_sql(snapshot: Snapshot, file_table: str) -> str:
    partitioning = snapshot.partitioning
    time_column = identifier(snapshot.partitioning.column)
    first, last = map(partitioning.sql_of, ("_start", "_end - INTERVAL 1 MICROSECOND"))
    query = _rows_sql(
        snapshot, file_table, f"_partition >= {first} AND _partition <= {last}"
    )
    return f"""(_start timestamp_ntz, _end timestamp_ntz) RETURNS TABLE
        RETURN SELECT * FROM ({query}) WHERE {time_column} >= _start AND {time_column} < _end"""


def _partition_values(segment: Segment) -> dict[str, object]:
    """Return a segment's catalog partition values, with null encoded as 0."""
    return {name: value or 0 for name, value in zip(SEGMENT_COLUMNS, astuple(segment))}


def _drop_file_tables(namespace: Namespace, name: str, keep: str | None) -> None:
    for table in namespace.tables():
        if table != keep and re.fullmatch(
            f"{re.escape(name)}_files_[0-9a-f]{{12}}", table
        ):
            namespace.drop_table(table)
