"""Catalog namespaces that use only external tables, so dropping a table never deletes data."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dimlake.errors import DimlakeError
from dimlake.functions.sql import identifier, string_literal
from dimlake.sources.files import Folder
from dimlake.sources.layout import Layout
from dimlake.sources.tables import create_local_df
from dimlake.workspace import make_unique_folder_path, make_unique_name

COMPRESSION = "zstd"


@dataclass(frozen=True)
class Namespace:
    """A catalog database and its root folder, which holds one subfolder per table."""

    spark: SparkSession
    name: str
    folder: str

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Namespace":
        """Create a uniquely named namespace in the shared working folder."""
        return cls(
            spark, make_unique_name(label), make_unique_folder_path(spark, label)
        ).create()

    def qualified(self, table: str) -> str:
        """Return the qualified table name, quoted for SQL."""
        return f"{identifier(self.name)}.{identifier(table)}"

    def path(self, table: str) -> str:
        """Return the default storage path for a table."""
        if not table.isidentifier():
            raise ValueError(f"{table!r} is not a table name")
        return f"{self.folder}/{table}"

    def create(self) -> "Namespace":
        """Create the namespace if it does not exist.

        The database location is an empty placeholder because Spark deletes it on ``DROP DATABASE``.
        """
        placeholder = self._location(f"{self.folder}/_namespace")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(self.name)} {placeholder}"
        )
        return self

    def drop(self) -> None:
        """Drop the namespace and its tables and views if it exists, keeping all data files.

        Raises ``DimlakeError`` if the drop would delete files, as it can for a namespace created
        elsewhere.
        """
        if not self.spark.catalog.databaseExists(identifier(self.name)):
            return
        location = self.spark.catalog.getDatabase(identifier(self.name)).locationUri
        if Folder(self.spark, location).matching("*"):
            raise DimlakeError(
                f"dropping {self.name} would remove the files in {location}"
            )
        for table in self.tables():
            self._refuse_managed(table)
        self.spark.sql(f"DROP DATABASE {identifier(self.name)} CASCADE")

    def recreate(self) -> "Namespace":
        """Drop the namespace and recreate it with no tables or views."""
        self.drop()
        return self.create()

    def tables(self) -> list[str]:
        """Return the sorted names of the namespace's tables and views."""
        table_rows = self.spark.sql(f"SHOW TABLES IN {identifier(self.name)}").collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def details(self, table: str) -> dict:
        """Return a table's catalog metadata, such as its type, columns, location and statistics."""
        return json.loads(
            self.spark.sql(
                f"DESCRIBE EXTENDED {self.qualified(table)} AS JSON"
            ).collect()[0][0]
        )

    def describe(self) -> DataFrame:
        """Return one row per column of every table and view."""
        columns = []
        for table in self.tables():
            kind = self.details(table)["type"]
            for ordinal, field in enumerate(self.read(table).schema, start=1):
                columns.append(
                    (table, field.name, ordinal, field.dataType.simpleString(), kind)
                )
        return create_local_df(
            self.spark,
            columns,
            "table_name string, column_name string, ordinal int, data_type string, "
            "table_kind string",
        )

    def register(
        self,
        table: str,
        columns: str,
        location: str | None = None,
        *,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
        comment: str | None = None,
        replace: bool = False,
    ) -> None:
        """Register files as an external table. Keep an existing table unless ``replace`` is set."""
        if replace:
            self.drop_table(table)
        clauses = [f"USING {file_format}"]
        if options:
            clauses.append(f"OPTIONS ({_format_properties(options)})")
        if partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(identifier, partition_by))})"
            )
        if comment:
            clauses.append(f"COMMENT {string_literal(comment)}")
        clauses.append(self._location(location or self.path(table)))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({columns}) {' '.join(clauses)}"
        )

    def add_partitions(
        self, table: str, partitions: Mapping[str, Mapping[str, object]]
    ) -> None:
        """Add partitions to a table from a mapping of location to partition values."""
        if partitions:
            specs = " ".join(
                f"PARTITION ({_format_properties(values)}) {self._location(location)}"
                for location, values in partitions.items()
            )
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} ADD IF NOT EXISTS {specs}"
            )

    def create_table(
        self,
        table: str,
        columns: str,
        compression: str = COMPRESSION,
        comment: str | None = None,
    ) -> None:
        """Create an empty Parquet table if it does not exist."""
        Folder(self.spark, self.path(table)).create()
        self.register(
            table, columns, options={"compression": compression}, comment=comment
        )

    def save(
        self, table: str, df: DataFrame, layout: Layout | None = None
    ) -> DataFrame:
        """Save ``df`` as a table, overwriting any existing one, and return the saved table."""
        writer = layout.writer(df) if layout else df.write
        writer.saveAsTable(
            self.qualified(table),
            format="parquet",
            mode="overwrite",
            path=self._folder_to_write(table).uri,
            compression=COMPRESSION,
            partitionOverwriteMode="static",
        )
        return self.read(table)

    def insert(
        self, table: str, df: DataFrame, columns: Sequence[str] | None = None
    ) -> None:
        """Append rows by column position. If ``columns`` is given, unlisted columns are null."""
        if columns is not None:
            schema = self.read(table).schema
            if unknown_columns := set(columns) - set(schema.names):
                raise ValueError(f"{table} has no columns {sorted(unknown_columns)}")
            df = df.toDF(*columns).select(
                [
                    f.name if f.name in columns else lit(None).cast(f.dataType)
                    for f in schema
                ]
            )
        df.write.insertInto(self.qualified(table))

    def create_view(
        self, view: str, query: str, properties: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Create or replace a view and return it as a DataFrame."""
        clause = (
            f"TBLPROPERTIES ({_format_properties(properties)})" if properties else ""
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(view)} {clause} AS {query}"
        )
        return self.read(view)

    def drop_view(self, view: str) -> None:
        self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(view)}")

    def drop_table(self, table: str) -> None:
        """Drop an external table if it exists, keeping its data files."""
        if self.has(table):
            self._refuse_managed(table)
            self.spark.sql(f"DROP TABLE {self.qualified(table)}")

    def rename(self, table: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} RENAME TO {self.qualified(new_name)}"
        )

    def refresh(self, table: str) -> None:
        """Refresh cached metadata to pick up files written directly to the table's location."""
        self.spark.catalog.refreshTable(self.qualified(table))

    def set_properties(self, table: str, properties: Mapping[str, object]) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} SET TBLPROPERTIES ({_format_properties(properties)})"
        )

    def analyze(self, table: str, columns: bool = False) -> int:
        """Compute size and row count statistics for the optimizer, and return the row count.

        If ``columns`` is set, also compute each column's min, max, null count and distinct count.
        """
        scope = "FOR ALL COLUMNS" if columns else ""
        self.spark.sql(
            f"ANALYZE TABLE {self.qualified(table)} COMPUTE STATISTICS {scope}"
        )
        return self.details(table)["statistics"]["num_rows"]

    def _folder_to_write(self, table: str) -> Folder:
        """Return the default folder, or a new one if another table, such as a backup, uses it."""
        default = Folder(self.spark, self.path(table))
        other_tables = (
            [name for name in self.tables() if name != table.lower()]
            if default.exists()
            else []
        )
        locations = filter(
            None, (self.details(name).get("location") for name in other_tables)
        )
        if any(
            Folder(self.spark, location).uri == default.uri for location in locations
        ):
            return Folder(self.spark, self.path(make_unique_name(table)))
        return default

    def _location(self, path: str) -> str:
        # Use an absolute URI: the catalog resolves relative paths against its warehouse directory.
        return f"LOCATION {string_literal(Folder(self.spark, path).uri)}"

    def _refuse_managed(self, table: str) -> None:
        if self.details(table)["type"] == "MANAGED":
            raise DimlakeError(
                f"dropping the managed table {table} would remove its files"
            )


def _format_properties(values: Mapping[str, object]) -> str:
    return ", ".join(
        f"{identifier(k)} = {string_literal(str(v))}" for k, v in values.items()
    )
