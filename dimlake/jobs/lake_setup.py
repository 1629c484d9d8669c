"""Copy Parquet datasets to another location and register the copies in a lake's catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from dimlake.errors import MissingInput
from dimlake.functions.sql import identifier, string_literal
from dimlake.operators.checks import check_row_counts
from dimlake.parallel import parallel_map
from dimlake.sources.catalog import COMPRESSION, Namespace
from dimlake.sources.files import Folder
from dimlake.sources.schemas import TABLES
from dimlake.sources.tables import create_local_df, read_table, table_path, union_all

WEB_SHOP_TABLES = ("web_customer", "web_sales")


def copy_tables(
    spark: SparkSession,
    source: str,
    destination: str,
    tables: Sequence[str],
    compression: str = COMPRESSION,
) -> None:
    """Copy tables with all their columns to another data directory, overwriting existing copies.

    Nothing is written if a source table is missing, and the job fails if any copy fails.
    """
    if Folder(spark, source).uri == Folder(spark, destination).uri:
        raise ValueError("the destination of a copy cannot be its source")
    if missing := [
        name for name in tables if not Folder(spark, table_path(source, name)).exists()
    ]:
        raise MissingInput(f"{source} lacks the tables {missing}")

    def copy_table(name: str) -> None:
        df = spark.read.parquet(table_path(source, name))
        df.write.parquet(
            table_path(destination, name), "overwrite", compression=compression
        )

    parallel_map(spark, copy_table, tables)


def check_copies(
    spark: SparkSession, source: str, destination: str, tables: Sequence[str]
) -> DataFrame:
    """Compare source and destination row counts per table, and report each copy's column count."""
    dfs = parallel_map(
        spark, lambda name: spark.read.parquet(table_path(destination, name)), tables
    )
    copies = dict(zip(tables, dfs))
    col_counts = [(name, len(df.columns)) for name, df in copies.items()]
    return (
        check_row_counts(
            copies, {name: read_table(spark, source, name) for name in tables}
        )
        .join(
            create_local_df(spark, col_counts, "table_name string, column_count int"),
            "table_name",
        )
        .select("table_name", "expected_rows", "actual_rows", "column_count", "matches")
    )


def set_up_lake(
    source: str, lake: Namespace, tables: Sequence[str] = WEB_SHOP_TABLES
) -> DataFrame:
    """Copy tables into the lake as GZIP Parquet, register them, and return their column profiles.

    Use ``lake.drop()`` for teardown; it does not delete the data files.
    """
    copy_tables(lake.spark, source, lake.folder, tables, compression="gzip")
    lake.create()
    for name in tables:
        lake.register(name, TABLES[name].ddl, table_path(lake.folder, name))
        lake.refresh(name)
    return describe_with_counts(lake)


def describe_with_counts(namespace: Namespace) -> DataFrame:
    """Return each column's catalog metadata, with its null count and its table's row count."""

    def count_rows_and_nulls(table: str) -> DataFrame:
        df = namespace.read(table)
        exprs = [
            f"{string_literal(c)}, count(*) - count({identifier(c)})"
            for c in df.columns
        ]
        return df.selectExpr(
            "count(*) AS row_count", f"map({', '.join(exprs)}) AS nulls"
        ).select(
            lit(table).alias("table_name"),
            "row_count",
            explode("nulls").alias("column_name", "null_count"),
        )

    counts = union_all(map(count_rows_and_nulls, namespace.tables()))
    return namespace.describe().join(counts, ["table_name", "column_name"])
