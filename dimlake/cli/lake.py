"""Commands that set up the lake and manage its versioned tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dimlake.cli.arguments import Arguments, Commands, add_command, get_namespace
from dimlake.jobs import lake_setup, web_sales
from dimlake.lake import LakeTable, Partitioning, inspection, maintenance
from dimlake.sources.tables import create_local_df, read_table


def add_commands(subparsers: Commands) -> None:
    add_command(subparsers, set_up_lake, "data", "folder", namespace="lake")
    add_command(subparsers, drop_namespace, "folder", namespace="lake")
    add_command(subparsers, load_sales, "data", "table")
    add_command(subparsers, merge_nights, "table", "changes")
    add_command(subparsers, history, "table")
    add_command(subparsers, files, "table").add_argument("--version", type=int)

    time_travel = add_command(subparsers, read, "table").add_mutually_exclusive_group()
    time_travel.add_argument("--version", type=int)
    time_travel.add_argument(
        "--as-of", type=datetime.fromisoformat, help="a time, by default in UTC"
    )

    parser = add_command(subparsers, diff, "table")
    parser.add_argument("--key", nargs="+", required=True)
    parser.add_argument("--since", type=int, required=True)
    parser.add_argument("--until", type=int)

    add_command(subparsers, restore, "table").add_argument(
        "--version", type=int, required=True
    )

    parser = add_command(subparsers, compact, "table")
    parser.add_argument("--partitions", type=int, nargs="+")
    parser.add_argument("--target-file-bytes", type=int)

    parser = add_command(subparsers, repartition, "table")
    parser.add_argument("--column", required=True)
    parser.add_argument("--unit", choices=("year", "month", "day"), required=True)

    add_command(subparsers, expire, "table").add_argument(
        "--keep-last", type=int, required=True
    )


def set_up_lake(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the web shop tables and register them in the catalog."""
    return lake_setup.set_up_lake(args.data, get_namespace(spark, args))


def drop_namespace(spark: SparkSession, args: Arguments) -> None:
    """Drop a namespace from the catalog without deleting its files."""
    get_namespace(spark, args).drop()


def load_sales(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load web sales as version 1 of a versioned table."""
    sales = read_table(spark, args.data, "web_sales")
    return inspection.table_history(
        web_sales.load_sales(sales, args.table, track_changes=True)
    )


def merge_nights(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge pending nightly change batches into the web sales table."""
    web_sales.merge_nights(LakeTable(spark, args.table), args.changes)
    return history(spark, args)


def history(spark: SparkSession, args: Arguments) -> DataFrame:
    """List a table's versions."""
    return inspection.table_history(LakeTable(spark, args.table))


def files(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the files referenced by a table version."""
    return inspection.table_files(LakeTable(spark, args.table), args.version)


def read(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read the latest version of a table, or time travel to a version or timestamp."""
    table = LakeTable(spark, args.table)
    return table.read_as_of(args.as_of) if args.as_of else table.read(args.version)


def diff(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the rows that differ between two versions."""
    return inspection.diff_versions(
        LakeTable(spark, args.table), args.key, args.since, args.until
    )


def restore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Restore an earlier version's rows as a new version."""
    LakeTable(spark, args.table).restore(args.version)
    return history(spark, args)


def compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compact the given partitions, or by default those eligible under the table properties."""
    table = LakeTable(spark, args.table)
    if partitions := args.partitions or maintenance.partitions_to_compact(table):
        maintenance.compact(table, partitions, args.target_file_bytes)
    return _get_partition_stats(table)


def repartition(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rewrite a table with a new partitioning scheme."""
    table = LakeTable(spark, args.table)
    maintenance.change_partitioning(table, Partitioning(args.column, args.unit))
    return _get_partition_stats(table)


def expire(spark: SparkSession, args: Arguments) -> DataFrame:
    """Expire old versions and list the folders that no retained version references."""
    result = maintenance.expire_versions(LakeTable(spark, args.table), args.keep_last)
    folders = [
        (folder, folder in result.removed) for folder in (*result.removed, *result.left)
    ]
    return create_local_df(spark, folders, "unneeded_folder string, removed boolean")


def _get_partition_stats(table: LakeTable) -> DataFrame:
    return (
        inspection.file_groups(table)
        .filter(f"version = {table.version}")
        .orderBy("partition")
    )
