"""Streaming commands. Each stores its checkpoint in ``--folder`` and resumes from it."""

from pyspark.sql import DataFrame, SparkSession

from dimlake.cli.arguments import Arguments, Commands, add_command
from dimlake.jobs.customer_changes import init_customer_history
from dimlake.jobs.raw_zone import RawZone
from dimlake.lake import LakeTable
from dimlake.lake.aggregates import StoredAggregate
from dimlake.lake.inspection import table_history
from dimlake.operators.checks import row_counts
from dimlake.plans.mirror import Mirror
from dimlake.plans.revenue import DASHBOARD, dashboard_view
from dimlake.sources.schemas import WAREHOUSE_DATASETS
from dimlake.sources.tables import read_table, stream_table
from dimlake.streaming import upkeep
from dimlake.streaming.inbox import AVAILABLE_NOW, TriggerConfig
from dimlake.streaming.ingest import ingest_lines, stream_text_files


def add_commands(subparsers: Commands) -> None:
    ingest_parser = add_command(subparsers, stream_files, "landing", "folder")
    ingest_parser.add_argument("dataset", choices=list(WAREHOUSE_DATASETS))
    for parser in (
        ingest_parser,
        add_command(subparsers, stream_sale_changes, "data", "table", "folder"),
        add_command(subparsers, stream_segment_changes, "data", "table", "folder"),
        add_command(subparsers, stream_dashboard, "data", "folder"),
    ):
        parser.add_argument("--files-per-batch", type=int)
        parser.add_argument(
            "--follow", action="store_true", help="keep waiting for new files"
        )


def stream_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest a dataset's text files as they arrive, and count the loaded and quarantined lines."""
    landing_path = RawZone(spark, args.landing).path(args.dataset)
    lines = stream_text_files(spark, landing_path, args.files_per_batch)
    ingested = ingest_lines(
        lines, WAREHOUSE_DATASETS[args.dataset], args.folder, _get_trigger_policy(args)
    )
    return row_counts(ingested._asdict())


def stream_sale_changes(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge changes into a table created by load-sales and list those with an unknown operation."""
    changes = stream_table(spark, args.data, "web_sales_changes", args.files_per_batch)
    sales = LakeTable(spark, args.table)
    return upkeep.apply_sale_changes(
        changes, sales, args.folder, _get_trigger_policy(args)
    )


def stream_segment_changes(spark: SparkSession, args: Arguments) -> DataFrame:
    """Maintain the SCD type 2 customer dimension, creating it on the first run."""
    dimension = init_customer_history(
        read_table(spark, args.data, "oltp_customer"), args.table
    )
    history = stream_table(spark, args.data, "customer_history", args.files_per_batch)
    upkeep.maintain_customer_history(
        history, dimension, args.folder, _get_trigger_policy(args)
    )
    return table_history(dimension)


def stream_dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally refresh the materialized dashboard aggregate with incoming order lines."""
    dashboard = StoredAggregate(spark, f"{args.folder}/{DASHBOARD.name}", DASHBOARD)
    lines = stream_table(spark, args.data, "oltp_lineitem", args.files_per_batch)
    mirror = Mirror.read(spark, args.data)
    upkeep.refresh_aggregate_incrementally(
        lines, mirror, dashboard, f"{args.folder}/inbox", _get_trigger_policy(args)
    )
    return dashboard_view(dashboard.read())


def _get_trigger_policy(args: Arguments) -> TriggerConfig:
    return TriggerConfig(keep_running=lambda: True) if args.follow else AVAILABLE_NOW
