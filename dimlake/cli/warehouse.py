"""Commands that load and maintain the sales warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dimlake.cli.arguments import Arguments, Commands, add_command, get_namespace
from dimlake.jobs import bulk_load, customer_activity, layout, star_load, warehouse
from dimlake.jobs.aggregates import aggregate_status, refresh_all
from dimlake.jobs.raw_zone import RawZone, stage_and_register
from dimlake.jobs.statistics import collect_statistics, read_statistics
from dimlake.jobs.versioned_star import VersionedStar
from dimlake.lake.aggregates import StoredAggregate
from dimlake.operators.checks import row_counts
from dimlake.plans.activity import FIRST_STATUS_YEAR, LAST_STATUS_YEAR, active_by_month
from dimlake.plans.mirror import Mirror
from dimlake.plans.revenue import DASHBOARD, MONTHLY_REVENUE_V2, dashboard_view
from dimlake.sources.layout import Layout
from dimlake.sources.schemas import WAREHOUSE_DATASETS
from dimlake.sources.tables import read_table


def add_commands(subparsers: Commands) -> None:
    add_command(subparsers, stage_raw, "data", "folder", namespace="raw")
    add_command(subparsers, load_mirror, "landing", "folder", namespace="mirror")

    parser = add_command(subparsers, load_star, "data", "folder", namespace="star")
    parser.add_argument("--history", action="store_true", help="with a type 2 customer")
    parser.add_argument(
        "--infer-members",
        action="store_true",
        help="keep lines of unknown products and suppliers",
    )

    add_command(
        subparsers, run_warehouse, "landing", "data", "folder", namespace="warehouse"
    )

    parser = add_command(subparsers, update_star, "data", "folder")
    parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        required=True,
        help="take lines loaded before this day",
    )

    parser = add_command(
        subparsers, backfill_snapshot, "data", "folder", namespace="star"
    )
    parser.add_argument("--first-year", type=int, default=FIRST_STATUS_YEAR)
    parser.add_argument("--last-year", type=int, default=LAST_STATUS_YEAR)
    parser.add_argument("--reload", type=int, nargs="+", default=(), metavar="YEAR")

    parser = add_command(subparsers, recluster, "folder", namespace="star")
    parser.add_argument("name", help="a table of the namespace")
    parser.add_argument("--distribute-by", required=True)
    parser.add_argument("--sort-by", nargs="+", default=())

    add_command(subparsers, roll_back, "folder", namespace="star").add_argument("name")
    add_command(subparsers, analyze, "folder", namespace="star").add_argument(
        "names", nargs="+"
    )


def stage_raw(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stage the raw input lines as text files under FOLDER/raw."""
    lines = read_table(spark, args.data, "landing_lines")
    return stage_and_register(lines, get_namespace(spark, args), WAREHOUSE_DATASETS)


def load_mirror(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load delimited text files into typed tables."""
    return bulk_load.load_mirror(
        RawZone(spark, args.landing), get_namespace(spark, args)
    )


def load_star(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the sales star schema."""
    mirror = Mirror.read(spark, args.data)
    star = get_namespace(spark, args)
    if args.infer_members:
        mirror = mirror.with_inferred_members()
    if args.history:
        star_load.load_history_star(
            mirror, read_table(spark, args.data, "customer_history"), star
        )
    else:
        star_load.load_star(mirror, star)
    star_load.load_calendar(star)
    return row_counts({table: star.read(table) for table in star.tables()})


def run_warehouse(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the full pipeline, from text files to the materialized dashboard aggregate."""
    nation, region = (
        read_table(spark, args.data, name) for name in ("nation", "region")
    )
    landing = RawZone(spark, args.landing)
    namespace = get_namespace(spark, args)
    return dashboard_view(warehouse.run_warehouse(landing, nation, region, namespace))


def update_star(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add new dimension members and order lines to the versioned star and refresh aggregates."""
    star = VersionedStar(spark, args.folder)
    star.catch_up(Mirror.read(spark, args.data), args.cutoff)
    aggregates = [
        StoredAggregate(spark, f"{args.folder}/{definition.name}", definition)
        for definition in (MONTHLY_REVENUE_V2, DASHBOARD)
    ]
    refresh_all(aggregates, star)
    return aggregate_status(aggregates, star)


def backfill_snapshot(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill missing or incomplete years of the monthly customer snapshot."""
    mirror = Mirror.read(spark, args.data)
    star = get_namespace(spark, args).create()
    snapshot = customer_activity.backfill_monthly_snapshot(
        mirror, star, args.first_year, args.last_year, args.reload
    )
    return active_by_month(snapshot).orderBy("year_month")


def recluster(spark: SparkSession, args: Arguments) -> None:
    """Rebuild a catalog table with new distribution and sort keys, and keep a backup."""
    namespace = get_namespace(spark, args)
    new_layout = Layout(args.distribute_by, tuple(args.sort_by))
    layout.promote_table(
        namespace, args.name, layout.rebuild(namespace, args.name, new_layout)
    )


def roll_back(spark: SparkSession, args: Arguments) -> None:
    """Restore a reclustered table from its backup."""
    layout.roll_back(get_namespace(spark, args), args.name)


def analyze(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute column statistics for catalog tables and store them with the tables."""
    collect_statistics(get_namespace(spark, args), args.names)
    return read_statistics(get_namespace(spark, args), args.names)
