"""Commands that run queries and audits."""

from pyspark.sql import DataFrame, SparkSession

from dimlake import queries
from dimlake.cli.arguments import Arguments, Commands, add_command
from dimlake.lake import LakeTable
from dimlake.plans import anchor, audits
from dimlake.plans.mirror import Mirror
from dimlake.plans.star import Star
from dimlake.plans.views import register_star, register_views
from dimlake.queries.anchor import anchor_reconcile


def add_commands(subparsers: Commands) -> None:
    parser = add_command(subparsers, query, "data")
    parser.add_argument(
        "name", choices=sorted(queries.discover_queries()), metavar="NAME"
    )

    add_command(subparsers, list_queries)

    parser = add_command(subparsers, sql, "data")
    parser.add_argument("statement")
    parser.add_argument(
        "--star", help="answer from the star that load-star wrote to this folder"
    )
    parser.add_argument(
        "--versioned",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "FOLDER"),
        help="also show the latest version of a versioned table under a name",
    )

    parser = add_command(subparsers, reconcile, "data")
    parser.add_argument("--year", type=int, default=1995)
    parser.add_argument("--segment", default="AUTOMOBILE")
    parser.add_argument(
        "--stars",
        nargs=2,
        metavar=("TYPE_1", "TYPE_2"),
        help="the folders of two stored stars; without them, both are derived from the mirror",
    )

    parser = add_command(subparsers, check_grain, "data")
    parser.add_argument(
        "--stars", nargs="+", required=True, help="the folders of stored stars"
    )


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query."""
    return queries.discover_queries()[args.name](spark, args.data)


def list_queries(spark: SparkSession, args: Arguments) -> None:
    """Print the name and description of every predefined query."""
    for name, query_fn in sorted(queries.discover_queries().items()):
        print(f"{name}: {query_fn.__doc__.splitlines()[0]}")


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a Spark SQL statement on the source tables and the sales models."""
    register_views(spark, args.data)
    if args.star:
        register_star(spark, args.star)
    for name, folder in args.versioned:
        LakeTable(spark, folder).read().createOrReplaceTempView(name)
    return spark.sql(args.statement)


def reconcile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the revenue query against all three models and reconcile the results."""
    if not args.stars:
        return anchor_reconcile(spark, args.data, args.year, args.segment).orderBy(
            "region"
        )
    stars = [Star.read(spark, folder) for folder in args.stars]
    revenue_filter = anchor.RevenueFilter(args.year, args.segment)
    return anchor.reconcile(
        Mirror.read(spark, args.data), *stars, revenue_filter
    ).orderBy("region")


def check_grain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Audit stored star schemas for missing or duplicated order lines."""
    stars = {folder: Star.read(spark, folder) for folder in args.stars}
    return audits.grain_check(Mirror.read(spark, args.data), stars).orderBy("model")
