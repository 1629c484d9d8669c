"""Arguments shared by the CLI commands."""

import argparse
from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from dimlake.sources.catalog import Namespace

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

_LOCATION_HELP = {
    "data": "the folder of Parquet source tables",
    "landing": "the folder with one sub-folder of text files per dataset",
    "folder": "the folder that the job writes to",
    "table": "the folder of a versioned table",
    "changes": "the Parquet folder of the nightly changes",
}


class Commands(Protocol):
    """The return type of ``ArgumentParser.add_subparsers``."""

    def add_parser(self, name: str, **kwargs: object) -> argparse.ArgumentParser: ...


def add_command(
    subparsers: Commands, handler: Command, *locations: str, namespace: str = ""
) -> argparse.ArgumentParser:
    """Add a subcommand named after its handler, with required locations and output options."""
    name = handler.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    for location in locations:
        parser.add_argument(
            f"--{location}", required=True, help=_LOCATION_HELP[location]
        )
    if namespace:
        parser.add_argument(
            "--namespace", default=namespace, help="the catalog database"
        )
    parser.add_argument("--output", help="write the whole result to this new folder")
    parser.add_argument(
        "--format", choices=("parquet", "json", "delimited"), default="parquet"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )
    return parser


def get_namespace(spark: SparkSession, args: Arguments) -> Namespace:
    return Namespace(spark, args.namespace, args.folder)
