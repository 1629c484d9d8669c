"""CLI with one subcommand per scheduled job, plus ``query`` and ``sql`` for ad hoc analysis."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dimlake.cli import lake, questions, streams, warehouse
from dimlake.cli.arguments import Arguments
from dimlake.errors import DimlakeError
from dimlake.session import build_session
from dimlake.sources.export import write_delimited


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    parser = argparse.ArgumentParser(prog="dimlake")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for group in (questions, warehouse, lake, streams):
        group.add_commands(subparsers)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("dimlake").setLevel(logging.INFO)
    try:
        result = args.run(SparkSession.getActiveSession() or build_session(), args)
    except DimlakeError as error:
        print(f"dimlake: {error}", file=sys.stderr)
        return 1
    if result is not None:
        _output_result(result, args)
    return 0


def _output_result(result: DataFrame, args: Arguments) -> None:
    if not args.output:
        result.show(args.show, truncate=False)
    elif args.format == "delimited":
        write_delimited(result, args.output)
    else:
        result.write.save(args.output, format=args.format)
