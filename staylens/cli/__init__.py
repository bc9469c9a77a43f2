"""Run a staylens job. Pass `@FILE` to read arguments from a file.

A topic is `kafka://host:port/name` or the path of a message table.
"""

import argparse
import inspect
import logging
import shlex
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from staylens.cli.commands import COMMANDS, query
from staylens.cli.options import OPTIONS
from staylens.registry import all_queries
from staylens.session import build_session


class _Parser(argparse.ArgumentParser):
    def convert_arg_line_to_args(self, arg_line: str) -> list[str]:
        return shlex.split(arg_line, comments=True)


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = _Parser(prog="staylens", description=__doc__, fromfile_prefix_chars="@")
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has set one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.name,
            help=_summary(command.run),
            description=_summary(command.run),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=command.run)
        for flag in (*command.required, *command.optional):
            subparser.add_argument(
                flag, required=flag in command.required, **OPTIONS[flag]
            )
        if command.run is query:
            _list_queries(subparser)
    return parser


def _list_queries(parser: argparse.ArgumentParser) -> None:
    queries = all_queries()
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    parser.epilog = "\n".join(
        f"{name}: {_summary(job)}" for name, job in queries.items()
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("staylens").setLevel(logging.INFO)
    args.run(spark or build_session(f"staylens {args.run.__name__}", args.master), args)
