"""CLI argument parsing and command dispatch."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from spindrift.catalog import get_docstring_summary
from spindrift.cli.commands import COMMANDS
from spindrift.cli.options import Request, UsageError


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per COMMANDS entry, using handler docstrings as help."""
    parser = argparse.ArgumentParser(
        prog="spindrift",
        description="Coastal weather analytics and storm prediction on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=get_docstring_summary(command.run),
            description=inspect.getdoc(command.run),
        )
        for add_options in command.options:
            add_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse argv (sys.argv[1:] by default) and run the selected command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spindrift").setLevel(logging.INFO)
    try:
        COMMANDS[args.command].run(Request(args))
    except UsageError as error:
        parser.error(str(error))
