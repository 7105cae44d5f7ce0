"""Command-line interface with one subcommand per job. Paths may be local or on any storage Spark can access."""

import argparse
import logging
from collections.abc import Sequence

from docklake.cli.commands import COMMANDS
from docklake.cli.options import OPTIONS, Invocation


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered subcommands."""
    parser = argparse.ArgumentParser(prog="docklake", description=__doc__)
    subcommands = parser.add_subparsers(
        required=True, dest="command", metavar="command"
    )
    for action, options in COMMANDS.items():
        name = action.__name__.replace("_", "-")
        subparser = subcommands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand, logging its progress and reports."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("docklake").setLevel(logging.INFO)
    options.action(Invocation(options))
