"""CLI entry point."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

import flightpulse
from flightpulse.cli.commands import COMMANDS
from flightpulse.cli.options import Run
from flightpulse.plans.catalog import get_docstring_summary


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="flightpulse", description=flightpulse.__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for function, arguments in COMMANDS.items():
        name = function.__name__.replace("_", "-")
        help_text = get_docstring_summary(function)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(function=function)
        for argument, kwargs in arguments.items():
            subparser.add_argument(argument, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("flightpulse").setLevel(logging.INFO)
    options.function(Run(options))
