"""CLI entry point: parses arguments and runs one command in a Spark session."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hazeline.cli.commands import COMMANDS
from hazeline.cli.options import ARGUMENTS, setting
from hazeline.errors import HazelineError
from hazeline.runtime.settings import BATCH_SETTINGS, default_settings

# Settings that only take effect at session startup. --conf overrides them.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code: 0 on success, or 1 if it raises a `HazelineError`."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    settings = dict(arguments.pop("conf"))
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("hazeline").setLevel(logging.INFO)
    try:
        if "spark" in inspect.signature(command).parameters:
            spark = _get_or_create_session(f"hazeline {command.__name__}", settings)
            with default_settings(spark, BATCH_SETTINGS):
                command(spark, **arguments)
        else:
            command(**arguments)
    except HazelineError as error:
        print(f"hazeline: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in `COMMANDS`, deriving arguments from its signature."""
    parser = argparse.ArgumentParser(
        prog="hazeline", description="Air Quality Index analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            if parameter.name != "spark":
                _add_argument(subparser, parameter)
        subparser.add_argument(
            "--conf",
            type=setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    is_option = parameter.kind is parameter.KEYWORD_ONLY
    name_or_flag = (
        f"--{parameter.name.replace('_', '-')}" if is_option else parameter.name
    )
    default_kwargs = (
        {} if parameter.default is parameter.empty else {"default": parameter.default}
    )
    parser.add_argument(name_or_flag, **ARGUMENTS[parameter.name], **default_kwargs)


def _get_or_create_session(app_name: str, settings: dict[str, str]) -> SparkSession:
    builder = SparkSession.builder
    if SparkSession.getActiveSession() is None:
        builder = builder.appName(app_name).config(map=STARTUP_SETTINGS)
    return builder.config(map=settings).getOrCreate()
