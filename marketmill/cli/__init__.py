"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from marketmill import __version__
from marketmill.cli import files, funding, markets, reports
from marketmill.cli.options import check_inputs_are_outside_output
from marketmill.session import build_session

COMMANDS = (*markets.COMMANDS, *funding.COMMANDS, *files.COMMANDS, *reports.COMMANDS)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Parsing sets ``run`` to the selected subcommand's handler."""
    parser = argparse.ArgumentParser(
        prog="marketmill",
        description="Stock rankings, startup funding extraction and delimited-file exchange.",
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for command in COMMANDS:
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 for invalid settings or inputs."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("marketmill").setLevel(logging.INFO)
    try:
        check_inputs_are_outside_output(options)
        options.run(spark or build_session(), options)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"marketmill: {error}", file=sys.stderr)
        return 1
    return 0
