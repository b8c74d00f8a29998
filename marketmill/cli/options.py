"""Helpers for declaring CLI commands and their shared options."""

from __future__ import annotations

import datetime
import json
import posixpath
from argparse import Namespace
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from pathlib import Path, PurePosixPath

from pyspark.sql import SparkSession

from marketmill.sources.jdbc import Database

Option = tuple[str, Mapping[str, object]]
Handler = Callable[[SparkSession, Namespace], None]


class InputPath(str):
    """Marker type for a command's input paths."""


@dataclass(frozen=True)
class Command:
    """A subcommand that takes its name and help text from its handler's name and docstring."""

    run: Handler
    options: tuple[Option, ...]

    @property
    def name(self) -> str:
        """The subcommand name used on the command line."""
        return self.run.__name__.replace("_", "-")

    def add_to(self, subparsers) -> None:
        """Add the command to the subparsers of an ``ArgumentParser``."""
        summary = self.run.__doc__.partition("\n")[0]
        parser = subparsers.add_parser(
            self.name, help=summary, description=self.run.__doc__
        )
        for flag, kwargs in self.options:
            parser.add_argument(flag, **kwargs)
        parser.set_defaults(run=self.run)


def command(*options: Option) -> Callable[[Handler], Command]:
    """Return a decorator that wraps a handler in a ``Command`` with the given options."""
    return lambda handler: Command(handler, options)


def option(flag: str, help_text: str, **kwargs) -> Option:
    """Define an option. Extra keyword arguments are passed to ``add_argument``."""
    return flag, {"help": help_text, **kwargs}


def flag_option(flag: str, help_text: str) -> Option:
    """Define a boolean flag."""
    return option(flag, help_text, action="store_true")


def input_path_option(flag: str, help_text: str) -> Option:
    """Define a required input path, which must be outside the output folder."""
    return option(flag, help_text, type=InputPath, metavar="PATH", required=True)


def date(flag: str, help_text: str, required: bool = False) -> Option:
    """Define an option that takes an ISO date, such as 2012-03-08."""
    return option(
        flag,
        help_text,
        type=datetime.date.fromisoformat,
        metavar="DATE",
        required=required,
    )


TABLES_OPTION = input_path_option(
    "--tables", "the folder that holds each input table as <name>.parquet"
)
OUTPUT_OPTION = option(
    "--output", "the folder for the results", metavar="PATH", required=True
)
DATABASE_OPTIONS = (
    option("--jdbc-url", "the address of the database", metavar="URL"),
    option(
        "--jdbc-options", "a JSON file with the login and other JDBC options", type=Path
    ),
)


def database_from_options(options: Namespace) -> Database:
    """Build a ``Database`` from the parsed ``DATABASE_OPTIONS``."""
    if not options.jdbc_url:
        raise ValueError("--jdbc-url is needed to reach the database")
    jdbc_options = (
        json.loads(options.jdbc_options.read_text()) if options.jdbc_options else {}
    )
    return Database(options.jdbc_url, jdbc_options)


def check_inputs_are_outside_output(options: Namespace) -> None:
    """Reject input paths inside the output folder, where results could overwrite them."""
    input_paths = [
        value for value in vars(options).values() if isinstance(value, InputPath)
    ]
    for path in input_paths if options.output else []:
        if PurePosixPath(posixpath.abspath(path)).is_relative_to(
            posixpath.abspath(options.output)
        ):
            raise ValueError(f"the input {path} lies inside the output folder")
