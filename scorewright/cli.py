"""Command-line interface: ``python -m scorewright <job or query> --input-dir ... [--output-dir ...]``.

Every public function in ``plans`` and ``streaming`` whose signature starts with ``(spark, input_dir)`` is exposed
as a subcommand, as are the two database extraction jobs. Every parameter except the session becomes an option.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any, get_type_hints

from pyspark.sql import DataFrame

from scorewright import plans, streaming
from scorewright.plans.suppliers.extract import (
    extract_suppliers,
    snapshot_platform_table,
)
from scorewright.session import build_session
from scorewright.sources.jdbc import Database

Command = Callable[..., DataFrame]

DATABASE_COMMANDS = (extract_suppliers, snapshot_platform_table)

_OPTION_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    float | None: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    Sequence[int]: {"type": int, "nargs": "+"},
    Database: {"type": Database.at, "metavar": "JDBC_URL"},
}


def get_commands() -> dict[str, Command]:
    """Discover all commands and return them keyed by name."""
    commands = {command.__name__: command for command in DATABASE_COMMANDS}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if leading_params == ["spark", "input_dir"] and not name.startswith(
                    "_"
                ):
                    commands[name] = function
    return dict(sorted(commands.items()))


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="scorewright", description="Run a job or query and show its first rows."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for name, command in get_commands().items():
        description = inspect.getdoc(command).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
        subparser.add_argument(
            "--result-path",
            help="also store the returned rows as Parquet in this new folder",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    result_path = options.pop("result_path")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("scorewright").setLevel(logging.INFO)
    spark = build_session()
    result_df = command(spark, **options)
    if result_path:
        result_df.write.parquet(result_path)
        result_df = spark.read.parquet(result_path)
    result_df.show()


def _add_options(parser: argparse.ArgumentParser, command: Command) -> None:
    type_hints = get_type_hints(command)
    for parameter in list(inspect.signature(command).parameters.values())[1:]:
        required = parameter.default is parameter.empty
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            required=required,
            default=parameter.default,
            help=(
                None
                if required or parameter.default is None
                else "default: %(default)s"
            ),
            **_OPTION_KWARGS_BY_TYPE[type_hints[parameter.name]],
        )
