"""Command-line interface: ``python -m flowcast JOB --data-dir FOLDER [options]``.

Each job is exposed as a subcommand, with its function parameters as options. Jobs that support running
at the current time do so unless a time is specified.
"""

import argparse
import dataclasses
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from flowcast import plans, streaming
from flowcast.functions.clock import Clock
from flowcast.session import build_session

Job = Callable[..., DataFrame]

_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}


def discover_jobs(modules: Sequence[ModuleType] | None = None) -> dict[str, Job]:
    """Return public functions taking ``(spark, data_dir, ...)``, keyed by name. Defaults to the road-speed jobs."""
    modules = modules or [
        importlib.import_module(info.name)
        for package in (plans, streaming)
        for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] | None = None,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="flowcast", description="Analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(discover_jobs(modules).items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=job)
        for parameter in _get_cli_parameters(job):
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result",
            help="write the job's result to this new Parquet folder instead of showing it",
        )
    return parser


def build_arguments(
    function: Callable, options: argparse.Namespace
) -> dict[str, object]:
    """Build a function's keyword arguments from the parsed options, excluding the session and clock."""

    def resolve_argument(parameter: inspect.Parameter) -> object:
        param_type = parameter.annotation
        return (
            param_type(**build_arguments(param_type, options))
            if dataclasses.is_dataclass(param_type)
            else getattr(options, parameter.name)
        )

    return {
        parameter.name: resolve_argument(parameter)
        for parameter in _get_cli_parameters(function)
    }


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected job, then show its result or write it as Parquet."""
    result_df = options.function(spark, **build_arguments(options.function, options))
    if options.result is None:
        result_df.show()
    else:
        result_df.write.parquet(options.result)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] | None = None
) -> None:
    """Parse the arguments and run one job in its own Spark session."""
    options = build_parser(modules).parse_args(argv)
    with build_session(f"flowcast {options.job}") as spark:
        run(spark, options)


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.annotation not in (SparkSession, Clock)
    ]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    param_type = parameter.annotation
    default = parameter.default
    if dataclasses.is_dataclass(param_type):
        for field in _get_cli_parameters(param_type):
            _add_option(parser, field)
    elif param_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    else:
        default = None if param_type == datetime | None else default
        value_type = next(iter(typing.get_args(param_type)), param_type)
        parser.add_argument(
            flag,
            type=_PARSERS.get(value_type, value_type),
            nargs="+" if typing.get_origin(param_type) is tuple else None,
            required=default is parameter.empty,
            default=default,
            help=None if default in (None, parameter.empty) else "default: %(default)s",
        )
