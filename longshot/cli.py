"""Command-line interface: `python -m longshot JOB SOURCE [options]`.

A job's options come from its function signature, with settings dataclasses flattened to one option per field.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from types import NoneType, UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from longshot.jobs import get_all_jobs
from longshot.runtime import store
from longshot.session import build_session

Jobs = Mapping[str, Callable[..., DataFrame]]


def _get_job_options(function: Callable[..., DataFrame]) -> dict[str, object]:
    """Map a job's parameter names to their defaults, skipping the session and source."""
    return {
        param.name: param.default
        for param in list(inspect.signature(function).parameters.values())[2:]
    }


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: object, default: object
) -> None:
    if dataclasses.is_dataclass(default):
        for field, field_type in get_type_hints(type(default)).items():
            _add_option(parser, field, field_type, getattr(default, field))
        return
    if isinstance(annotation, UnionType):
        (annotation,) = set(get_args(annotation)) - {NoneType}
    if annotation is bool:
        option_kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(annotation) is tuple:
        option_kwargs = {"nargs": "*", "type": get_args(annotation)[0]}
    elif get_origin(annotation) is dict:
        option_kwargs = {"type": json.loads, "metavar": "JSON"}
    else:
        option_kwargs = {"type": annotation}
    help_text = None if default is None else "default: %(default)s"
    parser.add_argument(
        f"--{name.replace('_', '-')}", default=default, help=help_text, **option_kwargs
    )


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="longshot", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, function in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        job_parser.set_defaults(function=function)
        job_parser.add_argument("source", help="where the input tables are")
        for option, default in _get_job_options(function).items():
            _add_option(job_parser, option, get_type_hints(function)[option], default)
        job_parser.add_argument(
            "--output", help="also write the job's result to this path as Parquet"
        )
        job_parser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows of the result to print (default: 20)",
        )
    return parser


def get_job_arguments(arguments: argparse.Namespace) -> dict[str, object]:
    """Build the keyword arguments for the selected job."""

    def resolve_option(name: str, default: object) -> object:
        if dataclasses.is_dataclass(default):
            return type(default)(
                **{
                    field: getattr(arguments, field)
                    for field in dataclasses.asdict(default)
                }
            )
        return getattr(arguments, name)

    return {
        name: resolve_option(name, default)
        for name, default in _get_job_options(arguments.function).items()
    }


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    parser = build_parser(jobs)
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("longshot").setLevel(logging.INFO)
    try:
        options = get_job_arguments(arguments)
        result = arguments.function(build_session(), arguments.source, **options)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"longshot: {error}\n")
    if arguments.output:
        result = store(result, arguments.output)
    if arguments.show:
        result.show(arguments.show, truncate=False)
