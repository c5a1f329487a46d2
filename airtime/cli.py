"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import dataclasses
import inspect
import logging
import pkgutil
import textwrap
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

import airtime
from airtime.functions.traffic import Platform
from airtime.jobs import discover_jobs
from airtime.plans.invoicing.lines import Invoices
from airtime.session import build_session
from airtime.sources.lake import LakeTable

# In-memory outputs of upstream jobs, which cannot be passed on the command line.
_UPSTREAM_INPUT_TYPES = (DataFrame | None, Invoices | None)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all jobs, expanding dataclass parameters into one option per field."""
    parser = argparse.ArgumentParser(prog="airtime", description=airtime.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
        subparser.add_argument(
            "--output", help="store the result here instead of showing its start"
        )
    return parser


def build_job_kwargs(
    function: Callable, options: argparse.Namespace
) -> dict[str, object]:
    """Build the keyword arguments for a job, or one of its dataclasses, from parsed options."""
    return {
        parameter.name: (
            parameter.annotation(**build_job_kwargs(parameter.annotation, options))
            if dataclasses.is_dataclass(parameter.annotation)
            else getattr(options, parameter.name)
        )
        for parameter in _get_cli_parameters(function)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("airtime").setLevel(logging.INFO)

    spark = build_session(f"airtime {options.job.__name__}")
    result_df = options.job(spark, **build_job_kwargs(options.job, options))
    if options.output:
        LakeTable(spark, options.output).replace(result_df)
    else:
        result_df.show(truncate=40)


class _StorePairs(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        setattr(namespace, self.dest, dict(values))


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [
        p
        for p in parameters
        if p.name != "spark" and p.annotation not in _UPSTREAM_INPUT_TYPES
    ]


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in _get_cli_parameters(function):
        if dataclasses.is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation)
            continue
        kwargs = _get_argparse_kwargs(parameter.annotation)
        default = _get_runtime_defaults().get(parameter.name, parameter.default)
        if default is parameter.empty:
            kwargs["required"] = True
        elif default is not None:
            kwargs |= {
                "default": default,
                "help": textwrap.shorten(f"default: {default}", 100),
            }
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def _get_runtime_defaults() -> dict[str, object]:
    """Return CLI defaults that run a job once for today instead of replaying a fixed history."""
    today = datetime.now(UTC).date()
    return {"run_date": today, "run_dates": [today], "restate": []}


def _get_argparse_kwargs(annotation: object) -> dict[str, object]:
    if isinstance(annotation, UnionType):
        annotation = [
            member for member in get_args(annotation) if member is not NoneType
        ][-1]
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if origin is Callable:
        return {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"}
    if origin is Sequence:
        return {**_get_argparse_kwargs(type_args[0]), "nargs": "*"}
    if origin is Mapping:

        def parse_key_value(text: str) -> tuple[str, object]:
            key, value = text.split("=")
            return key, type_args[1](value)

        return {
            "type": parse_key_value,
            "nargs": "*",
            "action": _StorePairs,
            "metavar": "KEY=VALUE",
        }
    if annotation is Platform:
        return {
            "type": lambda text: Platform(*text.split(":")),
            "metavar": "NAME:DOMAIN:KIND",
        }
    return {
        "type": {date: date.fromisoformat, datetime: _instant}.get(
            annotation, annotation
        )
    }


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
