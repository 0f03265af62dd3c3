"""CLI entry point: `roundstats <job> <input folder> [options]`. Options map to the job's keyword-only parameters."""

import argparse
import dataclasses
import inspect
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import SparkSession

from roundstats.catalog import JOBS, Job
from roundstats.session import build_session
from roundstats.sources.stored import store
from roundstats.workspace import cleanup_staged_tables

MAX_DISPLAY_ROWS = 20


def build_parser(
    jobs: Mapping[str, Job] = JOBS,
    prog: str = "roundstats",
    description: str = "Spark jobs for fantasy-football rounds.",
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=prog, description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.set_defaults(function=job)
        subparser.add_argument(
            "input",
            help="the folder of input tables, or the root of a tree of round files",
        )
        subparser.add_argument(
            "--save-to",
            metavar="TABLE",
            help="store the result there instead of showing its first rows",
        )
        for option in _get_job_options(job):
            if dataclasses.is_dataclass(option.default):
                for field in dataclasses.fields(option.default):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        getattr(option.default, field.name),
                    )
            else:
                _add_option(subparser, option.name, option.annotation, option.default)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    job, arg_values = args.function, vars(args)
    options = {}
    for option in _get_job_options(job):
        if dataclasses.is_dataclass(option.default):
            fields = {
                field.name: arg_values[field.name]
                for field in dataclasses.fields(option.default)
            }
            options[option.name] = dataclasses.replace(option.default, **fields)
        else:
            options[option.name] = arg_values[option.name]
    result_df = job(spark, args.input, **options)
    if args.save_to:
        store(result_df, args.save_to)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=40)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("roundstats").setLevel(logging.INFO)
    with build_session() as spark:
        try:
            run(spark, args)
        finally:
            cleanup_staged_tables(spark)


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    flag = f"--{name.replace('_', '-')}"
    help_text = f"default: {default}"
    if name == "output":
        # Required, because tables written without an output folder are hard to locate after the process exits.
        parser.add_argument(
            flag, required=True, help="the folder that the job keeps its tables in"
        )
    elif annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default, help=help_text
        )
    elif typing.get_origin(_unwrap_optional(annotation)) is Sequence:
        [item_type] = typing.get_args(_unwrap_optional(annotation))
        parser.add_argument(
            flag,
            type=_get_type_converter(item_type),
            nargs="+",
            default=default,
            help=help_text,
        )
    else:
        parser.add_argument(
            flag, type=_get_type_converter(annotation), default=default, help=help_text
        )


def _get_type_converter(annotation: Any) -> Callable[[str], Any]:
    converter = _unwrap_optional(annotation)
    return (
        converter
        if converter is annotation
        else lambda text: None if text == "none" else converter(text)
    )


def _unwrap_optional(annotation: Any) -> Any:
    return (
        typing.get_args(annotation)[0]
        if isinstance(annotation, types.UnionType)
        else annotation
    )
