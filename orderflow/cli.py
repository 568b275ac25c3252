"""Command-line interface with one subcommand per job and the job's keyword arguments as flags."""

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from datetime import date, time

from orderflow.catalog import Job, jobs
from orderflow.defaults import get_date_defaults
from orderflow.session import build_session


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run a job from ``offered`` (default: the job catalog) and show or save its result."""
    offered = offered or jobs()
    options = vars(build_parser(offered).parse_args(argv))
    job_name, location, show_rows, save_to = (
        options.pop(key) for key in ("job", "location", "show", "save_to")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("orderflow").setLevel(logging.INFO)

    spark = build_session(f"orderflow {job_name}", dict(options.pop("conf")))
    result_df = offered[job_name](spark, location, **options)
    if save_to:
        result_df.write.parquet(save_to)
    elif show_rows:
        result_df.show(show_rows, truncate=False)


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="orderflow", description="Run one job on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted((offered or jobs()).items()):
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    _, location, *options = inspect.signature(job).parameters.values()
    subparser.add_argument("location", metavar=location.name.upper())
    for option in options:
        subparser.add_argument(
            f"--{option.name.replace('_', '-')}", **_get_argument_kwargs(option)
        )
    common_group = subparser.add_argument_group("for every job")
    common_group.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to print (default: 20)",
    )
    common_group.add_argument(
        "--save-to",
        metavar="FOLDER",
        help="write the result to a new Parquet folder instead",
    )
    common_group.add_argument(
        "--conf",
        type=_parse_conf_entry,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for Spark",
    )


def _get_argument_kwargs(option: inspect.Parameter) -> dict:
    """Return the ``add_argument`` kwargs for an option annotated as ``T``, ``T | None`` or ``Sequence[T]``."""
    value_type, *_ = typing.get_args(option.annotation) or (option.annotation,)
    if value_type is bool:
        return {"action": "store_true"}
    default = (
        get_date_defaults(date.today())[option.name]
        if isinstance(option.default, date)
        else option.default
    )
    return {
        "type": value_type.fromisoformat if value_type in (date, time) else value_type,
        "nargs": "+" if typing.get_origin(option.annotation) is Sequence else None,
        "metavar": {date: "YYYY-MM-DD", time: "HH:MM"}.get(value_type),
        "required": default is option.empty,
        "default": default,
        "help": (
            "(default: %(default)s)"
            if default and default is not option.empty
            else None
        ),
    }


def _parse_conf_entry(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
