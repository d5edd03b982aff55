"""Run a job from the command line. Its options are the arguments of its function."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from hammerlot import plans
from hammerlot.session import build_session
from hammerlot.streaming import backfills

type Jobs = dict[str, Callable[..., DataFrame]]

_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    int: int,
    str: str,
}


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Find the functions in ``modules`` whose first parameters are ``spark`` and ``input_dir``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


def get_all_jobs() -> Jobs:
    """Return all batch jobs and streaming backfill jobs."""
    batch_modules = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    return discover_jobs(
        *(import_module(module.name) for module in batch_modules), backfills
    )


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    parse = _PARSERS[(get_args(parameter.annotation) or [parameter.annotation])[0]]
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name, type=parse)
    else:
        option = f"--{parameter.name.replace('_', '-')}"
        subparser.add_argument(
            option, type=parse, default=parameter.default, help="(%(default)s)"
        )


def build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="hammerlot", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save", help="write the result to this new folder as Parquet"
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run one job, and save its result or print the first rows."""
    args = vars(build_parser(jobs or get_all_jobs()).parse_args(argv))
    job = args.pop("job")
    output_path = args.pop("save")
    result = job(build_session(f"hammerlot {job.__name__}"), **args)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)
