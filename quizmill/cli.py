"""Command-line interface with one subcommand per ``run_*`` function in the job packages."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from quizmill import analytics, models, operators, reports, streaming, warehouse
from quizmill.session import build_session

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (operators, warehouse, reports, streaming, analytics, models)
_CONVERTERS = {
    int: int,
    int | None: int,
    float: float,
    datetime: datetime.fromisoformat,
}


def find_jobs(packages: Sequence[ModuleType] = _JOB_PACKAGES) -> dict[str, Job]:
    """Discover all jobs, keyed by name. A job is a function ``run_<name>(spark, data_dir, ...)``."""
    jobs = {}
    for package in packages:
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if name.startswith("run_") and member.__module__ == module_info.name:
                    jobs[name.removeprefix("run_")] = member
    return jobs


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in inspect.signature(job).parameters.values():
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.annotation is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is not parameter.empty:
            converter = _CONVERTERS.get(parameter.annotation, str)
            parser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )


def build_parser(
    packages: Sequence[ModuleType] = _JOB_PACKAGES,
) -> argparse.ArgumentParser:
    """Build a parser that exposes each job's optional parameters as command-line options."""
    parser = argparse.ArgumentParser(
        prog="quizmill", description="Run a quiz data job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs(packages).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--save-as", help="a new Parquet folder for the result; else show it"
        )
        _add_job_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = _JOB_PACKAGES
) -> None:
    """Run the job given on the command line, then save its result or show the first rows."""
    options = vars(build_parser(packages).parse_args(argv))
    job = options.pop("job")
    save_as = options.pop("save_as")
    result = job(SparkSession.getActiveSession() or build_session(), **options)
    if save_as is None:
        result.show()
    else:
        result.write.parquet(save_as)
