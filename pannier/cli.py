"""CLI entry point: `python -m pannier JOB DATA_DIR [options]`. A job's keyword-only parameters become its options."""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from pannier import plans, streaming
from pannier.session import build_session

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return the public functions in `plans` and `streaming` that take `(spark, data_dir)`, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_public_member = (
                    func.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_member and list(inspect.signature(func).parameters)[
                    :2
                ] == ["spark", "data_dir"]:
                    jobs[name] = func
    return jobs


def parse_job_args(argv: Sequence[str] | None) -> tuple[Job, str, dict]:
    """Parse command-line arguments into the job, its data directory and its keyword arguments."""
    jobs = find_jobs()
    parser = argparse.ArgumentParser(
        prog="pannier", description="Run a job and show the first rows of its result."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=inspect.getdoc(job)
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        for option in _get_job_options(job):
            if dataclasses.is_dataclass(option.annotation):
                for field in dataclasses.fields(option.annotation):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        getattr(option.default, field.name),
                    )
            else:
                _add_option(subparser, option.name, option.annotation, option.default)

    args = vars(parser.parse_args(argv))
    job = jobs[args.pop("job")]
    data_dir = args.pop("data_dir")
    for option in _get_job_options(job):
        if dataclasses.is_dataclass(option.annotation):
            field_names = [
                field.name for field in dataclasses.fields(option.annotation)
            ]
            args[option.name] = option.annotation(*map(args.pop, field_names))
    return job, data_dir, args


def main(argv: Sequence[str] | None = None) -> None:
    job, data_dir, options = parse_job_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pannier").setLevel(logging.INFO)
    job(build_session(), data_dir, **options).show()


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    value_type = next(iter(typing.get_args(annotation)), annotation)
    if value_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {
            "type": datetime.fromisoformat if value_type is datetime else value_type,
            "nargs": "+" if typing.get_origin(annotation) is Sequence else None,
        }
    # Always require out_dir: output written to scratch space is hard to find after the command exits.
    is_required = default is inspect.Parameter.empty or name == "out_dir"
    help_text = (
        "default: %(default)s"
        if isinstance(default, (str, int, float, datetime))
        else None
    )
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        required=is_required,
        help=help_text,
        **kwargs,
    )
