"""CLI entry point for the corpus jobs: `python -m pannier.llm JOB DATA_DIR OUT_DIR`."""

import argparse
import inspect
from collections.abc import Sequence

from pannier.llm import jobs
from pannier.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="pannier.llm", description="Run a job and write its result as Parquet."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ == jobs.__name__ and list(inspect.signature(job).parameters)[
            :2
        ] == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(
                name, help=job.__doc__.splitlines()[0], description=inspect.getdoc(job)
            )
            subparser.add_argument("data_dir", help="the folder of the input tables")
            subparser.add_argument("out_dir", help="a folder that does not exist yet")
            subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
