"""Apply one corpus job to the documents of a data folder."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from tillhouse.llm import jobs
from tillhouse.session import build_session


def _build_parser() -> ArgumentParser:
    """Build a parser with one subcommand for each function in ``jobs`` that takes ``data_dir``."""
    parser = ArgumentParser(prog="python -m tillhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if (
            job.__module__ == jobs.__name__
            and "data_dir" in inspect.signature(job).parameters
        ):
            subparser = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            subparser.add_argument(
                "--data",
                required=True,
                help="the folder of documents.parquet and labels.parquet",
            )
            subparser.add_argument(
                "--output",
                help="a new folder for the result; without it, some rows are shown",
            )
            subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    result_df = args.job(build_session(), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
