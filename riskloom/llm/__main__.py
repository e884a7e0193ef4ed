"""Run one corpus job on a data folder and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from riskloom.llm import jobs
from riskloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m riskloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name in jobs.__all__:
        job = getattr(jobs, name)
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the tables"
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="a folder for the result, which must not exist yet",
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(
        SparkSession.getActiveSession() or build_session(), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
