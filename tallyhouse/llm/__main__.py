"""Run a corpus job from the command line and write its whole result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.llm import jobs
from tallyhouse.session import open_local_session, open_session

JOBS = {
    name: job
    for name, job in vars(jobs).items()
    if inspect.isfunction(job) and job.__module__ == jobs.__name__
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tallyhouse.llm",
        description=__doc__,
        epilog="jobs:\n"
        + "\n".join(
            f"  {name:26}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument(
        "folder",
        help="holds documents.parquet, and labels.parquet or benchmark.parquet if needed",
    )
    parser.add_argument("output", help="a new Parquet folder")
    args = parser.parse_args(argv)
    spark = spark or (open_local_session(args.local) if args.local else open_session())
    JOBS[args.job](spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
