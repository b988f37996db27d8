"""Command-line entry point for the corpus jobs: ``python -m tillwatch.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillwatch.llm.jobs import JOBS
from tillwatch.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job and write its output to ``<out>/result`` as Parquet. Builds a session if ``spark`` isn't given."""
    parser = argparse.ArgumentParser(
        prog="tillwatch.llm", description="Prepare a text corpus for model training."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.split("\n")[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--out",
            required=True,
            help="new folder for the result and whatever else the job stores",
        )
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    job_kwargs = (
        {"out_dir": args.out} if "out_dir" in inspect.signature(job).parameters else {}
    )
    job(spark or build_session(), args.data, **job_kwargs).write.parquet(
        f"{args.out}/result"
    )


if __name__ == "__main__":
    main()
