"""Command-line interface. See ``python -m tillwatch --help``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tillwatch import schemas
from tillwatch.config import ControlChart, Limits
from tillwatch.plans.catalog import JOBS
from tillwatch.session import build_session
from tillwatch.storage.lease import StoreInUseError
from tillwatch.storage.store import writing_to
from tillwatch.streaming.screening import start_screening
from tillwatch.streaming.sinks import AVAILABLE_NOW, EVERY_SECOND


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a Spark session if ``spark`` is not provided."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    try:
        args.action(spark or build_session(), args)
    except (FileNotFoundError, StoreInUseError, ValueError) as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwatch", description="Screen card payments for fraud on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    init = _add_command(subparsers, "init", _init_store)
    init.add_argument("--store", required=True, help="folder of the new store")
    init.add_argument(
        "--cards", required=True, help="the card table to start from (Parquet)"
    )
    init.add_argument(
        "--ledger", help="the ledger to start from (Parquet); empty by default"
    )

    screen = _add_command(subparsers, "screen", _run_screening)
    screen.add_argument(
        "--source",
        required=True,
        help="kafka://host:port/topic, or a folder of message files",
    )
    screen.add_argument("--postcodes", required=True, help="the postcode file")
    screen.add_argument("--store", required=True, help="an initialised store")
    screen.add_argument(
        "--consumer", required=True, help="name under which progress is saved"
    )
    screen.add_argument(
        "--profile-writes",
        help="a folder in which other systems' puts to the card table appear",
    )
    screen.add_argument(
        "--nightly-refresh",
        action="store_true",
        help="recompute the limits as each day begins",
    )
    screen.add_argument(
        "--drop-resends",
        action="store_true",
        help="judge a payment only when it first arrives",
    )
    screen.add_argument(
        "--fraud-history",
        action="store_true",
        help="refuse cards that have had a FRAUD verdict",
    )
    screen.add_argument(
        "--interval",
        default=EVERY_SECOND,
        help="time between batches (default: %(default)s)",
    )
    screen.add_argument(
        "--drain", action="store_true", help="stop when all that has arrived is judged"
    )
    _add_limit_options(screen)
    _add_chart_options(screen)

    _add_command(subparsers, "compact", _compact_store).add_argument(
        "--store", required=True, help="the store"
    )

    job_parsers = _add_command(subparsers, "run", _run_job).add_subparsers(
        dest="job", required=True, metavar="JOB"
    )
    for name, job in JOBS.items():
        _add_job_options(
            _add_command(job_parsers, name, _run_job, inspect.getdoc(job)),
            inspect.signature(job).parameters,
        )
    return parser


def _add_command(
    subparsers, name: str, action, description: str | None = None
) -> argparse.ArgumentParser:
    description = description or action.__doc__
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    parser.set_defaults(action=action)
    return parser


def _add_limit_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--min-score", type=int, default=Limits.min_score, help="default: %(default)s"
    )
    parser.add_argument(
        "--max-speed",
        type=float,
        default=Limits.max_speed,
        help="in km/s (default: %(default)s)",
    )


def _add_chart_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--window", type=int, default=ControlChart.window, help="amounts behind a limit"
    )
    parser.add_argument(
        "--factor",
        type=int,
        default=ControlChart.factor,
        help="deviations above their mean",
    )


def _add_job_options(parser: argparse.ArgumentParser, parameters) -> None:
    parser.add_argument(
        "--data", dest="data_dir", required=True, help="folder of the input tables"
    )
    parser.add_argument(
        "--result",
        help="new folder for the returned rows; by default the first few are shown",
    )
    if "out_dir" in parameters:
        parser.add_argument(
            "--out",
            dest="out_dir",
            required=True,
            help="folder for what the job stores",
        )
    if "limits" in parameters:
        _add_limit_options(parser)
    if "chart" in parameters:
        _add_chart_options(parser)
    if "slices" in parameters:
        parser.add_argument(
            "--slices",
            type=int,
            help="number of parts in which the input is worked off",
        )
    if "topic" in parameters:
        parser.add_argument("--topic", help="the topic to take from the broker's log")
        parser.add_argument(
            "--group", help="the consumer group under which offsets are saved"
        )
    if "months" in parameters:
        parser.add_argument(
            "--months", nargs="+", metavar="yyyy-MM", help="publish only these months"
        )
    if "train_until" in parameters:
        parser.add_argument(
            "--train-until",
            type=_parse_utc_date,
            metavar="yyyy-MM-dd",
            help="first day held out",
        )


def _parse_utc_date(day: str) -> datetime:
    return datetime.strptime(day, "%Y-%m-%d").replace(tzinfo=UTC)


def _init_store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a store from a card table and a ledger."""
    ledger = (
        spark.read.schema(schemas.LEDGER_SCHEMA).parquet(args.ledger)
        if args.ledger
        else None
    )
    with writing_to(spark, args.store) as store:
        store.initialise(
            spark.read.schema(schemas.CARDS_SCHEMA).parquet(args.cards), ledger
        )


def _run_screening(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score streaming payments and keep a store's ledger and card table up to date."""
    start_screening(
        spark,
        args.source,
        args.postcodes,
        args.store,
        args.consumer,
        limits=Limits(args.min_score, args.max_speed),
        profile_writes=args.profile_writes,
        nightly_refresh=(
            ControlChart(args.window, args.factor) if args.nightly_refresh else None
        ),
        fraud_history=args.fraud_history,
        drop_resends=args.drop_resends,
        interval=AVAILABLE_NOW if args.drain else args.interval,
    ).awaitTermination()


def _compact_store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a store's upserts into snapshots and list superseded directories. Screening must be stopped."""
    with writing_to(spark, args.store) as store:
        for table in store.tables:
            table.compact()
        for table in [
            *store.tables,
            *(table for journal in store.journals() for table in journal.tables),
        ]:
            for directory in table.superseded():
                print(directory)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job on a directory of input tables."""
    job = JOBS[args.job]
    parameters = inspect.signature(job).parameters
    options = {
        name: value
        for name, value in vars(args).items()
        if name in parameters and value is not None
    }
    if "limits" in parameters:
        options["limits"] = Limits(args.min_score, args.max_speed)
    if "chart" in parameters:
        options["chart"] = ControlChart(args.window, args.factor)
    result = job(spark, **options)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=80)
