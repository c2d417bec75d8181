"""Command-line interface. Run ``python -m skyledger``, or ``spark-submit`` with ``skyledger/__main__.py``.

The exit code is 0 for success, 1 for a fatal error, 2 for bad arguments such as a reversed date range, and
3 if a load finished but some locations failed.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import NoneType, UnionType
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.functions.dates import DateRange, ReversedRangeError
from skyledger.jobs import JOBS
from skyledger.operators.loads import EXIT_OK
from skyledger.plans import loading
from skyledger.plans.setup import set_up_warehouse
from skyledger.scratch import cleaning_up
from skyledger.session import build_session
from skyledger.sources.http_service import HttpService
from skyledger.sources.inputs import read_star
from skyledger.sources.location_files import read_location_list
from skyledger.sources.service import RecordedService
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.ingestion import Ingestion

logger = logging.getLogger(__name__)

EXIT_FATAL = 1
EXIT_BAD_ARGUMENTS = 2

_LIST_HELP = "a location list: a JSON file, or a table whose name ends in .parquet"


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(args.log_level)
    try:
        with cleaning_up():
            return (
                args.handler(SparkSession.getActiveSession() or build_session(), args)
                or EXIT_OK
            )
    except ReversedRangeError as error:
        logger.error("%s", error)
        return EXIT_BAD_ARGUMENTS
    except Exception:
        logger.exception("The command %s failed", args.command)
        return EXIT_FATAL


def _init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a warehouse with its date dimension and the standard variables. Rerunning preserves existing data."""
    if args.take_over:
        Warehouse.take_over(
            read_star(spark, args.take_over), args.warehouse, args.buckets
        )
    set_up_warehouse(Warehouse(spark, args.warehouse, args.buckets or 1))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load a date range for the listed locations. Rerun the command to resume an interrupted load."""
    return _run_ingestion(spark, args, DateRange(args.since, args.until), args.cities)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Reload the lookback window for all listed locations. Schedule this daily."""
    return _run_ingestion(
        spark, args, DateRange.trailing(args.as_of, args.lookback), cities=()
    )


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream payload files from the landing directory, automatically picking up changes to the location list."""
    job = Ingestion(
        _get_warehouse(spark, args), lambda: read_location_list(spark, args.locations)
    )
    job.start(args.landing, args.interval, args.files_per_batch).awaitTermination()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the incremental layers written by loads, and print the directories that are no longer used."""
    for table in _get_warehouse(spark, args).tables:
        table.compact()
        for path in table.unused_folders():
            print(path)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one job on a data directory or a warehouse, and show or save its result."""
    job = JOBS[args.job]
    result_df = job(
        spark,
        args.data_dir,
        **{param.name: getattr(args, param.name) for param in _get_job_parameters(job)},
    )
    if args.save:
        result_df.write.format(args.format).save(args.save)
    else:
        result_df.show(args.rows, truncate=60)


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.facts.exists:
        raise FileNotFoundError(
            f"{args.warehouse} holds no warehouse; create one with the command init"
        )
    return warehouse


def _run_ingestion(
    spark: SparkSession,
    args: argparse.Namespace,
    date_range: DateRange,
    cities: Sequence[str],
) -> int:
    if args.payloads:
        load_fn = loading.backfill
        source = _read_parquet_recursive(spark, args.payloads, schemas.WEATHER_PAYLOADS)
    elif args.recording:
        load_fn = loading.ingest
        source = RecordedService(
            _read_parquet_recursive(spark, args.recording, schemas.FETCH_ATTEMPTS)
        )
    else:
        load_fn = loading.ingest
        source = HttpService(args.service_url, args.timeout, args.requests_per_second)
    locations = read_location_list(spark, args.locations)
    report = load_fn(
        _get_warehouse(spark, args),
        locations,
        source,
        date_range.start,
        date_range.end,
        cities,
    )
    print(report)
    for failure in report.failed_locations().toLocalIterator():
        print(f"failed: {failure.location} ({failure.reason})")
    return report.exit_code


def _read_parquet_recursive(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyledger", description="A daily weather warehouse on Spark."
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, requires_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        if requires_warehouse:
            subparser.add_argument("warehouse", help="the warehouse's folder")
        return subparser

    init_parser = add_command("init", _init)
    init_parser.add_argument(
        "--take-over",
        metavar="DATA_DIR",
        help="copy in the star schema stored in this folder",
    )
    init_parser.add_argument(
        "--buckets",
        type=int,
        help="location buckets per month of facts, fixed from then on",
    )

    ingest_parser = add_command("ingest", _ingest)
    _add_load_options(ingest_parser)
    ingest_parser.add_argument(
        "--since", type=date.fromisoformat, default=loading.HISTORY_START
    )
    ingest_parser.add_argument("--until", type=date.fromisoformat, default=date.today())
    ingest_parser.add_argument(
        "--cities",
        nargs="+",
        default=(),
        help="load only these cities; case is ignored",
    )

    refresh_parser = add_command("refresh", _refresh)
    _add_load_options(refresh_parser)
    refresh_parser.add_argument(
        "--as-of", type=date.fromisoformat, default=date.today()
    )
    refresh_parser.add_argument(
        "--lookback",
        type=int,
        default=loading.LOOKBACK_DAYS,
        help="days before --as-of",
    )

    follow_parser = add_command("follow", _follow)
    follow_parser.add_argument("--locations", required=True, help=_LIST_HELP)
    follow_parser.add_argument(
        "--landing", required=True, help="the folder in which payload files land"
    )
    follow_parser.add_argument(
        "--interval", help='such as "5 minutes"; without it, stop when caught up'
    )
    follow_parser.add_argument("--files-per-batch", type=int)

    add_command("compact", _compact)

    job_subparsers = add_command("run", _run, requires_warehouse=False).add_subparsers(
        dest="job", required=True, metavar="JOB"
    )
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        _add_job_options(
            job_subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--locations", required=True, help=_LIST_HELP)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--service-url", help="fetch from the weather service at this address"
    )
    source_group.add_argument(
        "--recording", help="fetch from this table of recorded HTTP tries"
    )
    source_group.add_argument(
        "--payloads", help="load the payloads that have landed in this folder"
    )
    parser.add_argument(
        "--timeout",
        type=float,
        default=HttpService.timeout_seconds,
        help="seconds per try",
    )
    parser.add_argument(
        "--requests-per-second", type=float, default=HttpService.requests_per_second
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add the common job arguments, plus an option of the same name for each job-specific parameter."""
    parser.add_argument("data_dir", help="a folder of input tables, or a warehouse")
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new folder"
    )
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to show without --save"
    )
    for param in _get_job_parameters(job):
        required = param.default is param.empty
        parser.add_argument(
            f"--{param.name.replace('_', '-')}",
            required=required,
            default=None if required else param.default,
            help=None if required else "default: %(default)s",
            **_get_argument_kwargs(param.annotation),
        )


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _get_argument_kwargs(annotation: Any) -> dict[str, Any]:
    if isinstance(annotation, UnionType):
        (annotation,) = set(get_args(annotation)) - {NoneType}
    kwargs_by_type = {
        Sequence[str]: {"nargs": "*"},
        date: {"type": date.fromisoformat},
        datetime: {"type": _parse_timestamp},
    }
    return kwargs_by_type.get(annotation, {"type": annotation})


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
