"""Load, validate and analyse chat messages and their delivery statuses."""

from __future__ import annotations

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import SparkSession

from ticktrail.plans import incremental
from ticktrail.plans.deliver import rebuild_tables
from ticktrail.plans.detected import publish_detected
from ticktrail.plans.etl import EtlSettings, run_etl
from ticktrail.queries.index import all_queries
from ticktrail.schemas import FEEDS
from ticktrail.session import build_session
from ticktrail.sinks.catalog import Database
from ticktrail.sinks.jsonl import write_jsonl
from ticktrail.sources.arrivals import stream_export_files, stream_parquet
from ticktrail.sources.conventions import DEFAULT_PARSING_OPTIONS, ParsingOptions
from ticktrail.sources.feeds import SOURCE_FORMATS
from ticktrail.sources.tables import TIME_FORMATS_KEY
from ticktrail.streaming import alerts, ingest, quality, tracking

logger = logging.getLogger(__name__)

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
INCREMENTAL_TABLES = {
    "status-log": incremental.StatusLog,
    "current-messages": incremental.CurrentMessages,
    "status-table": incremental.StatusTable,
    "message-history": incremental.MessageHistory,
    "unified-by-day": incremental.UnifiedByDay,
}
STREAM_JOBS = {
    "ingest": ingest.ExportIngest,
    "status-table": tracking.LiveStatusTable,
    "message-tracker": tracking.MessageTracker,
    "deduplicate": tracking.StatusDeduplicator,
    "hourly-counts": tracking.HourlyStatusCounts,
    "duplicate-alerts": alerts.DuplicateAlerts,
    "undelivered-alerts": alerts.UndeliveredAlerts,
    "quality": quality.QualityMonitor,
}

# Options of the query command that are forwarded to the query as keyword arguments.
_QUERY_OPTIONS = ("as_of", "cutoff", "database", "folder", "minutes", "strict")

Command = Callable[[SparkSession, argparse.Namespace], None]


def _get_required_option(args: argparse.Namespace, option: str) -> str:
    if not getattr(args, option):
        raise SystemExit(f"{args.name} needs --{option}")
    return getattr(args, option)


def _build_conventions(args: argparse.Namespace) -> ParsingOptions:
    return ParsingOptions(args.null_tokens, args.time_formats)


def _run_etl(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the full refresh from the sources to tables or files."""
    settings = EtlSettings(
        messages=args.messages,
        statuses=args.statuses,
        output_folder=args.output,
        source_format=args.format,
        allow_missing_sources=not args.require_sources,
        conventions=_build_conventions(args),
        publish=args.publish,
        database=args.database,
        database_location=args.database_location,
        partition_by_day=args.by_day,
        track_changes=args.track_changes,
        export_raw=args.export_raw,
        extended_report=args.extended_report,
        as_of=args.as_of,
    )
    run_etl(spark, settings)


def _run_rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the derived tables of a database from its raw tables."""
    rebuild_tables(Database(spark, args.database, args.database_location).create())


def _run_detect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a feed's exports into a table, keeping all columns and inferring the schema."""
    database = Database(spark, args.database, args.database_location).create()
    if not publish_detected(
        database, FEEDS_BY_NAME[args.name], args.exports, args.null_tokens
    ):
        raise SystemExit(f"{args.exports} has no usable {args.name} export")


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply one incremental load to a table."""
    table = INCREMENTAL_TABLES[args.name](spark, args.folder, args.buckets)
    paths = [_get_required_option(args, feed.name) for feed in table.feeds]
    options = {"source_format": args.format, "conventions": _build_conventions(args)}
    if table.apply_files(args.date, *paths, load_id=args.load_id, **options):
        logger.info("Applied the load to %s", args.folder)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    job_cls = STREAM_JOBS[args.name]
    job = job_cls(
        spark, args.folder, *([] if job_cls.feeds else [_build_conventions(args)])
    )
    streams = [
        stream_parquet(
            spark,
            _get_required_option(args, feed.name),
            feed.schema,
            args.files_per_batch,
        )
        for feed in job.feeds
    ] or [
        stream_export_files(
            spark, _get_required_option(args, "exports"), args.files_per_batch
        )
    ]
    if args.every is None:
        job.catch_up(*streams, state_partitions=args.state_partitions)
    else:
        trigger_interval = timedelta(seconds=args.every)
        job.start(
            *streams, every=trigger_interval, state_partitions=args.state_partitions
        )
        spark.streams.awaitAnyTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a data folder."""
    query = all_queries()[args.name]
    parameters = inspect.signature(query).parameters
    options = {
        name: vars(args)[name]
        for name in _QUERY_OPTIONS
        if vars(args)[name] is not None
    }
    if unsupported := sorted(options.keys() - parameters.keys()):
        raise SystemExit(f"{args.name} does not take {', '.join(unsupported)}")
    if "as_of" in parameters:
        options.setdefault("as_of", datetime.now(timezone.utc))
    result = query(spark, args.data, **options)
    if args.output is None:
        result.show(truncate=60)
    elif args.output.endswith(".jsonl"):
        write_jsonl(result, args.output)
    else:
        result.write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ticktrail", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING"]
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    etl = add_command("etl", _run_etl)
    etl.add_argument("--messages", nargs="+", required=True, help="files or folders")
    etl.add_argument("--statuses", nargs="+", required=True, help="files or folders")
    etl.add_argument("--output", required=True, help="folder for the result files")
    etl.add_argument("--publish", action=argparse.BooleanOptionalAction, default=True)
    etl.add_argument(
        "--require-sources", action="store_true", help="fail if one is missing"
    )
    etl.add_argument(
        "--export-raw", action="store_true", help="add the raw feeds to the files"
    )
    etl.add_argument(
        "--extended-report", action="store_true", help="fill in all counters"
    )
    etl.add_argument(
        "--by-day", action="store_true", help="partition the raw and unified tables"
    )
    etl.add_argument(
        "--track-changes", action="store_true", help="list the changed messages"
    )

    rebuild = add_command("rebuild", _run_rebuild)

    detect = add_command("detect", _run_detect)
    detect.add_argument("name", choices=FEEDS_BY_NAME)
    detect.add_argument(
        "--exports", required=True, help="folder with the tab's CSV exports"
    )

    load = add_command("load", _run_load)
    load.add_argument("name", choices=INCREMENTAL_TABLES)
    load.add_argument(
        "--date", type=date.fromisoformat, help="leave out for the initial extract"
    )
    load.add_argument("--load-id", help="tells apart several loads of one date")
    load.add_argument(
        "--buckets", type=int, default=incremental.DEFAULT_BUCKETS, help="one per GB"
    )

    stream = add_command("stream", _run_stream)
    stream.add_argument("name", choices=STREAM_JOBS)
    stream.add_argument("--exports", help="folder in which CSV exports arrive")
    stream.add_argument(
        "--every", type=float, help="keep running, a batch every so many seconds"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--state-partitions", type=int, help="fixed for good by the first start"
    )

    query = add_command("query", _run_query)
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("--data", required=True, help="folder with the Parquet tables")
    query.add_argument(
        "--output", help="new folder for the result: Parquet, or *.jsonl"
    )
    query.add_argument(
        "--cutoff", type=datetime.fromisoformat, help="end of a model's training"
    )
    query.add_argument("--database", help="where the query stores its tables")
    query.add_argument("--folder", help="where the query stores its files")
    query.add_argument("--minutes", type=float, help="the duplicate window")
    query.add_argument(
        "--strict", action="store_true", default=None, help="fail on a bad record"
    )

    for subparser in (etl, rebuild, detect):
        subparser.add_argument("--database", default=EtlSettings.database)
        subparser.add_argument(
            "--database-location", help="where a new database is stored"
        )
    for subparser in (etl, detect, load, stream):
        subparser.add_argument(
            "--null-tokens", nargs="+", default=DEFAULT_PARSING_OPTIONS.null_tokens
        )
    for subparser in (etl, load, stream, query):
        subparser.add_argument(
            "--time-formats", nargs="+", default=(), metavar="PATTERN"
        )
    for subparser in (etl, load):
        subparser.add_argument("--format", choices=SOURCE_FORMATS, default="exports")
    for subparser in (etl, query):
        subparser.add_argument(
            "--as-of", type=datetime.fromisoformat, help="by default now"
        )
    for subparser in (load, stream):
        subparser.add_argument(
            "--folder", required=True, help="where the result is kept"
        )
        subparser.add_argument("--messages", help="path of the message source")
        subparser.add_argument("--statuses", help="path of the status source")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ticktrail").setLevel(args.log_level)
    start_time = time.monotonic()
    spark = build_session(args.master)
    if vars(args).get("time_formats"):
        spark.conf.set(TIME_FORMATS_KEY, "|".join(args.time_formats))
    args.run(spark, args)
    logger.info(
        "Finished %s in %.1f seconds", args.command, time.monotonic() - start_time
    )
