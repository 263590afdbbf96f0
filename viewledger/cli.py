"""Command-line interface with one subcommand per job, intended to be run by a scheduler.

Exit codes: 0 for success, 2 for invalid arguments, 3 for failed quality checks, 1 for other errors.
"""

from __future__ import annotations

import logging
import os
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from viewledger import schemas
from viewledger.functions.categories import CATEGORIES
from viewledger.functions.times import utc_now, utc_time
from viewledger.jobs import (
    core,
    dashboard,
    extract,
    fetch,
    load,
    nightly,
    quality,
    staging,
)
from viewledger.jobs.export import export_csv
from viewledger.jobs.lineage import write_lineage
from viewledger.jobs.retention import (
    RETENTION_DAYS,
    EnvelopeStore,
    FileStore,
    RecordStore,
)
from viewledger.jobs.retry import RETRIES, RetryOutput, extract_with_retries
from viewledger.operators.playlists import MAX_VIDEOS
from viewledger.operators.reports import with_display_headers
from viewledger.operators.service_usage import DAILY_QUOTA
from viewledger.plans.catalog import named_queries
from viewledger.session import build_session
from viewledger.sources.client import Client, HttpTransport
from viewledger.sources.database import Database
from viewledger.sources.extract_folder import read_extract_folder, stream_extract_folder
from viewledger.sources.inputs import file_stream_reader
from viewledger.sources.service import CONNECTIONS, LiveService
from viewledger.sources.tables import VersionedDataset, TableSet, read_table
from viewledger.sources.warehouse import Warehouse
from viewledger.streaming import records
from viewledger.streaming.load import start_loading

log = logging.getLogger(__name__)

EXIT_CHECKS_FAILED = 3
API_KEY_VARIABLE = "VIEWLEDGER_API_KEY"
PASSWORD_VARIABLE = "VIEWLEDGER_DB_PASSWORD"

STORES = {"files": FileStore, "records": RecordStore, "envelopes": EnvelopeStore}
LIVE_TABLES = {
    "counts": records.LatestCounts,
    "categories": records.CategoryDashboard,
    "ingest": records.IngestMonitor,
    "alerts": records.TrendingAlerts,
}

OPTIONS = {
    "--runs": {"required": True, "help": "table of extraction runs"},
    "--responses": {"required": True, "help": "table of the service's responses"},
    "--records": {"required": True, "help": "table of raw records"},
    "--warehouse": {"required": True, "help": "location of the warehouse"},
    "--output": {"required": True, "help": "folder to write to"},
    "--store": {"required": True, "help": "location of the store of raw data"},
    "--extracts": {"required": True, "help": "where the extracts lie"},
    "--stored-as": {
        "choices": ["files", "table", "envelopes"],
        "default": "files",
        "help": "a folder of JSON files, a table with a row per file, or the output of `extract`",
    },
    "--now": {
        "type": utc_time,
        "help": "ISO time of the run, in UTC by default; else the clock",
    },
    "--cap": {"type": int, "default": MAX_VIDEOS, "help": "most videos per extraction"},
    "--retries": {
        "type": int,
        "default": RETRIES,
        "help": "further attempts at a failed run",
    },
    "--keep-days": {
        "type": int,
        "default": RETENTION_DAYS,
        "help": "days for which raw data is kept",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop at a ratio that doesn't fit its column",
    },
    "--refresh": {
        "action": "store_true",
        "help": "let newer records update staged videos",
    },
    "--interval": {"help": "keep running, with a batch every '1 minute', say"},
    "--base-url": {
        "required": True,
        "help": "the service's address, without the endpoint",
    },
    "--quota": {
        "type": int,
        "default": DAILY_QUOTA,
        "help": "units that may be spent per day",
    },
    "--staging": {"help": "an existing staging table"},
    "--core": {"help": "an existing core table"},
    "--first-day": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "of publication",
    },
    "--last-day": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "of publication",
    },
    "--categories": {
        "nargs": "+",
        "choices": CATEGORIES,
        "default": [],
        "help": "default: all",
    },
    "--url": {"required": True, "help": "JDBC address of the database"},
    "--user": {
        "help": f"database user; the password is read from ${PASSWORD_VARIABLE}"
    },
    "--table": {"default": "core_videos", "help": "database table to publish to"},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--save": {
        "help": "new folder for the whole result; without it, the first rows are shown"
    },
    "--format": {"choices": ["parquet", "json", "csv"], "default": "parquet"},
    "live_table": {"choices": LIVE_TABLES},
    "kind": {"choices": STORES},
    "name": {
        "choices": named_queries(),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "statement": {
        "help": "Spark SQL over staging_videos, core_videos and quality_report"
    },
    "path": {"help": "location of a table"},
}

Command = Callable[[SparkSession, Namespace], None]
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "base_url" in args and not os.environ.get(API_KEY_VARIABLE):
        parser.error(f"{args.command} needs the service's key in ${API_KEY_VARIABLE}")
    if args.command == "watch" and args.live_table == "alerts" and not args.staging:
        parser.error("alerts need --staging, from which they take the threshold")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        args.run(build_session(), args)
    except quality.ScanFailed as exc:
        log.error("failed checks: %s", exc)
        return EXIT_CHECKS_FAILED
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="viewledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def _command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


@_command("init", "--warehouse", "--staging", "--core")
def _init(spark: SparkSession, args: Namespace) -> None:
    """Create a warehouse, empty or from existing tables."""
    Warehouse(spark, args.warehouse).create(args.staging, args.core)


@_command("fetch", "--runs", "--responses", "--base-url", "--quota", "--cap")
def _fetch(spark: SparkSession, args: Namespace) -> None:
    """Fetch and store API responses for the extraction runs, within the daily quota."""
    response_table = fetch.response_table(spark, args.responses)
    runs_df = read_table(spark, args.runs, schemas.EXTRACT_RUNS)
    states_df = fetch.fetch_within_quota(
        runs_df, _create_client(args), response_table, args.quota, cap=args.cap
    )
    _show(
        states_df.groupBy("state").agg(
            {"*": "count", "failures": "sum", "units": "sum"}
        )
    )


@_command("extract", "--runs", "--responses", "--output", "--cap")
def _extract(spark: SparkSession, args: Namespace) -> None:
    """Convert stored API responses into one JSON envelope per run."""
    output = extract.ExtractOutput(spark, args.output)
    outcomes_df = extract.extract(
        *_read_runs_and_responses(spark, args), output, args.cap
    )
    _show(outcomes_df.groupBy("outcome").count())


@_command("extract-live", "--runs", "--base-url", "--output", "--retries", "--cap")
def _extract_live(spark: SparkSession, args: Namespace) -> None:
    """Extract directly from the live API, retrying failed runs. No quota is enforced."""
    runs_df = read_table(spark, args.runs, schemas.EXTRACT_RUNS)
    service = LiveService(_create_client(args), CONNECTIONS)
    output = RetryOutput(spark, args.output)
    states_df = extract_with_retries(
        runs_df, service, output, args.retries, args.cap, time.sleep
    )
    _show(states_df.groupBy("state", "outcome").count())


@_command("lineage", "--runs", "--responses", "--output", "--cap")
def _lineage(spark: SparkSession, args: Namespace) -> None:
    """Write lineage for each listed video: its source run, or the stage where it was dropped."""
    lineage_df = write_lineage(
        *_read_runs_and_responses(spark, args), args.output, args.cap
    )
    _show(lineage_df.groupBy("fate").count())


@_command(
    "load", "--extracts", "--stored-as", "--warehouse", "--refresh", "--now", "--strict"
)
def _load(spark: SparkSession, args: Namespace) -> None:
    """Load extracts into staging and core, then run the quality checks on both."""
    files_df = _read_extracts(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    _check_quality_report(
        load.load_warehouse(files_df, warehouse, _now(args), args.refresh, args.strict)
    )


@_command("load-records", "--records", "--warehouse", "--refresh", "--now", "--strict")
def _load_records(spark: SparkSession, args: Namespace) -> None:
    """Load raw records into staging and core."""
    warehouse = Warehouse(spark, args.warehouse).create()
    records_df = read_table(spark, args.records, schemas.VIDEO_RECORDS)
    staging.load_records(records_df, warehouse, args.refresh)
    core.rebuild_core(warehouse, _now(args), args.strict)


@_command("load-stream", "--extracts", "--warehouse", "--now", "--interval")
def _load_stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load JSON files added to a landing directory since the last checkpoint."""
    files_df = stream_extract_folder(spark, args.extracts)
    warehouse = Warehouse(spark, args.warehouse)
    checkpoint_dir = f"{args.warehouse}/progress"
    start_loading(
        files_df, warehouse, checkpoint_dir, args.now, args.interval
    ).awaitTermination()


@_command(
    "watch", "live_table", "--records", "--output", "--staging", "--now", "--interval"
)
def _watch(spark: SparkSession, args: Namespace) -> None:
    """Update a live table by streaming new record files from a landing directory."""
    inputs = [
        file_stream_reader(spark).schema(schemas.VIDEO_RECORDS).parquet(args.records)
    ]
    if args.live_table == "alerts":
        inputs += [read_table(spark, args.staging, schemas.STAGING_VIDEOS), _now(args)]
    job = LIVE_TABLES[args.live_table](spark, args.output)
    job.start(*inputs, interval=args.interval).awaitTermination()
    _show(job.read())


@_command("build", "--runs", "--responses", "--warehouse", "--now", "--cap")
def _build(spark: SparkSession, args: Namespace) -> None:
    """Run the pipeline end to end: extract, load and quality checks."""
    warehouse = Warehouse(spark, args.warehouse)
    inputs = _read_runs_and_responses(spark, args)
    _check_quality_report(
        load.build_warehouse(*inputs, warehouse, _now(args), args.cap)
    )


@_command("audit", "--warehouse", "--now")
def _audit(spark: SparkSession, args: Namespace) -> None:
    """Merge staging into the audited core table, enforcing its constraints."""
    audited_core = core.AuditedCore(spark, f"{args.warehouse}/audited")
    audited_core.load(_open_existing_warehouse(spark, args).staging.read(), _now(args))


@_command("scan", "--warehouse", "--now")
def _scan(spark: SparkSession, args: Namespace) -> None:
    """Run the quality checks on staging and core."""
    warehouse = _open_existing_warehouse(spark, args)
    tables = warehouse.read_core(), warehouse.staging.read()
    _check_quality_report(quality.scan(*tables, warehouse.quality_report, _now(args)))


@_command(
    "nightly",
    "--runs",
    "--responses",
    "--warehouse",
    "--output",
    "--store",
    "--now",
    "--keep-days",
)
def _nightly(spark: SparkSession, args: Namespace) -> None:
    """Extract, run the quality checks and expire old extract files."""
    settings = nightly.NightlySettings(args.output, _now(args), args.keep_days)
    warehouse = _open_existing_warehouse(spark, args)
    tables = warehouse.read_core(), warehouse.staging.read()
    store = FileStore(spark, args.store)
    _show(
        nightly.run_nightly(
            *_read_runs_and_responses(spark, args), *tables, store, settings
        )
    )
    quality.require_passed(settings.quality_report(spark).read())


@_command(
    "dashboard",
    "--warehouse",
    "--output",
    "--now",
    "--first-day",
    "--last-day",
    "--categories",
)
def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write every dashboard report as a table."""
    snapshot = _open_existing_warehouse(spark, args).core_snapshot(
        args.first_day, args.last_day
    )
    output = TableSet(spark, args.output)
    tables = dashboard.publish_dashboard(*snapshot, output, _now(args), args.categories)
    _show(tables["headline_metrics"])
    _show(with_display_headers(tables["top_by_views"].orderBy("place")))


@_command("lookup", "--warehouse", "--first-day", "--last-day", "--save", "--format")
def _lookup(spark: SparkSession, args: Namespace) -> None:
    """List the videos published in a date range, reading only the matching month partitions."""
    _save_or_show(
        _open_existing_warehouse(spark, args).read_core(args.first_day, args.last_day),
        args,
    )


@_command("export-csv", "--warehouse", "--output")
def _export_csv(spark: SparkSession, args: Namespace) -> None:
    """Export the core table as CSV files, overwriting any previous export."""
    export_csv(_open_existing_warehouse(spark, args).read_core(), args.output)


@_command("publish", "--warehouse", "--url", "--user", "--table")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Copy the core table to a relational database, replacing the target table's rows."""
    credentials = {"user": args.user, "password": os.environ.get(PASSWORD_VARIABLE)}
    database = Database(
        args.url, {name: value for name, value in credentials.items() if value}
    )
    database.publish(
        _open_existing_warehouse(spark, args).read_core(), args.table, "video_id"
    )


@_command("archive-files", "--extracts", "--stored-as", "--store")
def _archive_files(spark: SparkSession, args: Namespace) -> None:
    """Copy extracts into a store whose retention is managed by `expire`."""
    FileStore(spark, args.store).add(_read_extracts(spark, args))


@_command("archive-records", "--records", "--store")
def _archive_records(spark: SparkSession, args: Namespace) -> None:
    """Copy raw records into a store whose retention is managed by `expire`."""
    RecordStore(spark, args.store).add(
        read_table(spark, args.records, schemas.VIDEO_RECORDS)
    )


@_command("expire", "kind", "--store", "--keep-days", "--now")
def _expire(spark: SparkSession, args: Namespace) -> None:
    """Expire raw data past the retention period. Its directories stay on disk; see `superseded`."""
    store = STORES[args.kind](spark, args.store)
    _show(store.expire(_now(args), args.keep_days).orderBy(1))


@_command("compact", "--warehouse")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files written to the warehouse by streaming loads."""
    _open_existing_warehouse(spark, args).compact()


@_command("superseded", "path")
def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List the directories that a table no longer references."""
    for folder in VersionedDataset(spark, args.path).superseded():
        print(folder)


@_command("query", "name", "--data", "--save", "--format")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory of input tables."""
    _save_or_show(named_queries()[args.name](spark, args.data), args)


@_command("sql", "statement", "--warehouse", "--save", "--format")
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement on the warehouse."""
    _open_existing_warehouse(spark, args).register_views()
    _save_or_show(spark.sql(args.statement), args)


def _now(args: Namespace) -> datetime:
    return args.now or utc_now()


def _create_client(args: Namespace) -> Client:
    return Client(HttpTransport(args.base_url, os.environ[API_KEY_VARIABLE]))


def _open_existing_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.core.exists():
        raise FileNotFoundError(f"there is no warehouse at {args.warehouse}")
    return warehouse


def _read_runs_and_responses(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    runs_df = read_table(spark, args.runs, schemas.EXTRACT_RUNS)
    return runs_df, fetch.read_responses(runs_df, args.responses)


def _read_extracts(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.stored_as == "table":
        return read_table(spark, args.extracts, schemas.EXTRACT_FILES)
    if args.stored_as == "envelopes":
        return extract.ExtractOutput(spark, args.extracts).as_extract_files()
    return read_extract_folder(spark, args.extracts)


def _check_quality_report(report_df: DataFrame) -> None:
    _show(report_df)
    quality.require_passed(report_df)


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.save(args.save, args.format, header=True, escape='"')
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(40, truncate=60)
