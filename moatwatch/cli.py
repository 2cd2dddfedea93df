"""Reports and analytics over web application firewall exports."""

import argparse
import inspect
import os
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from moatwatch.catalog import QUERIES, STORED_TABLES, STREAMS
from moatwatch.functions.times import ANY_ISO, LOCAL_ZONE
from moatwatch.operators.ranking import DEFAULT_TOP_N
from moatwatch.plans.attackers.backtest import (
    InvalidPrefixError,
    backtest_blocklist,
    read_prefixes,
)
from moatwatch.plans.fleet.reconciliation import reconcile_exports
from moatwatch.plans.incremental.retention import EventRetention
from moatwatch.plans.ingest import events, files
from moatwatch.plans.ingest.raw_tables import import_exports
from moatwatch.plans.report.job import run_report_job
from moatwatch.session import local_session
from moatwatch.sources.export_folders import ExportFolders
from moatwatch.sources.layout import FILE_NAMES, MissingColumnsError
from moatwatch.sources.load_folders import StoredTableJob
from moatwatch.sources.sinks import write_dataset
from moatwatch.sources.tables import read_exports, table_path
from moatwatch.streaming.feeds import read_file_stream
from moatwatch.streaming.jobs import SettingMismatchError
from moatwatch.workspace import temporary_folders

# Errors caused by bad input paths or data, reported as a message instead of a traceback.
_USAGE_ERRORS = (
    AnalysisException,
    InvalidPrefixError,
    SettingMismatchError,
    FileExistsError,
    FileNotFoundError,
    MissingColumnsError,
    events.TimestampParseError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    try:
        with temporary_folders():
            return options.run(options) or 0
    except _USAGE_ERRORS as error:
        print(f"moatwatch: {error}", file=sys.stderr)
        return 2


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="moatwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser

    report = add_command("report", _report)
    ingest = add_command("ingest", _ingest)
    csv_commands = report, ingest, add_command("import", _import)
    for csv_command in csv_commands:
        csv_command.add_argument(
            "input", help="an export's folder, or a folder of such folders"
        )
        csv_command.add_argument("output", help="the folder to write in")
        for kind, name in FILE_NAMES.items():
            help_text = f"a name other than {name}, or a path with a slash to one file for all exports"
            csv_command.add_argument(
                f"--{kind}", default=name, metavar="FILE", help=help_text
            )
    report.add_argument(
        "--user-agents", action="store_true", help="also write user-agent CSVs"
    )
    report.add_argument(
        "--documents", action="store_true", help="also write Markdown documents"
    )
    report.add_argument("--format", choices=["json", "parquet"], default="json")
    report.add_argument(
        "--rule-extras", action="store_true", help="keep the rules' other columns"
    )
    report.add_argument(
        "--top", type=int, default=DEFAULT_TOP_N, help="length of the top lists"
    )

    load = add_command("load", _load)
    query = add_command("query", _query)
    update = add_command("update", _update)
    stream = add_command("stream", _stream)
    backtest = add_command("backtest", _backtest)
    reconcile = add_command("reconcile", _reconcile)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    update.add_argument("name", choices=STORED_TABLES)
    stream.add_argument("name", choices=STREAMS)
    for table_command in (load, query, update, stream, backtest, reconcile):
        table_command.add_argument(
            "data", help="the folder of the waf_*.parquet tables"
        )
        table_command.add_argument("output", help="the folder to write in")
    for time_format_command in (*csv_commands, load, update):
        help_text = (
            f"one more spelling of times, or '{ANY_ISO}' for all those of ISO-8601"
        )
        time_format_command.add_argument(
            "--time-format", metavar="PATTERN", help=help_text
        )
    for zone_command in (report, load):
        zone_command.add_argument(
            "--zone", default=LOCAL_ZONE, help=f"default: {LOCAL_ZONE}"
        )
    ingest.add_argument(
        "--variant-extras", action="store_true", help="type the unlisted columns"
    )
    backtest.add_argument(
        "--prefixes", metavar="FILE", help="a list to try, one prefix per line"
    )
    load.add_argument(
        "--strict", action="store_true", help="fail on any unreadable time"
    )
    update.add_argument(
        "--loads", type=int, default=1, help="number of steps that each are saved"
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '1 minute'"
    )
    compact = add_command("compact", _compact)
    live_tables = [
        name for name, job in STREAMS.items() if issubclass(job, StoredTableJob)
    ]
    compact.add_argument("name", choices=[*STORED_TABLES, *live_tables])
    compact.add_argument("data", help="the folder of the waf_*.parquet tables")
    compact.add_argument("output", help="the folder that the job writes in")
    add_command("list", _list)
    return parser


def _get_spark_session() -> SparkSession:
    """Return the active or ``spark-submit`` session, falling back to a local session."""
    if "PYSPARK_GATEWAY_PORT" in os.environ or SparkSession.getActiveSession():
        return SparkSession.builder.getOrCreate()
    return local_session(os.cpu_count() or 1)


def _get_file_names(options: argparse.Namespace) -> dict[str, str]:
    return {kind: getattr(options, kind) for kind in FILE_NAMES}


def _report(options: argparse.Namespace) -> int:
    """Build an attack report for each CSV export. Exits with 1 if any export failed."""
    summary_df = run_report_job(
        _get_spark_session(),
        options.input,
        options.output,
        file_names=_get_file_names(options),
        user_agents=options.user_agents,
        documents=options.documents,
        report_format=options.format,
        top_size=options.top,
        time_format=options.time_format,
        zone=options.zone,
        rule_extras=options.rule_extras,
    )
    status_counts = dict(summary_df.groupBy("status").count().collect())
    output = options.output.rstrip("/")
    print(f"{status_counts.get('ok', 0)} saved in {output}/reports")
    if "failed" in status_counts:
        print(f"{status_counts['failed']} failed; the reasons are in {output}/status")
    return int("failed" in status_counts)


def _ingest(options: argparse.Namespace) -> None:
    """Load CSV exports into typed event and configuration tables."""
    folders = ExportFolders(
        _get_spark_session(), options.input, _get_file_names(options)
    )
    files.ingest_events(
        folders, options.output, options.time_format, options.variant_extras
    )
    files.ingest_config(folders, options.output)


def _import(options: argparse.Namespace) -> None:
    """Import CSV exports, from folders named by numeric id, into a data folder's raw tables."""
    folders = ExportFolders(
        _get_spark_session(), options.input, _get_file_names(options), id_type="bigint"
    )
    import_exports(folders, options.output, options.time_format)


def _load(options: argparse.Namespace) -> None:
    """Write a data folder's typed events, partitioned by local day."""
    events_df = read_exports(
        _get_spark_session(), options.data, options.time_format
    ).events
    events.store_events(
        events_df, options.output, strict=options.strict, zone=options.zone
    )


def _query(options: argparse.Namespace) -> None:
    """Run a query on a data folder and save its result as Parquet."""
    write_dataset(
        QUERIES[options.name](_get_spark_session(), options.data),
        options.output,
        options.name,
    )


def _backtest(options: argparse.Namespace) -> None:
    """Backtest a blocklist against the last week, and save its totals and the blocked events."""
    spark = _get_spark_session()
    prefixes = read_prefixes(spark, options.prefixes) if options.prefixes else None
    totals_df = backtest_blocklist(
        read_exports(spark, options.data).events, options.output, prefixes
    )
    write_dataset(totals_df, options.output, "prefixes")


def _reconcile(options: argparse.Namespace) -> None:
    """Reconcile overlapping exports, and save pairwise agreement and the mismatched events."""
    exports = read_exports(_get_spark_session(), options.data)
    pairs_df = reconcile_exports(exports.events, exports.meta, options.output)
    write_dataset(pairs_df, options.output, "pairs")


def _update(options: argparse.Namespace) -> None:
    """Incrementally load a data folder's new exports into a stored table."""
    spark = _get_spark_session()
    job = STORED_TABLES[options.name](spark, options.output)
    job.backfill(read_exports(spark, options.data, options.time_format), options.loads)
    if isinstance(job, EventRetention) and (overdue := job.overdue_folders()):
        print("Earlier runs left these folders of events, which are due for erasure:")
        print(*overdue, sep="\n")


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job on the files that have arrived in a table's folder since its last run."""
    spark = _get_spark_session()
    job = STREAMS[options.name].create(
        spark, options.output, read_exports(spark, options.data)
    )
    source = read_file_stream(
        spark, job.reads, table_path(options.data, job.reads), options.files_per_batch
    )
    if options.every:
        job.start(source, processingTime=options.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(source)
        if job.behind_watermark:
            print(f"{job.behind_watermark} rows arrived behind the watermark")


def _compact(options: argparse.Namespace) -> None:
    """Compact the loads of a stored or live table into one, and list the obsolete folders."""
    spark = _get_spark_session()
    if options.name in STORED_TABLES:
        job = STORED_TABLES[options.name](spark, options.output)
    else:
        job = STREAMS[options.name].create(
            spark, options.output, read_exports(spark, options.data)
        )
    print(*job.compact(), sep="\n")


def _list(options: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in QUERIES.items():
        print(f"{name:27}{inspect.getdoc(query)}")
