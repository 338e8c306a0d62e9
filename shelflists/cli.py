"""Command-line interface: ``python -m shelflists COMMAND``."""

import inspect
import json
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from shelflists.catalog import ParquetCatalog
from shelflists.incremental.archive import LoanArchive
from shelflists.jobs import feed
from shelflists.jobs.database_refresh import database_catalog, refresh_database
from shelflists.jobs.prune import prune
from shelflists.jobs.refresh import BOTH_JOBS, BRANCH_JOB, MAIN_JOB, RefreshJob, refresh
from shelflists.jobs.snapshot import take_snapshot
from shelflists.jobs.store import ListStore
from shelflists.notices.digests import DailyRun, matched_outputs
from shelflists.notices.export import export_documents
from shelflists.plans.list_types import from_settings
from shelflists.plans.lists import ListContents
from shelflists.ready_made import QUERIES, STEPS
from shelflists.session import build_session
from shelflists.sources.database import Database
from shelflists.streaming.inbox import get_stream_sources
from shelflists.streaming.lists import LoanLists, MovingTopLoans, NewTitleLists
from shelflists.streaming.loans import LatestReturns, LoanIngestionMetrics, WeeklyCharts
from shelflists.streaming.notices import NoticeOutputs
from shelflists.streaming.rankings import Clock

_PATH_ERROR_MESSAGES = {
    "PATH_NOT_FOUND": "{path} does not exist",
    "PATH_ALREADY_EXISTS": "{outputPath} exists already; results go to new folders only",
}

_STREAM_JOBS = {
    "loan-lists": LoanLists,
    "moving-top-loans": MovingTopLoans,
    "new-title-lists": NewTitleLists,
    "latest-returns": LatestReturns,
    "weekly-charts": WeeklyCharts,
    "loan-intake": LoanIngestionMetrics,
    "notice-outputs": NoticeOutputs,
}


def _location(text: str) -> str:
    if not text.strip():
        raise ArgumentTypeError("a location cannot be empty")
    return text


def _parse_timestamp(text: str) -> datetime | Clock:
    if text == "now":
        return datetime.now
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError as error:
        raise ArgumentTypeError(
            f"{text!r} is not a time like 2016-07-01T00:00, or now"
        ) from error
    if timestamp.tzinfo is not None:
        raise ArgumentTypeError("give the libraries' local time, without a zone")
    return timestamp


def _json_file_loader(factory: Callable[[Any], Any]) -> Callable[[str], Any]:
    def load(path: str) -> Any:
        try:
            return factory(json.loads(Path(path).read_text(encoding="utf-8")))
        except (OSError, TypeError, ValueError) as error:
            raise ArgumentTypeError(f"{path}: {error}") from error

    return load


_OPTIONS = {
    "source": {
        "type": _location,
        "help": "folder with one <table>.parquet per source table",
    },
    "target": {
        "type": _location,
        "help": "folder of the stored lists, stream state or archive",
    },
    "log": {"type": _location, "help": "folder for the run's log"},
    "output": {"type": _location, "help": "new folder for the result"},
    "as-of": {
        "type": _parse_timestamp,
        "help": "local time that windows count back from, or now",
    },
    "list-types": {
        "type": _json_file_loader(from_settings),
        "default": (),
        "help": "JSON file with list types to add, or to use instead of built-in ones",
    },
    "connection": {
        "type": _json_file_loader(lambda settings: Database(**settings)),
        "help": "JSON file with the database's url, properties and table_names",
    },
    "shards": {
        "type": int,
        "default": 1,
        "help": "commit the lists in this many parts",
    },
    "resume": {
        "action": "store_true",
        "help": "finish a stopped run instead of starting anew",
    },
    "dry-run": {
        "action": "store_true",
        "help": "show the ranked new titles and change nothing",
    },
    "today": {
        "type": date.fromisoformat,
        "help": "a date such as 2016-07-01, if not today's",
    },
    "days-back": {"type": int, "default": 1, "help": "how many days before today"},
    "job": {"choices": list(_STREAM_JOBS), "help": "the streaming job"},
    "inbox": {
        "type": _location,
        "help": "folder whose <table> subfolders receive Parquet files",
    },
    "every": {"help": "time between micro-batches, as '5 minutes'"},
}


def _with_custom_list_types(job: RefreshJob, args: Namespace) -> RefreshJob:
    by_name = {
        list_type.name: list_type for list_type in (*job.types, *args.list_types)
    }
    return RefreshJob(job.name, tuple(by_name.values()))


def _refresh_store(spark: SparkSession, job: RefreshJob, args: Namespace) -> None:
    job = _with_custom_list_types(job, args)
    locations = (args.source, args.target, args.log)
    if args.dry_run:
        contents = ListContents.compute(
            ParquetCatalog(spark, args.source), job.types, args.as_of
        )
        contents.items().orderBy("bucket", "rank").show()
    else:
        refresh(
            spark, job, *locations, args.as_of, shards=args.shards, resume=args.resume
        )


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Recompute the consortium and system lists."""
    _refresh_store(spark, MAIN_JOB, args)


def _run_refresh_branches(spark: SparkSession, args: Namespace) -> None:
    """Recompute the branches' new-title lists."""
    _refresh_store(spark, BRANCH_JOB, args)


def _run_refresh_database(spark: SparkSession, args: Namespace) -> None:
    """Recompute all managed lists in a relational database."""
    refresh_database(
        spark,
        _with_custom_list_types(BOTH_JOBS, args),
        args.connection,
        args.log,
        args.as_of,
    )


def _run_prune(spark: SparkSession, args: Namespace) -> None:
    """Take titles that can no longer be borrowed off the stored lists."""
    catalog = ParquetCatalog(spark, args.source)
    store = ListStore(args.target, catalog["bucket_item"])
    prune(catalog, store, _with_custom_list_types(BOTH_JOBS, args).types)


def _feed(spark: SparkSession, args: Namespace) -> None:
    """Export the stored lists with titles and authors as JSON, best first."""
    catalog = ParquetCatalog(spark, args.source)
    stored = ListStore(args.target, catalog["bucket_item"]).ranked()
    types = _with_custom_list_types(BOTH_JOBS, args).types
    feed.write_feed(feed.build_display_entries(catalog, stored, types), args.output)


def _run_archive(spark: SparkSession, args: Namespace) -> None:
    """Bring the monthly loan archive up to date. Unchanged deliveries are skipped."""
    LoanArchive(spark, args.target).backfill(
        ParquetCatalog(spark, args.source)["circulation"]
    )


def _run_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Check the source tables of a folder or a database, and copy them."""
    if (args.source is None) == (args.connection is None):
        raise ValueError("give either --source or --connection")
    if args.source:
        take_snapshot(ParquetCatalog(spark, args.source), args.output)
    else:
        take_snapshot(database_catalog(spark, args.connection), args.output)


def _run_notices(spark: SparkSession, args: Namespace) -> None:
    """Write every template's notices of one day as an XML file, and a manifest of the files."""
    catalog = ParquetCatalog(spark, args.source)
    run = DailyRun.select(catalog, args.today or date.today(), args.days_back)
    export_documents(run.digests, matched_outputs(run.events, run.outputs), args.output)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job: until it has caught up, or with --every for good."""
    job_class = _STREAM_JOBS[args.job]
    if (job_class is LoanLists) != (args.as_of is not None):
        raise ValueError(
            "loan-lists needs --as-of, and the other streaming jobs take none"
        )
    options = {"as_of": args.as_of} if args.as_of else {}
    job = job_class(ParquetCatalog(spark, args.source), args.target, **options)
    streams = [source.stream() for source in get_stream_sources(job, args.inbox)]
    if args.every:
        job.run_every(args.every, *streams)
    else:
        job.catch_up(*streams)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query, and write its result as Parquet or show its first rows."""
    query = (QUERIES | STEPS)[args.name]
    options = {"as_of": args.as_of} if args.as_of else {}
    if options.keys() - inspect.signature(query).parameters.keys():
        raise ValueError(f"{args.name} takes no as-of time")
    result = query(spark, args.source, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


_LOCATION_OPTIONS = ["source", "target", "log"]
_REFRESH_OPTIONS = ["list-types", "shards", "resume", "dry-run"]

# Command name -> (handler, required options, optional options).
_COMMANDS = {
    "refresh": (_run_refresh, [*_LOCATION_OPTIONS, "as-of"], _REFRESH_OPTIONS),
    "refresh-branches": (
        _run_refresh_branches,
        _LOCATION_OPTIONS,
        [*_REFRESH_OPTIONS, "as-of"],
    ),
    "refresh-database": (
        _run_refresh_database,
        ["connection", "log", "as-of"],
        ["list-types"],
    ),
    "prune": (_run_prune, ["source", "target"], ["list-types"]),
    "feed": (_feed, ["source", "target", "output"], ["list-types"]),
    "archive": (_run_archive, ["source", "target"], []),
    "snapshot": (_run_snapshot, ["output"], ["source", "connection"]),
    "notices": (_run_notices, ["source", "output"], ["today", "days-back"]),
    "stream": (_run_stream, ["job", "source", "inbox", "target"], ["as-of", "every"]),
    "query": (_run_query, ["source"], ["output", "as-of"]),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = ArgumentParser(
        prog="shelflists", description="Ranked title lists on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required + optional:
            subparser.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
    subparsers.choices["query"].add_argument(
        "name", choices=[*QUERIES, *STEPS], metavar="NAME", help="one of %(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Exit with status 2 on invalid arguments or source tables."""
    parser = build_parser()
    args = parser.parse_args(argv)
    # Only streaming jobs re-evaluate "now"; other commands resolve it once at startup.
    if callable(getattr(args, "as_of", None)) and args.run is not _run_stream:
        args.as_of = args.as_of()
    try:
        args.run(build_session(), args)
    except ValueError as error:
        parser.error(str(error))
    except AnalysisException as error:
        if error.getCondition() not in _PATH_ERROR_MESSAGES:
            raise
        parser.error(
            _PATH_ERROR_MESSAGES[error.getCondition()].format_map(
                error.getMessageParameters()
            )
        )
