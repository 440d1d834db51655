"""Load, report on and analyse SEC Form 3, 4 and 5 ownership filings with Spark."""

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingworks import schemas
from filingworks.analytics.prices import (
    load_prices,
    get_price_table,
    get_prices_after,
    get_prices_between,
)
from filingworks.catalog import get_all_jobs
from filingworks.functions.days import parse_day
from filingworks.operators.steps import StepSize
from filingworks.plans import archive_loads
from filingworks.plans.filings import build_filing_details
from filingworks.plans.ledger import build_ledger
from filingworks.plans.report import offers_of
from filingworks.plans.staging import stage_archives
from filingworks.plans.withdrawals import LoggedReport, roll_back_load
from filingworks.scratch import clear_scratch
from filingworks.session import build_session
from filingworks.sources.archives import parse_quarter
from filingworks.sources.csv_files import fail_if_exists, write_csv
from filingworks.sources.files import ALL_PREFIXES
from filingworks.sources.stored import StoredTable
from filingworks.sources.tables import RawTables
from filingworks.streaming import alerts, filings, ingest
from filingworks.streaming.runner import RawFeeds, StreamJob

# Streaming job factories. Each takes the streaming sources, the static tables and an output location.
_STREAMING_JOBS: dict[str, Callable[[RawFeeds, RawTables, str], StreamJob]] = {
    "report": lambda streams, _, location: filings.report_upsert_job(
        streams.lines, location
    ),
    "leaderboard": lambda streams, _, location: filings.leaderboard_job(
        streams.transactions, location
    ),
    "filing-counts": lambda streams, _, location: filings.filing_counts_job(
        streams.submissions, location
    ),
    "listings": lambda streams, _, location: ingest.listing_watch_job(
        streams.pages, location
    ),
    "holdings": lambda streams, static, location: filings.latest_holdings_job(
        streams.transactions, build_filing_details(static.lines), location
    ),
    "large-trades": lambda streams, static, location: alerts.large_trade_job(
        streams.transactions, static.submissions, location
    ),
    "price-moves": lambda streams, static, location: alerts.price_move_job(
        streams.prices, build_ledger(static.lines), location
    ),
}

_OPTIONS = {
    "archives": {"help": "folder of quarterly zip files"},
    "csv": {"help": "new folder for the CSV report"},
    "table": {
        "help": "folder of the stored table, which a load creates if it is absent"
    },
    "rejects": {
        "help": "folder of a table for what the load leaves out; by default beside --table, or not kept"
    },
    "data": {"help": "folder of the raw Parquet tables"},
    "feeds": {"help": "folder of raw tables that receive new Parquet files"},
    "pages": {
        "help": "Parquet table of fetched listing pages, which choose the default quarter"
    },
    "downloads": {"help": "Parquet table of downloaded prices"},
    "out": {
        "help": "new folder for the result as Parquet; without it, the first rows are shown"
    },
    "quarter": {"help": "YYYYQ1 to YYYYQ4"},
    "first-quarter": {
        "type": parse_quarter,
        "help": "first quarter to include, as YYYYQn",
    },
    "last-quarter": {
        "type": parse_quarter,
        "help": "last quarter to include, as YYYYQn",
    },
    "load": {"type": int, "help": "a number of your choice by which the load is known"},
    "after": {"type": int, "default": 0, "help": "the last commit that you have seen"},
    "version": {
        "type": int,
        "help": "the table as it was after this commit; by default as it is now",
    },
    "first-day": {"type": parse_day, "help": "first day to include, as YYYY-MM-DD"},
    "last-day": {"type": parse_day, "help": "last day to include, as YYYY-MM-DD"},
    "days": {
        "type": int,
        "default": 7,
        "help": "length of the lookup if there is no last day (default 7)",
    },
    "ticker": {"help": "ticker symbol, matched exactly"},
    "title-prefix": {
        "action": "append",
        "help": "keep only security titles that start like this; may be repeated",
    },
    "every": {
        "help": "keep running and look for files this often, e.g. '1 minute'; otherwise stop when caught up"
    },
    "prefix": {
        "action": "append",
        "help": "list only paths below the folder that start like this; may be repeated",
    },
    "skip-unchanged": {
        "action": "store_true",
        "help": "list only subfolders whose time has changed (disks, HDFS)",
    },
    "inventory": {
        "help": "folder of the object store's Parquet inventories, which are read instead of listing"
    },
    "step-files": {
        "type": int,
        "default": StepSize.n_files,
        "help": "commit after at most so many archives",
    },
    "step-gib": {
        "type": int,
        "default": StepSize.n_bytes >> 30,
        "help": "commit after about so many GiB of archives",
    },
    "step-quarters": {
        "type": int,
        "default": 1,
        "help": "commit after at most so many quarters (default 1)",
    },
    "buckets": {
        "type": int,
        "help": "buckets of submissions and owners, fixed by the first run; 0 for none",
    },
    "compact": {
        "action": "store_true",
        "help": "then merge each partition's loads and list the folders to delete",
    },
    "set": {
        "action": "append",
        "metavar": "NAME=VALUE",
        "help": "a parameter of the job; lists are written as JSON",
    },
}


def _maybe_compact(table: StoredTable, args: Namespace) -> None:
    if args.compact:
        print(*table.compact(), sep="\n")


def _write_or_show(result_df: DataFrame, args: Namespace) -> None:
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show()


def _get_step_size(args: Namespace) -> StepSize:
    return StepSize(args.step_files, args.step_gib << 30)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Report the largest trade per filing for one quarter (the latest by default)."""
    pages_df = (
        spark.read.schema(schemas.PAGES_SCHEMA).parquet(args.pages)
        if args.pages
        else None
    )
    archive_loads.run_quarter_report(
        spark,
        args.archives,
        args.csv,
        quarter=args.quarter,
        first_day=args.first_day,
        last_day=args.last_day,
        table_location=args.table,
        pages=pages_df,
        title_prefixes=args.title_prefix or (),
        rejects_location=args.rejects,
    )


def _legacy_report(spark: SparkSession, args: Namespace) -> None:
    """Load in strict mode and report using the legacy trade selection, row order and date format."""
    archive_loads.run_legacy_report(
        spark,
        args.archives,
        args.csv,
        args.table,
        args.quarter,
        args.step_quarters,
        _get_step_size(args),
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the report table from all quarterly archives, oldest first, resuming where the last run stopped."""
    table = archive_loads.run_backfill(
        spark, args.archives, args.table, args.step_quarters, _get_step_size(args)
    )
    _maybe_compact(table, args)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load archives that are new or re-downloaded since the last run into the report table."""
    job = ingest.ingest_job(
        spark,
        args.archives,
        args.table,
        _get_step_size(args),
        prefixes=args.prefix or ALL_PREFIXES,
        skip_unchanged=args.skip_unchanged,
        inventory=args.inventory,
    )
    job.run(args.every)
    _maybe_compact(job.table, args)


def _stage(spark: SparkSession, args: Namespace) -> None:
    """Stage archives that are new since the last run into the raw tables used by the analytics jobs."""
    stage_archives(spark, args.archives, args.data, args.buckets, _get_step_size(args))


def _load_quarters(spark: SparkSession, args: Namespace) -> None:
    """Load a range of quarters from the raw tables into a report table, as a load that can be rolled back."""
    quarter_filter = F.col("src_quarter").between(args.first_quarter, args.last_quarter)
    LoggedReport.at(spark, args.table).load(
        args.load, offers_of(RawTables(spark, args.data).lines, quarter_filter)
    )


def _withdraw(spark: SparkSession, args: Namespace) -> None:
    """Take a load of 'load-quarters' back out, and restore the filings that it had blocked."""
    roll_back_load(spark, args.table, args.load)


def _changes(spark: SparkSession, args: Namespace) -> None:
    """Output the change feed of filings added, removed or replaced by loads and rollbacks."""
    _write_or_show(LoggedReport.at(spark, args.table).changes(args.after), args)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the current or an earlier version of a stored table as CSV, sorted by key."""
    table = StoredTable.open(spark, args.table, args.version)
    fail_if_exists(spark, args.csv)
    write_csv(table.read().orderBy(*table.key), args.csv)


def _describe(spark: SparkSession, args: Namespace) -> None:
    """Print a stored table's version, definition, and load count and size per partition, without scanning data."""
    manifest = StoredTable.open(spark, args.table, args.version).manifest
    partition_stats = {
        partition: {"loads": len(sizes), "bytes": sum(sizes)}
        for partition, sizes in manifest.load_sizes.items()
    }
    print(
        json.dumps(
            {
                "version": manifest.version,
                **manifest.definition,
                "partitions": partition_stats,
            },
            indent=2,
        )
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact each partition of a stored table and list the directories that can then be deleted."""
    print(*StoredTable.open(spark, args.table).compact(), sep="\n")


def _load_prices(spark: SparkSession, args: Namespace) -> None:
    """Insert downloaded prices into the price table; existing dates are never updated."""
    downloads_df = spark.read.schema(schemas.PRICES_SCHEMA).parquet(args.downloads)
    _maybe_compact(load_prices(downloads_df, args.table, args.ticker), args)


def _show_prices(spark: SparkSession, args: Namespace) -> None:
    """Print the stored prices for one ticker from a given start date."""
    history_df = get_price_table(spark, args.table).read()
    if args.last_day:
        prices_df = get_prices_between(
            history_df, args.first_day, args.last_day, args.ticker
        )
    else:
        prices_df = get_prices_after(history_df, args.first_day, args.days, args.ticker)
    for row in prices_df.orderBy("price_date").toLocalIterator():
        print(row.price_date, row.close_price)


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on new files as they arrive in the raw tables."""
    job = _STREAMING_JOBS[args.name](
        RawFeeds(spark, args.feeds),
        RawTables(spark, args.data or args.feeds),
        args.table,
    )
    job.run(args.every)
    _maybe_compact(job.table, args)


def _parse_job_parameters(job: Callable, assignments: Sequence[str]) -> dict:
    """Parse ``NAME=VALUE`` pairs: as a string if the parameter's default is a string or None, otherwise as JSON."""
    defaults = {
        name: parameter.default
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]
    }
    parameters = {}
    for assignment in assignments:
        name, _, value = assignment.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no parameter {name!r}; it has: {', '.join(defaults) or 'none'}"
            )
        parameters[name] = (
            value if isinstance(defaults[name], str | None) else json.loads(value)
        )
    return parameters


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a registered job on the raw tables."""
    job = get_all_jobs()[args.name]
    _write_or_show(
        job(spark, args.data, **_parse_job_parameters(job, args.set or ())), args
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="filingworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, required: str, optional: str = ""
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in (*required.split(), *optional.split()):
            subparser.add_argument(
                f"--{option}", required=option in required.split(), **_OPTIONS[option]
            )
        return subparser

    add_command(
        "report",
        _report,
        "archives csv",
        "quarter first-day last-day table rejects pages title-prefix",
    )
    add_command(
        "legacy-report",
        _legacy_report,
        "archives csv table",
        "quarter step-quarters step-files step-gib",
    )
    add_command(
        "backfill",
        _backfill,
        "archives table",
        "step-quarters step-files step-gib compact",
    )
    add_command(
        "ingest",
        _ingest,
        "archives table",
        "every prefix skip-unchanged inventory step-files step-gib compact",
    )
    add_command("stage", _stage, "archives data", "buckets step-files step-gib")
    add_command(
        "load-quarters", _load_quarters, "data table load first-quarter last-quarter"
    )
    add_command("withdraw", _withdraw, "table load")
    add_command("changes", _changes, "table", "after out")
    add_command("export", _export, "table csv", "version")
    add_command("describe", _describe, "table", "version")
    add_command("compact", _compact, "table")
    add_command("load-prices", _load_prices, "downloads table", "ticker compact")
    add_command("show-prices", _show_prices, "table ticker first-day", "last-day days")
    add_command("follow", _follow, "feeds table", "data every compact").add_argument(
        "name", choices=_STREAMING_JOBS
    )
    add_command("run", _run, "data", "out set").add_argument(
        "name", choices=get_all_jobs(), metavar="JOB"
    )
    subparsers.add_parser("jobs", help="List the jobs that 'run' knows.")
    return parser


def run_command(spark: SparkSession, argv: Sequence[str]) -> None:
    """Run a CLI command on an existing Spark session."""
    args = _build_parser().parse_args(argv)
    args.action(spark, args)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command in its own Spark session, then clean up its scratch space."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in get_all_jobs().items():
            print(f"{name:30}{job.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("filingworks").setLevel(logging.INFO)
    spark = build_session()
    try:
        args.action(spark, args)
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        parser.error(str(error))
    finally:
        clear_scratch(spark)
        spark.stop()
