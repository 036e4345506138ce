"""Build the vehicle registry's star, load it into the warehouse, and run checks and reports."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starloom.analytics import dashboard
from starloom.analytics.emissions import avoided_emissions
from starloom.catalogue import available_queries, describe_queries
from starloom.ingest.records import land_records
from starloom.operators.facts import flatten
from starloom.plans.audited_build import build_audited_star
from starloom.plans.publishing import StarPublisher
from starloom.plans.refresh import refresh_warehouse, reload_warehouse
from starloom.plans.star_build import (
    IncompleteStarError,
    build_star_from_csv,
    read_star,
)
from starloom.quality.keys import StarIntegrityError, verify_star
from starloom.registry import EXTRACT_SCHEMA, VEHICLE_STAR
from starloom.session import session_builder
from starloom.sources.parquet import read_table, write_table
from starloom.sources.scratch import new_scratch_folder, scratch_scope
from starloom.sources.stage import Stage
from starloom.sources.versioned import TARGET_FILE_BYTES
from starloom.streaming.archiving import FeedArchive
from starloom.streaming.daily_activity import DailyActivity
from starloom.streaming.feed import stream_changes
from starloom.streaming.fleet_state import LatestState, LiveFleetCounts
from starloom.streaming.landing import LandingIngest
from starloom.streaming.late_changes import LateChangeRouter
from starloom.streaming.reregistrations import Reregistrations
from starloom.streaming.star_upkeep import StarUpdater
from starloom.upkeep.repair import repair_star
from starloom.warehouse.catalog import Warehouse
from starloom.warehouse.loading import (
    ERROR_MODES,
    LoadReport,
    Renames,
    load,
    build_report_df,
)
from starloom.warehouse.tables import DIMENSION_TABLES, CENSUS_TRACT_RENAMES, VEHICLES

log = logging.getLogger(__name__)

REPORTS = {
    "overview": dashboard.overview,
    "adoption": dashboard.adoption,
    "make-shares": dashboard.make_shares,
    "top-models": dashboard.top_models,
    "geography": dashboard.geography,
    "cube": dashboard.filter_cube,
    "districts": dashboard.district_mix,
    "emissions": avoided_emissions,
    "flat": flatten,
}

TABLES = {table.name: table for table in (VEHICLES, *DIMENSION_TABLES.values())}

FEED_JOBS = {
    "archive": FeedArchive,
    "star": StarUpdater,
    "daily-activity": DailyActivity,
    "latest-state": LatestState,
    "fleet-counts": LiveFleetCounts,
    "late-changes": LateChangeRouter,
    "reregistrations": Reregistrations,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, clean up its scratch directories, and return its exit code."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(describe_queries())
        return 0
    if args.command == "follow" and args.extract and args.job != "fleet-counts":
        parser.error("only fleet-counts starts from an --extract")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    spark = session_builder(f"starloom {args.command}").getOrCreate()
    with scratch_scope():
        return args.run(spark, args) or 0


def _build(spark: SparkSession, args: Namespace) -> None:
    """Build the star schema from a CSV extract."""
    build = build_star_from_csv(
        spark,
        args.input,
        args.star,
        EXTRACT_SCHEMA,
        replace(VEHICLE_STAR, null_keys=args.null_keys),
        bad_records=args.bad_records,
        check_header=args.check_header,
    )
    if dropped_count := build.count_dropped():
        log.warning(
            "Left %d records with a null in a natural key out of the fact",
            dropped_count,
        )


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Build the star schema from valid records and report on all excluded records."""
    build_audited_star(
        spark, args.input, args.star, EXTRACT_SCHEMA, VEHICLE_STAR
    ).show()


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Build the star schema in its own directory, then switch readers to it. Rerun to resume."""
    records_df, _ = land_records(
        spark, args.input, EXTRACT_SCHEMA, new_scratch_folder(spark, "records")
    )
    StarPublisher(spark, VEHICLE_STAR, args.root).refresh(records_df, args.run_id)


def _check(spark: SparkSession, args: Namespace) -> int:
    """Check a star schema for completeness, key uniqueness and referential integrity."""
    try:
        row_counts = verify_star(
            read_star(spark, VEHICLE_STAR, args.star), VEHICLE_STAR
        )
    except (StarIntegrityError, IncompleteStarError) as error:
        log.error("The star in %s is broken: %s", args.star, error)
        return 1
    log.info("The star in %s is sound; rows per table: %s", args.star, row_counts)
    return 0


def _report(spark: SparkSession, args: Namespace) -> None:
    """Compute a dashboard report from a stored star schema."""
    _write_or_show(
        REPORTS[args.report](read_star(spark, VEHICLE_STAR, args.star)), args
    )


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Copy a star schema, merging duplicate members and adding members for orphaned keys."""
    repair_star(read_star(spark, VEHICLE_STAR, args.star), VEHICLE_STAR, args.copy)


def _load(spark: SparkSession, args: Namespace) -> int:
    """Recreate the warehouse from an existing star schema."""
    warehouse = Warehouse(spark, args.database, args.location)
    star = reload_warehouse(args.star, warehouse, args.on_error, _get_renames(args))
    return _show_load_reports(spark, star.reports.values())


def _append(spark: SparkSession, args: Namespace) -> int:
    """Atomically append staged files that haven't been loaded into a warehouse table yet."""
    warehouse = Warehouse(spark, args.database, args.location)
    table = TABLES[args.table]
    stage = Stage(args.stage)
    renames = _get_renames(args)
    report = load(warehouse, table, stage, args.on_error, renames, append=True)
    return _show_load_reports(spark, [report])


def _refresh(spark: SparkSession, args: Namespace) -> int:
    """Build the star schema from a CSV extract, then recreate the warehouse from it."""
    star = refresh_warehouse(
        args.input,
        args.star,
        Warehouse(spark, args.database, args.location),
        args.on_error,
        _get_renames(args),
        args.null_keys,
        bad_records=args.bad_records,
        check_header=args.check_header,
    )
    return _show_load_reports(spark, star.reports.values())


def _get_renames(args: Namespace) -> Renames:
    return CENSUS_TRACT_RENAMES if args.keep_census_tract else None


def _show_load_reports(spark: SparkSession, reports: Collection[LoadReport]) -> int:
    build_report_df(spark, reports).show()
    return int(any(report.status == "aborted" for report in reports))


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Append each new CSV file in a landing directory to the raw table, exactly once."""
    ingest = LandingIngest(spark, args.root, EXTRACT_SCHEMA)
    ingest.start(args.landing, **_trigger(args)).awaitTermination()


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Stream the change feed from a landing directory to keep a job's tables up to date."""
    job = FEED_JOBS[args.job](spark, args.root)
    if args.extract:
        job.seed(read_table(spark, args.extract, EXTRACT_SCHEMA))
    job.start(stream_changes(spark, args.landing), **_trigger(args)).awaitTermination()
    if args.compact:
        _print_superseded(job.compact())


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files of a stopped change feed job and list its superseded directories."""
    _print_superseded(FEED_JOBS[args.job](spark, args.root).compact(args.file_mb << 20))


def _print_superseded(folders: Sequence[str]) -> None:
    log.info(
        "%d superseded folders stem from earlier runs, and are left in place",
        len(folders),
    )
    for folder in folders:
        print(folder)


def _trigger(args: Namespace) -> dict[str, object]:
    return {"processingTime": args.every} if args.every else {"availableNow": True}


def _output_job_result(spark: SparkSession, args: Namespace) -> None:
    """Show or write the result of a change feed job as of its latest batch."""
    _write_or_show(FEED_JOBS[args.job](spark, args.root).read(), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the listed queries on a directory of registry tables."""
    _write_or_show(available_queries()[args.name](spark, args.data_dir), args)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        write_table(df, args.output)
    else:
        df.show()


_ARGUMENTS = {
    "input": "a CSV file, or a folder of them",
    "star": "the folder of the star's four tables; for reading, also the root of a published star",
    "copy": "a new folder for the mended star",
    "stage": "a folder of Parquet files",
    "table": "the warehouse table to add to",
    "root": "the folder in which the job keeps its tables and its progress",
    "run_id": "a name for the extract, such as its date",
    "database": "the warehouse's database in the catalog",
    "location": "the folder of the warehouse's tables",
    "landing": "the folder in which files arrive",
    "report": "which figures to compute",
    "job": "what to keep up to date",
    "name": "a query, as the list command names it",
    "data_dir": "the folder of the registry's Parquet tables",
    "--bad-records": "keep a malformed record with nulls, drop it, or fail",
    "--null-keys": "drop a row with a null in a natural key, or match it to such a member",
    "--check-header": "fail unless every header names the extract's columns in order",
    "--on-error": "for a value that doesn't convert: load null, reject its row, or abort its table",
    "--keep-census-tract": "fill census_tract from the staged census_tract_2020",
    "--every": "keep running, with a batch at this interval, such as '10 minutes'",
    "--extract": "the Parquet extract from which fleet-counts starts",
    "--compact": "at the end, merge small files and remove those of this run that are superseded",
    "--file-mb": "the size of file to aim for, in MiB",
    "--output": "write the result to this folder instead of showing it",
}


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    argument_kwargs = {
        "report": {"choices": REPORTS},
        "job": {"choices": FEED_JOBS},
        "table": {"choices": TABLES},
        "name": {"choices": available_queries(), "metavar": "name"},
        "--bad-records": {"choices": ("null", "drop", "fail"), "default": "null"},
        "--null-keys": {"choices": ("drop", "match"), "default": "drop"},
        "--check-header": {"action": "store_true"},
        "--on-error": {"choices": ERROR_MODES, "default": "null"},
        "--keep-census-tract": {"action": "store_true"},
        "--compact": {"action": "store_true"},
        "--file-mb": {"type": int, "default": TARGET_FILE_BYTES >> 20},
    }

    def add_command(name: str, handler: Callable, *arguments: str) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(
                argument, help=_ARGUMENTS[argument], **argument_kwargs.get(argument, {})
            )

    build_args = ("--bad-records", "--null-keys", "--check-header")
    load_args = ("database", "location", "--on-error", "--keep-census-tract")
    add_command("build", _build, "input", "star", *build_args)
    add_command("audit", _audit, "input", "star")
    add_command("publish", _publish, "input", "root", "run_id")
    add_command("check", _check, "star")
    add_command("report", _report, "report", "star", "--output")
    add_command("repair", _repair, "star", "copy")
    add_command("load", _load, "star", *load_args)
    add_command("append", _append, "stage", "table", *load_args)
    add_command("refresh", _refresh, "input", "star", *load_args, *build_args)
    add_command("watch", _watch, "landing", "root", "--every")
    add_command(
        "follow", _follow, "job", "landing", "root", "--every", "--extract", "--compact"
    )
    add_command("compact", _compact, "job", "root", "--file-mb")
    add_command("result", _output_job_result, "job", "root", "--output")
    add_command("query", _query, "name", "data_dir", "--output")
    subparsers.add_parser("list", help="List the queries.")
    return parser
