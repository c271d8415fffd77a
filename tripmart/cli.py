"""Command-line interface. Failed jobs exit with a non-zero code so the scheduler can detect them."""

from __future__ import annotations

import inspect
import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tripmart.catalog import discover_queries
from tripmart.clock import to_local_time
from tripmart.jobs.backfill import backfill_daily_fact
from tripmart.jobs.daily import publish, run_daily_elt, run_landed_elt
from tripmart.jobs.flight_changes import FlightBookingsTable, daily_batches
from tripmart.jobs.history_repair import repair_history
from tripmart.jobs.load import (
    append_csv,
    describe_deliveries,
    load_database,
    load_deliveries,
)
from tripmart.jobs.snapshot import replay_extracts, run_snapshots
from tripmart.plans import reports
from tripmart.plans.snapshots import SNAPSHOTS
from tripmart.plans.star_schema import DAILY_FACT, FLIGHT_FACT, HOTEL_FACT
from tripmart.quality.checks import run_tests
from tripmart.quality.histories import check_histories
from tripmart.quality.model_tests import MODEL_TESTS
from tripmart.quality.source_keys import check_foreign_keys, check_primary_keys
from tripmart.quality.values import check_source_values
from tripmart.session import build_session
from tripmart.sources.jdbc import DatabaseSchema
from tripmart.sources.parquet import read_source, read_table
from tripmart.sources.schemas import SHARED_TABLES
from tripmart.sources.sql import run_query
from tripmart.storage.scratch import materialize_with_count
from tripmart.storage.transactions import transaction
from tripmart.storage.warehouse import Warehouse
from tripmart.streaming import bookings, changes, history
from tripmart.streaming.plumbing import read_inbox

MAX_DISPLAY_ROWS = 50
RETAINED_VERSIONS = 7

# The environment variables that hold the source database's credentials.
CREDENTIAL_ENV_VARS = {
    "user": "TRIPMART_JDBC_USER",
    "password": "TRIPMART_JDBC_PASSWORD",
}

REPORTS = {
    "days": (reports.latest_days, DAILY_FACT),
    "flights": (reports.latest_flights, FLIGHT_FACT),
    "stays": (reports.latest_stays, HOTEL_FACT),
}

TEST_SUITES = {
    "models": lambda tables, _: run_tests(tables, MODEL_TESTS),
    "histories": lambda tables, _: check_histories(tables),
    "source-keys": lambda tables, _: check_primary_keys(tables),
    "source-references": lambda tables, _: check_foreign_keys(tables),
    "source-values": lambda tables, options: check_source_values(
        tables, options.run_date
    ),
}

# Maps each streaming table to its job and the input tables that the job reads as streams.
STREAMS = {
    bookings.DAILY_BOOKINGS: (
        bookings.daily_bookings,
        ["flight_bookings", "hotel_bookings"],
    ),
    bookings.TRIP_PACKAGES: (
        bookings.trip_packages,
        ["flight_bookings", "hotel_bookings"],
    ),
    bookings.BRANCH_FLIGHTS: (bookings.branch_flight_facts, ["raw_records"]),
    changes.BOOKING_STATES: (changes.booking_states, ["flight_changes"]),
    changes.HOURLY_CHANGES: (changes.hourly_changes, ["flight_changes"]),
    changes.BOOKING_SESSIONS: (changes.booking_sessions, ["flight_changes"]),
    history.HOTEL_HISTORY: (history.hotel_history, ["hotel_extracts"]),
}

Command = Callable[[SparkSession, Namespace], int | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    return options.command(spark or build_session(options.master), options) or 0


def _daily(spark: SparkSession, options: Namespace) -> None:
    """Extract, load, transform and test the data for one run date."""

    def read_source_tables() -> dict[str, DataFrame]:
        if options.tables:
            return read_source(spark, options.tables)
        return _get_database(spark, options).read_tables()

    flags = options.force, options.strict, options.infer_members
    run_daily_elt(
        Warehouse(spark, options.warehouse),
        read_source_tables,
        options.run_date,
        *flags,
    )


def _daily_landed(spark: SparkSession, options: Namespace) -> None:
    """Load, transform and publish a branch's landed records for one run date."""
    records_df = read_table(spark, options.tables, "raw_records")
    shared_tables = {
        name: read_table(spark, options.tables, name) for name in SHARED_TABLES
    }
    run_landed_elt(
        Warehouse(spark, options.warehouse), records_df, shared_tables, options.run_date
    )


def _snapshot(spark: SparkSession, options: Namespace) -> None:
    """Merge a run date's customers and hotels into their SCD2 history tables."""
    warehouse = Warehouse(spark, options.warehouse)
    run_snapshots(warehouse, options.run_date)
    publish(warehouse)


def _repair_history(spark: SparkSession, options: Namespace) -> None:
    """Initialize a history table by repairing versions migrated from another warehouse."""
    snapshot = next(spec for spec in SNAPSHOTS if spec.name == options.name)
    legacy_df = read_table(spark, options.tables, snapshot.taken_over)
    _write_or_show(
        repair_history(Warehouse(spark, options.warehouse), snapshot, legacy_df),
        options,
    )


def _replay_history(spark: SparkSession, options: Namespace) -> None:
    """Initialize the history tables by replaying past customer and hotel extracts."""
    extracts = {
        spec: read_table(spark, options.tables, spec.extracts) for spec in SNAPSHOTS
    }
    _write_or_show(
        replay_extracts(Warehouse(spark, options.warehouse), extracts), options
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the daily fact table for past run dates from their landed records."""
    records_df = read_table(spark, options.tables, "raw_records")
    backfill_daily_fact(
        Warehouse(spark, options.warehouse), records_df, options.first, options.last
    )


def _load_landed(spark: SparkSession, options: Namespace) -> None:
    """Load landed CSV records into staging and summarize the result."""
    warehouse = Warehouse(spark, options.warehouse)
    loaded = load_deliveries(
        warehouse, read_table(spark, options.tables, "raw_records")
    )
    _write_or_show(describe_deliveries(warehouse, loaded), options)


def _append_csv(spark: SparkSession, options: Namespace) -> None:
    """Append a CSV file or directory to a staging table."""
    append_csv(Warehouse(spark, options.warehouse).staging(options.table), options.path)


def _merge_changes(spark: SparkSession, options: Namespace) -> None:
    """Sync the current flight bookings with the latest extract, then merge the CDC feed."""
    warehouse = Warehouse(spark, options.warehouse)
    bookings_table = FlightBookingsTable(warehouse)
    bookings_table.follow(warehouse.staging("flight_bookings"))
    for _, batch in daily_batches(read_table(spark, options.tables, "flight_changes")):
        bookings_table.merge(batch)


def _change_rows(spark: SparkSession, options: Namespace) -> None:
    """Atomically update or delete matching rows in a table and print the affected row count."""
    warehouse = Warehouse(spark, options.warehouse)
    subquery_df = None
    if options.among is not None:
        subquery_df = run_query(
            spark, options.among, options.parameters, warehouse.tables()
        )
    filter_args = options.where, options.parameters, subquery_df
    with transaction(warehouse.find(options.table)) as txn:
        if options.set is None:
            affected_rows = txn.delete(*filter_args)
        else:
            assignments = dict(assignment.split("=", 1) for assignment in options.set)
            affected_rows = txn.update(assignments, *filter_args)
    publish(warehouse)
    print(affected_rows)


def _load_database(spark: SparkSession, options: Namespace) -> None:
    """Load landed CSV records into a database, overwriting each delivery's target table."""
    load_database(
        _get_database(spark, options), read_table(spark, options.tables, "raw_records")
    )


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export a warehouse table, appending to or overwriting the database table of the same name."""
    df = Warehouse(spark, options.warehouse).tables()[options.table]
    _get_database(spark, options).write_table(options.table, df, options.replace)


def _database_sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL query on a database over JDBC."""
    _write_or_show(
        _get_database(spark, options).query(options.text, options.parameters), options
    )


def _test(spark: SparkSession, options: Namespace) -> int:
    """Run a data quality suite on the warehouse tables; exit with code 1 if any test fails."""
    results_df = TEST_SUITES[options.suite](
        Warehouse(spark, options.warehouse).tables(), options
    )
    results_df, failed_count = materialize_with_count(results_df, ~results_df["passed"])
    _write_or_show(results_df.orderBy("passed", *results_df.columns), options)
    return 1 if failed_count else 0


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Point the catalog's staging, final and snapshots views at the latest table versions."""
    for view in publish(Warehouse(spark, options.warehouse)):
        print(view)


def _unused(spark: SparkSession, options: Namespace) -> None:
    """List data directories referenced only by older table versions. Nothing is deleted."""
    for folder in Warehouse(spark, options.warehouse).unused_folders(options.keep):
        print(folder)


def _report(spark: SparkSession, options: Namespace) -> None:
    """Show the latest days, flights or stays from the fact tables."""
    report, fact_name = REPORTS[options.name]
    _write_or_show(
        report(Warehouse(spark, options.warehouse).model(fact_name).read()), options
    )


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL query on the warehouse tables."""
    tables = Warehouse(spark, options.warehouse).tables()
    _write_or_show(run_query(spark, options.text, options.parameters, tables), options)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Update a streaming table from Parquet files that arrive under INBOX/<table>/."""
    warehouse = Warehouse(spark, options.warehouse)
    job, input_tables = STREAMS[options.name]
    job_args = [read_inbox(spark, options.inbox, table) for table in input_tables]
    if job is bookings.daily_bookings:
        job_args.append(options.run_date)
    elif job is bookings.branch_flight_facts:
        job_args.append(warehouse.tables())
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    job(warehouse, *job_args).trigger(**trigger).start().awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a directory of Parquet tables."""
    query = discover_queries()[options.name]
    date_options = {"run_date": options.run_date, "cutoff": options.cutoff}
    date_kwargs = {name: value for name, value in date_options.items() if value}
    if unsupported := sorted(
        date_kwargs.keys() - inspect.signature(query).parameters.keys()
    ):
        raise SystemExit(f"{options.name} takes no {' or '.join(unsupported)}")
    _write_or_show(query(spark, options.tables, **date_kwargs), options)


def _queries(spark: SparkSession, options: Namespace) -> None:
    """List the named queries and what each returns."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _get_database(spark: SparkSession, options: Namespace) -> DatabaseSchema:
    credentials = {
        key: os.environ[name]
        for key, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return DatabaseSchema(spark, options.jdbc_url, options.schema, credentials)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tripmart", description="A booking warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True)
    iso_date = date.fromisoformat
    today = to_local_time(datetime.now(timezone.utc)).date()
    login_help = f"log in with {' and '.join(CREDENTIAL_ENV_VARS.values())}"
    shared_args = {
        "--warehouse": {"required": True, "help": "root folder of the warehouse"},
        "--tables": {"required": True, "help": "folder of <table>.parquet inputs"},
        "--run-date": {
            "type": iso_date,
            "default": today,
            "help": "yyyy-mm-dd, by default today",
        },
        "--output": {
            "help": "new folder for the whole result as Parquet, instead of a preview"
        },
        "--parameters": {
            "type": json.loads,
            "help": "a JSON object with the value of each :name",
        },
        "--jdbc-url": {"required": True, "help": login_help},
        "--schema": {"default": "public", "help": "the database schema"},
        "--where": {
            "required": True,
            "help": "a Spark SQL condition; true for all rows",
        },
        "--among": {
            "help": "a query; only rows that equal one of its rows in its columns match"
        },
    }

    def add_command(name: str, handler: Command, *flags: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for flag in flags:
            subparser.add_argument(flag, **shared_args[flag])
        return subparser

    daily = add_command("daily", _daily, "--warehouse", "--run-date", "--schema")
    source_group = daily.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--tables", help=shared_args["--tables"]["help"])
    source_group.add_argument("--jdbc-url", help=login_help)
    daily.add_argument(
        "--force", action="store_true", help="redo stages that have finished"
    )
    daily.add_argument(
        "--strict", action="store_true", help="fail if a data test fails"
    )
    daily.add_argument(
        "--infer-members", action="store_true", help="give unknown ids placeholders"
    )

    add_command("daily-landed", _daily_landed, "--warehouse", "--tables", "--run-date")
    add_command("load-database", _load_database, "--tables", "--jdbc-url", "--schema")
    add_command("snapshot", _snapshot, "--warehouse", "--run-date")
    add_command(
        "replay-history", _replay_history, "--warehouse", "--tables", "--output"
    )
    add_command("load-landed", _load_landed, "--warehouse", "--tables", "--output")
    add_command("merge-changes", _merge_changes, "--warehouse", "--tables")
    add_command("publish", _publish, "--warehouse")
    add_command("report", _report, "--warehouse", "--output").add_argument(
        "name", choices=REPORTS
    )

    test = add_command("test", _test, "--warehouse", "--run-date", "--output")
    test.add_argument("suite", choices=TEST_SUITES, nargs="?", default="models")

    unused = add_command("unused", _unused, "--warehouse")
    unused.add_argument(
        "--keep", type=int, default=RETAINED_VERSIONS, help="versions of each table"
    )

    backfill = add_command("backfill", _backfill, "--warehouse", "--tables")
    backfill.add_argument(
        "--first", type=iso_date, default=date.min, help="first run date"
    )
    backfill.add_argument(
        "--last", type=iso_date, default=date.max, help="last run date"
    )

    append = add_command("append-csv", _append_csv, "--warehouse")
    append.add_argument("table")
    append.add_argument("path")

    repair = add_command(
        "repair-history", _repair_history, "--warehouse", "--tables", "--output"
    )
    repair.add_argument("name", choices=[snapshot.name for snapshot in SNAPSHOTS])

    sql = add_command("sql", _sql, "--warehouse", "--parameters", "--output")
    sql.add_argument("text", help="Spark SQL in which :name marks a parameter")

    update, delete = (
        add_command(
            name, _change_rows, "--warehouse", "--where", "--among", "--parameters"
        )
        for name in ("update", "delete")
    )
    update.add_argument("table")
    update.add_argument(
        "--set", action="append", required=True, metavar="COLUMN=EXPRESSION"
    )
    delete.add_argument("table")
    delete.set_defaults(set=None)

    export = add_command("export", _export, "--warehouse", "--jdbc-url", "--schema")
    export.add_argument("table")
    export.add_argument("--replace", action="store_true")

    flags = "--jdbc-url", "--schema", "--parameters", "--output"
    add_command("database-sql", _database_sql, *flags).add_argument(
        "text", help="the database's SQL"
    )

    stream = add_command("stream", _stream, "--warehouse", "--run-date")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--inbox", required=True)
    stream.add_argument(
        "--every", help='such as "1 minute"; by default, stop once caught up'
    )

    add_command("queries", _queries)
    query = add_command("query", _query, "--tables", "--output")
    query.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    query.add_argument("--run-date", type=iso_date, help="the end of the calendar")
    query.add_argument(
        "--cutoff", type=iso_date, help="the first day that a model doesn't learn from"
    )
    return parser
