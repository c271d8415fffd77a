"""Batch job entry points. Each reads a folder of Parquet tables and uses its own temp warehouse."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from tripmart.clock import DEFAULT_RUN_DATE, build_time
from tripmart.functions.dates import DATE_PATTERN
from tripmart.jobs import corrections, drills, erasure, flight_changes, snapshot
from tripmart.jobs.backfill import backfill_daily_fact, find_restatements
from tripmart.jobs.daily import run_daily_elt
from tripmart.jobs.history_repair import repair_history
from tripmart.operators.frames import latest_date, union_all
from tripmart.plans.dimensions import CUSTOMERS, HOTELS
from tripmart.plans.facts import build_flight_fact
from tripmart.plans.snapshots import (
    CUSTOMER_SNAPSHOT,
    HOTEL_SNAPSHOT,
    SNAPSHOTS,
    Snapshot,
)
from tripmart.plans.star_schema import (
    DAILY_FACT,
    FLIGHT_FACT,
    build_dimensions,
    write_models,
)
from tripmart.quality.histories import check_histories
from tripmart.session import run_concurrently
from tripmart.sources.parquet import read_source, read_table, read_tables
from tripmart.sources.schemas import SHARED_TABLES, SOURCE_SCHEMAS
from tripmart.storage.tables import PartitionSpec
from tripmart.storage.warehouse import Warehouse

# The change feed covers the week after the extract.
DEFAULT_FEED_END = DEFAULT_RUN_DATE + timedelta(weeks=1)


def daily_elt_run(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Extract, load, transform and test the source tables, and return the stored daily fact."""
    warehouse = Warehouse.temporary(spark)
    run_daily_elt(warehouse, lambda: read_source(spark, folder), run_date)
    return warehouse.model(DAILY_FACT).read()


def daily_elt_resume(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Interrupt the daily job mid-load, restart it, and report each attempt's work and end state."""
    warehouse = Warehouse.temporary(spark)
    return drills.run_restart_drill(
        warehouse, lambda: read_source(spark, folder), run_date
    )


def warehouse_publish(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report the state of the published models as runs succeed, fail, are superseded and retry."""
    shared_tables = {name: read_table(spark, folder, name) for name in SHARED_TABLES}
    raw_records = read_table(spark, folder, "raw_records")
    return drills.run_publishing_drill(
        Warehouse.temporary(spark), raw_records, shared_tables, run_date
    )


def elt_backfill(
    spark: SparkSession,
    folder: str,
    start_date: date = date.min,
    end_date: date = date.max,
) -> DataFrame:
    """Backfill the daily fact as of each landed run date in the given range."""
    raw_records = read_table(spark, folder, "raw_records")
    return backfill_daily_fact(
        Warehouse.temporary(spark), raw_records, start_date, end_date
    )


def daily_fact_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days whose metrics were restated between consecutive landed run dates."""
    return find_restatements(elt_backfill(spark, folder))


def daily_snapshot_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the snapshot job for every extract date and return per-run metrics."""
    extracts = {spec: read_table(spark, folder, spec.extracts) for spec in SNAPSHOTS}
    return snapshot.replay_extracts(Warehouse.temporary(spark), extracts)


def dim_customer_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's country."""
    return _replay_history(spark, folder, CUSTOMER_SNAPSHOT)


def dim_hotel_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of each hotel's city, country and score."""
    return _replay_history(spark, folder, HOTEL_SNAPSHOT)


def snapshot_data_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run the snapshot job for every extract date, then test the results for gaps and overlaps."""
    warehouse = Warehouse.temporary(spark)
    extracts = {spec: read_table(spark, folder, spec.extracts) for spec in SNAPSHOTS}
    snapshot.replay_extracts(warehouse, extracts)
    return check_histories(
        {spec.name: spec.read(warehouse.snapshot(spec.name)) for spec in SNAPSHOTS}
    )


def customer_snapshot_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the current customers into a snapshot of the latest extract and return the diff."""
    warehouse = Warehouse.temporary(spark)
    extract_date, previous_dim = _latest_extract(spark, folder, CUSTOMER_SNAPSHOT)
    snapshot.run_snapshots(warehouse, extract_date, {CUSTOMER_SNAPSHOT: previous_dim})

    run_date = extract_date + timedelta(days=1)
    current_dim = CUSTOMERS.build(
        read_table(spark, folder, "customers"), build_time(run_date)
    )
    return snapshot.merge_and_diff(
        warehouse, CUSTOMER_SNAPSHOT, current_dim, run_date
    ).select(
        col(CUSTOMERS.natural_key).alias("customer_id"),
        "action",
        col("old.customer_country").alias("old_country"),
        col("new.customer_country").alias("new_country"),
        "versions",
    )


def snapshot_history_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate and repair another warehouse's histories, and report each version's outcome."""
    warehouse = Warehouse.temporary(spark)

    def repair_snapshot(spec: Snapshot) -> DataFrame:
        report = repair_history(
            warehouse, spec, read_table(spark, folder, spec.taken_over)
        )
        return report.select(lit(spec.taken_over).alias("table_name"), "*")

    return union_all(run_concurrently(spark, repair_snapshot, SNAPSHOTS).values())


def closed_account_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Erase closed accounts from the snapshot and booking tables, then rerun the snapshot job."""
    extracts, customers = read_tables(spark, folder, "customer_extracts", "customers")
    warehouse = Warehouse.temporary(spark)
    targets = erasure.get_erasure_targets(warehouse)

    def load_table(name: str) -> int:
        table, _ = targets[name]
        if name == CUSTOMER_SNAPSHOT.name:
            snapshot.replay_extracts(warehouse, {CUSTOMER_SNAPSHOT: extracts})
            snapshot_df = CUSTOMER_SNAPSHOT.read(table)
            return (
                snapshot_df if table.exists() else table.replace(snapshot_df)
            ).count()
        return table.replace(read_table(spark, folder, name)).count()

    rows_before = run_concurrently(spark, load_table, targets)
    affected_rows = erasure.erase_accounts(
        warehouse, erasure.find_closed_accounts(extracts, customers)
    )
    run_date = _latest_extract(spark, folder, CUSTOMER_SNAPSHOT)[0] + timedelta(days=1)
    current_dim = CUSTOMERS.build(customers, build_time(run_date))
    snapshot.run_snapshots(warehouse, run_date, {CUSTOMER_SNAPSHOT: current_dim})
    return union_all(
        table.read().agg(
            lit(name).alias("table_name"),
            lit(rows_before[name]).cast("bigint").alias("rows_before"),
            lit(affected_rows[name]).cast("bigint").alias("affected_rows"),
            count("*").alias("rows_after"),
            count_distinct(customer_col).alias("customers_after"),
        )
        for name, (table, customer_col) in targets.items()
    )


def dim_hotels_overwrite(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Overwrite the latest extract's hotel dimension with current data and return the changes."""
    warehouse = Warehouse.temporary(spark)
    warehouse.model(HOTELS.name).replace(
        _latest_extract(spark, folder, HOTEL_SNAPSHOT)[1]
    )
    current_hotels = read_table(spark, folder, "hotel")
    return corrections.overwrite_dimension(warehouse, HOTELS, current_hotels, run_date)


def late_customer_key_repair(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build the flight fact against the previous extract's customers, then repair its keys."""
    source = read_source(spark, folder)
    dimensions = build_dimensions(source, build_time(run_date))
    stale_dims = dimensions | {
        CUSTOMERS.name: _latest_extract(spark, folder, CUSTOMER_SNAPSHOT)[1]
    }
    table = Warehouse.temporary(spark).model(FLIGHT_FACT)
    corrections.write_repairable_fact(
        table, build_flight_fact(source["flight_bookings"], stale_dims)
    )
    return corrections.repair_customer_keys(table, dimensions[CUSTOMERS.name])


def inferred_dimension_members(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Add an inferred member to the stored dimensions for each unmatched ID in the bookings."""
    source = read_source(spark, folder)
    warehouse = Warehouse.temporary(spark)
    write_models(warehouse, build_dimensions(source, build_time(run_date)), run_date)
    return corrections.infer_members(warehouse, source, run_date)


def table_append_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Append each day's new flight bookings to the staging table and report its growth."""
    flights, changes = read_tables(spark, folder, "flight_bookings", "flight_changes")
    table = Warehouse.temporary(spark).staging("flight_bookings")
    table.replace(flights)
    return flight_changes.append_new_bookings(table, changes)


def flight_changes_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed into the flight bookings in daily batches and return the result."""
    flights, changes = read_tables(spark, folder, "flight_bookings", "flight_changes")
    table = flight_changes.FlightBookingsTable(Warehouse.temporary(spark))
    table.start(flights)
    for _, batch in flight_changes.daily_batches(changes):
        table.merge(batch)
    return table.read()


def fact_daily_incremental(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_FEED_END
) -> DataFrame:
    """Recompute the stored daily flight metrics only for days affected by the change feed."""
    flights, changes = read_tables(spark, folder, "flight_bookings", "flight_changes")
    table = Warehouse.temporary(spark).live("daily_flight_figures")
    table.replace(flight_changes.daily_flight_figures(flights, run_date))
    return flight_changes.restate_daily_figures(table, flights, changes, run_date)


def transactional_booking_changes(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Update and delete stored flight bookings, with one statement that fails and rolls back."""
    table = Warehouse.temporary(spark).staging("flight_bookings")
    is_future = col("departure_date") > run_date.isoformat()
    partition_spec = PartitionSpec(
        is_future & col("departure_date").rlike(DATE_PATTERN), {"ahead": True}, "past"
    )
    table.replace(read_table(spark, folder, "flight_bookings"), partition_spec)
    return drills.run_rollback_drill(table, drills.build_repricing_statements(run_date))


def _replay_history(spark: SparkSession, folder: str, spec: Snapshot) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    extracts = read_table(spark, folder, spec.extracts)
    snapshot.replay_extracts(warehouse, {spec: extracts})
    return spec.read(warehouse.snapshot(spec.name))


def _latest_extract(
    spark: SparkSession, folder: str, spec: Snapshot
) -> tuple[date, DataFrame]:
    """Return a snapshot's latest extract date and its dimension as of that date."""
    extracts = read_table(spark, folder, spec.extracts)
    extract_date = latest_date(
        extracts, "extract_date"
    ) or DEFAULT_RUN_DATE - timedelta(days=1)
    return extract_date, snapshot.build_dimension_as_of(
        spec, extracts.distinct(), extract_date
    )
