"""Data quality queries that run directly on a folder of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.clock import DEFAULT_RUN_DATE, build_time
from tripmart.operators.cells import profile_columns
from tripmart.operators.frames import union_all
from tripmart.operators.history import build_history_from_extracts
from tripmart.plans.bookings import STAY_DATE_COLUMNS, parse_date_columns
from tripmart.plans.facts import build_daily_fact
from tripmart.plans.snapshots import SNAPSHOTS, Snapshot
from tripmart.plans.star_schema import build_dimensions, rebuild_models
from tripmart.quality import (
    conflicts,
    feeds,
    gate,
    histories,
    loading,
    model_tests,
    source_keys,
    values,
)
from tripmart.quality.checks import run_tests
from tripmart.session import run_concurrently
from tripmart.sources.parquet import read_source, read_table, read_tables
from tripmart.storage.warehouse import Warehouse


def warehouse_data_tests(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build the star schema and run its 45 declared tests."""
    models = rebuild_models(
        Warehouse.temporary(spark), read_source(spark, folder), run_date
    )
    return run_tests(models, model_tests.MODEL_TESTS)


def source_primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and duplicate primary keys in the seven source tables."""
    return source_keys.check_primary_keys(read_source(spark, folder))


def source_foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count bookings that reference unknown customers, airlines, aircraft, airports or hotels."""
    return source_keys.check_foreign_keys(read_source(spark, folder))


def source_value_checks(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Check the source tables for invalid dates, prices, durations, scores and coordinates."""
    return values.check_source_values(read_source(spark, folder), run_date)


def fact_date_check(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the advisory tests on the daily fact table's date and count bookings with no date."""
    return model_tests.check_fact_dates(
        build_daily_fact(*_read_typed_bookings(spark, folder), run_date)
    )


def calendar_test_failures(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find bookings with dates outside the calendar range."""
    return model_tests.find_dates_outside_calendar(
        *_read_typed_bookings(spark, folder), run_date
    )


def hotel_fact_quarantine(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Publish stays with valid foreign keys, quarantine the rest and return each destination."""
    source = read_source(spark, folder)
    dimensions = build_dimensions(source, build_time(run_date))
    warehouse = Warehouse.temporary(spark)
    return gate.publish_valid_stays(
        warehouse, source["hotel_bookings"], dimensions, run_date
    )


def csv_type_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each landed column's type and flag changes between run dates."""
    return loading.type_drift(read_table(spark, folder, "raw_records"))


def csv_delivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each landed file's added, changed and removed keys since its previous delivery."""
    return feeds.count_delivery_changes(read_table(spark, folder, "raw_records"))


def change_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count the feed's duplicate, late and out-of-order changes per day."""
    return feeds.summarize_change_feed_health(
        read_table(spark, folder, "flight_changes")
    )


def stale_snapshot_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Count open versions that differ from the current source, per snapshot and attribute."""

    def compare_with_source(snapshot: Snapshot) -> DataFrame:
        dimension = snapshot.dimension
        tracked = snapshot.tracked
        extracts, current_source = (
            df.withColumnRenamed(dimension.id_column, dimension.natural_key)
            for df in read_tables(spark, folder, snapshot.extracts, dimension.source)
        )
        untracked = [name for name in dimension.attributes if name not in tracked]
        versions = build_history_from_extracts(
            extracts, dimension.natural_key, tracked, untracked
        )
        return histories.count_stale_attributes(
            snapshot, versions.filter("valid_to IS NULL"), current_source
        )

    return union_all(map(compare_with_source, SNAPSHOTS))


def staging_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, distinct values, skew and string lengths for every source column."""
    return profile_columns(read_source(spark, folder))


def double_booked_seats(spark: SparkSession, folder: str) -> DataFrame:
    """Find seats sold to more than one trip on the same departure."""
    return conflicts.find_double_booked_seats(
        read_table(spark, folder, "flight_bookings")
    )


def departure_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find departures whose bookings conflict on airline, aircraft, route, time or duration."""
    return conflicts.find_departure_conflicts(
        read_table(spark, folder, "flight_bookings")
    )


def overlapping_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Find stays that overlap another stay of the same customer by at least one night."""
    return conflicts.find_overlapping_stays(read_table(spark, folder, "hotel_bookings"))


def _read_typed_bookings(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    flights, stays = read_tables(spark, folder, "flight_bookings", "hotel_bookings")
    return parse_date_columns(flights, "departure_date"), parse_date_columns(
        stays, *STAY_DATE_COLUMNS
    )
