"""Queries that replay a folder of Parquet tables through streaming jobs in a temporary warehouse.

Each query runs its job in several batches, restarting between them, and returns the final table.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date

from tripmart.clock import DEFAULT_RUN_DATE, build_time
from tripmart.plans.star_schema import build_dimensions
from tripmart.sources.parquet import read_table
from tripmart.sources.schemas import FLIGHT_KEY
from tripmart.storage.warehouse import Warehouse
from tripmart.streaming import bookings, changes, history
from tripmart.streaming.replay import Feed, replay


def stream_daily_bookings(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the daily fact table built from the flight and hotel booking streams."""
    warehouse = Warehouse.temporary(spark)
    job = partial(bookings.daily_bookings, warehouse, run_date=run_date)
    replay(job, *_build_booking_feeds(spark, folder))
    return warehouse.live(bookings.DAILY_BOOKINGS).read()


def stream_trip_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return flight and hotel booking pairs from the same trip, regardless of arrival order."""
    warehouse = Warehouse.temporary(spark)
    replay(
        partial(bookings.trip_packages, warehouse), *_build_booking_feeds(spark, folder)
    )
    return warehouse.live(bookings.TRIP_PACKAGES).read()


def stream_csv_flight_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw CSV flight records as typed fact rows with their dimension keys."""
    sources = {dimension.source for dimension in bookings.BRANCH_FOREIGN_KEYS.values()}
    tables = {name: read_table(spark, folder, name) for name in sources}
    dimensions = build_dimensions(tables, build_time(DEFAULT_RUN_DATE))
    records_df = read_table(spark, folder, "raw_records")

    warehouse = Warehouse.temporary(spark)
    job = partial(bookings.branch_flight_facts, warehouse, dimensions=dimensions)
    replay(job, Feed.in_order("raw_records", records_df, col("record_id")))
    surrogate_keys = [f"sk_{column}" for column in bookings.BRANCH_FOREIGN_KEYS]
    facts_df = warehouse.live(bookings.BRANCH_FLIGHTS).read()
    return facts_df.select(
        "record_id", "run_date", *FLIGHT_KEY, "departure_date", "price", *surrogate_keys
    )


def stream_flight_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest state of each changed booking."""
    warehouse = Warehouse.temporary(spark)
    replay(
        partial(changes.booking_states, warehouse), _build_change_feed(spark, folder)
    )
    return changes.read_booking_states(warehouse)


def stream_hourly_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly insert, update and delete counts, with late changes counted separately."""
    warehouse = Warehouse.temporary(spark)
    replay(
        partial(changes.hourly_changes, warehouse), _build_change_feed(spark, folder)
    )
    return warehouse.live(changes.HOURLY_CHANGES).read()


def stream_booking_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's booking activity, grouped into sessions."""
    warehouse = Warehouse.temporary(spark)
    replay(
        partial(changes.booking_sessions, warehouse), _build_change_feed(spark, folder)
    )
    return changes.read_booking_sessions(warehouse)


def stream_hotel_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD Type 2 hotel history, replaying newest extracts first to simulate late data."""
    extracts_df = read_table(spark, folder, "hotel_extracts")
    feed = Feed.in_order("hotel_extracts", extracts_df, -unix_date("extract_date"))
    warehouse = Warehouse.temporary(spark)
    replay(partial(history.hotel_history, warehouse), feed)
    return history.read_hotel_history(warehouse)


def _build_booking_feeds(spark: SparkSession, folder: str) -> list[Feed]:
    return [
        Feed.scattered(name, read_table(spark, folder, name).select(*columns))
        for name, columns in bookings.REQUIRED_COLUMNS.items()
    ]


def _build_change_feed(spark: SparkSession, folder: str) -> Feed:
    changes_df = read_table(spark, folder, "flight_changes")
    return Feed.in_order("flight_changes", changes_df, col("received_at"))
