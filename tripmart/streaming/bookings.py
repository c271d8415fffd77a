"""Streaming jobs that build fact tables from bookings."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff
from pyspark.sql.streaming import DataStreamWriter

from tripmart.functions.dates import calendar_day
from tripmart.operators.joins import lookup_join
from tripmart.plans.bookings import (
    FLIGHT,
    HOTEL,
    all_bookings,
    dated,
    parse_date_columns,
)
from tripmart.plans.facts import (
    FLIGHT_FOREIGN_KEYS,
    build_daily_fact_from_totals,
    aggregate_daily_totals,
    with_dimension_keys,
)
from tripmart.sources.csv_records import damage_report, data_records
from tripmart.sources.schemas import FLIGHT_COLUMNS, FLIGHT_KEY
from tripmart.storage.screening import ScreenedRows
from tripmart.storage.warehouse import Warehouse
from tripmart.streaming.plumbing import (
    append_batch,
    batch_partition_name,
    get_version_before_batch,
    compact_batches,
    build_exactly_once_writer,
)

DAILY_BOOKINGS = "daily_bookings"
BRANCH_FLIGHTS = "branch_flights"
TRIP_PACKAGES = "trip_packages"
PACKAGE_CANDIDATES = "trip_package_candidates"

# Branches have their own customers, which are not in the customer dimension.
BRANCH_FOREIGN_KEYS = {
    column: dimension
    for column, dimension in FLIGHT_FOREIGN_KEYS.items()
    if column != "customer_id"
}

MAX_DAYS_TO_CHECK_IN = 2
PACKAGE_COLUMNS = [
    *FLIGHT_KEY,
    "hotel_id",
    "departure_date",
    "check_in_date",
    "flight_price",
    "hotel_price",
]

# Columns read by the daily fact and trip package jobs. Input files may omit all others.
REQUIRED_COLUMNS = {
    "flight_bookings": [*FLIGHT_KEY, "departure_date", "price"],
    "hotel_bookings": ["trip_id", "hotel_id", "check_in_date", "price"],
}


def daily_bookings(
    warehouse: Warehouse, flights: DataFrame, stays: DataFrame, run_date: date
) -> DataStreamWriter:
    """Maintain the daily fact table so it always matches a batch build of the input so far.

    The streaming state holds a count and two sums per booking kind and day. The calendar's end date
    is applied at write time, so the stream can be resumed with a later run date.
    """
    totals_stream = aggregate_daily_totals(
        parse_date_columns(all_bookings(flights, stays), "day"), date.max
    )

    def overwrite_fact(totals_df: DataFrame, batch_id: int) -> None:
        fact_date = calendar_day(col("fact_date"), run_date)
        fact_df = build_daily_fact_from_totals(
            totals_df.withColumn("fact_date", fact_date)
        )
        warehouse.live(DAILY_BOOKINGS).replace(fact_df, batch=batch_id)

    return build_exactly_once_writer(
        warehouse, DAILY_BOOKINGS, totals_stream, overwrite_fact
    ).outputMode("complete")


def branch_flight_facts(
    warehouse: Warehouse, records: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataStreamWriter:
    """Append raw CSV flight records as typed facts with dimension keys; quarantine invalid ones."""
    parsed_stream = parse_date_columns(
        data_records(records, "flight_bookings"), "departure_date"
    )
    columns = [
        "record_id",
        "run_date",
        *FLIGHT_COLUMNS,
        *[f"sk_{name}" for name in BRANCH_FOREIGN_KEYS],
    ]
    table = warehouse.live(BRANCH_FLIGHTS)
    quarantine = warehouse.quarantine(BRANCH_FLIGHTS)

    def append_facts(batch_df: DataFrame, batch_id: int) -> None:
        for output in (table, quarantine):
            compact_batches(output, batch_id)
        keyed_df = with_dimension_keys(batch_df, BRANCH_FOREIGN_KEYS, dimensions)
        facts = ScreenedRows(keyed_df, columns, damage_report())
        facts.append(table, quarantine, batch_partition_name(batch_id), batch=batch_id)

    return build_exactly_once_writer(
        warehouse, BRANCH_FLIGHTS, parsed_stream, append_facts
    )


def trip_packages(
    warehouse: Warehouse, flights: DataFrame, stays: DataFrame
) -> DataStreamWriter:
    """Append same-trip flight and hotel booking pairs with check-in 0 to 2 days after departure.

    Either side can arrive arbitrarily late, so all bookings must be retained, which is far too much
    data for a state store. They are stored in Parquet, range-partitioned by ``trip_id``, and each
    batch reads only the ranges it touches.
    """
    columns = ["kind", *FLIGHT_KEY, "hotel_id", "day", "price"]
    bookings_stream = dated(all_bookings(flights, stays), "day").select(*columns)
    candidates_table = warehouse.live(PACKAGE_CANDIDATES)
    packages_table = warehouse.live(TRIP_PACKAGES)

    def append_packages(batch_df: DataFrame, batch_id: int) -> None:
        new_df = append_batch(candidates_table, batch_df, batch_id, "trip_id")
        if batch_id == 0:
            new_pairs_df = _join_flights_to_stays(new_df, new_df).distinct()
        else:
            previous_df, existing_pairs_df = (
                table.read(
                    get_version_before_batch(table, batch_id).near(new_df, "trip_id")
                )
                for table in (candidates_table, packages_table)
            )
            pairs_df = _join_flights_to_stays(new_df, previous_df.union(new_df)).union(
                _join_flights_to_stays(previous_df, new_df)
            )
            # Duplicates of these bookings in earlier batches may have produced the pair already.
            new_pairs_df = pairs_df.distinct().join(
                existing_pairs_df, FLIGHT_KEY, "left_anti"
            )
        append_batch(packages_table, new_pairs_df, batch_id, "trip_id")

    return build_exactly_once_writer(
        warehouse, TRIP_PACKAGES, bookings_stream, append_packages
    )


def _join_flights_to_stays(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join flights in ``left_df`` to same-trip stays in ``right_df`` within the check-in window."""
    flights = left_df.filter(col("kind") == FLIGHT).select(*FLIGHT_KEY, "day", "price")
    stays = right_df.filter(col("kind") == HOTEL).select(
        "trip_id", "hotel_id", "day", "price"
    )
    is_within_check_in_window = datediff("check_in_date", "departure_date").between(
        0, MAX_DAYS_TO_CHECK_IN
    )
    pairs_df = lookup_join(
        flights.toDF(*FLIGHT_KEY, "departure_date", "flight_price"),
        stays.toDF("trip_id", "hotel_id", "check_in_date", "hotel_price").distinct(),
        "trip_id",
        "inner",
        is_within_check_in_window,
    )
    return pairs_df.select(*PACKAGE_COLUMNS)
