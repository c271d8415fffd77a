"""Detect booking conflicts: double-booked seats, inconsistent departures and overlapping stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    size,
    sort_array,
)

from tripmart.functions.text import duration_minutes, concat_matching_names
from tripmart.operators.joins import lookup_join
from tripmart.plans.bookings import (
    STAY_DATE_COLUMNS,
    dated,
    filter_not_null,
    get_overnight_stays,
)
from tripmart.sources.schemas import ROUTE_COLUMNS
from tripmart.storage.scratch import materialize


def find_double_booked_seats(flights: DataFrame) -> DataFrame:
    """Return seats sold to more than one trip on the same departure, with their trip IDs."""
    seat_key = ["flight_number", "departure_date", "seat_number"]
    bookings = dated(flights, "departure_date")
    # Detect multiple trips with fixed-size min/max aggregates, so that trip IDs are collected
    # only for double-booked seats.
    double_booked_df = materialize(
        bookings.groupBy(*seat_key)
        .agg((F.min("trip_id") < F.max("trip_id")).alias("is_contested"))
        .filter("is_contested")
        .select(*seat_key)
    )
    return (
        lookup_join(bookings, double_booked_df, seat_key, "inner")
        .groupBy(*seat_key)
        .agg(
            size(collect_set("trip_id")).cast("bigint").alias("trips"),
            sort_array(collect_set("trip_id")).alias("trip_ids"),
            count_distinct("customer_id").alias("customer_count"),
        )
    )


def find_departure_conflicts(flights: DataFrame) -> DataFrame:
    """Return departures whose bookings conflict on airline, aircraft, route, time or duration.

    Nulls are ignored, and durations are compared in minutes.
    """
    attributes = {
        name: col(name)
        for name in ("airline_id", "aircraft_id", *ROUTE_COLUMNS, "departure_time")
    }
    attributes["flight_duration"] = duration_minutes("flight_duration")
    conflicting_columns = concat_matching_names(
        {name: F.min(name) < F.max(name) for name in attributes}
    )
    return (
        dated(flights, "departure_date")
        .withColumns(attributes)
        .groupBy("flight_number", "departure_date")
        .agg(
            count("*").alias("bookings"),
            conflicting_columns.alias("conflicting_columns"),
        )
        .filter(col("conflicting_columns").isNotNull())
    )


def find_overlapping_stays(stays: DataFrame) -> DataFrame:
    """Return stays that share a night with the same customer's other stays, with an overlap count.

    Avoids a pairwise self-join. The count is the number of stays that checked in before this
    check-out, minus those that checked out by this check-in, minus the stay itself. Both terms
    are running totals per customer and day, so the window size is bounded by the number of
    calendar days even for high-volume customers such as agencies.
    """
    customer_stays_df = materialize(
        get_overnight_stays(filter_not_null(stays, "customer_id"), "customer_id").drop(
            "nights"
        )
    )
    running_window = Window.partitionBy("customer_id").orderBy("day")
    running_totals_df = materialize(
        customer_stays_df.unpivot("customer_id", STAY_DATE_COLUMNS, "event", "day")
        .groupBy("customer_id", "day")
        .agg(
            count_if(col("event") == "check_in_date").alias("arrivals"),
            count_if(col("event") == "check_out_date").alias("departures"),
        )
        .select(
            "customer_id",
            "day",
            (F.sum("arrivals").over(running_window) - col("arrivals")).alias(
                "arrived_before"
            ),
            F.sum("departures").over(running_window).alias("left_by"),
        )
    )
    joined_df = customer_stays_df
    for date_column, count_column in (
        ("check_out_date", "arrived_before"),
        ("check_in_date", "left_by"),
    ):
        counts_df = running_totals_df.select(
            "customer_id", col("day").alias(date_column), count_column
        )
        joined_df = lookup_join(
            joined_df,
            counts_df,
            ["customer_id", date_column],
            keys_from=customer_stays_df,
        )
    overlap_count = (col("arrived_before") - col("left_by") - 1).alias("overlap_count")
    return joined_df.select(
        "trip_id", "customer_id", *STAY_DATE_COLUMNS, overlap_count
    ).filter(col("overlap_count") > 0)
