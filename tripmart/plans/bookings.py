"""Shared transformations of the two booking tables, used by fact tables and analyses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lit

from tripmart.clock import CALENDAR_START
from tripmart.functions.dates import is_date_between, parse_date
from tripmart.operators.frames import union_all
from tripmart.sources.schemas import FLIGHT_KEY

FLIGHT = "flight"
HOTEL = "hotel"
BOOKING_KINDS = (FLIGHT, HOTEL)

STAY_DATE_COLUMNS = ["check_in_date", "check_out_date"]


def parse_date_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Parse string columns as dates. Invalid values become null."""
    return df.withColumns({column: parse_date(column) for column in columns})


def dated(
    df: DataFrame, column: str, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Filter to rows with a valid date string in the given range and cast the column to date."""
    filtered_df = df.filter(is_date_between(column, first, last))
    return filtered_df.withColumn(column, col(column).try_cast("date"))


def filter_to_calendar_range(df: DataFrame, column: str, run_date: date) -> DataFrame:
    """Filter to rows within the date dimension's range and cast the column to date."""
    return dated(df, column, CALENDAR_START, run_date)


def deduplicate_flights(flights: DataFrame, *columns: str) -> DataFrame:
    """Select the flight key and given columns, deduplicated. Rows sharing a key are identical."""
    return flights.select(*dict.fromkeys([*FLIGHT_KEY, *columns])).distinct()


def deduplicate_stays(stays: DataFrame, *columns: str) -> DataFrame:
    """Select the stay key and given columns, deduplicated. Rows sharing a key are identical."""
    return stays.select(*dict.fromkeys(["trip_id", *columns])).distinct()


def get_overnight_stays(stays: DataFrame, *columns: str) -> DataFrame:
    """Return distinct stays of at least one night, with dates, ``nights`` and the given columns."""
    overnight_df = parse_date_columns(stays, *STAY_DATE_COLUMNS).filter(
        col("check_out_date") > col("check_in_date")
    )
    nights = datediff("check_out_date", "check_in_date")
    return deduplicate_stays(overnight_df, *STAY_DATE_COLUMNS, *columns).withColumn(
        "nights", nights
    )


def all_bookings(flights: DataFrame, stays: DataFrame) -> DataFrame:
    """Union flight and hotel bookings, with ``kind`` and ``day`` columns.

    ``day`` is the departure or check-in date. Columns specific to one kind are null for the other.
    """
    sources = {FLIGHT: (flights, "departure_date"), HOTEL: (stays, "check_in_date")}
    return union_all(
        df.withColumnRenamed(date_column, "day").withColumn("kind", lit(kind))
        for kind, (df, date_column) in sources.items()
    )


def get_customer_bookings(
    flights: DataFrame, stays: DataFrame, *flight_columns: str
) -> DataFrame:
    """Return distinct bookings that have a customer ID, with their kind, trip, day and price."""
    deduplicated_df = all_bookings(
        deduplicate_flights(
            flights, "customer_id", "departure_date", "price", *flight_columns
        ),
        deduplicate_stays(stays, "customer_id", "check_in_date", "price"),
    )
    return filter_not_null(deduplicated_df, "customer_id")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, this pushes down to Parquet."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))
