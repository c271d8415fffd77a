"""Data tests for the star schema, and queries that return the failing rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from tripmart.clock import CALENDAR_START
from tripmart.functions.dates import date_literal, in_calendar
from tripmart.functions.measures import sum_columns, total
from tripmart.operators.frames import union_all
from tripmart.plans.bookings import BOOKING_KINDS, STAY_DATE_COLUMNS
from tripmart.plans.dimensions import DIMENSIONS, HOTELS, Dimension
from tripmart.plans.facts import FLIGHT_FOREIGN_KEYS, HOTEL_FOREIGN_KEYS
from tripmart.plans.star_schema import CALENDAR, DAILY_FACT, FLIGHT_FACT, HOTEL_FACT
from tripmart.quality.checks import FOREIGN_KEY, NOT_NULL, PRIMARY_KEY, UNIQUE, DataTest

CALENDAR_KEY = (CALENDAR, "date_id")
CALENDAR_ATTRIBUTES = ["year", "quarter", "month", "day", "week", "day_of_week"]
AUDIT_COLUMNS = ["created_at", "updated_at"]


def _build_dimension_tests(dimension: Dimension) -> list[DataTest]:
    return [
        DataTest(dimension.name, dimension.surrogate_key, NOT_NULL),
        DataTest(dimension.name, dimension.surrogate_key, PRIMARY_KEY),
        DataTest(dimension.name, dimension.natural_key, NOT_NULL),
        DataTest(dimension.name, dimension.natural_key, UNIQUE),
    ]


def _build_fact_tests(
    fact: str, date_columns: Sequence[str], foreign_keys: Mapping[str, Dimension]
) -> list[DataTest]:
    return [
        DataTest(fact, "trip_id", NOT_NULL),
        *[DataTest(fact, column, FOREIGN_KEY, CALENDAR_KEY) for column in date_columns],
        *[
            DataTest(
                fact,
                f"sk_{column}",
                FOREIGN_KEY,
                (dimension.name, dimension.surrogate_key),
            )
            for column, dimension in foreign_keys.items()
        ],
    ]


MODEL_TESTS = (
    *[test for dimension in DIMENSIONS for test in _build_dimension_tests(dimension)],
    DataTest(HOTELS.name, "hotel_name", NOT_NULL),
    *[DataTest(*CALENDAR_KEY, test) for test in (NOT_NULL, UNIQUE, PRIMARY_KEY)],
    *[
        DataTest(CALENDAR, column, NOT_NULL)
        for column in CALENDAR_ATTRIBUTES + AUDIT_COLUMNS
    ],
    *_build_fact_tests(FLIGHT_FACT, ["departure_date"], FLIGHT_FOREIGN_KEYS),
    *_build_fact_tests(HOTEL_FACT, STAY_DATE_COLUMNS, HOTEL_FOREIGN_KEYS),
    DataTest(DAILY_FACT, "fact_date", FOREIGN_KEY, CALENDAR_KEY),
)


def check_fact_dates(daily_fact: DataFrame) -> DataFrame:
    """Run advisory ``not_null`` and ``unique`` tests on the daily fact table's date.

    The foreign key test allows nulls, so only these tests show how many bookings have no date.
    """
    count_columns = [f"total_{kind}_bookings" for kind in BOOKING_KINDS]

    def build_result(test: str, is_failure: Column, failure_count: Column) -> Column:
        return struct(
            lit(test).alias("test"),
            total(when(is_failure, failure_count)).alias("failures"),
            *[
                total(when(is_failure, col(count_column))).alias(
                    f"{kind}_bookings_affected"
                )
                for kind, count_column in zip(BOOKING_KINDS, count_columns, strict=True)
            ],
        )

    is_null_date = col("fact_date").isNull()
    row_count = col("fact_rows")
    results = array(
        build_result(NOT_NULL, is_null_date, row_count),
        build_result(UNIQUE, ~is_null_date & (row_count > 1), lit(1)),
    )
    counts_by_date = daily_fact.groupBy("fact_date").agg(
        count("*").alias("fact_rows"), *sum_columns(*count_columns)
    )
    return counts_by_date.agg(results.alias("outcomes")).select(inline("outcomes"))


def find_dates_outside_calendar(
    flights: DataFrame, stays: DataFrame, run_date: date
) -> DataFrame:
    """Return one row per parsed booking date that violates its foreign key to the calendar."""

    def find_failures(
        df: DataFrame, model: str, column: str, *key_columns: str
    ) -> DataFrame:
        booking_date = col(column)
        side = when(booking_date < date_literal(CALENDAR_START), "before").otherwise(
            "after"
        )
        return df.filter(~in_calendar(booking_date, run_date)).select(
            lit(model).alias("model"),
            lit(column).alias("column_name"),
            "trip_id",
            *key_columns,
            booking_date.alias("failing_date"),
            side.alias("side"),
        )

    return union_all(
        [
            find_failures(
                flights, FLIGHT_FACT, "departure_date", "flight_number", "seat_number"
            ),
            *[find_failures(stays, HOTEL_FACT, column) for column in STAY_DATE_COLUMNS],
        ]
    )
