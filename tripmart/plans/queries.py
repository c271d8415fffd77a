"""Build models and reports directly from a folder of Parquet tables.

Each model is written to a temporary warehouse and read back.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripmart.clock import DEFAULT_RUN_DATE, build_time
from tripmart.functions.keys import surrogate_key
from tripmart.operators.frames import latest_date, union_all
from tripmart.operators.joins import inner_join
from tripmart.plans import dimensions, facts, star_schema
from tripmart.plans.bookings import STAY_DATE_COLUMNS, parse_date_columns
from tripmart.sources.parquet import read_source, read_table, read_tables
from tripmart.storage.warehouse import Warehouse

# Travel class, start date, end date and minimum price. The third class is a SQL injection attempt,
# which must be treated as a literal.
SAVED_SEARCHES = (
    ("Business", date(2024, 1, 1), date(2024, 12, 31), 1000),
    ("Economy", date(2024, 12, 20), date(2025, 1, 11), 0),
    ("First' OR '1'='1", date(2010, 1, 1), date(2025, 1, 11), 0),
)


def dim_customers(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build the customer dimension, with one row per account."""
    return _materialize_dimension(spark, folder, dimensions.CUSTOMERS, run_date)


def dim_hotels(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build the hotel dimension."""
    return _materialize_dimension(spark, folder, dimensions.HOTELS, run_date)


def dim_airlines(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build the airline dimension."""
    return _materialize_dimension(spark, folder, dimensions.AIRLINES, run_date)


def dim_airports(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build the airport dimension, used for both origin and destination."""
    return _materialize_dimension(spark, folder, dimensions.AIRPORTS, run_date)


def dim_aircrafts(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build the aircraft dimension. IDs are strings: 9004 and 09004 are distinct aircraft types."""
    return _materialize_dimension(spark, folder, dimensions.AIRCRAFTS, run_date)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension through the latest run date in ``raw_records``."""
    run_date = (
        latest_date(read_table(spark, folder, "raw_records"), "run_date") or date.min
    )
    calendar_df = dimensions.build_calendar(spark, run_date, build_time(run_date))
    return _materialize_model(star_schema.CALENDAR, calendar_df)


def fact_flight_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Build one fact row per booked seat, with customer, airline, aircraft and airport keys."""
    sources = read_source(spark, folder)
    dimension_dfs = star_schema.build_dimensions(sources, build_time(DEFAULT_RUN_DATE))
    return _materialize_model(
        star_schema.FLIGHT_FACT,
        facts.build_flight_fact(sources["flight_bookings"], dimension_dfs),
    )


def fact_hotel_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Build one fact row per stay, with parsed dates and customer and hotel keys."""
    sources = read_source(spark, folder)
    dimension_dfs = star_schema.build_dimensions(sources, build_time(DEFAULT_RUN_DATE))
    return _materialize_model(
        star_schema.HOTEL_FACT,
        facts.build_hotel_fact(sources["hotel_bookings"], dimension_dfs),
    )


def fact_daily_bookings(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build the fact table of daily booking volumes and average prices for flights and hotels."""
    daily_df = facts.build_daily_fact(
        _read_flights(spark, folder), _read_stays(spark, folder), run_date
    )
    return _materialize_model(star_schema.DAILY_FACT, daily_df)


def build_star_schema(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Write all nine models, then count their rows and the fact rows with a null dimension key."""
    warehouse = Warehouse.temporary(spark)
    models = star_schema.rebuild_models(warehouse, read_source(spark, folder), run_date)
    return star_schema.summarize_models(models)


def inner_join_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join flight and hotel bookings on trip and customer, using null-safe equality."""
    flights, stays = read_tables(spark, folder, "flight_bookings", "hotel_bookings")
    return inner_join(flights, stays, ["trip_id", "customer_id"])


def departure_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a deterministic surrogate key for each departure from three nullable columns."""
    key_columns = ["airline_id", "flight_number", "departure_date"]
    counts_df = (
        read_table(spark, folder, "flight_bookings").groupBy(*key_columns).count()
    )
    departure_key = surrogate_key(*key_columns).alias("sk_departure_id")
    return counts_df.select(*key_columns, departure_key, col("count").alias("bookings"))


def _read_flights(spark: SparkSession, folder: str) -> DataFrame:
    return parse_date_columns(
        read_table(spark, folder, "flight_bookings"), "departure_date"
    )


def _read_stays(spark: SparkSession, folder: str) -> DataFrame:
    return parse_date_columns(
        read_table(spark, folder, "hotel_bookings"), *STAY_DATE_COLUMNS
    )


def _materialize_dimension(
    spark: SparkSession, folder: str, dimension: dimensions.Dimension, run_date: date
) -> DataFrame:
    source_df = read_table(spark, folder, dimension.source)
    return _materialize_model(
        dimension.name, dimension.build(source_df, build_time(run_date))
    )


def _materialize_model(name: str, model: DataFrame) -> DataFrame:
    return Warehouse.temporary(model.sparkSession).model(name).replace(model)
