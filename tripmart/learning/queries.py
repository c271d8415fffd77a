"""Entry points that run the ML models on a folder of Parquet tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tripmart.clock import DEFAULT_RUN_DATE
from tripmart.learning import customers, demand, fares, hotels, price_test
from tripmart.sources.parquet import read_table, read_tables

# Holds out six months of later bookings for model evaluation.
DEFAULT_CUTOFF = date(2024, 7, 1)


def fare_model(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the predicted and actual price of each flight booking on or after the cutoff."""
    flights, airports = read_tables(spark, folder, "flight_bookings", "airports")
    return fares.predict_fares(flights, airports, cutoff)


def daily_volume_forecast(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Forecast daily volumes for the four weeks ending on the run date, using only earlier data."""
    flights, stays = read_tables(spark, folder, "flight_bookings", "hotel_bookings")
    forecast_start = run_date - timedelta(days=demand.FORECAST_DAYS - 1)
    return demand.forecast_volumes(flights, stays, forecast_start)


def fare_recommendations(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Recommend the revenue-maximizing fare per route and class for each of the next four weeks."""
    tables = read_tables(spark, folder, "flight_bookings", "airports", "airlines")
    return demand.recommend_fares(*tables, run_date)


def price_test_fares(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Recommend optimal fares per route and class for the next four weeks from the price test."""
    return price_test.recommend_tested_fares(
        read_table(spark, folder, "fare_quotes"), run_date
    )


def customer_return_model(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability that each customer travels again within six months of the cutoff."""
    tables = read_tables(
        spark, folder, "customers", "flight_bookings", "hotel_bookings"
    )
    return customers.predict_returns(*tables, cutoff)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group customers into five segments by flights, hotel stays and spend."""
    flights, stays = read_tables(spark, folder, "flight_bookings", "hotel_bookings")
    return customers.segment_customers(flights, stays)


def hotel_recommendations(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend five hotels to each customer with at least one stay before the cutoff."""
    return hotels.recommend_hotels(read_table(spark, folder, "hotel_bookings"), cutoff)
