"""Query entry points that run the analyses on a folder of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.analytics import (
    changes,
    customers,
    estimates,
    fares,
    hotels,
    network,
    over_time,
    routes,
    trips,
    volumes,
)
from tripmart.clock import DEFAULT_RUN_DATE
from tripmart.sources.parquet import read_table, read_tables
from tripmart.storage.warehouse import Warehouse


def daily_volume_trend(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return gap-filled daily volumes with trailing averages and prior-year values."""
    flights, stays = read_tables(spark, folder, "flight_bookings", "hotel_bookings")
    return volumes.compute_volume_trend(flights, stays, run_date)


def daily_volume_anomalies(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return days with unusually high or low booking volume for their weekday."""
    flights, stays = read_tables(spark, folder, "flight_bookings", "hotel_bookings")
    return volumes.detect_volume_anomalies(flights, stays, run_date)


def calendar_rollup(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Roll up bookings, customers and average price by month, quarter, year and overall."""
    flights, stays = read_tables(spark, folder, "flight_bookings", "hotel_bookings")
    return volumes.build_calendar_rollup(flights, stays, run_date)


def flight_sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return flight sales by customer country, airline country and year, with all subtotals."""
    flights, accounts, airlines = read_tables(
        spark, folder, "flight_bookings", "customers", "airlines"
    )
    return volumes.build_sales_cube(flights, accounts, airlines)


def monthly_fare_change(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare the average fare per class month over month and year over year."""
    return fares.compute_monthly_fare_change(
        read_table(spark, folder, "flight_bookings"), run_date
    )


def fare_index(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return a monthly fare index for a fixed basket of routes and classes."""
    return fares.fare_index(read_table(spark, folder, "flight_bookings"), run_date)


def flight_revenue_bridge(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Decompose each month's year-over-year flight revenue change into volume, price and mix."""
    return fares.compute_revenue_bridge(
        read_table(spark, folder, "flight_bookings"), run_date
    )


def route_fare_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact fare percentiles per route and class."""
    return fares.compute_fare_percentiles(read_table(spark, folder, "flight_bookings"))


def fare_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return fares that are outliers for their route and class."""
    return fares.find_fare_outliers(read_table(spark, folder, "flight_bookings"))


def route_price_elasticity(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate each route's price elasticity from weekly demand and average price."""
    return fares.compute_price_elasticity(
        read_table(spark, folder, "flight_bookings"), run_date
    )


def top_routes_by_month(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each month's top ten routes by booking count."""
    flights, airports = read_tables(spark, folder, "flight_bookings", "airports")
    return routes.get_top_routes_by_month(flights, airports, run_date)


def airline_route_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each airline's market share per route, with its own and competitors' average fares."""
    return routes.compute_airline_route_share(
        read_table(spark, folder, "flight_bookings")
    )


def airport_daily_traffic(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return outbound and inbound seat counts per airport and day."""
    flights, airports = read_tables(spark, folder, "flight_bookings", "airports")
    return routes.compute_airport_daily_traffic(flights, airports, run_date)


def aircraft_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly departures, seats and flying time per aircraft type."""
    flights, aircrafts = read_tables(spark, folder, "flight_bookings", "aircrafts")
    return routes.compute_aircraft_utilisation(flights, aircrafts)


def airport_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Return each airport's PageRank, weighted by passenger traffic."""
    flights, airports = read_tables(spark, folder, "flight_bookings", "airports")
    return network.rank_airports(flights, airports)


def cheapest_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cheapest path over economy routes between each pair of connected airports."""
    flights, airports = read_tables(spark, folder, "flight_bookings", "airports")
    return network.find_cheapest_connections(flights, airports)


def destination_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Return destination pairs booked by the same customers, for cross-selling."""
    return network.compute_destination_affinity(
        read_table(spark, folder, "flight_bookings")
    )


def hotel_nightly_occupancy(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return occupied rooms and earned revenue per hotel and night."""
    return hotels.compute_nightly_occupancy(
        read_table(spark, folder, "hotel_bookings"), run_date
    )


def hotel_city_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank hotels by revenue within each city and include their nightly rates."""
    stays, hotels_df = read_tables(spark, folder, "hotel_bookings", "hotel")
    return hotels.rank_hotels_by_city(stays, hotels_df)


def hotel_rates_by_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return nightly rates by hotel score, with the within-hotel breakfast premium."""
    stays, hotels_df = read_tables(spark, folder, "hotel_bookings", "hotel")
    return hotels.compute_rates_by_score(stays, hotels_df)


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per customer with trips, spend, travel span and favourite airline."""
    accounts, flights, stays = read_tables(
        spark, folder, "customers", "flight_bookings", "hotel_bookings"
    )
    return customers.compute_lifetime_value(accounts, flights, stays)


def customer_cohort_retention(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the share of each monthly cohort that travels again in later months."""
    flights, stays = read_tables(spark, folder, "flight_bookings", "hotel_bookings")
    return customers.compute_cohort_retention(flights, stays, run_date)


def customer_rfm_scores(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    flights, stays = read_tables(spark, folder, "flight_bookings", "hotel_bookings")
    return customers.compute_rfm_scores(flights, stays, run_date)


def customer_travel_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's trips in order, with the gaps between them and cumulative spend."""
    return customers.compute_travel_gaps(read_table(spark, folder, "flight_bookings"))


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts that likely belong to the same person."""
    return customers.build_identity_clusters(read_table(spark, folder, "customers"))


def trip_itineraries(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trip's ordered flights, party size and total cost."""
    flights, stays = read_tables(spark, folder, "flight_bookings", "hotel_bookings")
    return trips.build_itineraries(flights, stays)


def hub_layovers(spark: SparkSession, folder: str) -> DataFrame:
    """Count total, tight and impossible connections per airport."""
    return trips.compute_hub_layovers(read_table(spark, folder, "flight_bookings"))


def stay_arrival_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Match each stay to the customer's flight into the city, even if booked separately."""
    stays, flights, hotels_df, airports = read_tables(
        spark, folder, "hotel_bookings", "flight_bookings", "hotel", "airports"
    )
    return trips.match_arrival_flights(stays, flights, hotels_df, airports)


def hotel_attach_rates(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the monthly share of flight trips that include a hotel booking."""
    flights, stays = read_tables(spark, folder, "flight_bookings", "hotel_bookings")
    return trips.compute_hotel_attach_rates(flights, stays, run_date)


def airline_cancellation_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return amendments and cancellations since the extract, and affected revenue, per airline."""
    flights, change_feed = read_tables(
        spark, folder, "flight_bookings", "flight_changes"
    )
    return changes.compute_cancellation_rates(flights, change_feed)


def booking_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return booking lead times and the corresponding fares per class."""
    return changes.compute_lead_times(read_table(spark, folder, "flight_changes"))


def flight_sales_by_country_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly flight sales by customer country as of the departure date."""
    flights, extracts = read_tables(
        spark, folder, "flight_bookings", "customer_extracts"
    )
    return over_time.compute_sales_by_country_as_of(flights, extracts)


def hotel_stays_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each stay to the hotel version valid at check-in."""
    stays, extracts = read_tables(spark, folder, "hotel_bookings", "hotel_extracts")
    return over_time.join_stays_to_hotels_as_of(stays, extracts)


def customer_country_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Count customer moves between countries."""
    return over_time.compute_country_moves(
        read_table(spark, folder, "customer_extracts")
    )


def approx_price_quantiles(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate the monthly median and tail quantiles of flight and hotel prices."""
    flights, stays = read_tables(spark, folder, "flight_bookings", "hotel_bookings")
    return estimates.estimate_price_quantiles(flights, stays, run_date)


def approx_frequent_flyers(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers who account for a large share of an airline's bookings."""
    return estimates.find_frequent_flyers(read_table(spark, folder, "flight_bookings"))


def approx_travellers(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate distinct customers per day, month, year and overall from stored daily sketches."""
    flights, stays = read_tables(spark, folder, "flight_bookings", "hotel_bookings")
    sketches = estimates.daily_traveller_sketches(flights, stays, run_date)
    stored_sketches = (
        Warehouse.temporary(spark).model("daily_traveller_sketches").replace(sketches)
    )
    return estimates.estimate_travellers_by_period(stored_sketches)
