"""Traffic by route, airline, airport and aircraft type.

All window functions run over route or airline aggregates, never over individual bookings.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    posexplode,
    row_number,
    trunc,
    try_divide,
    when,
)

from tripmart.functions.measures import price_aggregates, total
from tripmart.functions.text import duration_minutes
from tripmart.operators.joins import lookup_join
from tripmart.plans.bookings import (
    dated,
    filter_not_null,
    filter_to_calendar_range,
    deduplicate_flights,
)
from tripmart.sources.schemas import ROUTE_COLUMNS

TOP_ROUTES = 10


def with_cities(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``src_city`` and ``dst_city``, null for unknown airports."""
    cities = airports.select("airport_id", "city")
    for endpoint in ("src", "dst"):
        routes = lookup_join(
            routes,
            cities.toDF(f"airport_{endpoint}", f"{endpoint}_city"),
            f"airport_{endpoint}",
        )
    return routes


def get_top_routes_by_month(
    flights: DataFrame, airports: DataFrame, run_date: date, limit: int = TOP_ROUTES
) -> DataFrame:
    """Return each month's top routes by booking count, with cities and share of monthly bookings."""
    month_window = Window.partitionBy("month")
    top_routes = (
        filter_to_calendar_range(
            filter_not_null(flights, *ROUTE_COLUMNS), "departure_date", run_date
        )
        .groupBy(trunc("departure_date", "month").alias("month"), *ROUTE_COLUMNS)
        .agg(count("*").alias("bookings"), total("price").alias("revenue"))
        .withColumn(
            "month_share", col("bookings") / F.sum("bookings").over(month_window)
        )
        .withColumn(
            "route_rank",
            row_number().over(month_window.orderBy(desc("bookings"), *ROUTE_COLUMNS)),
        )
        .filter(col("route_rank") <= limit)
    )
    return with_cities(top_routes, airports).select(
        "month",
        "route_rank",
        *ROUTE_COLUMNS,
        "src_city",
        "dst_city",
        "bookings",
        "revenue",
        "month_share",
    )


def compute_airline_route_share(flights: DataFrame) -> DataFrame:
    """Compute each airline's market share per route, with its own and competitors' average fares.

    ``concentration`` is the route's Herfindahl index: 1 for a monopoly, near 0 when many airlines
    have equal shares.
    """
    route_window = Window.partitionBy(*ROUTE_COLUMNS)
    competitor_price_sum, competitor_price_count = (
        F.sum(name).over(route_window) - col(name)
        for name in ("price_sum", "price_count")
    )
    return (
        filter_not_null(flights, *ROUTE_COLUMNS, "airline_id")
        .groupBy(*ROUTE_COLUMNS, "airline_id")
        .agg(count("*").alias("bookings"), *price_aggregates())
        .select(
            *ROUTE_COLUMNS,
            "airline_id",
            "bookings",
            (col("bookings") / F.sum("bookings").over(route_window)).alias(
                "route_share"
            ),
            try_divide("price_sum", "price_count").alias("avg_price"),
            try_divide(competitor_price_sum, competitor_price_count).alias(
                "rival_avg_price"
            ),
        )
        .withColumn("concentration", F.sum(col("route_share") ** 2).over(route_window))
    )


def compute_airport_daily_traffic(
    flights: DataFrame, airports: DataFrame, run_date: date
) -> DataFrame:
    """Count outbound seats, inbound seats and outbound flights per airport and day."""
    is_outbound = col("end") == 0
    outbound_flight = when(is_outbound, col("flight_number"))
    traffic = (
        filter_to_calendar_range(flights, "departure_date", run_date)
        .select("*", posexplode(array(*ROUTE_COLUMNS)).alias("end", "airport_id"))
        .filter(col("airport_id").isNotNull())
        .groupBy("airport_id", col("departure_date").alias("date_id"))
        .agg(
            count_if(is_outbound).alias("outbound_seats"),
            count_if(~is_outbound).alias("inbound_seats"),
            count_distinct(outbound_flight).alias("outbound_flights"),
        )
    )
    enriched = lookup_join(
        traffic, airports.select("airport_id", "airport_name"), "airport_id"
    )
    return enriched.select(*traffic.columns[:2], "airport_name", *traffic.columns[2:])


def compute_aircraft_utilisation(flights: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """Aggregate departures, seats sold and flying time per known aircraft type and month.

    A departure's duration is the maximum parseable duration among its bookings.
    """
    flights_with_duration = dated(
        filter_not_null(flights, "aircraft_id"), "departure_date"
    ).withColumn("minutes", duration_minutes("flight_duration"))
    monthly_stats = (
        deduplicate_flights(
            flights_with_duration, "aircraft_id", "departure_date", "minutes"
        )
        .groupBy("aircraft_id", "flight_number", "departure_date")
        .agg(count("*").alias("seats"), F.max("minutes").alias("minutes"))
        .groupBy("aircraft_id", trunc("departure_date", "month").alias("month"))
        .agg(
            count("*").alias("departures"),
            F.sum("seats").alias("seats"),
            total("minutes").alias("flying_minutes"),
            count_if(col("minutes").isNull()).alias("untimed_departures"),
        )
    )
    aircraft_names = aircrafts.select("aircraft_id", "aircraft_name")
    enriched = lookup_join(monthly_stats, aircraft_names, "aircraft_id", "inner")
    return enriched.select(
        *monthly_stats.columns[:2], "aircraft_name", *monthly_stats.columns[2:]
    )
