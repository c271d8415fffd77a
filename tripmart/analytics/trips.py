"""Trip-level analyses built from flight and hotel bookings. Duplicate rows are counted once."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    asc_nulls_last,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    first,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    trunc,
    unix_date,
    when,
)

from tripmart.functions.measures import zero_if_null, total
from tripmart.functions.text import duration_minutes, normalize_text, minute_of_day
from tripmart.operators.frames import union_all
from tripmart.operators.joins import lookup_join
from tripmart.plans.bookings import (
    dated,
    filter_not_null,
    filter_to_calendar_range,
    deduplicate_flights,
    deduplicate_stays,
    parse_date_columns,
)
from tripmart.sources.schemas import ROUTE_COLUMNS, TRAVEL_CLASSES
from tripmart.storage.scratch import materialize

# Columns that identify a leg within a trip, listed in sort order.
LEG_KEY = [
    "departure_date",
    "departure_time",
    "flight_number",
    "airport_src",
    "airport_dst",
]

MAX_DAYS_BEFORE_CHECK_IN = 2
MINUTES_PER_DAY = 24 * 60
SAFE_LAYOVER_MINUTES = 45


def build_itineraries(flights: DataFrame, stays: DataFrame) -> DataFrame:
    """Build one row per trip with its ordered flights, party size, round-trip flag and total cost.

    Seat bookings are aggregated by leg first, so the collected list has one entry per leg.
    """
    legs = (
        deduplicate_flights(flights, *LEG_KEY, "price")
        .groupBy("trip_id", *LEG_KEY)
        .agg(count("*").alias("seats"), F.sum("price").alias("price"))
    )
    is_leg = col("seats").isNotNull()
    # Stays have null leg columns, so they sort after all legs.
    trip_window = Window.partitionBy("trip_id").orderBy(*map(asc_nulls_last, LEG_KEY))
    numbered_flight = when(is_leg, struct("leg_no", "flight_number"))
    origin = min_by("airport_src", "leg_no")
    final_airport = max_by("airport_dst", "leg_no")
    return (
        union_all([legs, deduplicate_stays(stays, "price")])
        .withColumn("leg_no", when(is_leg, row_number().over(trip_window)))
        .groupBy("trip_id")
        .agg(
            sort_array(collect_list(numbered_flight))["flight_number"].alias(
                "flight_numbers"
            ),
            zero_if_null(F.max("seats")).alias("party_size"),
            origin.alias("origin"),
            final_airport.alias("final_airport"),
            (origin == final_airport).alias("round_trip"),
            bool_or(~is_leg).alias("has_stay"),
            total("price").alias("total_price"),
        )
    )


def compute_hub_layovers(flights: DataFrame) -> DataFrame:
    """Compute connection counts and average layover time per airport.

    A trip's next leg is a connection if it departs from the previous leg's destination, at most a
    day after arrival, and does not return to that leg's origin. All times are assumed to be in the
    same time zone. Trips with an unparseable departure date or time on any leg cannot be ordered
    and are excluded. The window runs over one row per leg, not per seat.
    """
    day_start_minute = unix_date("departure_date").cast("bigint") * MINUTES_PER_DAY
    flight_times = parse_date_columns(flights, "departure_date").select(
        "trip_id",
        *ROUTE_COLUMNS,
        (day_start_minute + minute_of_day("departure_time")).alias("departs"),
        duration_minutes("flight_duration").alias("minutes"),
    )
    trip_window = Window.partitionBy("trip_id").orderBy(
        asc_nulls_first("departs"), *ROUTE_COLUMNS
    )
    next_src, next_dst, next_departure = (
        lead(name).over(trip_window) for name in (*ROUTE_COLUMNS, "departs")
    )
    has_known_order = first("departs").over(trip_window).isNotNull()
    has_onward_leg = (
        has_known_order
        & (next_src == col("airport_dst"))
        & (next_dst != col("airport_src"))
    )
    layover = col("layover")
    return (
        flight_times.groupBy("trip_id", *ROUTE_COLUMNS, "departs")
        .agg((col("departs") + F.max("minutes")).alias("lands"))
        .withColumn("layover", when(has_onward_leg, next_departure - col("lands")))
        .filter(layover <= MINUTES_PER_DAY)
        .groupBy(col("airport_dst").alias("airport_id"))
        .agg(
            count("*").alias("connections"),
            count_if(layover < 0).alias("impossible_connections"),
            count_if(layover.between(0, SAFE_LAYOVER_MINUTES - 1)).alias(
                "tight_connections"
            ),
            avg(when(layover >= 0, layover)).alias("avg_layover_minutes"),
        )
    )


def match_arrival_flights(
    stays: DataFrame, flights: DataFrame, hotels: DataFrame, airports: DataFrame
) -> DataFrame:
    """Match each stay to the customer's flight into the city, up to two days before check-in.

    Flights from the same trip take priority, then the latest departure date, then the lowest trip
    ID and flight number. Cross-trip candidates are first reduced to one per customer, city and day,
    which caps join fan-out at three rows per stay even if an agency books thousands of travellers
    to the same city.
    """
    city = normalize_text("city").alias("city")
    parsed_stays = parse_date_columns(stays, "check_in_date")
    deduped_stays = deduplicate_stays(
        parsed_stays, "customer_id", "hotel_id", "check_in_date"
    )
    stays_with_city = lookup_join(
        deduped_stays, hotels.select("hotel_id", city), "hotel_id", keys_from=stays
    )
    stays_with_city = materialize(stays_with_city.drop("hotel_id"))
    valid_stays = filter_not_null(
        stays_with_city, "customer_id", "city", "check_in_date"
    )

    airport_cities = filter_not_null(airports, "city").select(
        col("airport_id").alias("airport_dst"), city
    )
    valid_flights = dated(filter_not_null(flights, "customer_id"), "departure_date")
    flight_struct = struct(
        col("trip_id").alias("flight_trip_id"), "flight_number"
    ).alias("flight")
    join_keys = ["customer_id", "city"]
    arrivals = lookup_join(
        valid_flights, airport_cities, "airport_dst", "inner"
    ).select(*join_keys, "departure_date", "trip_id", flight_struct)

    days_before = datediff("check_in_date", "departure_date")
    is_within_lookback = days_before.between(0, MAX_DAYS_BEFORE_CHECK_IN)
    same_trip_matches = lookup_join(
        arrivals, valid_stays, [*join_keys, "trip_id"], "inner", is_within_lookback
    )

    lookback_dates = [
        date_sub("check_in_date", offset)
        for offset in range(MAX_DAYS_BEFORE_CHECK_IN + 1)
    ]
    exploded_stays = valid_stays.withColumn(
        "departure_date", explode(array(*lookback_dates))
    )
    daily_candidates = arrivals.groupBy(*join_keys, "departure_date").agg(
        F.min("flight").alias("flight")
    )
    any_trip_matches = lookup_join(
        exploded_stays, daily_candidates, [*join_keys, "departure_date"], "inner"
    )

    def with_sort_key(candidates: DataFrame, priority: int) -> DataFrame:
        sort_fields = [
            lit(priority).alias("preference"),
            days_before.alias("days_before"),
            "flight",
        ]
        return candidates.select("trip_id", struct(*sort_fields).alias("choice"))

    return (
        union_all(
            [
                with_sort_key(same_trip_matches, 1),
                with_sort_key(any_trip_matches, 2),
                stays_with_city.select("trip_id"),
            ]
        )
        .groupBy("trip_id")
        .agg(F.min("choice").alias("choice"))
        .select("trip_id", "choice.flight.*", "choice.days_before")
    )


def compute_hotel_attach_rates(
    flights: DataFrame, stays: DataFrame, run_date: date
) -> DataFrame:
    """Compute the share of flight trips that include a hotel stay, by month of first departure.

    Trips with any seat above economy are grouped separately under ``is_premium``.
    """
    is_premium = coalesce(
        normalize_text("travel_class").isin(*TRAVEL_CLASSES[1:]), lit(False)
    )
    trips = (
        filter_to_calendar_range(flights, "departure_date", run_date)
        .groupBy("trip_id")
        .agg(
            trunc(F.min("departure_date"), "month").alias("month"),
            bool_or(is_premium).alias("is_premium"),
        )
    )
    deduped_stays = stays.select("trip_id", "price").dropDuplicates(["trip_id"])
    return (
        trips.join(deduped_stays.withColumn("has_stay", lit(True)), "trip_id", "left")
        .groupBy("month", "is_premium")
        .agg(
            count("*").alias("trips"),
            count("has_stay").alias("trips_with_stay"),
            (count("has_stay") / count("*")).alias("attach_rate"),
            total("price").alias("stay_revenue"),
        )
    )
