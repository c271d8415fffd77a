"""The three fact tables: flight bookings, hotel bookings, and daily volumes and prices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, count, lit, when

from tripmart.functions.dates import calendar_day
from tripmart.functions.keys import surrogate_key
from tripmart.functions.measures import price_aggregates, rounded_mean, total
from tripmart.operators.joins import can_broadcast, lookup_join
from tripmart.plans.bookings import (
    BOOKING_KINDS,
    STAY_DATE_COLUMNS,
    all_bookings,
    filter_not_null,
    parse_date_columns,
)
from tripmart.plans.dimensions import (
    AIRCRAFTS,
    AIRLINES,
    AIRPORTS,
    CUSTOMERS,
    HOTELS,
    Dimension,
)
from tripmart.session import run_concurrently
from tripmart.storage.scratch import materialize

# Map each fact's foreign keys to their dimensions. The surrogate key for column x is named sk_x.
FLIGHT_FOREIGN_KEYS = {
    "customer_id": CUSTOMERS,
    "airline_id": AIRLINES,
    "aircraft_id": AIRCRAFTS,
    "airport_src": AIRPORTS,
    "airport_dst": AIRPORTS,
}
HOTEL_FOREIGN_KEYS = {"customer_id": CUSTOMERS, "hotel_id": HOTELS}
BOOKING_FOREIGN_KEYS = {
    "flight_bookings": FLIGHT_FOREIGN_KEYS,
    "hotel_bookings": HOTEL_FOREIGN_KEYS,
}


def with_dimension_keys(
    bookings: DataFrame,
    links: Mapping[str, Dimension],
    dimensions: Mapping[str, DataFrame],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add a surrogate key for each foreign key in ``links``. Null or unmatched IDs get a null key.

    Each booking yields exactly one row, even if a dimension has duplicate IDs. A small dimension's
    keys are broadcast. For a large one, the join uses the unmatched IDs instead, so the bookings
    are shuffled only if that set is also too large to broadcast, and are never sorted.
    ``keys_from`` is a DataFrame with the same IDs as ``bookings`` that is cheaper to compute.
    """
    keys_from = bookings if keys_from is None else keys_from
    dimension_keys = {
        dimension: dimensions[dimension.name].select(
            dimension.natural_key, dimension.surrogate_key
        )
        for dimension in links.values()
    }
    is_broadcastable = run_concurrently(
        bookings.sparkSession,
        lambda dim: can_broadcast(dimension_keys[dim]),
        dimension_keys,
    )
    result_df = bookings
    for column, dimension in links.items():
        lookup_df = dimension_keys[dimension].toDF(column, f"sk_{column}")
        if is_broadcastable[dimension]:
            result_df = result_df.join(
                broadcast(lookup_df.coalesce(1).distinct()), column, "left"
            )
        else:
            result_df = _with_surrogate_key_if_matched(
                result_df, column, lookup_df.select(column), keys_from
            )
    return result_df.select(*bookings.columns, *[f"sk_{column}" for column in links])


def _with_surrogate_key_if_matched(
    bookings: DataFrame, column: str, dimension_ids: DataFrame, keys_from: DataFrame
) -> DataFrame:
    """Add the surrogate key for matched IDs. It derives from the ID, so only check existence."""
    fact_ids = filter_not_null(keys_from, column).select(column)
    unmatched_ids = materialize(_find_unmatched_ids(fact_ids, dimension_ids, column))
    flags_df = unmatched_ids.withColumn("_unknown", lit(True))
    is_matched = col(column).isNotNull() & col("_unknown").isNull()
    return lookup_join(
        bookings, flags_df, column, keys_from=keys_from, hashed=True
    ).select(
        *bookings.columns, when(is_matched, surrogate_key(column)).alias(f"sk_{column}")
    )


def _find_unmatched_ids(
    fact_ids: DataFrame, dimension_ids: DataFrame, column: str
) -> DataFrame:
    """Return the distinct fact IDs that are missing from the dimension.

    With a union and aggregation, each task holds only its partition of the IDs and can spill.
    With an anti join, Spark would estimate the size of the dimension IDs from the compressed
    files, and could broadcast them even when they far exceed the broadcast threshold.
    """
    fact_df = fact_ids.withColumn("_known", lit(False))
    dimension_df = dimension_ids.withColumn("_known", lit(True))
    all_ids = (
        fact_df.union(dimension_df)
        .groupBy(column)
        .agg(bool_or("_known").alias("_known"))
    )
    return all_ids.filter(~col("_known")).select(column)


def build_flight_fact(
    flights: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Build one fact row per booked seat, with customer, airline, aircraft and airport keys."""
    return with_dimension_keys(
        parse_date_columns(flights, "departure_date"), FLIGHT_FOREIGN_KEYS, dimensions
    )


def build_hotel_fact(
    stays: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Build one fact row per stay, with customer and hotel keys."""
    return with_dimension_keys(
        parse_date_columns(stays, *STAY_DATE_COLUMNS), HOTEL_FOREIGN_KEYS, dimensions
    )


def build_daily_fact(flights: DataFrame, stays: DataFrame, run_date: date) -> DataFrame:
    """Compute daily volumes and average prices from flights and stays with parsed dates."""
    return build_daily_fact_from_totals(
        aggregate_daily_totals(all_bookings(flights, stays), run_date)
    )


def aggregate_daily_totals(
    bookings: DataFrame, run_date: date | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute additive measures per kind and ``fact_date``, for batch or streaming input.

    Bookings whose date is not in the date dimension are grouped under a null date.
    """
    fact_date = calendar_day(col("day"), run_date).alias("fact_date")
    return bookings.groupBy(*by, "kind", fact_date).agg(
        count("trip_id").alias("bookings"), *price_aggregates()
    )


def build_daily_fact_from_totals(
    totals_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Pivot daily totals into flight and hotel columns, using zeros for a missing kind.

    Flights and stays with a null date aren't known to share a day, so each kind gets its own row.
    """

    def sum_for_kind(measure: str, kind: str) -> Column:
        return total(when(col("kind") == kind, col(measure)))

    volumes = [
        sum_for_kind("bookings", kind).alias(f"total_{kind}_bookings")
        for kind in BOOKING_KINDS
    ]
    avg_prices = [
        rounded_mean(
            sum_for_kind("price_sum", kind), sum_for_kind("price_count", kind)
        ).alias(f"avg_{kind}_price")
        for kind in BOOKING_KINDS
    ]
    undated_kind = when(col("fact_date").isNull(), col("kind")).alias("undated_kind")
    daily_df = totals_df.groupBy(*by, "fact_date", undated_kind).agg(
        *volumes, *avg_prices
    )
    return daily_df.drop("undated_kind")
