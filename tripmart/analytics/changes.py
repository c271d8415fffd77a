"""Booking lead time, amendment and cancellation metrics derived from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff, greatest, when

from tripmart.analytics.fares import normalize_travel_class
from tripmart.functions.measures import total
from tripmart.operators.changes import CHANGE_ORDER, get_latest_changes, is_delete
from tripmart.plans.bookings import dated
from tripmart.sources.schemas import FLIGHT_KEY

# Inclusive lower bound of each lead time band, in days between booking and departure.
LEAD_TIME_BANDS = (0, 3, 7, 14, 30, 60, 90)


def compute_cancellation_rates(flights: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute amendment and cancellation metrics per airline for the bookings in the extract.

    Only the latest change per booking is used. ``cancelled_revenue`` is the total original price of
    cancelled bookings, and ``repriced_revenue`` is the net price change from amendments.
    """
    feed = changes.select(
        *FLIGHT_KEY, *CHANGE_ORDER, "change_kind", col("price").alias("now")
    )
    # Both sides are deduplicated on the join key, so the join reuses those shuffles.
    bookings = flights.select(*FLIGHT_KEY, "airline_id", "price").dropDuplicates(
        FLIGHT_KEY
    )
    is_amended = col("change_id").isNotNull() & ~is_delete()
    return (
        bookings.join(get_latest_changes(feed, FLIGHT_KEY), FLIGHT_KEY, "left")
        .groupBy("airline_id")
        .agg(
            count("*").alias("bookings"),
            count_if(is_amended).alias("amended"),
            count_if(is_delete()).alias("cancelled"),
            (count_if(is_delete()) / count("*")).alias("cancellation_rate"),
            total(when(is_delete(), col("price"))).alias("cancelled_revenue"),
            total(when(is_amended, col("now") - col("price"))).alias(
                "repriced_revenue"
            ),
        )
    )


def compute_lead_times(changes: DataFrame) -> DataFrame:
    """Compute booking counts and average price by travel class and lead time band.

    Only insert events are used. ``min_days_ahead`` is the band's lower bound; it is null for
    bookings created after their departure date.
    """
    inserts = dated(changes.filter(col("change_kind") == "insert"), "departure_date")
    days_ahead = datediff("departure_date", col("changed_at").cast("date"))
    band = greatest(*[when(days_ahead >= days, days) for days in LEAD_TIME_BANDS])
    class_bookings = F.sum("bookings").over(Window.partitionBy("travel_class"))
    return (
        normalize_travel_class(inserts)
        .select("change_id", "travel_class", band.alias("min_days_ahead"), "price")
        .distinct()
        .groupBy("travel_class", "min_days_ahead")
        .agg(count("*").alias("bookings"), avg("price").alias("avg_price"))
        .withColumn("class_share", col("bookings") / class_bookings)
    )
