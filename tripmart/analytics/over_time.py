"""Point-in-time analyses based on dimension history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, datediff, lead, trunc

from tripmart.functions.measures import total
from tripmart.operators.history import build_history_from_extracts
from tripmart.operators.joins import as_of_join
from tripmart.plans.bookings import dated, deduplicate_stays, parse_date_columns
from tripmart.plans.snapshots import CUSTOMER_SNAPSHOT, HOTEL_SNAPSHOT


def compute_sales_by_country_as_of(
    flights: DataFrame, customer_extracts: DataFrame
) -> DataFrame:
    """Aggregate monthly flight sales by customer country as of the departure date."""
    customer_history = build_history_from_extracts(
        customer_extracts, "customer_id", CUSTOMER_SNAPSHOT.tracked
    )
    sales = dated(flights, "departure_date").select(
        "customer_id", "departure_date", "price"
    )
    return (
        as_of_join(
            sales, customer_history, "customer_id", "departure_date", keys_from=flights
        )
        .groupBy(trunc("departure_date", "month").alias("month"), "customer_country")
        .agg(count("*").alias("bookings"), total("price").alias("revenue"))
    )


def join_stays_to_hotels_as_of(
    stays: DataFrame, hotel_extracts: DataFrame
) -> DataFrame:
    """Join each stay to the hotel version valid at check-in, if any."""
    hotel_history = build_history_from_extracts(
        hotel_extracts, "hotel_id", HOTEL_SNAPSHOT.tracked
    )
    deduped_stays = deduplicate_stays(
        parse_date_columns(stays, "check_in_date"), "hotel_id", "check_in_date"
    )
    return as_of_join(
        deduped_stays, hotel_history, "hotel_id", "check_in_date", keys_from=stays
    ).select(
        *deduped_stays.columns,
        col("valid_from").alias("version_date"),
        *HOTEL_SNAPSHOT.tracked,
    )


def compute_country_moves(customer_extracts: DataFrame) -> DataFrame:
    """Count customer moves between countries, with the average days spent in the previous one."""
    customer_history = build_history_from_extracts(
        customer_extracts, "customer_id", CUSTOMER_SNAPSHOT.tracked
    )
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    return (
        customer_history.withColumn(
            "to_country", lead("customer_country").over(customer_window)
        )
        .filter(col("valid_to").isNotNull())
        .groupBy(
            col("valid_to").alias("extract_date"),
            col("customer_country").alias("from_country"),
            "to_country",
        )
        .agg(
            count("*").alias("moves"),
            avg(datediff("valid_to", "valid_from")).alias("avg_days_before"),
        )
    )
