"""Booking volumes over time and by dimension. Input rows are not deduplicated."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    lag,
    lit,
    month,
    percentile,
    quarter,
    sqrt,
    try_divide,
    weekday,
    when,
)

from tripmart.clock import CALENDAR_START
from tripmart.functions.dates import parse_date
from tripmart.functions.measures import price_aggregates, rounded_mean, total
from tripmart.operators.frames import union_all
from tripmart.operators.joins import lookup_join
from tripmart.operators.subtotals import compute_subtotals
from tripmart.plans.bookings import (
    BOOKING_KINDS,
    all_bookings,
    dated,
    filter_to_calendar_range,
)
from tripmart.plans.dimensions import build_date_range

# 52 weeks, so that a day is compared with the same weekday.
YEAR_OVER_YEAR_LAG_DAYS = 364

BASELINE_WEEKS = 8
ANOMALY_SHARE = 0.25
# In standard deviations of a Poisson count.
ANOMALY_DEVIATIONS = 4

CALENDAR_LEVELS = {
    "month": ["kind", "year", "quarter", "month"],
    "quarter": ["kind", "year", "quarter"],
    "year": ["kind", "year"],
    "all": ["kind"],
}

# The bit set in total_mask when each sales cube dimension is rolled up.
CUBE_BITS = {"customer_country": 4, "airline_country": 2, "year": 1}


def compute_daily_volumes(
    flights: DataFrame, stays: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Aggregate bookings and prices per kind and ``date_id``, zero-filling days with no bookings."""
    bookings = dated(all_bookings(flights, stays), "day", start_date, end_date).select(
        "kind", col("day").alias("date_id"), lit(1).alias("booking"), "price"
    )
    dates = build_date_range(flights.sparkSession, start_date, end_date)
    date_spine = dates.select(
        explode(lit(list(BOOKING_KINDS))).alias("kind"), "date_id"
    )
    return (
        union_all([bookings, date_spine])
        .groupBy("kind", "date_id")
        .agg(count("booking").alias("bookings"), *price_aggregates())
    )


def compute_volume_trend(
    flights: DataFrame, stays: DataFrame, run_date: date
) -> DataFrame:
    """Compute daily volumes, trailing averages and the volume on the same weekday a year earlier.

    Each window partition has one row per day, regardless of the number of bookings.
    """
    daily_window = Window.partitionBy("kind").orderBy("date_id")
    window_7d = daily_window.rowsBetween(-6, 0)
    window_28d = daily_window.rowsBetween(-27, 0)
    price_sum, price_count = (
        F.sum(name).over(window_28d) for name in ("price_sum", "price_count")
    )
    return compute_daily_volumes(flights, stays, CALENDAR_START, run_date).select(
        "kind",
        "date_id",
        "bookings",
        avg("bookings").over(window_7d).alias("avg_bookings_7d"),
        try_divide(price_sum, price_count).alias("avg_price_28d"),
        lag("bookings", YEAR_OVER_YEAR_LAG_DAYS)
        .over(daily_window)
        .alias("bookings_year_ago"),
    )


def detect_volume_anomalies(
    flights: DataFrame, stays: DataFrame, run_date: date
) -> DataFrame:
    """Detect days whose volume deviates sharply from the trailing median for the same weekday.

    This catches missing or duplicated loads even when all row-level checks pass. The deviation must
    exceed both a relative threshold and a Poisson threshold that filters out noise in small counts.
    """
    weekday_window = Window.partitionBy("kind", weekday("date_id")).orderBy("date_id")
    baseline = percentile("bookings", 0.5).over(
        weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
    )
    deviation = col("bookings") - col("usual_bookings")
    tolerance = greatest(
        ANOMALY_SHARE * col("usual_bookings"),
        ANOMALY_DEVIATIONS * sqrt("usual_bookings"),
    )
    return (
        compute_daily_volumes(flights, stays, CALENDAR_START, run_date)
        .select("kind", "date_id", "bookings", baseline.alias("usual_bookings"))
        .filter((col("usual_bookings") > 0) & (F.abs(deviation) > tolerance))
        .withColumn("direction", when(deviation > 0, "spike").otherwise("drop"))
    )


def build_calendar_rollup(
    flights: DataFrame, stays: DataFrame, run_date: date
) -> DataFrame:
    """Roll up bookings, distinct customers and average price by month, quarter, year and overall."""
    bookings = filter_to_calendar_range(
        all_bookings(flights, stays), "day", run_date
    ).withColumns(
        {"year": F.year("day"), "quarter": quarter("day"), "month": month("day")}
    )
    measures = [count("*").alias("bookings"), *price_aggregates()]
    return compute_subtotals(bookings, CALENDAR_LEVELS, "customer_id", measures).select(
        "kind",
        "level",
        "year",
        "quarter",
        "month",
        "bookings",
        col("distinct_count").alias("customer_count"),
        rounded_mean(col("price_sum"), col("price_count")).alias("avg_price"),
    )


def build_sales_cube(
    flights: DataFrame, customers: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Aggregate flight sales by customer country, airline country and year, with all subtotals.

    ``total_mask`` distinguishes a rolled-up dimension from an actual null value.
    """
    year = F.year(parse_date("departure_date")).alias("year")
    sales = flights.select("trip_id", "customer_id", "airline_id", year, "price")
    sales = lookup_join(
        sales, customers.select("customer_id", "customer_country"), "customer_id"
    )
    airline_countries = airlines.select(
        "airline_id", col("country").alias("airline_country")
    )
    sales = lookup_join(sales, airline_countries, "airline_id", keys_from=flights)

    grouping_sets = {
        mask: [name for name, bit in CUBE_BITS.items() if not mask & bit]
        for mask in range(2 ** len(CUBE_BITS))
    }
    measures = [count("*").alias("bookings"), total("price").alias("revenue")]
    return compute_subtotals(sales, grouping_sets, "trip_id", measures).select(
        col("level").alias("total_mask"),
        *CUBE_BITS,
        "bookings",
        col("distinct_count").alias("trips"),
        "revenue",
    )
