"""Single-pass, sketch-based estimates whose shuffle size doesn't grow with booking volume."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
)

from tripmart.clock import CALENDAR_START
from tripmart.functions.dates import date_literal
from tripmart.plans.bookings import (
    all_bookings,
    filter_not_null,
    filter_to_calendar_range,
)

# 2 ** 14 registers: at most 16 KB per daily sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of each quantile is at most 1 / 2,000.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# With 3,000 customers tracked, counts are overestimated by less than 0.1% of the airline's rows
# and never underestimated. A 0.75% threshold therefore reports every customer with at least 1%
# and none below 0.5%, and fewer than 200 customers can reach it.
TRACKED_CUSTOMERS = 3_000
MIN_REPORTED_SHARE = 0.0075
MAX_REPORTED = 200


def daily_traveller_sketches(
    flights: DataFrame, stays: DataFrame, run_date: date
) -> DataFrame:
    """Return a HyperLogLog sketch of customer IDs and an exact booking count for each day."""
    bookings = filter_to_calendar_range(
        filter_not_null(all_bookings(flights, stays), "customer_id"), "day", run_date
    )
    return bookings.groupBy("day").agg(
        count("*").alias("bookings"),
        hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
    )


def estimate_travellers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per day, month, year and overall by merging daily sketches."""
    period_starts = {
        "day": col("day"),
        "month": trunc("day", "month"),
        "year": trunc("day", "year"),
        "all": date_literal(CALENDAR_START),
    }
    periods = [
        struct(lit(level).alias("level"), start.alias("period_start"))
        for level, start in period_starts.items()
    ]
    return (
        sketches.select(inline(array(*periods)), "bookings", "sketch")
        .groupBy("level", "period_start")
        .agg(
            F.sum("bookings").alias("bookings"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("travellers"),
        )
    )


def estimate_price_quantiles(
    flights: DataFrame, stays: DataFrame, run_date: date
) -> DataFrame:
    """Estimate p50, p90 and p99 prices per booking kind and month, without interpolation."""
    bookings = filter_to_calendar_range(
        filter_not_null(all_bookings(flights, stays), "price"), "day", run_date
    )
    estimates = percentile_approx("price", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return bookings.groupBy("kind", trunc("day", "month").alias("month")).agg(
        count("*").alias("priced_bookings"),
        *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
    )


def find_frequent_flyers(flights: DataFrame) -> DataFrame:
    """Return customers who account for about 1% or more of an airline's bookings."""
    top_customers = expr(
        f"approx_top_k(customer_id, {MAX_REPORTED}, {TRACKED_CUSTOMERS})"
    )
    return (
        filter_not_null(flights, "airline_id", "customer_id")
        .groupBy("airline_id")
        .agg(top_customers.alias("leaders"), count("*").alias("airline_bookings"))
        .select(
            "airline_id",
            inline("leaders").alias("customer_id", "estimated_bookings"),
            "airline_bookings",
        )
        .filter(
            col("estimated_bookings") >= MIN_REPORTED_SHARE * col("airline_bookings")
        )
    )
