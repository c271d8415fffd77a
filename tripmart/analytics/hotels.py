"""Hotel occupancy and revenue analytics, computed on deduplicated stays."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    date_sub,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    unix_date,
    when,
)

from tripmart.clock import CALENDAR_START
from tripmart.functions.dates import date_literal
from tripmart.functions.measures import sum_columns, total
from tripmart.operators.distributions import histogram, with_cumulative_weights
from tripmart.operators.joins import lookup_join
from tripmart.plans.bookings import (
    STAY_DATE_COLUMNS,
    filter_not_null,
    get_overnight_stays,
)
from tripmart.storage.scratch import materialize


def compute_nightly_occupancy(stays: DataFrame, run_date: date) -> DataFrame:
    """Compute occupied rooms, arrivals and revenue per hotel and calendar night.

    A stay's price is allocated evenly across all its nights. Stays with the same hotel and dates
    are pre-aggregated, then exploded only into nights within the calendar range.
    """
    first_night = greatest("check_in_date", date_literal(CALENDAR_START))
    last_night = least(date_sub("check_out_date", 1), date_literal(run_date))
    night_numbers = sequence(unix_date(first_night), unix_date(last_night))
    is_check_in_night = col("night_number") == unix_date("check_in_date")
    return (
        get_overnight_stays(filter_not_null(stays, "hotel_id"), "hotel_id", "price")
        .groupBy("hotel_id", *STAY_DATE_COLUMNS)
        .agg(
            count("*").alias("rooms"),
            (F.sum(greatest("price", lit(0))) / F.max("nights")).alias("revenue"),
        )
        .withColumn(
            "night_number", explode(when(first_night <= last_night, night_numbers))
        )
        .groupBy("hotel_id", date_from_unix_date("night_number").alias("night"))
        .agg(
            F.sum("rooms").alias("rooms"),
            total(when(is_check_in_night, col("rooms"))).alias("arrivals"),
            F.sum("revenue").alias("revenue"),
        )
    )


def rank_hotels_by_city(stays: DataFrame, hotels: DataFrame) -> DataFrame:
    """Rank hotels by revenue within each city, and add the hotel and city nightly rates.

    Ties share a rank. Ranks come from a revenue histogram to avoid sorting a city in a single task.
    """
    measure_columns = ["stays", "nights", "revenue"]
    hotel_sales = (
        get_overnight_stays(
            filter_not_null(stays, "hotel_id", "price"), "hotel_id", "price"
        )
        .groupBy("hotel_id")
        .agg(
            count("*").alias("stays"),
            *sum_columns("nights"),
            F.sum("price").alias("revenue"),
        )
    )
    hotel_attributes = hotels.select("hotel_id", "country", "city", "hotel_score")
    totals = materialize(
        hotel_attributes.join(hotel_sales, "hotel_id", "left").fillna(
            0, measure_columns
        )
    )

    city_keys = ["country", "city"]
    city_rate = try_divide(F.sum("revenue"), F.sum("nights")).alias("city_rate")
    ranks = with_cumulative_weights(
        histogram(totals, city_keys, "revenue"), city_keys, "revenue"
    ).select(*city_keys, "revenue", (col("above") + 1).alias("city_rank"))
    hotel_rates = totals.withColumn("nightly_rate", try_divide("revenue", "nights"))
    hotel_rates = lookup_join(
        hotel_rates,
        totals.groupBy(*city_keys).agg(city_rate),
        city_keys,
        nulls_match=True,
    )
    return lookup_join(
        hotel_rates, ranks, [*city_keys, "revenue"], keys_from=totals, nulls_match=True
    )


def compute_rates_by_score(stays: DataFrame, hotels: DataFrame) -> DataFrame:
    """Compute the nightly rate and breakfast premium for each integer hotel score band.

    More expensive hotels may include breakfast more often, so ``breakfast_premium`` compares rates
    within each hotel that sold nights both with and without it, weighted by nights with breakfast.
    ``score_band`` is null for unknown hotels and for scores outside 1 to 10.
    """
    has_breakfast = col("breakfast_included")

    def sum_if(measure: str, condition: Column) -> Column:
        return F.sum(when(condition, col(measure)))

    def nightly_rate(condition: Column) -> Column:
        return sum_if("price", condition) / sum_if("nights", condition)

    priced_stays = filter_not_null(stays, "hotel_id").filter("price > 0")
    hotel_sales = (
        get_overnight_stays(priced_stays, "hotel_id", "price", "breakfast_included")
        .groupBy("hotel_id")
        .agg(
            *sum_columns("price", "nights"),
            sum_if("nights", has_breakfast).alias("breakfasts"),
            (nightly_rate(has_breakfast) - nightly_rate(~has_breakfast)).alias(
                "premium"
            ),
        )
    )
    score = col("hotel_score")
    score_band = (
        floor(when(score.between(1, 10), score)).cast("int").alias("score_band")
    )
    comparable_nights = sum_if("breakfasts", col("premium").isNotNull())
    weighted_premium = F.sum(col("premium") * col("breakfasts")) / comparable_nights
    return (
        hotel_sales.join(hotels.select("hotel_id", score_band), "hotel_id", "left")
        .groupBy("score_band")
        .agg(
            count("*").alias("hotels"),
            *sum_columns("nights"),
            (F.sum("price") / F.sum("nights")).alias("nightly_rate"),
            (total("breakfasts") / F.sum("nights")).alias("breakfast_share"),
            weighted_premium.alias("breakfast_premium"),
        )
    )
