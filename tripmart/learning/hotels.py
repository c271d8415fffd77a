"""Personalised hotel recommendations."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    desc,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
)

from tripmart.functions.dates import date_literal
from tripmart.operators.joins import lookup_join
from tripmart.plans.bookings import dated, filter_not_null, deduplicate_stays
from tripmart.storage.scratch import materialize, materialize_with_count

NUM_RECOMMENDATIONS = 5

# A stay's weight decays by half over this many days.
HALF_LIFE_DAYS = 730
# Weight of the global popularity prior, as an equivalent number of the customer's own stays.
PRIOR_STAYS = 5.0


def recommend_hotels(
    stays: DataFrame, cutoff: date, top_k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend the ``top_k`` hotels each customer is most likely to stay at from the cutoff on.

    Customers tend to revisit hotels and otherwise choose popular ones. A hotel's ``score`` is the
    customer's recency-weighted stay count there, plus a popularity prior based on its share of all
    guests. An unvisited hotel can only make the top k if it is among the most popular, so scoring
    just the popular and visited hotels gives the exact top k without a full cross join.
    """
    valid_stays = filter_not_null(stays, "customer_id", "hotel_id")
    past_stays = dated(valid_stays, "check_in_date", last=cutoff - timedelta(days=1))
    days_ago = datediff(date_literal(cutoff), "check_in_date")
    # Sum as decimals so identical histories get identical scores regardless of row order.
    weight = F.pow(0.5, days_ago / HALF_LIFE_DAYS).cast("decimal(8,7)")
    interactions, interaction_count = materialize_with_count(
        deduplicate_stays(past_stays, "customer_id", "hotel_id", "check_in_date")
        .groupBy("customer_id", "hotel_id")
        .agg(F.sum(weight).cast("double").alias("own_stays"))
    )
    prior = try_divide(PRIOR_STAYS * count("*"), lit(interaction_count)).alias("score")
    popularity = materialize(interactions.groupBy("hotel_id").agg(prior))

    rank_order = [desc("score"), "hotel_id"]
    top_hotels = [
        struct(lit(hotel_id), lit(score))
        for hotel_id, score in popularity.orderBy(*rank_order).take(top_k)
    ]
    top_hotels_array = array(*top_hotels).cast(
        "array<struct<hotel_id: bigint, score: double>>"
    )
    popular_candidates = (
        interactions.select("customer_id")
        .distinct()
        .select("*", inline(top_hotels_array))
    )
    visited_candidates = lookup_join(interactions, popularity, "hotel_id").select(
        "customer_id", "hotel_id", (col("score") + col("own_stays")).alias("score")
    )
    # Spark applies the rank limit within each task before the shuffle, so even a skewed key
    # (e.g. an agency that has booked every hotel) shuffles only a few rows.
    rank = row_number().over(Window.partitionBy("customer_id").orderBy(*rank_order))
    return (
        visited_candidates.unionByName(popular_candidates)
        .groupBy("customer_id", "hotel_id")
        .agg(F.max("score").alias("score"))
        .select("customer_id", rank.alias("suggestion_rank"), "hotel_id", "score")
        .filter(col("suggestion_rank") <= top_k)
    )
