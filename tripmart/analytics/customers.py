"""Customer behaviour analytics.

Bookings are heavily skewed towards one agency account, so no step sorts or collects a customer's
bookings in a single task. They are pre-aggregated or split across partitions instead.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    lit,
    min_by,
    months_between,
    struct,
    trunc,
    when,
)

from tripmart.functions.dates import date_literal
from tripmart.functions.measures import sum_columns, total
from tripmart.functions.text import normalize_text
from tripmart.operators.distributions import histogram, with_cumulative_weights
from tripmart.operators.frames import union_all
from tripmart.operators.graph import connected_components
from tripmart.operators.joins import lookup_join
from tripmart.operators.running import with_running_totals
from tripmart.plans.bookings import (
    FLIGHT,
    HOTEL,
    all_bookings,
    get_customer_bookings,
    dated,
    filter_not_null,
    filter_to_calendar_range,
    deduplicate_flights,
    parse_date_columns,
)
from tripmart.storage.scratch import materialize

SCORE_LEVELS = 5


def compute_lifetime_value(
    customers: DataFrame, flights: DataFrame, stays: DataFrame
) -> DataFrame:
    """Return each customer's bookings, trips, spend, travel date range and favourite airline."""

    def when_kind(kind: str, value: Column) -> Column:
        return when(col("kind") == kind, value)

    aggregates = {
        "flight_count": count_if(col("kind") == FLIGHT),
        "stay_count": count_if(col("kind") == HOTEL),
        "flight_spend": F.sum(when_kind(FLIGHT, col("price"))),
        "hotel_spend": F.sum(when_kind(HOTEL, col("price"))),
    }
    airline_sort_key = when(
        isnotnull("airline_id"), struct(-col("flight_count"), "airline_id")
    )
    parsed_inputs = parse_date_columns(flights, "departure_date"), parse_date_columns(
        stays, "check_in_date"
    )
    profiles = (
        get_customer_bookings(*parsed_inputs, "airline_id")
        .groupBy("customer_id", "airline_id")
        .agg(
            *[expr.alias(name) for name, expr in aggregates.items()],
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
        .groupBy("customer_id")
        .agg(
            *sum_columns(*aggregates),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.min(airline_sort_key)["airline_id"].alias("favourite_airline_id"),
        )
    )
    measure_columns = [
        "flight_count",
        "stay_count",
        "trips",
        "flight_spend",
        "hotel_spend",
    ]
    return (
        customers.join(profiles, "customer_id", "left")
        .join(_count_trips(all_bookings(flights, stays)), "customer_id", "left")
        .select(
            "customer_id",
            *measure_columns,
            "first_date",
            "last_date",
            "favourite_airline_id",
        )
        .fillna(0, measure_columns)
    )


def _count_trips(bookings: DataFrame) -> DataFrame:
    """Count distinct trips per customer.

    Duplicates don't affect the count, so it can run before deduplication, while each trip's rows
    are still co-located.
    """
    by_customer = filter_not_null(bookings, "customer_id").groupBy("customer_id")
    return by_customer.agg(count_distinct("trip_id").alias("trips"))


def compute_cohort_retention(
    flights: DataFrame, stays: DataFrame, run_date: date
) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by their first month of travel."""
    bookings = filter_to_calendar_range(
        filter_not_null(all_bookings(flights, stays), "customer_id"), "day", run_date
    )
    # In both windows, each partition holds at most one row per month.
    customer_window = Window.partitionBy("customer_id")
    cohort_window = Window.partitionBy("cohort_month")
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    return (
        bookings.select("customer_id", trunc("day", "month").alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min("month").over(customer_window))
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            min_by("active_customers", "months_since").over(cohort_window),
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def compute_rfm_scores(
    flights: DataFrame, stays: DataFrame, run_date: date
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM).

    Scores are based on the share of customers who rank strictly lower, so ties get the same score.
    """
    flights_in_range = filter_to_calendar_range(flights, "departure_date", run_date)
    stays_in_range = filter_to_calendar_range(stays, "check_in_date", run_date)
    recency = datediff(date_literal(run_date), F.max("day"))
    rfm_measures = materialize(
        get_customer_bookings(flights_in_range, stays_in_range)
        .groupBy("customer_id")
        .agg(recency.alias("recency_days"), total("price").alias("spend"))
        .join(
            _count_trips(all_bookings(flights_in_range, stays_in_range)), "customer_id"
        )
        .select("customer_id", "recency_days", "trips", "spend")
    )
    score_column_by_measure = {
        "recency_days": "recency_score",
        "trips": "frequency_score",
        "spend": "spend_score",
    }
    unpivoted = rfm_measures.unpivot(
        [], list(score_column_by_measure), "measure", "value"
    )
    value_histogram = histogram(unpivoted, ["measure"], "value")
    lower_ranked_count_sql = "IF(measure = 'recency_days', above, below)"
    score = F.expr(
        f"CAST(1 + {SCORE_LEVELS} * {lower_ranked_count_sql} DIV group_weight AS INT)"
    ).alias("score")
    scores = materialize(
        with_cumulative_weights(value_histogram, ["measure"], "value").select(
            "measure", "value", score
        )
    )

    scored = rfm_measures
    for measure, score_column in score_column_by_measure.items():
        score_lookup = scores.filter(col("measure") == measure).select("value", "score")
        scored = lookup_join(
            scored,
            score_lookup.toDF(measure, score_column),
            measure,
            keys_from=rfm_measures,
        )
    return scored


def compute_travel_gaps(flights: DataFrame) -> DataFrame:
    """Number each customer's trips and add the days since the previous trip and running spend."""
    valid_flights = dated(filter_not_null(flights, "customer_id"), "departure_date")
    trips = (
        deduplicate_flights(valid_flights, "customer_id", "departure_date", "price")
        .groupBy("customer_id", "trip_id")
        .agg(F.min("departure_date").alias("start_date"), total("price").alias("spend"))
    )
    trips_with_count = trips.withColumn("trips", lit(1).cast("bigint"))
    running_totals = with_running_totals(
        trips_with_count, ["customer_id"], ["start_date", "trip_id"], ["trips", "spend"]
    )
    return running_totals.select(
        *trips.columns,
        col("running_trips").alias("trip_no"),
        datediff("start_date", "previous_start_date").alias("gap_days"),
        "running_spend",
    )


def build_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster accounts that are transitively linked by phone number, or by name and birth date.

    Accounts that share a match key are linked to the lowest customer ID rather than pairwise, so
    a placeholder value shared by millions produces only one edge per account.
    """
    name_dob_columns = [
        normalize_text("customer_first_name"),
        normalize_text("customer_family_name"),
        "customer_birth_date",
    ]
    identities = [
        filter_not_null(customers, "customer_phone_number").select(
            "customer_id", "customer_phone_number"
        ),
        customers.select("customer_id", *name_dob_columns)
        .toDF("customer_id", "first", "family", "born")
        .filter("first <> '' AND family <> '' AND born <> ''"),
    ]
    components = connected_components(
        union_all(map(_build_edges_to_min_account, identities))
    )
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    cluster_assignments = lookup_join(
        components, clusters, "component"
    ).withColumnRenamed("node", "customer_id")
    return customers.join(cluster_assignments, "customer_id", "left").select(
        "customer_id",
        coalesce("cluster_id", "customer_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _build_edges_to_min_account(accounts: DataFrame) -> DataFrame:
    match_keys = accounts.drop("customer_id").columns
    shared_identities = (
        accounts.groupBy(*match_keys)
        .agg(F.min("customer_id").alias("dst"), count("*").alias("accounts"))
        .filter(col("accounts") > 1)
    )
    edges = lookup_join(accounts, shared_identities, match_keys, "inner")
    return edges.select(col("customer_id").alias("src"), "dst")
