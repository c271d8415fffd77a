"""Tests for the ML models: holdout accuracy, temporal data leakage and edge-case input."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.support import run_sql, get_sample_dir, table, to_sorted_tuples
from tripmart.functions.crosscheck_sql import (
    BOOKINGS,
    UNIQUE_BOOKINGS,
    UNIQUE_FLIGHTS,
    UNIQUE_STAYS,
)
from tripmart.learning import queries
from tripmart.learning.customers import predict_returns, segment_customers
from tripmart.learning.demand import forecast_volumes, recommend_fares
from tripmart.learning.fares import predict_fares
from tripmart.learning.hotels import recommend_hotels
from tripmart.learning.price_test import recommend_tested_fares
from tripmart.sources.parquet import read_source, read_table

CUTOFF = date(2024, 7, 1)


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    if request.param == "sample":
        return get_sample_dir("sf0.1")
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def is_realistic(folder):
    """Return whether the dataset has enough signal to assert on model accuracy."""
    return folder == get_sample_dir("sf0.1")


def test_fare_model_scores_all_holdout_bookings_and_beats_mean(
    spark, folder, is_realistic
):
    result = queries.fare_model(spark, folder)
    holdout_sql = f"""
        SELECT trip_id, flight_number, seat_number, price
        FROM {UNIQUE_FLIGHTS} WHERE departure_date >= DATE '{CUTOFF}'
    """
    assert to_sorted_tuples(result.drop("predicted_price")) == to_sorted_tuples(
        run_sql(holdout_sql, folder)
    )
    pdf = result.toArrow().to_pandas()
    assert (np.isfinite(pdf.predicted_price) & (pdf.predicted_price > 0)).all()
    if is_realistic:
        train_sql = f"FROM {UNIQUE_FLIGHTS} WHERE departure_date < DATE '{CUTOFF}' AND price > 0"
        [(mean_log_price,)] = to_sorted_tuples(
            run_sql(f"SELECT avg(ln(price)) {train_sql}", folder)
        )
        priced = pdf[pdf.price > 0]
        log_mae = np.log(priced.predicted_price / priced.price).abs().mean()
        assert log_mae <= 0.6 * (np.log(priced.price) - mean_log_price).abs().mean()


def test_volume_forecast_beats_prior_year_mean(spark, folder, is_realistic):
    pdf = queries.daily_volume_forecast(spark, folder).toArrow().to_pandas()
    counts = run_sql(f"SELECT kind, day, count(*) FROM {BOOKINGS} GROUP BY ALL", folder)
    volumes = {
        (kind, day): count for kind, day, count in to_sorted_tuples(counts) if day
    }
    assert len(pdf.groupby(["kind", "date_id"])) == len(pdf) == 56
    assert list(pdf.actual) == [
        volumes.get(key, 0) for key in zip(pdf.kind, pdf.date_id)
    ]
    assert (np.isfinite(pdf.forecast) & (pdf.forecast >= 0)).all()
    for kind, group in pdf.groupby("kind") if is_realistic else []:
        start = group.date_id.min()
        prior_year = [
            n
            for (k, day), n in volumes.items()
            if k == kind and 0 < (start - day).days <= 364
        ]
        mae = (group.actual - group.forecast).abs().mean()
        assert mae <= 0.75 * (group.actual - sum(prior_year) / 364).abs().mean()


def test_return_model_ranks_returning_customers_higher(spark, folder, is_realistic):
    result = queries.customer_return_model(spark, folder)
    labels_sql = f"""
        SELECT customer_id, bool_or(day BETWEEN DATE '{CUTOFF}' AND DATE '2024-12-31')
        FROM {BOOKINGS} WHERE customer_id IS NOT NULL GROUP BY ALL HAVING min(day) < DATE '{CUTOFF}'
    """
    assert to_sorted_tuples(result.drop("return_probability")) == to_sorted_tuples(
        run_sql(labels_sql, folder)
    )
    pdf = result.toArrow().to_pandas()
    assert pdf.return_probability.between(0, 1).all()
    if is_realistic:
        n_pos = pdf.returned.sum()
        n_neg = (~pdf.returned).sum()
        rank_sum = pdf.return_probability.rank()[pdf.returned].sum()
        assert (rank_sum - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg) >= 0.75


def test_segments_have_low_within_cluster_variance(spark, folder, is_realistic):
    result = queries.customer_segments(spark, folder)
    profiles_sql = f"""
        SELECT customer_id, count(*) FILTER (kind = 'flight'), count(*) FILTER (kind = 'hotel'),
               sum(greatest(price, 0))::BIGINT
        FROM {UNIQUE_BOOKINGS} WHERE customer_id IS NOT NULL GROUP BY ALL
    """
    assert to_sorted_tuples(result.drop("segment")) == to_sorted_tuples(
        run_sql(profiles_sql, folder)
    )
    pdf = result.toArrow().to_pandas()
    feature_cols = ["flight_count", "stay_count", "spend"]
    assert pdf.segment.between(0, 4).all()
    assert (pdf.groupby(feature_cols).segment.nunique() == 1).all()
    if is_realistic:
        log_features = np.log1p(pdf[feature_cols])
        standardized = (log_features - log_features.mean()) / log_features.std(ddof=0)
        residuals = standardized - standardized.groupby(pdf.segment).transform("mean")
        assert pdf.segment.nunique() == 5
        assert (residuals**2).to_numpy().sum() <= 0.22 * (
            standardized**2
        ).to_numpy().sum()


def test_hotel_recommendations_beat_popularity_baseline(spark, folder, is_realistic):
    valid_filter = (
        "customer_id IS NOT NULL AND hotel_id IS NOT NULL AND check_in_date IS NOT NULL"
    )
    stays = run_sql(f"FROM {UNIQUE_STAYS} WHERE {valid_filter}", folder).to_pandas()
    train = stays[stays.check_in_date < CUTOFF]
    holdout = stays[stays.check_in_date >= CUTOFF]
    pdf = queries.hotel_recommendations(spark, folder).toArrow().to_pandas()
    pdf = pdf.sort_values(["customer_id", "suggestion_rank"])

    ranks = range(1, min(5, train.hotel_id.nunique()) + 1)
    expected = [
        (customer, rank)
        for customer in sorted(set(train.customer_id))
        for rank in ranks
    ]
    assert list(zip(pdf.customer_id, pdf.suggestion_rank)) == expected
    assert not pdf.duplicated(["customer_id", "hotel_id"]).any()
    assert pdf.hotel_id.isin(train.hotel_id).all()
    assert not (pdf.groupby("customer_id").score.diff() > 0).any()
    if is_realistic:
        popular_hotels = (
            train.groupby("hotel_id").customer_id.nunique().nlargest(5).index
        )
        returning = holdout[holdout.customer_id.isin(train.customer_id)]
        baseline_hits = returning[returning.hotel_id.isin(popular_hotels)]
        hits = holdout.merge(pdf, on=["customer_id", "hotel_id"])
        assert hits.customer_id.nunique() > baseline_hits.customer_id.nunique()


def test_fare_recommendations_cover_all_products_with_nonnegative_gain(
    spark, folder, is_realistic
):
    result = queries.fare_recommendations(spark, folder)
    products_sql = """
        SELECT DISTINCT airport_src, airport_dst, lower(trim(travel_class, ' ')), 4
        FROM flight_bookings
        WHERE airport_src + airport_dst IS NOT NULL AND travel_class IS NOT NULL
    """
    pdf = result.toArrow().to_pandas()
    week_counts = pdf.groupby(["airport_src", "airport_dst", "travel_class"]).size()
    assert sorted(
        (*product, n) for product, n in week_counts.items()
    ) == to_sorted_tuples(run_sql(products_sql, folder))
    assert (pdf.expected_seats >= 0).all() and not (pdf.expected_gain < -1e-9).any()
    priced = pdf[pdf.usual_price.notna()]
    assert (priced.optimal_price.isna() == (priced.demand == "unresponsive")).all()
    assert (
        priced.recommended_price == priced.optimal_price.fillna(priced.usual_price)
    ).all()
    if is_realistic:
        assert (pdf.week_start.min(), pdf.week_start.nunique()) == (
            date(2025, 1, 13),
            4,
        )
        assert (pdf.recommended_price / pdf.usual_price).round(3).nunique() > 3


def test_recommend_fares_finds_optimal_price_and_respects_max_step(spark):
    # Demand is linear (seats = 140 - 0.1 * price), so revenue peaks at 700. Prices are around 1000.
    weeks = spark.range(10 * 100).selectExpr(
        "id AS trip_id",
        "900 + pmod(hash(id), 200L) AS price",
        "int(id DIV 10) * 7 AS days_ago",
    )
    seats = weeks.selectExpr(
        "*", "explode(sequence(1, int(round(140 - price / 10)))) AS seat"
    )
    flights = seats.selectExpr(
        "trip_id",
        "'AB1' AS flight_number",
        "string(seat) AS seat_number",
        "1L AS airline_id",
        "trip_id % 10 AS airport_src",
        "99L AS airport_dst",
        "'Economy' AS travel_class",
        "string(date_sub(DATE '2025-01-01', days_ago)) AS departure_date",
        "price",
    )
    lookups = [table(spark, name, []) for name in ("airports", "airlines")]
    recommendations = recommend_fares(
        flights, *lookups, date(2025, 1, 11), weeks=1, max_step=0.1
    ).collect()
    assert len(recommendations) == 10
    for row in recommendations:
        assert row.optimal_price == pytest.approx(700, rel=0.15)
        assert (row.demand, row.extrapolated) == ("elastic", True)
        assert row.recommended_price == pytest.approx(0.9 * row.usual_price)


def test_demand_models_use_bookings_older_than_two_years(spark):
    tables = read_source(spark, get_sample_dir("sf0.001"))
    flights = tables["flight_bookings"]
    lookups = [tables["airports"], tables["airlines"]]

    def summarize_predictions(flights_df):
        forecast = forecast_volumes(
            flights_df, tables["hotel_bookings"], date(2025, 1, 11)
        )
        recommendations = recommend_fares(flights_df, *lookups, date(2025, 1, 11))
        return (
            forecast.toPandas().forecast.sum(),
            recommendations.toPandas().weeks_sold.max(),
        )

    full = summarize_predictions(flights)
    recent = summarize_predictions(flights.where("departure_date >= '2022-12-01'"))
    assert full[0] != pytest.approx(recent[0], rel=1e-4) and full[1] > recent[1]


def test_recommend_fares_recovers_elasticities_despite_seasonality(spark):
    # Demand elasticity is -2 on even routes, -0.5 on odd ones. High season raises prices and demand.
    weeks = spark.range(20 * 100).selectExpr(
        "id % 20 AS airport_src",
        "date_sub(DATE '2025-01-01', int(id DIV 20) * 7) AS day",
        "0.3 * sin(id DIV 20 / 8) AS season",
        "pmod(hash(id), 1000) / 2500 - 0.2 AS markup",
        "int(40 * exp(season + IF(id % 2 = 0, -2, -0.5) * markup)) AS seats",
        "id AS trip_id",
    )
    flights = weeks.selectExpr("*", "explode(sequence(1, seats)) AS seat").selectExpr(
        "trip_id",
        "'AB1' AS flight_number",
        "string(seat) AS seat_number",
        "1L AS airline_id",
        "airport_src",
        "99L AS airport_dst",
        "'Economy' AS travel_class",
        "string(day) AS departure_date",
        "bigint(1000 * exp(season + markup)) AS price",
    )
    lookups = [table(spark, name, []) for name in ("airports", "airlines")]
    recommendations = recommend_fares(
        flights, *lookups, date(2025, 1, 11), weeks=1
    ).collect()
    assert len(recommendations) == 20
    for row in recommendations:
        is_elastic = row.airport_src % 2 == 0
        assert row.elasticity == pytest.approx(-2 if is_elastic else -0.5, abs=0.3)
        assert (row.recommended_price < row.usual_price) == is_elastic


def test_recommend_tested_fares_finds_optimal_price_per_route(spark):
    # Booking log-odds are intercept - 5 * markup, so the optimal markup is (intercept - ln 4) / 5.
    quotes = spark.range(120_000).selectExpr(
        "id AS quote_id",
        "id % 3 AS airport_src",
        "99L AS airport_dst",
        "'Economy' AS travel_class",
        "string(date_add(DATE '2024-01-01', int(id % 364))) AS departure_date",
        "1000L AS list_price",
        "bigint(500 * pow(4, pmod(hash(id), 1000) / 1000)) AS quoted_price",
        "1 / (1 + exp(5 * ln(quoted_price / 1000) - airport_src)) AS chance",
        "pmod(xxhash64(id), 1000) / 1000 < chance AS booked",
    )
    recommendations = recommend_tested_fares(quotes, date(2025, 1, 11), weeks=1)
    expected = [
        pytest.approx(1000 * np.exp((route - np.log(4)) / 5), rel=0.03)
        for route in range(3)
    ]
    assert to_sorted_tuples(
        recommendations.select("airport_src", "best_price")
    ) == list(enumerate(expected))


def test_holdout_revenue_peaks_near_recommended_price(spark, folder, is_realistic):
    quotes = read_table(spark, folder, "fare_quotes")
    recommendations = recommend_tested_fares(
        quotes.where("hash(quote_id) > 0"), date(2024, 3, 30), 1
    ).toPandas()
    assert (
        recommendations.buy_rate.between(0, 1).all()
        and not (recommendations.revenue_gain < -1e-9).any()
    )
    if is_realistic:
        holdout = (
            quotes.where("hash(quote_id) <= 0 AND quoted_price > 0").dropna().toPandas()
        )
        holdout["travel_class"] = holdout.travel_class.str.strip().str.lower()
        recommendations["best"] = recommendations.best_price / recommendations.pop(
            "list_price"
        )
        # Shopper populations are only comparable where the experiment covered every compared price.
        holdout = holdout.merge(
            recommendations[recommendations.best.between(0.66, 1.5)]
        )
        price_ratio = holdout.quoted_price / holdout.list_price

        def mean_revenue_near(target_ratio):
            return (price_ratio * holdout.booked)[
                np.log(price_ratio / target_ratio).abs() < 0.05
            ].mean()

        baseline_ratios = [1, 0.8 * holdout.best, 1.25 * holdout.best]
        assert mean_revenue_near(holdout.best) > 1.05 * max(
            map(mean_revenue_near, baseline_ratios)
        )


def get_booking_tables(tables):
    return tables["flight_bookings"], tables["hotel_bookings"]


PREDICTIONS = {
    "fares": lambda t: predict_fares(t["flight_bookings"], t["airports"], CUTOFF).drop(
        "price"
    ),
    "volumes": lambda t: forecast_volumes(*get_booking_tables(t), CUTOFF).drop(
        "actual"
    ),
    "returns": lambda t: predict_returns(
        t["customers"], *get_booking_tables(t), CUTOFF
    ).drop("returned"),
    "hotels": lambda t: recommend_hotels(t["hotel_bookings"], CUTOFF),
}


@pytest.mark.parametrize("model", PREDICTIONS)
def test_holdout_bookings_do_not_leak_into_predictions(spark, model):
    tables = read_source(spark, get_sample_dir("sf0.001"))
    perturbed_price = expr(f"IF(departure_date >= '{CUTOFF}', 1, price)")
    perturbed_tables = tables | {
        "flight_bookings": tables["flight_bookings"].withColumn(
            "price", perturbed_price
        ),
        "hotel_bookings": tables["hotel_bookings"].where(f"check_in_date < '{CUTOFF}'"),
    }
    expected = [
        (*row[:-1], pytest.approx(row[-1]))
        for row in to_sorted_tuples(PREDICTIONS[model](tables))
    ]
    assert to_sorted_tuples(PREDICTIONS[model](perturbed_tables)) == expected


def test_models_handle_single_training_booking(spark):
    base_flight = {
        "customer_id": 1,
        "flight_number": "AB1",
        "seat_number": "1A",
        "price": 100,
    }
    days = ["2023-06-30", "2024-07-01"]
    stay = {
        "trip_id": 1,
        "customer_id": 1,
        "hotel_id": 0,
        "check_in_date": "2024-06-30",
    }
    flights = [
        {**base_flight, "trip_id": n, "departure_date": day}
        for n, day in enumerate(days)
    ]
    rows_by_table = {
        "flight_bookings": flights,
        "hotel_bookings": [stay],
        "airports": [],
        "customers": [],
    }
    tables = {name: table(spark, name, rows) for name, rows in rows_by_table.items()}
    predictions = {
        name: [row[-1] for row in to_sorted_tuples(predict(tables))]
        for name, predict in PREDICTIONS.items()
    }
    assert predictions["fares"] == [pytest.approx(100)]
    assert all(0 <= volume < 2 for volume in predictions["volumes"])
    assert len(predictions["returns"]) == len(predictions["hotels"]) == 1
    segments = segment_customers(tables["flight_bookings"], tables["hotel_bookings"])
    assert to_sorted_tuples(segments) == [(1, 2, 1, 200, 0)]
