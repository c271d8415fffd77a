"""Ticket price prediction."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    col,
    cos,
    count,
    exp,
    isnull,
    lit,
    log,
    log1p,
    radians,
    sin,
    sqrt,
    when,
)

from tripmart.functions.measures import zero_if_null, sum_columns
from tripmart.functions.text import duration_minutes, normalize_text
from tripmart.learning.features import calendar_features, clamp, feature_vector
from tripmart.operators.joins import lookup_join
from tripmart.plans.bookings import dated, deduplicate_flights
from tripmart.sources.schemas import FLIGHT_KEY, ROUTE_COLUMNS, TRAVEL_CLASSES
from tripmart.storage.scratch import materialize, materialize_with_count

EARTH_RADIUS_KM = 6371.0
REG_PARAM = 1e-4

# Bookings that share this key get the same predicted price.
OFFER_KEY = ["airline_id", *ROUTE_COLUMNS, "departure_date", "travel_class", "minutes"]

# Grouping keys for the effects fitted on the regression residuals, in fitting order.
EFFECT_GROUPS = (["airline_id"], ROUTE_COLUMNS)
# Shrink each group effect towards zero by adding this many pseudo-bookings with zero residual.
PRIOR_BOOKINGS = 5
# Clip each offer's log-price residual to this bound to limit the impact of data entry errors.
MAX_RESIDUAL = 0.5
# A larger log price would overflow the price column.
MAX_LOG_PRICE = 43.0


def predict_fares(flights: DataFrame, airports: DataFrame, cutoff: date) -> DataFrame:
    """Train on bookings departing before the cutoff and predict prices for those on or after it.

    Bookings are aggregated into weighted offers, so the training set scales with the timetable
    rather than sales volume. A single-pass ridge regression models log price from distance,
    duration, class and date, which generalises to unseen routes. Airline and route effects are
    then fitted on the residuals. Predictions are null if there is no training data.
    """
    train_flights = dated(
        flights.filter("price > 0"), "departure_date", last=cutoff - timedelta(days=1)
    )
    offers, offer_count = materialize_with_count(
        _clean_flights(train_flights)
        .groupBy(*OFFER_KEY)
        .agg(count("*").alias("bookings"), avg(log("price")).alias("label"))
    )
    future_flights = dated(flights, "departure_date", first=cutoff)
    if not offer_count:
        null_price = lit(None).cast("double")
        return deduplicate_flights(future_flights, "price").withColumn(
            "predicted_price", null_price
        )

    features = _features(cutoff)
    train_df = _with_distance(offers, airports, keys_from=offers).select("*", features)
    ridge = GeneralizedLinearRegression(
        family="gaussian", weightCol="bookings", regParam=REG_PARAM
    )
    model = ridge.fit(train_df)

    residual = clamp(col("label") - col("prediction"), -MAX_RESIDUAL, MAX_RESIDUAL)
    residuals = materialize(
        model.transform(train_df)
        .groupBy("airline_id", *ROUTE_COLUMNS)
        .agg(
            F.sum(col("bookings") * residual).alias("residual"),
            *sum_columns("bookings"),
        )
    )
    scoring_df = _with_distance(
        _clean_flights(future_flights), airports, keys_from=future_flights
    )
    predictions = model.transform(scoring_df.select("*", features))
    for group_cols, effects in _fit_group_effects(residuals):
        predictions = lookup_join(
            predictions, effects, group_cols, keys_from=future_flights
        )
        predictions = predictions.withColumn(
            "prediction", col("prediction") + zero_if_null("level")
        )
        predictions = predictions.drop("level")

    predicted_price = exp(clamp(col("prediction"), 0.0, MAX_LOG_PRICE))
    return predictions.select(
        *FLIGHT_KEY, "price", predicted_price.alias("predicted_price")
    )


def _fit_group_effects(residuals: DataFrame) -> Iterator[tuple[list[str], DataFrame]]:
    """Yield each grouping key and its effects (``level``), fitted on the remaining residuals."""
    effect = (F.sum("residual") / (F.sum("bookings") + PRIOR_BOOKINGS)).alias("level")
    updated_residual = col("residual") - col("bookings") * zero_if_null("level")
    for group_cols in EFFECT_GROUPS:
        effects = materialize(residuals.groupBy(*group_cols).agg(effect))
        yield group_cols, effects
        residuals = (
            lookup_join(residuals, effects, group_cols)
            .withColumn("residual", updated_residual)
            .drop("level")
        )


def _clean_flights(flights: DataFrame) -> DataFrame:
    """Normalise the travel class, parse the duration into ``minutes`` and deduplicate bookings."""
    cleaned_cols = {
        "travel_class": normalize_text("travel_class"),
        "minutes": duration_minutes("flight_duration"),
    }
    return deduplicate_flights(flights.withColumns(cleaned_cols), *OFFER_KEY, "price")


def _with_distance(
    df: DataFrame, airports: DataFrame, keys_from: DataFrame
) -> DataFrame:
    coords = airports.filter("abs(latitude) <= 90 AND abs(longitude) <= 360").select(
        "airport_id", radians("latitude"), radians("longitude")
    )
    joined_df = df
    for endpoint in ("src", "dst"):
        endpoint_coords = coords.toDF(
            f"airport_{endpoint}", f"{endpoint}_latitude", f"{endpoint}_longitude"
        )
        joined_df = lookup_join(
            joined_df, endpoint_coords, f"airport_{endpoint}", keys_from=keys_from
        )
    return joined_df.select(*df.columns, _great_circle_km().alias("distance"))


def _great_circle_km() -> Column:
    def haversine(coord: str) -> Column:
        return sin((col(f"dst_{coord}") - col(f"src_{coord}")) / 2) ** 2

    longitude_scale = cos("src_latitude") * cos("dst_latitude")
    half_chord = sqrt(haversine("latitude") + longitude_scale * haversine("longitude"))
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def _features(cutoff: date) -> Column:
    # Coordinates are often wrong, so distance gets a separate coefficient when duration is missing.
    is_duration_missing = isnull("minutes")
    return feature_vector(
        [
            log1p("minutes"),
            log1p("distance"),
            when(is_duration_missing, log1p("distance")),
            is_duration_missing,
            isnull("distance"),
            is_duration_missing & isnull("distance"),
            *[col("travel_class") == name for name in TRAVEL_CLASSES],
            *calendar_features("departure_date", cutoff),
        ]
    )
