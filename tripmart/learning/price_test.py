"""Fare optimization from a price test, in which shoppers were quoted randomized prices.

Unlike bookings, these quotes include non-converting shoppers, and prices are independent of demand.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    exp,
    explode,
    lit,
    log,
    sin,
    try_divide,
    when,
)

from tripmart.analytics.fares import PRODUCT_KEY, normalize_travel_class
from tripmart.functions.dates import date_literal
from tripmart.learning.demand import PRICING_HORIZON_WEEKS
from tripmart.learning.features import clamp, feature_vector
from tripmart.operators.joins import lookup_join
from tripmart.plans.bookings import dated, filter_not_null
from tripmart.sources.schemas import ROUTE_COLUMNS, TRAVEL_CLASSES
from tripmart.storage.scratch import materialize, materialize_with_count

# Bin width for aggregating quotes by markup, defined as log(quoted price / list price).
MARKUP_STEP = 0.05
REG_PARAM = 1e-4
FIT_ITERATIONS = 4
# Variance of the zero-mean prior on each route effect (the ``appeal`` column, in log-odds).
ROUTE_EFFECT_VARIANCE = 1.0


def recommend_tested_fares(
    quotes: DataFrame, run_date: date, weeks: int = PRICING_HORIZON_WEEKS
) -> DataFrame:
    """Return the price maximizing revenue per shopper by tested route, class and upcoming week.

    The log-odds of conversion are linear in the markup for each class, plus annual seasonality and
    a route effect. With slope -s, revenue peaks at a conversion rate of 1 - 1/s; ``best_price``
    and ``revenue_gain`` (a fraction) are null if s is at most 1, since there is then no maximum.
    ``list_price`` is the product's geometric mean over the test. Quotes are deduplicated, and those
    without a route, class, valid date, positive prices or an outcome are dropped.
    """
    bins, bin_count = materialize_with_count(_aggregate_quotes(quotes))
    route_effects = (
        bins.select(*ROUTE_COLUMNS).distinct().withColumn("appeal", lit(0.0))
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol="rate",
        weightCol="quotes",
        offsetCol="appeal",
        regParam=REG_PARAM,
    )
    model = None
    features = feature_vector(_features(col("markup"), col("month")))
    for _ in range(FIT_ITERATIONS if bin_count else 0):
        train_df = materialize(
            lookup_join(bins, route_effects, ROUTE_COLUMNS).select("*", features)
        )
        model = regression.setTol(1e-2).fit(train_df)
        route_effects = materialize(_update_route_effects(model.transform(train_df)))

    products = bins.groupBy(*PRODUCT_KEY).agg(
        F.sum("quotes").alias("quotes"),
        exp(F.sum("log_list_prices") / F.sum("quotes")).alias("list_price"),
    )
    monday = run_date - timedelta(days=run_date.weekday())
    week_starts = [
        date_literal(monday + timedelta(weeks=week + 1)) for week in range(weeks)
    ]
    offers = lookup_join(products, route_effects, ROUTE_COLUMNS).withColumn(
        "week_start", explode(array(*week_starts))
    )

    list_log_odds = _log_odds(model, 0.0)
    sensitivity = list_log_odds - _log_odds(model, 1.0)
    optimal_factor = when(
        sensitivity > 1, exp((list_log_odds - log(sensitivity - 1)) / sensitivity)
    )
    list_rate = 1 / (1 + exp(-list_log_odds))
    optimal_rate = 1 - try_divide(lit(1), sensitivity)
    return offers.select(
        *PRODUCT_KEY,
        "week_start",
        "quotes",
        "list_price",
        list_rate.alias("buy_rate"),
        (col("list_price") * optimal_factor).alias("best_price"),
        (try_divide(optimal_factor * optimal_rate, list_rate) - 1).alias(
            "revenue_gain"
        ),
    )


def _aggregate_quotes(quotes: DataFrame) -> DataFrame:
    """Aggregate by product, month and markup bin, so output size doesn't grow with quote volume."""
    valid_quotes = filter_not_null(quotes, *PRODUCT_KEY, "booked").filter(
        "list_price > 0 AND quoted_price > 0"
    )
    markup = log(col("quoted_price") / col("list_price"))
    month = F.month("departure_date").alias("month")
    markup_bin = F.round(markup / MARKUP_STEP)
    return (
        normalize_travel_class(dated(valid_quotes, "departure_date"))
        .distinct()
        .groupBy(*PRODUCT_KEY, month, markup_bin.alias("step"))
        .agg(
            count("*").alias("quotes"),
            avg(col("booked").cast("double")).alias("rate"),
            avg(markup).alias("markup"),
            F.sum(log("list_price")).alias("log_list_prices"),
        )
    )


def _features(markup: Column, month: Column) -> list[Column]:
    class_indicators = [
        (col("travel_class") == name).cast("double") for name in TRAVEL_CLASSES[1:]
    ]
    seasonality = [trig_fn(month * 2 * math.pi / 12) for trig_fn in (sin, cos)]
    return [
        markup,
        *class_indicators,
        *[markup * is_class for is_class in class_indicators],
        *seasonality,
    ]


def _log_odds(model: GeneralizedLinearRegressionModel | None, markup: float) -> Column:
    if model is None:
        return col("appeal")
    terms = zip(
        model.coefficients.tolist(), _features(lit(markup), F.month("week_start"))
    )
    return sum(
        (weight * feature for weight, feature in terms), col("appeal") + model.intercept
    )


def _update_route_effects(predictions: DataFrame) -> DataFrame:
    """Apply one damped Newton step to each route effect. Routes with few quotes shrink toward 0."""
    quote_count = col("quotes")
    predicted_rate = col("prediction")
    route_effect = col("appeal")
    gradient = (
        F.sum(quote_count * (col("rate") - predicted_rate))
        - route_effect / ROUTE_EFFECT_VARIANCE
    )
    curvature = (
        F.sum(quote_count * predicted_rate * (1 - predicted_rate))
        + 1 / ROUTE_EFFECT_VARIANCE
    )
    updated_effect = (route_effect + clamp(gradient / curvature, -2.0, 2.0)).alias(
        "better"
    )
    return (
        predictions.groupBy(*ROUTE_COLUMNS, "appeal")
        .agg(updated_effect)
        .drop("appeal")
        .toDF(*ROUTE_COLUMNS, "appeal")
    )
