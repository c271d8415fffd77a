"""Daily demand forecasting and revenue-maximising fare recommendations."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    datediff,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    median,
    min_by,
    sequence,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tripmart.analytics.fares import PRODUCT_KEY, normalize_travel_class
from tripmart.analytics.routes import with_cities
from tripmart.analytics.volumes import YEAR_OVER_YEAR_LAG_DAYS, compute_daily_volumes
from tripmart.clock import CALENDAR_START
from tripmart.functions.dates import date_literal, is_date_between
from tripmart.functions.measures import zero_if_null, sum_columns, total
from tripmart.learning.features import calendar_features, clamp, feature_vector
from tripmart.operators.frames import union_all
from tripmart.operators.joins import lookup_join
from tripmart.plans.bookings import BOOKING_KINDS, filter_not_null, deduplicate_flights
from tripmart.session import run_concurrently
from tripmart.storage.scratch import materialize

FORECAST_DAYS = 28
VOLUME_REG_PARAM = 0.01

# The full history is read, with exponentially decaying weights. Half-lives are in days.
VOLUME_HALF_LIFE = YEAR_OVER_YEAR_LAG_DAYS // 2
FARE_HALF_LIFE = YEAR_OVER_YEAR_LAG_DAYS

PRICING_HORIZON_WEEKS = 4
# At an elasticity of -1 the baseline price is optimal, so without data the price is unchanged.
NEUTRAL_ELASTICITY = -1.0
# Price variation (sum of squared log deviations) at which a class's data and prior weigh equally.
PRIOR_VARIATION = 2.0
# A week this far from the product's median log price gets 1/4 weight: it may be a data entry error.
OUTLIER_LOG_DEVIATION = 1.0


def forecast_volumes(
    flights: DataFrame,
    stays: DataFrame,
    start_date: date,
    horizon_days: int = FORECAST_DAYS,
    half_life: float = VOLUME_HALF_LIFE,
) -> DataFrame:
    """Forecast daily volume per booking kind from ``start_date``, alongside the actuals.

    One recency-weighted Poisson regression per kind models trend, seasonality, weekday and year-end
    holidays. It is trained on every day from that kind's first booking until the forecast starts.
    A kind with no earlier bookings is forecast as 0.
    """
    end_date = start_date + timedelta(days=horizon_days - 1)
    month_and_day = date_format("date_id", "MM-dd")
    is_holiday = (month_and_day >= "12-20") | (month_and_day <= "01-03")
    features = feature_vector([*calendar_features("date_id", start_date), is_holiday])
    weight = _recency_weight("date_id", start_date, half_life).alias("weight")
    series = materialize(
        compute_daily_volumes(flights, stays, CALENDAR_START, end_date).select(
            "kind", "date_id", col("bookings").alias("actual"), features, weight
        )
    )
    is_past = col("date_id") < date_literal(start_date)
    booked_days = series.filter(is_past & (col("actual") > 0))
    first_booking_dates = dict(
        booked_days.groupBy("kind").agg(F.min("date_id")).collect()
    )

    def forecast(kind: str) -> DataFrame:
        kind_df = series.filter(col("kind") == kind)
        if kind not in first_booking_dates:
            return kind_df.filter(~is_past).withColumn("forecast", lit(0.0))
        regression = GeneralizedLinearRegression(
            family="poisson",
            labelCol="actual",
            predictionCol="forecast",
            regParam=VOLUME_REG_PARAM,
        ).setWeightCol("weight")
        train_df = kind_df.filter(
            is_past & (col("date_id") >= date_literal(first_booking_dates[kind]))
        )
        return regression.fit(train_df).transform(kind_df.filter(~is_past))

    forecasts = run_concurrently(flights.sparkSession, forecast, BOOKING_KINDS)
    return union_all(forecasts.values()).drop("features", "weight")


def recommend_fares(
    flights: DataFrame,
    airports: DataFrame,
    airlines: DataFrame,
    run_date: date,
    weeks: int = PRICING_HORIZON_WEEKS,
    max_step: float | None = None,
    half_life: float = FARE_HALF_LIFE,
) -> DataFrame:
    """Recommend a revenue-maximising fare per upcoming week for every route and class ever booked.

    Each product's baseline price (``usual_price``), weekly seats and ``elasticity`` are estimated
    from all complete weeks before the run date, weighted by recency. Products with sparse data fall
    back on their travel class's estimates. Seasonality comes from the same week in previous years.

    Demand is assumed to be linear around the baseline, so for elasticity e, revenue peaks at
    (e - 1) / 2e times the baseline. This is ``optimal_price``, flagged as ``extrapolated`` if it is
    outside the product's observed price range. ``demand`` is ``elastic`` if the optimum is below
    the baseline and ``inelastic`` if above. It is ``unresponsive`` if seats sold do not fall as the
    price rises, in which case there is no optimum and the baseline is recommended. ``max_step``
    (e.g. 0.15) keeps ``recommended_price`` within that fraction of the baseline.
    """
    current_week = run_date - timedelta(days=run_date.weekday())
    sales = materialize(_weekly_sales(flights, current_week))
    deviations = materialize(
        _weekly_deviations(sales, _recency_weight("week", current_week, half_life))
    )
    market = materialize(
        deviations.groupBy("week", "recency").agg(
            F.sum("seats").alias("market_seats"),
            _weighted_mean("x", "weight").alias("market_x"),
            _weighted_mean("y", "weight").alias("market_y"),
        )
    )
    curves = _fit_demand_curves(
        sales, lookup_join(deviations, market.drop("recency"), "week"), half_life
    )
    top_airlines = _top_airlines(sales, airlines)
    products = with_cities(curves.join(top_airlines, PRODUCT_KEY, "left"), airports)

    start_week = date_literal(current_week + timedelta(weeks=1))
    end_week = date_literal(current_week + timedelta(weeks=weeks))
    future_weeks = explode(sequence(start_week, end_week, expr("INTERVAL 7 DAYS")))
    product_weeks = products.withColumn("week_start", future_weeks).withColumn(
        "season", _season_key("week_start")
    )
    product_weeks = lookup_join(
        product_weeks, _seasonal_effects(market, current_week), "season"
    )

    elasticity = col("elasticity")
    optimal_ratio = when(elasticity < 0, (elasticity - 1) / (2 * elasticity))
    price_ratio = coalesce(optimal_ratio, lit(1.0))
    if max_step is not None:
        price_ratio = clamp(price_ratio, 1 - max_step, 1 + max_step)
    demand_type = when(elasticity < -1, "elastic").when(elasticity < 0, "inelastic")
    demand_ratio = 1 + elasticity * (price_ratio - 1)
    base_price = exp(col("usual_log_price") + zero_if_null("price_season"))
    in_observed_range = log(base_price * optimal_ratio).between(
        col("lowest_log_price"), col("highest_log_price")
    )
    base_seats = col("weekly_seats") * coalesce("demand_season", lit(1.0))
    return product_weeks.select(
        *PRODUCT_KEY,
        "week_start",
        "src_city",
        "dst_city",
        "leading_airline",
        "weeks_sold",
        "elasticity",
        demand_type.otherwise("unresponsive").alias("demand"),
        base_price.alias("usual_price"),
        (base_price * optimal_ratio).alias("optimal_price"),
        when(elasticity < 0, ~in_observed_range.eqNullSafe(True)).alias("extrapolated"),
        (base_price * price_ratio).alias("recommended_price"),
        (base_seats * demand_ratio).alias("expected_seats"),
        (base_price * base_seats * price_ratio * demand_ratio).alias(
            "expected_revenue"
        ),
        (base_price * base_seats * (price_ratio * demand_ratio - 1)).alias(
            "expected_gain"
        ),
    )


def _recency_weight(date_col: str, as_of: date, half_life: float) -> Column:
    return F.pow(0.5, datediff(date_literal(as_of), date_col) / half_life)


def _weighted_mean(value_col: str, weight_col: str) -> Column:
    return try_divide(F.sum(col(value_col) * col(weight_col)), F.sum(weight_col))


def _season_key(week_col: str) -> Column:
    return unix_date(week_col) % YEAR_OVER_YEAR_LAG_DAYS


def _weekly_sales(flights: DataFrame, current_week: date) -> DataFrame:
    """Aggregate seats and log prices by product, airline and ``week``.

    ``week`` is null for bookings that cannot inform the demand curve: those without a valid price
    or date, and those departing in or after the current week.
    """
    is_past = is_date_between(
        "departure_date", CALENDAR_START, current_week - timedelta(days=1)
    )
    valid_date = when(
        is_past & (col("price") > 0), col("departure_date").try_cast("date")
    )
    bookings = normalize_travel_class(
        filter_not_null(flights, *PRODUCT_KEY)
    ).withColumn("week", trunc(valid_date, "week"))
    return (
        deduplicate_flights(bookings, *PRODUCT_KEY, "airline_id", "week", "price")
        .groupBy(*PRODUCT_KEY, "airline_id", "week")
        .agg(count("*").alias("seats"), F.sum(log("price")).alias("log_prices"))
    )


def _weekly_deviations(sales: DataFrame, recency_weight: Column) -> DataFrame:
    """Centre each product's weekly log price (``x``) and log seats (``y``) on its baseline."""
    product_window = Window.partitionBy(*PRODUCT_KEY)
    outlier_penalty = (1 + (col("x") / OUTLIER_LOG_DEVIATION) ** 2) ** 2
    return (
        filter_not_null(sales, "week")
        .groupBy(*PRODUCT_KEY, "week")
        .agg(
            *sum_columns("seats"),
            (F.sum("log_prices") / F.sum("seats")).alias("log_price"),
        )
        .withColumn("own_log_price", median("log_price").over(product_window))
        .withColumn("x", col("log_price") - col("own_log_price"))
        .withColumn("y", log("seats") - avg(log("seats")).over(product_window))
        .withColumns(
            {"recency": recency_weight, "weight": recency_weight / outlier_penalty}
        )
    )


def _fit_demand_curves(
    sales: DataFrame, deviations: DataFrame, half_life: float
) -> DataFrame:
    """Estimate each product's baseline price, weekly seats and ``elasticity``.

    Market-wide effects are removed first: prices and seats both rise in high season, which would
    confound the price effect. Each product's slope is then shrunk towards its class's slope, with
    stronger shrinkage when the between-product variance is low (empirical Bayes).
    """
    x = col("x") - col("market_x")
    y = col("y") - col("market_y")
    weight = col("weight")

    def sum_cross_products(left: Column, right: Column) -> Column:
        mean_correction = try_divide(
            F.sum(weight * left) * F.sum(weight * right), F.sum(weight)
        )
        return zeroifnull(F.sum(weight * left * right) - mean_correction)

    total_recency_weight = 1 / (2 ** (7 / half_life) - 1)
    product_stats = materialize(
        union_all([deviations, sales.select(*PRODUCT_KEY)])
        .groupBy(*PRODUCT_KEY)
        .agg(
            count("week").alias("weeks_sold"),
            F.max("own_log_price").alias("own_log_price"),
            F.min("log_price").alias("lowest_log_price"),
            F.max("log_price").alias("highest_log_price"),
            (total(col("recency") * col("seats")) / total_recency_weight).alias(
                "weekly_seats"
            ),
            sum_cross_products(x, x).alias("sxx"),
            sum_cross_products(x, y).alias("sxy"),
            sum_cross_products(y, y).alias("syy"),
        )
    )
    residual_var = col("noise")
    slope_var = col("spread")
    class_slope = col("class_slope")
    slope = try_divide(
        slope_var * col("sxy") + residual_var * class_slope,
        slope_var * col("sxx") + residual_var,
    )
    return lookup_join(
        product_stats, materialize(_class_priors(product_stats)), "travel_class"
    ).withColumns(
        {
            "elasticity": coalesce(slope, class_slope),
            "usual_log_price": coalesce("own_log_price", "class_log_price"),
        }
    )


def _class_priors(product_stats: DataFrame) -> DataFrame:
    """Estimate each travel class's baseline log price, pooled slope and variance components.

    ``noise`` is the residual variance of weekly demand around the per-product fits. ``spread`` is
    the between-product variance of the true slopes: what the per-product fits explain beyond the
    pooled fit and sampling error (the moment estimator of DerSimonian and Laird, 1986).
    """
    sxx = F.sum("sxx")
    sxy = F.sum("sxy")
    has_slope = col("sxx") > 1e-12
    explained_ss = total(when(has_slope, col("sxy") ** 2 / col("sxx")))
    residual_dof = F.sum(greatest(col("weeks_sold") - 2, lit(0)))
    residual_var = try_divide(
        greatest(F.sum("syy") - explained_ss, lit(0.0)), residual_dof
    )
    excess_ss = (
        explained_ss
        - try_divide(sxy**2, sxx)
        - (count_if(has_slope) - 1) * residual_var
    )
    effective_sxx = sxx - try_divide(F.sum(col("sxx") ** 2), sxx) + PRIOR_VARIATION
    class_slope = (sxy + PRIOR_VARIATION * NEUTRAL_ELASTICITY) / (sxx + PRIOR_VARIATION)
    return product_stats.groupBy("travel_class").agg(
        avg("own_log_price").alias("class_log_price"),
        class_slope.alias("class_slope"),
        residual_var.alias("noise"),
        greatest(excess_ss / effective_sxx, lit(0.0)).alias("spread"),
    )


def _seasonal_effects(market: DataFrame, current_week: date) -> DataFrame:
    """Estimate market-wide demand and price seasonality for each week of the year."""
    years_ago = ceil(
        datediff(date_literal(current_week), "week") / YEAR_OVER_YEAR_LAG_DAYS
    )
    yearly_avg_seats = avg("market_seats").over(Window.partitionBy(years_ago))
    demand_index = _weighted_mean("market_seats", "recency") / _weighted_mean(
        "year_s_seats", "recency"
    )
    return (
        market.withColumns(
            {"year_s_seats": yearly_avg_seats, "season": _season_key("week")}
        )
        .groupBy("season")
        .agg(
            demand_index.alias("demand_season"),
            _weighted_mean("market_x", "recency").alias("price_season"),
        )
    )


def _top_airlines(sales: DataFrame, airlines: DataFrame) -> DataFrame:
    """Return the name of the airline that sold the most seats for each product."""
    top_airline_id = min_by("airline_id", struct(-col("seats"), "airline_id"))
    top_airlines = (
        filter_not_null(sales, "airline_id")
        .groupBy(*PRODUCT_KEY, "airline_id")
        .agg(*sum_columns("seats"))
        .groupBy(*PRODUCT_KEY)
        .agg(top_airline_id.alias("airline_id"))
    )
    airline_names = airlines.select(
        "airline_id", col("airline_name").alias("leading_airline")
    )
    return lookup_join(top_airlines, airline_names, "airline_id").drop("airline_id")
