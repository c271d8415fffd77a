"""Customer retention prediction and segmentation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    floor,
    get,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from tripmart.functions.dates import date_literal
from tripmart.functions.measures import total
from tripmart.learning.features import feature_vector
from tripmart.plans.bookings import (
    FLIGHT,
    HOTEL,
    all_bookings,
    get_customer_bookings,
    dated,
    filter_not_null,
)
from tripmart.session import run_concurrently
from tripmart.storage.scratch import materialize

RETURN_MONTHS = 6
# Lookback windows for counting travel days before the cutoff.
LOOKBACK_DAYS = (91, 182, 365)
RETURN_REG_PARAM = 1e-3

NUM_SEGMENTS = 5
SEGMENT_FEATURES = ["flight_count", "stay_count", "spend"]
SEGMENT_SEEDS = (1, 2, 3)
GRID_CELLS_PER_STDDEV = 10


def predict_returns(
    customers: DataFrame, flights: DataFrame, stays: DataFrame, cutoff: date
) -> DataFrame:
    """Predict each past traveller's probability of travelling in the six months from the cutoff.

    A logistic regression is trained on features as of six months before the cutoff, with labels
    from the following six months, then scores features as of the cutoff. ``returned`` is the
    actual outcome and is not used for the prediction.
    """
    scoring_cutoff = date_literal(cutoff)
    training_cutoff = add_months(scoring_cutoff, -RETURN_MONTHS)
    day = col("day")

    def aggregate_activity(as_of: Column) -> Column:
        days_ago = when(day < as_of, datediff(as_of, day))
        lookback_counts = [
            count_if(days_ago <= days).alias(f"within_{days}") for days in LOOKBACK_DAYS
        ]
        in_label_window = (day >= as_of) & (day < add_months(as_of, RETURN_MONTHS))
        return struct(
            count(days_ago).alias("days"),
            F.min(days_ago).alias("since_last"),
            F.max(days_ago).alias("since_first"),
            *lookback_counts,
            bool_or(in_label_window).alias("returned"),
        )

    bookings = filter_not_null(all_bookings(flights, stays), "customer_id")
    known_customers = customers.select("customer_id", lit(True).alias("is_known"))
    activity = materialize(
        dated(bookings, "day", last=cutoff + timedelta(days=31 * RETURN_MONTHS))
        .select("customer_id", "day")
        .distinct()
        .groupBy("customer_id")
        .agg(
            aggregate_activity(training_cutoff).alias("then"),
            aggregate_activity(scoring_cutoff).alias("now"),
        )
        .join(known_customers, "customer_id", "left")
    )

    def build_dataset(activity_col: str) -> DataFrame:
        count_cols = [
            "days",
            "since_last",
            "since_first",
            *[f"within_{days}" for days in LOOKBACK_DAYS],
        ]
        features = feature_vector([*map(log1p, count_cols), col("is_known")])
        active_df = activity.select(
            "customer_id", "is_known", f"{activity_col}.*"
        ).filter("days > 0")
        return active_df.select("customer_id", "returned", features)

    train_df = build_dataset("then").withColumn("label", col("returned").cast("double"))
    row_count, positive_count = train_df.agg(count("*"), count_if("returned")).first()
    if 0 < positive_count < row_count:
        regression = GeneralizedLinearRegression(
            family="binomial",
            predictionCol="return_probability",
            regParam=RETURN_REG_PARAM,
            tol=1e-3,
        )
        predictions = regression.fit(train_df).transform(build_dataset("now"))
    else:
        smoothed_rate = (positive_count + 1) / (row_count + 2)
        predictions = build_dataset("now").withColumn(
            "return_probability", lit(smoothed_rate)
        )
    return predictions.drop("features")


def segment_customers(
    flights: DataFrame, stays: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster customers on log-transformed, standardised flight count, stay count and spend.

    Customers are first binned into a fine grid and k-means is fitted on the weighted cells, so the
    cost per iteration is independent of the number of customers. Several seeds are tried and the
    model with the lowest training cost is used. Segments are numbered by ascending spend.
    """
    profiles = materialize(
        get_customer_bookings(flights, stays)
        .groupBy("customer_id")
        .agg(
            count_if(col("kind") == FLIGHT).alias("flight_count"),
            count_if(col("kind") == HOTEL).alias("stay_count"),
            total(when(col("price") > 0, col("price"))).alias("spend"),
        )
    )
    features = _standardised_log_features(profiles)
    if not features:
        return profiles.withColumn("segment", lit(0))

    cell_indices = [floor(col(name) * GRID_CELLS_PER_STDDEV) for name in features]
    cells = materialize(
        profiles.withColumns(features)
        .groupBy(*cell_indices)
        .agg(
            count("*").alias("customers"), *[avg(name).alias(name) for name in features]
        )
        .sortWithinPartitions(*cell_indices)
        .select("customers", feature_vector([col(name) for name in features]))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, weightCol="customers", tol=0.01).fit(
            cells
        )

    models = run_concurrently(profiles.sparkSession, fit_kmeans, SEGMENT_SEEDS).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(reversed(centroid)) for centroid in best_model.clusterCenters()]
    segment_ids = [sorted(centroids).index(centroid) for centroid in centroids]
    predictions = best_model.transform(
        profiles.select("*", feature_vector(list(features.values())))
    )
    return predictions.select(
        *profiles.columns, get(lit(segment_ids), "prediction").alias("segment")
    )


def _standardised_log_features(profiles: DataFrame) -> dict[str, Column]:
    """Return log1p of each non-constant feature, scaled to zero mean and unit variance."""
    stats = profiles.agg(
        *[
            struct(F.min(name) < F.max(name), avg(log1p(name)), stddev_pop(log1p(name)))
            for name in SEGMENT_FEATURES
        ]
    ).first()
    return {
        name: (log1p(name) - mean) / stddev
        for name, (has_variance, mean, stddev) in zip(
            SEGMENT_FEATURES, stats, strict=True
        )
        if has_variance and stddev
    }
