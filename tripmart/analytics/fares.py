"""Fare analytics: price trends, price distributions and price elasticity of demand."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    log,
    month,
    regr_slope,
    trunc,
    try_divide,
    when,
    year,
)

from tripmart.functions.measures import sum_columns, total
from tripmart.functions.text import normalize_text
from tripmart.operators.distributions import exact_percentiles, histogram
from tripmart.operators.joins import lookup_join
from tripmart.plans.bookings import (
    filter_not_null,
    filter_to_calendar_range,
    deduplicate_flights,
)
from tripmart.sources.schemas import ROUTE_COLUMNS
from tripmart.storage.scratch import materialize

PRODUCT_KEY = [*ROUTE_COLUMNS, "travel_class"]

BASE_YEAR = 2022
OUTLIER_DEVIATIONS = 6
OUTLIER_MIN_BOOKINGS = 10
ELASTICITY_MIN_WEEKS = 8


def normalize_travel_class(flights: DataFrame) -> DataFrame:
    """Normalize ``travel_class`` so that variants of the same class compare equal."""
    return flights.withColumn("travel_class", normalize_text("travel_class"))


def sales_aggregates() -> list[Column]:
    """Return the ``tickets`` and ``revenue`` aggregate expressions for priced bookings."""
    return [count("*").alias("tickets"), F.sum("price").alias("revenue")]


def compute_monthly_fare_change(flights: DataFrame, run_date: date) -> DataFrame:
    """Compute monthly mean price per class, with month-over-month and year-over-year ratios.

    A ratio is null if the comparison month has no sales; there is no fallback to an earlier month.
    """
    month_window = Window.partitionBy("travel_class").orderBy(
        year("month") * 12 + month("month")
    )

    def price_ratio(months_back: int) -> Column:
        prior_price = F.max("avg_price").over(
            month_window.rangeBetween(-months_back, -months_back)
        )
        return try_divide("avg_price", prior_price)

    return (
        normalize_travel_class(
            filter_to_calendar_range(
                filter_not_null(flights, "price"), "departure_date", run_date
            )
        )
        .groupBy("travel_class", trunc("departure_date", "month").alias("month"))
        .agg(
            count("*").alias("tickets"),
            (F.sum("price") / count("*")).alias("avg_price"),
        )
        .withColumns({"month_ratio": price_ratio(1), "year_ratio": price_ratio(12)})
    )


def fare_index(
    flights: DataFrame, run_date: date, base_year: int = BASE_YEAR
) -> DataFrame:
    """Compute a Laspeyres index by valuing the base year's tickets at each month's prices.

    The fixed basket keeps changes in route and class mix out of the index. ``coverage`` is the
    share of the basket's value from products sold in that month.
    """
    sales = filter_to_calendar_range(
        filter_not_null(flights, *PRODUCT_KEY).filter("price > 0"),
        "departure_date",
        run_date,
    )
    monthly_sales = (
        normalize_travel_class(sales)
        .groupBy(*PRODUCT_KEY, trunc("departure_date", "month").alias("month"))
        .agg(*sales_aggregates())
    )

    def sum_in_base_year(measure: str) -> Column:
        return F.sum(when(year("month") == base_year, col(measure)))

    # In both windows, each partition holds at most one row per month.
    product_window = Window.partitionBy(*PRODUCT_KEY)
    global_window = Window.partitionBy()
    mean_price = col("revenue") / col("tickets")
    return (
        monthly_sales.withColumns(
            {
                f"base_{name}": sum_in_base_year(name).over(product_window)
                for name in ("tickets", "revenue")
            }
        )
        .filter(col("base_tickets").isNotNull())
        .groupBy("month")
        .agg(
            count("*").alias("products"),
            F.sum(col("base_tickets") * mean_price).alias("basket_now"),
            F.sum("base_revenue").alias("basket_then"),
            sum_in_base_year("revenue").alias("earned_in_base"),
        )
        .select(
            "month",
            "products",
            (100 * col("basket_now") / col("basket_then")).alias("fare_index"),
            (col("basket_then") / F.sum("earned_in_base").over(global_window)).alias(
                "coverage"
            ),
        )
    )


def compute_revenue_bridge(flights: DataFrame, run_date: date) -> DataFrame:
    """Decompose each complete month's year-over-year revenue change into price, volume and mix.

    ``volume_effect`` is the change in ticket count valued at the prior-year mean price.
    ``price_effect`` is the impact of price changes on routes and classes sold in both months.
    ``mix_effect`` is the residual, attributed to changes in route and class mix.
    """
    last_month_end = (run_date + timedelta(days=1)).replace(day=1) - timedelta(days=1)
    sales = filter_to_calendar_range(
        flights.filter("price > 0"), "departure_date", last_month_end
    )

    # In both the per-product and global windows, each partition holds at most one row per month.
    def prior_year(measure: str, *partition_columns: str) -> Column:
        month_window = Window.partitionBy(*partition_columns).orderBy(
            year("month") * 12 + month("month")
        )
        return F.max(measure).over(month_window.rangeBetween(-12, -12))

    prior_year_price = prior_year("revenue", *PRODUCT_KEY) / prior_year(
        "tickets", *PRODUCT_KEY
    )
    volume_growth = col("tickets") / prior_year("tickets") - 1
    revenue_change = col("revenue") - col("revenue_year_ago")
    return (
        normalize_travel_class(sales)
        .groupBy(*PRODUCT_KEY, trunc("departure_date", "month").alias("month"))
        .agg(*sales_aggregates())
        .withColumn("price_effect", col("revenue") - col("tickets") * prior_year_price)
        .groupBy("month")
        .agg(
            *sum_columns("tickets", "revenue"),
            total("price_effect").alias("price_effect"),
        )
        .select(
            "month",
            "revenue",
            prior_year("revenue").alias("revenue_year_ago"),
            (volume_growth * prior_year("revenue")).alias("volume_effect"),
            "price_effect",
        )
        .filter(col("revenue_year_ago").isNotNull())
        .withColumn(
            "mix_effect", revenue_change - col("volume_effect") - col("price_effect")
        )
    )


def compute_fare_percentiles(flights: DataFrame) -> DataFrame:
    """Compute exact price percentiles and the price range for each route and class."""
    price_histogram = histogram(
        normalize_travel_class(filter_not_null(flights, *ROUTE_COLUMNS, "price")),
        PRODUCT_KEY,
        "price",
    )
    percentiles = {"p25": 0.25, "p50": 0.5, "p90": 0.9}
    return exact_percentiles(price_histogram, PRODUCT_KEY, "price", percentiles).select(
        *PRODUCT_KEY,
        col("weight").alias("tickets"),
        col("minimum").alias("min_price"),
        *percentiles,
        col("maximum").alias("max_price"),
    )


def find_fare_outliers(flights: DataFrame) -> DataFrame:
    """Return bookings priced more than six MADs from the median for their route and class.

    The median and the median absolute deviation (MAD), unlike the mean, are robust to outliers.
    Both come from the same price histogram. Groups with too few bookings or a zero MAD are skipped.
    """
    priced_flights = normalize_travel_class(
        filter_not_null(flights, *ROUTE_COLUMNS, "price")
    )
    price_histogram = materialize(
        histogram(
            deduplicate_flights(priced_flights, *PRODUCT_KEY, "price"),
            PRODUCT_KEY,
            "price",
        )
    )
    medians = materialize(
        exact_percentiles(price_histogram, PRODUCT_KEY, "price", {"median_price": 0.5})
        .filter(col("weight") >= OUTLIER_MIN_BOOKINGS)
        .select(*PRODUCT_KEY, "median_price")
    )

    # A median can end in .5, so double the deviations to rank them as integers.
    deviation = F.abs(col("price") - col("median_price"))
    deviation_histogram = (
        lookup_join(price_histogram, medians, PRODUCT_KEY, "inner", nulls_match=True)
        .groupBy(*medians.columns, (2 * deviation).cast("bigint").alias("doubled"))
        .agg(F.sum("weight").alias("weight"))
    )
    price_stats = materialize(
        exact_percentiles(
            deviation_histogram, medians.columns, "doubled", {"median": 0.5}
        )
        .filter(col("median") > 0)
        .select(*medians.columns, (col("median") / 2).alias("median_deviation"))
    )
    is_outlier = deviation > OUTLIER_DEVIATIONS * col("median_deviation")
    outliers = lookup_join(
        priced_flights, price_stats, PRODUCT_KEY, "inner", is_outlier, nulls_match=True
    )
    return deduplicate_flights(outliers, "price", "median_price", "median_deviation")


def compute_price_elasticity(flights: DataFrame, run_date: date) -> DataFrame:
    """Compute elasticity per route by regressing log weekly tickets on log weekly mean price.

    Constant prices (null slope) and constant demand (zero slope) are detected by comparing min and
    max, because floating-point error means the variance of a constant is rarely exactly zero.
    """
    sales = filter_to_calendar_range(
        filter_not_null(flights, *ROUTE_COLUMNS).filter("price > 0"),
        "departure_date",
        run_date,
    )
    mean_price = col("revenue") / col("tickets")
    elasticity = (
        when(F.min(mean_price) == F.max(mean_price), None)
        .when(F.min("tickets") == F.max("tickets"), 0.0)
        .otherwise(regr_slope(log("tickets"), log(mean_price)))
    )
    return (
        sales.groupBy(*ROUTE_COLUMNS, trunc("departure_date", "week"))
        .agg(*sales_aggregates())
        .groupBy(*ROUTE_COLUMNS)
        .agg(count("*").alias("weeks"), elasticity.alias("elasticity"))
        .filter(col("weeks") >= ELASTICITY_MIN_WEEKS)
    )
