"""Value validation rules that catch problems the null and key tests miss."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from tripmart.functions.dates import date_literal, parse_date
from tripmart.functions.text import duration_minutes, normalize_text, minute_of_day
from tripmart.operators.frames import union_all
from tripmart.sources.schemas import TRAVEL_CLASSES

MAX_AGE_YEARS = 120
MAX_NIGHTS = 365


def check_rules(table: str, df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the checked and failing rows for each rule in a single pass.

    A rule skips rows for which its condition evaluates to null.
    """
    results = [
        struct(
            lit(table).alias("table_name"),
            lit(name).alias("rule"),
            count(name).alias("checked_rows"),
            count_if(~col(name)).alias("failures"),
        )
        for name in rules
    ]
    return (
        df.select(*[condition.alias(name) for name, condition in rules.items()])
        .agg(array(*results).alias("outcomes"))
        .select(inline("outcomes"))
        .withColumn("passed", col("failures") == 0)
    )


def build_source_rules(run_date: date) -> dict[str, dict[str, Column]]:
    """Build the validation rules for each source table. Rules apply only to non-null values."""

    def is_parseable(
        column: str, parser: Callable[[str], Column] = parse_date
    ) -> Column:
        return when(col(column).isNotNull(), parser(column).isNotNull())

    today = date_literal(run_date)
    min_birth_date = add_months(today, -12 * MAX_AGE_YEARS)
    nights = datediff(parse_date("check_out_date"), parse_date("check_in_date"))
    return {
        "airports": {
            "latitude_in_range": col("latitude").between(-90, 90),
            "longitude_in_range": col("longitude").between(-180, 180),
            "coordinates_differ": col("latitude") != col("longitude"),
        },
        "customers": {
            "birth_date_valid": is_parseable("customer_birth_date"),
            "age_plausible": parse_date("customer_birth_date").between(
                min_birth_date, today
            ),
        },
        "hotel": {"score_in_range": col("hotel_score").between(1, 10)},
        "flight_bookings": {
            "departure_date_valid": is_parseable("departure_date"),
            "departure_time_valid": is_parseable("departure_time", minute_of_day),
            "duration_readable": is_parseable("flight_duration", duration_minutes),
            "class_known": normalize_text("travel_class").isin(*TRAVEL_CLASSES),
            "airports_differ": col("airport_src") != col("airport_dst"),
            "price_positive": col("price") > 0,
        },
        "hotel_bookings": {
            "check_in_date_valid": is_parseable("check_in_date"),
            "check_out_date_valid": is_parseable("check_out_date"),
            "at_least_one_night": nights >= 1,
            "at_most_one_year": nights <= MAX_NIGHTS,
            "price_positive": col("price") > 0,
        },
    }


def check_source_values(tables: Mapping[str, DataFrame], run_date: date) -> DataFrame:
    """Apply the rules from ``build_source_rules``, scanning each table once."""
    rules = build_source_rules(run_date)
    return union_all(check_rules(name, tables[name], rules[name]) for name in rules)
