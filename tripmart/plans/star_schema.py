"""Build the full star schema and write it to the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tripmart.clock import build_time
from tripmart.functions.dates import date_literal
from tripmart.operators.frames import union_all
from tripmart.plans.dimensions import DIMENSIONS, build_calendar
from tripmart.plans.facts import (
    FLIGHT_FOREIGN_KEYS,
    HOTEL_FOREIGN_KEYS,
    build_daily_fact,
    build_flight_fact,
    build_hotel_fact,
)
from tripmart.plans.placeholders import build_inferred_members
from tripmart.session import run_concurrently
from tripmart.storage.dated import resolve_table_for_run
from tripmart.storage.tables import PartitionSpec
from tripmart.storage.warehouse import Warehouse

CALENDAR = "dim_date"
FLIGHT_FACT = "fact_flight_bookings"
HOTEL_FACT = "fact_hotel_bookings"
DAILY_FACT = "fact_daily_bookings"

MODELS = (
    *(dim.name for dim in DIMENSIONS),
    CALENDAR,
    FLIGHT_FACT,
    HOTEL_FACT,
    DAILY_FACT,
)

# Booking facts are partitioned on these dates: one partition per recent year, one for other rows.
FACT_DATE_COLUMNS = {FLIGHT_FACT: "departure_date", HOTEL_FACT: "check_in_date"}
RECENT_YEARS = 4
OTHER_YEARS_PARTITION = "other"

# Foreign key columns, which are null when a fact row has no match in the dimension.
FOREIGN_KEY_COLUMNS = {
    FLIGHT_FACT: [f"sk_{column}" for column in FLIGHT_FOREIGN_KEYS],
    HOTEL_FACT: [f"sk_{column}" for column in HOTEL_FOREIGN_KEYS],
    DAILY_FACT: ["fact_date"],
}


def build_dimensions(
    staging: Mapping[str, DataFrame], built_at: datetime
) -> dict[str, DataFrame]:
    """Build the dimensions whose source tables are in ``staging``, keyed by dimension name."""
    return {
        dimension.name: dimension.build(staging[dimension.source], built_at)
        for dimension in DIMENSIONS
        if dimension.source in staging
    }


def rebuild_models(
    warehouse: Warehouse,
    staging: Mapping[str, DataFrame],
    run_date: date,
    built_at: datetime | None = None,
    infer_members: bool = False,
) -> dict[str, DataFrame]:
    """Fully refresh all nine models and return the stored tables.

    Dimensions are built first, then the booking facts, then the daily fact. Each step reads the
    previous step's stored output. If a model fails to build, its previous version stays readable.
    With ``infer_members``, the dimensions get a placeholder for each ID found only in bookings.
    """
    built_at = built_at or build_time(run_date)
    dimensions = build_dimensions(staging, built_at)
    for dimension in DIMENSIONS if infer_members else ():
        dimension_df = dimensions[dimension.name]
        dimensions[dimension.name] = dimension_df.union(
            build_inferred_members(dimension, dimension_df, staging, built_at)
        )
    calendar = {CALENDAR: build_calendar(warehouse.spark, run_date, built_at)}
    dimensions = write_models(warehouse, dimensions | calendar, run_date)
    facts = {
        FLIGHT_FACT: build_flight_fact(staging["flight_bookings"], dimensions),
        HOTEL_FACT: build_hotel_fact(staging["hotel_bookings"], dimensions),
    }
    facts = write_models(warehouse, facts, run_date)
    daily_df = build_daily_fact(facts[FLIGHT_FACT], facts[HOTEL_FACT], run_date)
    return (
        dimensions | facts | write_models(warehouse, {DAILY_FACT: daily_df}, run_date)
    )


def write_models(
    warehouse: Warehouse, models: Mapping[str, DataFrame], run_date: date
) -> dict[str, DataFrame]:
    """Write independent models for a run date concurrently and return the stored tables.

    Each overwrites the current model, unless the current one has a later run date.
    """

    def write_model(name: str) -> DataFrame:
        table = resolve_table_for_run(warehouse.model(name), run_date)
        metadata = {"run_date": str(run_date)}
        if date_column := FACT_DATE_COLUMNS.get(name):
            return table.replace(
                models[name],
                _year_partition_spec(date_column, run_date),
                managed_columns=[date_column],
                **metadata,
            )
        return table.replace(models[name], **metadata)

    return run_concurrently(warehouse.spark, write_model, models)


def read_period(
    warehouse: Warehouse, fact_name: str, start_date: date, end_date: date
) -> DataFrame:
    """Read a date range from a booking fact, pruning year partitions before listing files."""
    table = warehouse.model(fact_name)
    version = table.version()
    year_partitions = {str(year) for year in range(start_date.year, end_date.year + 1)}
    other_partitions = {
        partition for partition in version.parts if not partition.isdecimal()
    }
    if year_partitions <= version.parts.keys():
        other_partitions.discard(OTHER_YEARS_PARTITION)
    df = table.read(version.only(year_partitions | other_partitions))
    return df.filter(
        col(FACT_DATE_COLUMNS[fact_name]).between(
            date_literal(start_date), date_literal(end_date)
        )
    )


def _year_partition_spec(date_column: str, run_date: date) -> PartitionSpec:
    recent_years = range(run_date.year - RECENT_YEARS + 1, run_date.year + 1)
    return PartitionSpec(
        F.year(date_column),
        {str(year): year for year in recent_years},
        OTHER_YEARS_PARTITION,
    )


def summarize_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return each model's row count and the number of fact rows with any null dimension key."""

    def summarize_model(name: str, df: DataFrame) -> DataFrame:
        null_checks = [
            col(column).isNull() for column in FOREIGN_KEY_COLUMNS.get(name, [])
        ]
        return df.agg(
            lit(name).alias("model"),
            count("*").alias("row_count"),
            count_if(reduce(or_, null_checks, lit(False))).alias("unlinked_rows"),
        )

    return union_all(summarize_model(name, df) for name, df in models.items())
