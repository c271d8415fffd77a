"""The six dimension tables. Each is fully rebuilt from staging on every run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    month,
    quarter,
    rpad,
    weekofyear,
    year,
)

from tripmart.clock import CALENDAR_START
from tripmart.functions.dates import date_literal, time_literal
from tripmart.functions.keys import surrogate_key
from tripmart.sources.schemas import SOURCE_SCHEMAS

DAY_NAME_WIDTH = len("Wednesday")


@dataclass(frozen=True)
class Dimension:
    """A dimension built by adding a surrogate key to each row of one source table."""

    name: str
    source: str
    id_column: str

    @property
    def surrogate_key(self) -> str:
        """Name of the surrogate key column that fact tables reference."""
        return f"sk_{self.id_column}"

    @property
    def natural_key(self) -> str:
        """Name of the natural key column, which holds the source ID."""
        return f"nk_{self.id_column}"

    @property
    def attributes(self) -> list[str]:
        """Names of the descriptive columns, which pass through unchanged."""
        return [
            name for name in SOURCE_SCHEMAS[self.source].names if name != self.id_column
        ]

    def build(self, source_df: DataFrame, built_at: datetime) -> DataFrame:
        """Build the dimension from source rows, timestamped with the run's wall-clock time."""
        return source_df.select(*self.columns(time_literal(built_at)))

    def columns(self, built_at: Column) -> list[Column | str]:
        """Return the select expressions that map a source row to a dimension row."""
        return [
            surrogate_key(self.id_column).alias(self.surrogate_key),
            col(self.id_column).alias(self.natural_key),
            *self.attributes,
            *_audit_columns(built_at),
        ]


CUSTOMERS = Dimension("dim_customers", "customers", "customer_id")
AIRLINES = Dimension("dim_airlines", "airlines", "airline_id")
AIRPORTS = Dimension("dim_airports", "airports", "airport_id")
AIRCRAFTS = Dimension("dim_aircrafts", "aircrafts", "aircraft_id")
HOTELS = Dimension("dim_hotels", "hotel", "hotel_id")

DIMENSIONS = (CUSTOMERS, AIRLINES, AIRPORTS, AIRCRAFTS, HOTELS)


def build_date_range(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Return one ``date_id`` row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets_df = spark.range(max((end_date - start_date).days + 1, 0), numPartitions=1)
    return offsets_df.select(
        date_add(date_literal(start_date), col("id").cast("int")).alias("date_id")
    )


def build_calendar(
    spark: SparkSession, run_date: date, built_at: datetime
) -> DataFrame:
    """Build the date dimension through the run date, with ISO ``week`` and calendar ``year``."""
    return build_date_range(spark, CALENDAR_START, run_date).select(
        "date_id",
        year("date_id").alias("year"),
        quarter("date_id").alias("quarter"),
        month("date_id").alias("month"),
        dayofmonth("date_id").alias("day"),
        weekofyear("date_id").alias("week"),
        rpad(date_format("date_id", "EEEE"), DAY_NAME_WIDTH, " ").alias("day_of_week"),
        *_audit_columns(time_literal(built_at)),
    )


def _audit_columns(built_at: Column) -> list[Column]:
    return [built_at.alias(name) for name in ("created_at", "updated_at")]
