"""Inferred members: placeholder rows for late-arriving dimension records."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripmart.operators.frames import empty_frame, union_all
from tripmart.plans.bookings import filter_not_null
from tripmart.plans.dimensions import Dimension
from tripmart.plans.facts import BOOKING_FOREIGN_KEYS
from tripmart.sources.schemas import SOURCE_SCHEMAS

# Fills a placeholder's name columns, to distinguish it from real rows and pass not-null tests.
PLACEHOLDER_NAME = "(not yet known)"


def build_inferred_members(
    dimension: Dimension,
    dimension_df: DataFrame,
    staging: Mapping[str, DataFrame],
    built_at: datetime,
) -> DataFrame:
    """Build a placeholder for each ID in the staged bookings that is missing from ``dimension_df``.

    Facts can then join to the dimension immediately, and keep their keys when the real row arrives.
    """
    fact_ids = union_all(
        filter_not_null(staging[table_name], column).select(
            col(column).alias(dimension.id_column)
        )
        for table_name, foreign_keys in BOOKING_FOREIGN_KEYS.items()
        for column, referenced_dimension in foreign_keys.items()
        if referenced_dimension == dimension
    )
    dimension_ids = dimension_df.select(
        col(dimension.natural_key).alias(dimension.id_column)
    )
    unmatched_ids = fact_ids.distinct().join(
        dimension_ids, dimension.id_column, "left_anti"
    )
    placeholders_df = union_all(
        [
            empty_frame(dimension_df.sparkSession, SOURCE_SCHEMAS[dimension.source]),
            unmatched_ids,
        ]
    )
    name_columns = [
        column for column in dimension.attributes if column.endswith("_name")
    ]
    return dimension.build(
        placeholders_df.fillna(PLACEHOLDER_NAME, name_columns), built_at
    )
