"""Sum and mean aggregations.

Prices are integers, so means are kept as an integer sum and a count until the final step. These
partial aggregates can be merged in any order and across batches without rounding error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide


def zero_if_null(column: str | Column) -> Column:
    """Replace null with 0."""
    return coalesce(column, lit(0))


def total(column: str | Column) -> Column:
    """Sum a group's non-null values, returning 0 if there are none."""
    return zero_if_null(F.sum(column))


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, preserving its name. Used to merge partial aggregates."""
    return [F.sum(column).alias(column) for column in columns]


def price_aggregates() -> list[Column]:
    """Return the ``price_sum`` and ``price_count`` aggregates used to compute mean prices."""
    return [total("price").alias("price_sum"), count("price").alias("price_count")]


def rounded_mean(value_sum: Column, value_count: Column) -> Column:
    """Return the exact mean rounded to two decimals (ties away from zero), or 0 if empty."""
    mean = try_divide(
        value_sum.cast("decimal(19,0)"), value_count.cast("decimal(19,0)")
    )
    return zero_if_null(F.round(mean, 2).cast("double"))
