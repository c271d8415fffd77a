"""Exact ranks and percentiles from histograms.

Rows are first counted by value, which reduces each group to its distinct values before the
shuffle. Spark's built-in exact percentile would collect each group's values in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, shiftright, when

from tripmart.operators.running import SLICE_BITS, with_running_totals


def histogram(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and value, with its row count as ``weight``."""
    return df.groupBy(*group_cols, value_col).agg(count("*").alias("weight"))


def with_cumulative_weights(
    weights: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative weight ``below`` and ``above`` each value to a histogram of integers.

    ``group_weight`` is the total weight of the group.
    """
    cumulative = with_running_totals(
        weights, group_cols, [value_col], ["weight"], shiftright(value_col, SLICE_BITS)
    )
    return cumulative.select(
        *weights.columns,
        "group_weight",
        (col("running_weight") - col("weight")).alias("below"),
        (col("group_weight") - col("running_weight")).alias("above"),
    )


def exact_percentiles(
    weights: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute the ``weight``, ``minimum``, ``maximum`` and named percentiles of each group's histogram.

    For n values in ascending order, a percentile is at the zero-based position
    quantile * (n - 1), with linear interpolation between adjacent values.
    """

    def compute_position(quantile: float, total_weight: Column) -> Column:
        return lit(quantile).cast("decimal(10,9)") * (total_weight - 1)

    def compute_percentile(quantile: float) -> Column:
        position = compute_position(quantile, col("group_weight"))
        lower = F.max(when(col("below") <= floor(position), col(value_col))).cast(
            "double"
        )
        upper = F.max(when(col("below") <= ceil(position), col(value_col))).cast(
            "double"
        )
        return lower + (upper - lower) * (
            compute_position(quantile, F.sum("weight")) % 1
        )

    return (
        with_cumulative_weights(weights, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(
            F.sum("weight").alias("weight"),
            F.min(value_col).alias("minimum"),
            F.max(value_col).alias("maximum"),
            *[
                compute_percentile(quantile).alias(name)
                for name, quantile in quantiles.items()
            ],
        )
    )
