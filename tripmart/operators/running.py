"""Running totals over arbitrarily large groups.

A plain window sorts each group in a single task. Here each group is split into ordered slices,
each of which is its own window partition. Two summary rows give a slice the totals of the
preceding and following slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from tripmart.functions.measures import sum_columns
from tripmart.operators.frames import union_all
from tripmart.storage.scratch import materialize

BEFORE, WITHIN, AFTER = 0, 1, 2

# A slice has at most 2 ** SLICE_BITS rows.
SLICE_BITS = 16


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    measures: Sequence[str],
    slice_by: Column | None = None,
) -> DataFrame:
    """Add ``running_<m>`` and ``group_<m>`` for each measure, and ``previous_<first order column>``.

    These are the cumulative sum including the current row, the group total, and the previous row's
    value of the first order column. ``order_cols`` must uniquely identify rows within a group.
    If ``group_cols`` is empty, all rows form one group.

    ``slice_by`` must be non-decreasing in the sort order and produce slices of bounded size. If it
    is omitted, the rows are sorted globally and sliced by position; those slices are materialized
    so that they stay stable across task retries.
    """
    if slice_by is None:
        slice_id = shiftright(monotonically_increasing_id(), SLICE_BITS)
        sliced = materialize(
            df.orderBy(*group_cols, *order_cols).withColumn("_slice", slice_id)
        )
    else:
        sliced = df.withColumn("_slice", slice_by)

    detail_rows = sliced.withColumn("_place", lit(WITHIN))
    slice_window = Window.partitionBy(*group_cols, "_slice").orderBy(
        "_place", *order_cols
    )
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        union_all(
            [
                detail_rows,
                _summarize_slices(sliced, group_cols, order_cols[0], measures),
            ]
        )
        .select(
            "*",
            *[
                F.sum(name).over(running_window).alias(f"running_{name}")
                for name in measures
            ],
            *[
                F.sum(name).over(full_window).alias(f"group_{name}")
                for name in measures
            ],
            lag(order_cols[0]).over(slice_window).alias(f"previous_{order_cols[0]}"),
        )
        .filter(col("_place") == WITHIN)
        .drop("_slice", "_place")
    )


def _summarize_slices(
    sliced: DataFrame,
    group_cols: Sequence[str],
    first_order_col: str,
    measures: Sequence[str],
) -> DataFrame:
    """Build each slice's summary rows for the preceding and following slices in its group, if any."""
    slice_totals = sliced.groupBy(*group_cols, "_slice").agg(
        F.max(first_order_col).alias(first_order_col), *sum_columns(*measures)
    )

    def build_summary(position: int, sort_order: Column) -> Column:
        window = (
            Window.partitionBy(*group_cols)
            .orderBy(sort_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return struct(
            lit(position).alias("_place"),
            count("*").over(window).alias("_slices"),
            F.max(first_order_col).over(window).alias(first_order_col),
            *[F.sum(name).over(window).alias(name) for name in measures],
        )

    # Spark recomputes an unbounded-following frame for every row, so use a descending sort instead.
    summaries = array(
        build_summary(BEFORE, asc("_slice")), build_summary(AFTER, desc("_slice"))
    )
    return (
        slice_totals.select(*group_cols, "_slice", summaries.alias("_sides"))
        .select(*group_cols, "_slice", inline("_sides"))
        .filter(col("_slices") > 0)
        .drop("_slices")
    )
