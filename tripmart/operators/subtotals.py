"""Subtotals with an exact distinct count."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, count_if, inline, lag, lit, struct, when

from tripmart.functions.measures import sum_columns


def compute_subtotals(
    df: DataFrame,
    grouping_sets: Mapping[str | int, Sequence[str]],
    distinct_col: str,
    measures: Sequence[Column],
) -> DataFrame:
    """Aggregate over several grouping sets, each identified by its name in the ``level`` column.

    ``measures`` are aliased, additive aggregates. ``distinct_count`` counts the distinct non-null
    values of ``distinct_col``. Columns that a level rolls up are null.

    A distinct count in ``cube`` or ``rollup`` shuffles every value once per level. Instead, this
    sorts each value's finest-grained groups and flags the first within each coarser group.
    The flags are additive like any other measure. A hot value has at most one row per group.
    """
    group_cols = list(
        dict.fromkeys(
            name for grouping_set in grouping_sets.values() for name in grouping_set
        )
    )
    sort_orders = _find_shared_sort_orders(grouping_sets.values())

    def is_first_occurrence(grouping_set: Sequence[str]) -> Column:
        order = next(
            order
            for order in sort_orders
            if set(order[: len(grouping_set)]) == set(grouping_set)
        )
        window = Window.partitionBy(distinct_col).orderBy(*order, distinct_col)
        matches_previous = lag(distinct_col).over(window).isNotNull()
        for name in grouping_set:
            matches_previous &= lag(name).over(window).eqNullSafe(col(name))
        return col(distinct_col).isNotNull() & ~matches_previous

    def build_level_struct(level: str | int) -> Column:
        group_values = [
            when(lit(name in grouping_sets[level]), col(name)).alias(name)
            for name in group_cols
        ]
        distinct_count = col(f"first_in_{level}").alias("distinct_count")
        return struct(lit(level).alias("level"), *group_values, distinct_count)

    pre_aggregated = df.groupBy(distinct_col, *group_cols).agg(*measures)
    measure_cols = pre_aggregated.drop(distinct_col, *group_cols).columns
    flags = {
        f"first_in_{level}": is_first_occurrence(grouping_set)
        for level, grouping_set in grouping_sets.items()
    }
    return (
        pre_aggregated.withColumns(flags)
        .groupBy(*group_cols)
        .agg(
            *sum_columns(*measure_cols), *[count_if(flag).alias(flag) for flag in flags]
        )
        .select(*measure_cols, inline(array(*map(build_level_struct, grouping_sets))))
        .groupBy("level", *group_cols)
        .agg(*sum_columns(*measure_cols, "distinct_count"))
    )


def _find_shared_sort_orders(grouping_sets: Iterable[Sequence[str]]) -> list[list[str]]:
    """Find a small set of sort orders such that each grouping set is a prefix of one of them."""
    sort_orders: list[list[str]] = []
    for grouping_set in sorted(grouping_sets, key=len):
        order = next(
            (order for order in sort_orders if set(order) <= set(grouping_set)), None
        )
        if order is None:
            sort_orders.append(list(grouping_set))
        else:
            order.extend([name for name in grouping_set if name not in order])
    return sort_orders
