"""Declarative column-level data tests, evaluated together in a single query plan."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, broadcast, col, count_if, get, lit, when

from tripmart.functions.measures import total
from tripmart.operators.cells import VALUE_COLUMNS, ColumnIndex
from tripmart.operators.frames import literal_frame

NOT_NULL = "not_null"
UNIQUE = "unique"
PRIMARY_KEY = "primary_key"
FOREIGN_KEY = "foreign_key"

TableColumn = tuple[str, str]


@dataclass(frozen=True)
class DataTest:
    """A test on a single column. Foreign key tests specify a ``parent`` table and column."""

    model: str
    column: str
    test: str
    parent: TableColumn | None = None

    def __post_init__(self) -> None:
        if self.test not in (NOT_NULL, UNIQUE, PRIMARY_KEY, FOREIGN_KEY):
            raise ValueError(f"unknown test {self.test}")
        if (self.test == FOREIGN_KEY) != (self.parent is not None):
            raise ValueError(
                "a foreign key needs a parent, and no other test takes one"
            )


def count_key_violations(
    tables: Mapping[str, DataFrame],
    parents: Mapping[TableColumn, TableColumn | None],
    null_check_only: Collection[TableColumn] = (),
) -> DataFrame:
    """Count nulls, duplicates and orphans in each column listed in ``parents``.

    ``repeated_values`` counts non-null values that appear in multiple rows. ``orphan_rows`` and
    ``orphan_values`` count non-null values missing from the parent column, if there is one.
    Non-null values are ignored for columns in ``null_check_only``.

    Each table is scanned once and pre-aggregated by value before the shuffle, reducing a hot key
    to one row. Values are then matched to the parent in a window with at most one row per column.
    """
    parent_columns = [parent for parent in parents.values() if parent]
    if any(parents.get(parent) for parent in parent_columns):
        raise ValueError("a parent column can't have a parent of its own")
    column_index = ColumnIndex([*parents, *parent_columns])
    parent_ids = [
        column_index.ids[parents.get(column) or column] for column in column_index.ids
    ]

    is_null = col("number").isNull() & col("text").isNull()
    value_window = Window.partitionBy("parent_id", *VALUE_COLUMNS)
    in_parent = bool_or(col("column_id") == col("parent_id")).over(value_window)
    violations_df = (
        column_index.cells(tables)
        .filter(
            is_null
            | ~col("column_id").isin(
                [column_index.ids[column] for column in null_check_only]
            )
        )
        .groupBy("column_id", *VALUE_COLUMNS)
        .count()
        .withColumn("parent_id", get(lit(parent_ids), "column_id"))
        .withColumn("is_orphan", ~is_null & ~in_parent)
        .groupBy("column_id")
        .agg(
            total(when(is_null, col("count"))).alias("null_rows"),
            count_if(~is_null & (col("count") > 1)).alias("repeated_values"),
            total(when(col("is_orphan"), col("count"))).alias("orphan_rows"),
            count_if("is_orphan").alias("orphan_values"),
        )
    )
    return column_index.label(violations_df).fillna(0)


def run_tests(models: Mapping[str, DataFrame], tests: Sequence[DataTest]) -> DataFrame:
    """Return one row per test with its ``failures`` count. A failing test doesn't stop the others.

    Failures are null rows for ``not_null``, duplicate values for ``unique``, both for
    ``primary_key``, and rows whose non-null value is missing from the parent for ``foreign_key``.
    """
    parents: dict[TableColumn, TableColumn | None] = {}
    for test in tests:
        existing_parent = parents.get((test.model, test.column))
        if existing_parent and test.parent and existing_parent != test.parent:
            raise ValueError(f"{test.model}.{test.column} refers to two parents")
        parents[test.model, test.column] = existing_parent or test.parent

    value_check_columns = {
        (test.model, test.column) for test in tests if test.test != NOT_NULL
    }
    null_check_only = sorted(
        parents.keys() - value_check_columns - set(parents.values())
    )
    violations_df = count_key_violations(
        models, parents, null_check_only
    ).withColumnRenamed("table_name", "model")
    tests_df = literal_frame(
        violations_df.sparkSession,
        [(test.model, test.column, test.test) for test in tests],
        "model string, column_name string, test string",
    )
    failures = (
        when(col("test") == NOT_NULL, col("null_rows"))
        .when(col("test") == UNIQUE, col("repeated_values"))
        .when(col("test") == PRIMARY_KEY, col("null_rows") + col("repeated_values"))
        .otherwise(col("orphan_rows"))
    )
    return violations_df.join(broadcast(tests_df), ["model", "column_name"]).select(
        *tests_df.columns, failures.alias("failures"), (failures == 0).alias("passed")
    )
