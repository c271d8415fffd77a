"""Helpers shared by the tests."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.sources.schemas import SCHEMAS

Rows = Iterable[Mapping[str, Any]]


def get_sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def started_together(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Run ``check`` concurrently for every selected test that uses the requesting fixture.

    Queries on small tables are dominated by single-threaded planning, so running them concurrently
    is several times faster. Each call receives its test's parameters. Yields futures by test ID.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(os.cpu_count())
    try:
        yield {
            test.nodeid: pool.submit(check, **test.callspec.params) for test in tests
        }
    finally:
        pool.shutdown(cancel_futures=True)


def explain_write(writer: DataFrameWriter, path: str) -> str:
    """Return the optimized plan for a Parquet write without executing it."""
    jvm = writer._spark._jvm
    session = writer._df._jdf.sparkSession()
    command = writer._jwrite.format("parquet").saveCommand(jvm.scala.Some(path))
    plan_only = jvm.org.apache.spark.sql.execution.CommandExecutionMode.SKIP()
    return (
        session.sessionState()
        .executePlan(command, plan_only)
        .optimizedPlan()
        .toString()
    )


def create_arrow_table(name: str, rows: Rows) -> pa.Table:
    """Create an Arrow table with the named input table's schema. Omitted columns are null."""
    rows = list(rows)
    assert all(set(row) <= set(SCHEMAS[name].names) for row in rows)
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    """Create a DataFrame with the named input table's schema."""
    return spark.createDataFrame(create_arrow_table(name, rows), SCHEMAS[name])


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted deterministically with nulls last."""
    arrow_table = data.toArrow() if isinstance(data, DataFrame) else data
    return sorted(
        zip(*[column.to_pylist() for column in arrow_table.columns]), key=_sort_key
    )


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Assert that column names, types and rows match DuckDB's, within floating-point tolerance."""
    expected = run_sql(sql, folder)
    actual = result.toArrow()
    assert _column_types(actual) == _column_types(
        expected
    ), f"{actual.schema} {expected.schema}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected), strict=True
    ):
        rows_match = actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row}, expected {expected_row}"


def _column_types(arrow_table: pa.Table) -> list[tuple]:
    return [
        (
            column.name,
            [column.type.value_type] if pa.types.is_list(column.type) else column.type,
        )
        for column in arrow_table.schema
    ]


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: tuple) -> list[tuple]:
    """Build a sort key with doubles last, so rounding error can't reorder uniquely keyed rows."""
    exact = [
        (value is None, 0 if isinstance(value, float | None) else value)
        for value in row
    ]
    doubles = [value for value in row if isinstance(value, float)]
    return exact + [(1, 0) if math.isnan(value) else (0, value) for value in doubles]
