"""Utilities for building and combining DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, from_json, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Embed rows such as config or job metrics as a literal in the plan, avoiding Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    rows_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    parsed = from_json(lit(rows_json), ArrayType(schema), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(parsed))


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their values.

    Predicate pushdown through a projection inlines the projected expressions into the filter,
    once per reference. The optimizer can't push such a filter below a generator.
    """
    values = struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", inline(array(values)))


def distinct_dates(df: DataFrame, date_col: str) -> list[date]:
    """Collect the distinct dates for a job to process, in ascending order."""
    return sorted(day for (day,) in df.select(date_col).distinct().collect())


def latest_date(df: DataFrame, date_col: str) -> date | None:
    """Return the maximum date in a column, or None if the DataFrame is empty."""
    return df.agg(F.max(date_col)).first()[0]
