"""Parameterized SQL queries."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

DEFAULT_ROW_LIMIT = 10_000


def run_query(
    spark: SparkSession,
    query: str,
    parameters: Mapping[str, Any] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run a query with ``:name`` parameter markers and return the result as a DataFrame.

    Parameters are bound after parsing, which prevents SQL injection through their values.
    ``tables`` are exposed by name as CTEs scoped to this query.
    """
    query_args = dict(parameters or {})
    if not tables:
        return spark.sql(query, args=query_args)
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_query = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} (\n{escaped_query}\n)", args=query_args, **tables)


def fetch_dicts(
    df: DataFrame, row_limit: int = DEFAULT_ROW_LIMIT
) -> list[dict[str, Any]]:
    """Collect rows as dictionaries, raising rather than truncating above ``row_limit``."""
    rows = df.take(row_limit + 1)
    if len(rows) > row_limit:
        raise ValueError(
            f"the result has more than {row_limit} rows; keep it as a DataFrame"
        )
    return [row.asDict(recursive=True) for row in rows]
