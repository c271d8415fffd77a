"""Checks for source key constraints, which are not enforced once tables are exported to files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count_if, lit, when

from tripmart.functions.measures import total
from tripmart.operators.frames import literal_frame, union_all
from tripmart.quality.checks import count_key_violations
from tripmart.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS


def check_primary_key(
    table: str, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return one row of null and duplicate key counts. Identical rows count as duplicates."""
    has_null = reduce(or_, [col(column).isNull() for column in key_columns])
    is_duplicate = ~has_null & (col("count") > 1)
    metrics = (
        df.groupBy(*key_columns)
        .count()
        .agg(
            lit(table).alias("table_name"),
            total("count").alias("row_count"),
            total(when(has_null, col("count"))).alias("null_key_rows"),
            count_if(is_duplicate).alias("repeated_keys"),
            total(when(is_duplicate, col("count"))).alias("repeated_key_rows"),
        )
    )
    return metrics.withColumn(
        "passed", col("null_key_rows") + col("repeated_keys") == 0
    )


def check_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check the primary key of each source table."""
    return union_all(
        check_primary_key(name, tables[name], key) for name, key in PRIMARY_KEYS.items()
    )


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check every foreign key of the booking tables.

    An unknown ID becomes a null key in the fact table and passes the model tests, so it is
    reported here.
    """
    relationships = [
        (child, column, parent)
        for child, columns in FOREIGN_KEYS.items()
        for column, parent in columns.items()
    ]
    parent_keys = {
        (child, column): (parent, PRIMARY_KEYS[parent][0])
        for child, column, parent in relationships
    }
    violations = count_key_violations(tables, parent_keys).withColumnsRenamed(
        {"table_name": "child_table", "column_name": "child_column"}
    )
    relationships_df = literal_frame(
        violations.sparkSession,
        relationships,
        "child_table string, child_column string, parent_table string",
    )
    return violations.join(
        broadcast(relationships_df), ["child_table", "child_column"]
    ).select(
        *relationships_df.columns,
        "null_rows",
        "orphan_rows",
        "orphan_values",
        (col("orphan_rows") == 0).alias("passed"),
    )
