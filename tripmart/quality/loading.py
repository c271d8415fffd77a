"""Checks for data loss and type drift in CSV loads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    lag,
    lit,
    posexplode,
    when,
)

from tripmart.functions.measures import sum_columns, total
from tripmart.operators.cells import VALUE_COLUMNS, ColumnIndex
from tripmart.operators.frames import union_all
from tripmart.sources.csv_records import (
    LANDED_FILES,
    by_file,
    shape_status,
    split_records,
)
from tripmart.sources.csv_values import infer_types
from tripmart.sources.schemas import SOURCE_SCHEMAS


def reconcile(
    source: Mapping[str, DataFrame], staged: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare source and staging per column: row counts, null counts and values lost in staging.

    For example, a real value that matches a null marker, such as the code NA, is lost on load.
    """
    column_index = ColumnIndex.of(source)
    is_null = col("number").isNull() & col("text").isNull()
    all_cells = union_all(
        column_index.cells(tables).withColumn("is_staged", lit(is_staged))
        for tables, is_staged in ((source, False), (staged, True))
    )
    metrics = (
        all_cells.groupBy("column_id", *VALUE_COLUMNS)
        .agg(
            count_if(~col("is_staged")).alias("source_rows"),
            count_if("is_staged").alias("staged_rows"),
        )
        .groupBy("column_id")
        .agg(
            *sum_columns("source_rows", "staged_rows"),
            total(when(is_null, col("source_rows"))).alias("source_nulls"),
            total(when(is_null, col("staged_rows"))).alias("staged_nulls"),
            count_if(~is_null & (col("staged_rows") == 0)).alias("lost_values"),
        )
    )
    return column_index.label(metrics).fillna(0)


def type_drift(records: DataFrame) -> DataFrame:
    """Infer each landed column's type and flag changes between run dates.

    Staging has a fixed schema, but drift signals an upstream problem and would break any consumer
    that infers types from the same files.
    """
    column_names = by_file(lambda table: lit(SOURCE_SCHEMAS[table].names))
    all_fields = (
        split_records(records.filter(col("file_name").isin(*LANDED_FILES)))
        .filter(by_file(shape_status).isNull())
        .select("run_date", "file_name", posexplode("fields").alias("position", "text"))
    )
    column_window = Window.partitionBy("file_name", "column_name").orderBy("run_date")
    drifted = coalesce(col("previous_type") != col("inferred_type"), lit(False))
    return (
        infer_types(all_fields, ["run_date", "file_name", "position"])
        .withColumn("column_name", get(column_names, "position"))
        .select("run_date", "file_name", "column_name", "inferred_type")
        .withColumn("previous_type", lag("inferred_type").over(column_window))
        .withColumn("drifted", drifted)
    )
