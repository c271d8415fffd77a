"""Readers for input tables stored at ``<folder>/<table>.parquet``, as a file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.schemas import SCHEMAS, SOURCE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named input tables, returning them in the given order."""
    return [read_table(spark, folder, name) for name in names]


def read_source(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the booking system's seven source tables, keyed by name."""
    return {name: read_table(spark, folder, name) for name in SOURCE_SCHEMAS}
