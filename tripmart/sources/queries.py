"""CSV read and write queries that run on a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tripmart.sources.parquet import read_table
from tripmart.sources.schemas import SOURCE_SCHEMAS
from tripmart.storage.screening import ScreenedRows
from tripmart.storage.warehouse import Warehouse
