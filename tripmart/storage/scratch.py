"""Scratch storage in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from tripmart.storage.files import SharedPath


def scratch_folder(spark: SparkSession, purpose: str) -> SharedPath:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return SharedPath(spark, _checkpoint_root(spark)).make_temporary_folder(
        f"tripmart-{purpose}"
    )


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back to avoid recomputation.

    The result survives executor loss, has a truncated lineage and gives the planner its true size.
    """
    spark = df.sparkSession
    path = str(scratch_folder(spark, "step") / "rows")
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def materialize_by(df: DataFrame, partition_column: str) -> DataFrame:
    """Like ``materialize``, but partition by a column so that filters on it can prune files."""
    spark = df.sparkSession
    path = str(scratch_folder(spark, "step") / "rows")
    df.write.parquet(path, partitionBy=partition_column)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows, or those matching ``condition``, in the same pass."""
    observation = Observation()
    count_expr = count("*") if condition is None else count_if(condition)
    return (
        materialize(df.observe(observation, count_expr.alias("rows"))),
        observation.get["rows"],
    )


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripmart-"))
    return sc.getCheckpointDir()
