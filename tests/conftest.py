"""Shared pytest fixtures: a single Spark session and the input table directories."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.awkward_tables import generate_edge_case_tables
from tests.support import session_settings, explain_write, write_tables
from tripmart.session import build_session
from tripmart.storage.warehouse import Warehouse

# The JVM's optimising JIT and concurrent GC aren't worth their overhead for thousands of tiny jobs.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={scratch_dir}",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def without_broadcasts(spark) -> Iterator[None]:
    """Disable automatic broadcast joins to exercise the code paths for large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def writes_sort(spark, monkeypatch) -> Iterator[dict[str, bool]]:
    """Record, per Parquet output path, whether tasks sort all their rows under Spark's defaults."""
    has_sort_by_path = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        has_sort_by_path[path] = bool(
            options.get("partitionBy")
        ) or "Sort [" in explain_write(writer, path)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    with session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "0"}):
        yield has_sort_by_path


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
