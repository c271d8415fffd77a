"""Helpers for running NumPy and Arrow code inside Spark tasks."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from tripmart.llm.arrays import binary_array, binary_values
from tripmart.llm.texts import slices
from tripmart.storage.scratch import scratch_folder

Batches = Iterator[pa.RecordBatch]

# Partial sums are shuffled in chunks of this many elements.
SUM_CHUNK_SIZE = 1 << 12

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they don't need it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = (
            scratch_folder(spark, "code") / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        )
        path.create_bytes(buffer.getvalue())
        sc.addPyFile(str(path))
        _shipped_app_ids.add(sc.applicationId)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, drop null ids and ship the package to executors."""
    ship_package(documents.sparkSession)
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return documents.select(doc_id, sanitized_text()).filter(col("doc_id").isNotNull())


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to sanitized ``text`` as an Arrow UDF, in small slices of whole texts."""
    ship_package(spark)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[rows]) for rows in slices(texts)])

    # Mark as nondeterministic so the optimizer doesn't duplicate the expensive call at every use.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()(
        sanitized_text()
    )


def sum_partition_arrays(
    df: DataFrame, partial_sum: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Sum the ``size``-element arrays that ``partial_sum`` computes for each partition.

    Executors aggregate them chunk by chunk, so only the final sum is collected to the driver.
    """
    n_chunks = -(-size // SUM_CHUNK_SIZE)

    def chunk_partial_sum(batches: Batches) -> Batches:
        values = np.zeros(n_chunks * SUM_CHUNK_SIZE)
        values[:size] = partial_sum(batches).ravel()
        chunks = binary_array(values, np.arange(n_chunks + 1) * SUM_CHUNK_SIZE)
        yield pa.record_batch({"strip": np.arange(n_chunks), "values": chunks})

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SUM_CHUNK_SIZE)
        for batch in batches:
            total += (
                binary_values(batch["values"], np.float64)[0]
                .reshape(-1, SUM_CHUNK_SIZE)
                .sum(axis=0)
            )
            chunk_id = batch["strip"][:1]
        yield pa.record_batch({"strip": chunk_id, "values": [total.tobytes()]})

    ship_package(df.sparkSession)
    schema = "strip long, values binary"
    totals = (
        df.mapInArrow(chunk_partial_sum, schema)
        .groupBy("strip")
        .applyInArrow(sum_chunks, schema)
        .toArrow()
    )
    result = np.zeros((n_chunks, SUM_CHUNK_SIZE))
    values, _ = binary_values(totals["values"], np.float64)
    result[totals["strip"].to_numpy()] = values.reshape(-1, SUM_CHUNK_SIZE)
    return result.ravel()[:size]
