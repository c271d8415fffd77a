"""Helpers for reading file streams and writing micro-batches to stored tables exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tripmart.sources.schemas import SCHEMAS
from tripmart.storage.ranges import whole_part
from tripmart.storage.tables import StoredTable, Version
from tripmart.storage.warehouse import Warehouse

# Cap the batch size when processing a backlog to limit reprocessing after a restart.
MAX_BATCH_BYTES = 256 * 2**30
GATHERED_BATCHES = 100

_BATCH_PREFIX = "batch-"

ApplyBatch = Callable[[DataFrame, int], None]


def read_inbox(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Read Parquet files under ``<inbox>/<table>`` recursively as a stream."""
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": MAX_BATCH_BYTES}
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(**options)
        .parquet(f"{inbox}/{table}")
    )


def build_exactly_once_writer(
    warehouse: Warehouse, name: str, stream: DataFrame, apply_batch: ApplyBatch
) -> DataStreamWriter:
    """Build a writer that applies each micro-batch to a live table exactly once.

    ``apply_batch`` must finish by committing to that table with the metadata ``batch=<batch_id>``.
    Spark may replay the latest batch after a restart; the metadata marks it as already committed.
    """
    table = warehouse.live(name)

    def apply_once(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = table.version().note.get("batch", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{name} holds batch {last_batch_id}, but its stream is at {batch_id}"
            )
        if batch_id == last_batch_id:
            # Force evaluation: stateful operators only save their state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            apply_batch(batch_df, batch_id)

    writer = stream.writeStream.option(
        "checkpointLocation", str(warehouse.progress(name))
    )
    return writer.foreachBatch(apply_once)


def batch_partition_name(batch_id: int) -> str:
    """Return a deterministic partition name for a batch, so a retry overwrites its rows."""
    return f"{_BATCH_PREFIX}{batch_id}"


def append_batch(
    table: StoredTable, rows: DataFrame, batch_id: int, range_column: str | None = None
) -> DataFrame:
    """Append a batch, record its ID in the commit metadata and return the written rows."""
    compact_batches(table, batch_id, range_column)
    return table.append(
        rows, batch_partition_name(batch_id), range_column, batch=batch_id
    )


def compact_batches(
    table: StoredTable, batch_id: int, range_column: str | None = None
) -> None:
    """Compact earlier batch partitions once enough accumulate, to limit small files."""
    version = table.version()
    batch_partitions = {
        partition
        for partition in get_version_before_batch(table, batch_id).parts
        if partition.startswith(_BATCH_PREFIX)
    }
    if len(set(map(whole_part, batch_partitions))) >= GATHERED_BATCHES:
        df = table.read(version.only(batch_partitions))
        retained_partitions = version.only(
            version.parts.keys() - batch_partitions
        ).parts
        compacted_partitions = table.stage_ranges(
            df, f"before-{batch_id}", range_column
        )
        table.commit(
            version,
            version.schema,
            {**retained_partitions, **compacted_partitions},
            version.note,
        )


def get_version_before_batch(table: StoredTable, batch_id: int) -> Version:
    """Return the current table version, excluding output from a previous attempt at this batch."""
    return table.version().without(batch_partition_name(batch_id))
