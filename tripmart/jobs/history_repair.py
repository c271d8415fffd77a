"""Repair an inconsistent SCD Type 2 history into a contiguous one the history job can extend."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    max_by,
    struct,
    when,
)

from tripmart.clock import SNAPSHOT_TIME
from tripmart.functions.keys import surrogate_key
from tripmart.operators.history import version_metadata_columns
from tripmart.operators.joins import lookup_join
from tripmart.plans.bookings import filter_not_null
from tripmart.plans.snapshots import RUN_METRICS, Snapshot, write_versions
from tripmart.storage.scratch import materialize
from tripmart.storage.warehouse import Warehouse

START, END = "dbt_valid_from", "dbt_valid_to"


def repair_history(
    warehouse: Warehouse, snapshot: Snapshot, versions: DataFrame
) -> DataFrame:
    """Overwrite the snapshot with the repaired history and report each input version's action.

    Removed versions are quarantined with all their columns and their ``action``. See
    ``classify_versions`` for the rules. The repair is idempotent.
    """
    dimension = snapshot.dimension
    classified = materialize(classify_versions(snapshot, versions))
    is_retained = col("action").isin("kept", "mended")
    removed = classified.filter(~is_retained).select(*versions.columns, "action")
    warehouse.quarantine(snapshot.name).replace(removed)
    _write_snapshot(warehouse, snapshot, classified.filter(is_retained))
    return classified.select(
        "version_id",
        col(dimension.natural_key).alias("natural_id"),
        "action",
        when(is_retained, surrogate_key(dimension.natural_key)).alias("surrogate_key"),
        when(is_retained, col(START)).alias("valid_from"),
        when(is_retained, col("next_start")).alias("valid_to"),
    )


def classify_versions(snapshot: Snapshot, versions: DataFrame) -> DataFrame:
    """Add each version's ``action`` and ``next_start``, the correct end time if it is retained.

    A version is removed as ``undated`` if its start is null, as ``superseded`` if one with the same
    start was written later, and as ``merged`` if its tracked columns match the previous version's.
    The rest are ``kept``, or ``mended`` if their surrogate key or end time is wrong. Versions are
    deduplicated by natural key and start before the window sorts each key's history.
    """
    key = snapshot.dimension.natural_key
    starts = filter_not_null(versions, START).groupBy(key, START)
    starts = starts.agg(
        F.max("version_id").alias("last_written"),
        max_by(struct(*snapshot.tracked), "version_id").alias("state"),
    )
    key_window = Window.partitionBy(key)
    is_change = ~lag("state").over(key_window.orderBy(START)).eqNullSafe(col("state"))
    lookahead_window = key_window.orderBy(desc(START)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    next_start = F.min(when(col("is_change"), col(START))).over(lookahead_window)
    starts = starts.withColumn("is_change", is_change).withColumn(
        "next_start", next_start
    )

    has_valid_key = col(snapshot.dimension.surrogate_key).eqNullSafe(surrogate_key(key))
    action = (
        when(col(START).isNull(), "undated")
        .when(col("version_id") < col("last_written"), "superseded")
        .when(~col("is_change"), "merged")
        .when(has_valid_key & col(END).eqNullSafe(col("next_start")), "kept")
        .otherwise("mended")
    )
    starts = materialize(starts.drop("state"))
    return lookup_join(versions, starts, [key, START]).withColumn("action", action)


def _write_snapshot(
    warehouse: Warehouse, snapshot: Snapshot, versions: DataFrame
) -> None:
    """Write the versions as the output of the last snapshot run at or before their latest start."""
    dimension = snapshot.dimension
    start = col(START)
    run_date = (F.max(start) - expr(f"INTERVAL '{SNAPSHOT_TIME}' HOUR TO SECOND")).cast(
        "date"
    )
    counts = count_if(col("next_start").isNull()), count("*")
    last_run_date, open_key_count, version_count = versions.agg(
        run_date, *counts
    ).first()
    metrics = dict.fromkeys(RUN_METRICS, 0) | {
        "new_keys": open_key_count,
        "total_versions": version_count,
    }

    scd_columns = version_metadata_columns(dimension.id_column, start) | {
        END: col("next_start")
    }
    rows = versions.withColumnRenamed(
        dimension.natural_key, dimension.id_column
    ).select(
        *dimension.columns(start),
        *[column.alias(name) for name, column in scd_columns.items()],
    )
    table = warehouse.snapshot(snapshot.name)
    write_versions(table, rows, last_run_date or date.min, metrics, afresh=True)
