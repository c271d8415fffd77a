"""Snapshot job: merge the dimensions into their SCD Type 2 snapshots after the daily job."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, nullif, when

from tripmart.clock import BUILD_TIME, build_time
from tripmart.functions.dates import at_time, date_literal
from tripmart.jobs.daily import read_built_model
from tripmart.operators import history
from tripmart.operators.frames import distinct_dates, literal_frame
from tripmart.plans.snapshots import OPEN, RUN_METRICS, SNAPSHOTS, Snapshot
from tripmart.session import run_concurrently
from tripmart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

STALE = "stale"


def run_snapshots(
    warehouse: Warehouse,
    run_date: date,
    dimensions: Mapping[Snapshot, DataFrame] | None = None,
) -> dict[Snapshot, dict[str, int]]:
    """Merge one run date into the snapshots and return the run metrics for each snapshot.

    ``dimensions`` defaults to those built by the daily job for that date. A snapshot already
    marked complete for the date is skipped, and its recorded metrics are returned.
    """
    if dimensions is None:
        dimensions = {
            snapshot: read_built_model(warehouse, snapshot.dimension.name, run_date)
            for snapshot in SNAPSHOTS
        }

    def merge_snapshot(snapshot: Snapshot) -> dict[str, int]:
        metrics = warehouse.mark(snapshot.name, run_date)
        if metrics is None:
            table = warehouse.snapshot(snapshot.name)
            metrics = snapshot.merge(table, dimensions[snapshot], run_date)
            warehouse.set_mark(snapshot.name, run_date, metrics)
        logger.info("%s for %s: %s", snapshot.name, run_date, metrics)
        return metrics

    return run_concurrently(warehouse.spark, merge_snapshot, dimensions)


def build_dimension_as_of(
    snapshot: Snapshot, extracts: DataFrame, run_date: date
) -> DataFrame:
    """Build a snapshot's dimension from the extract for ``run_date``."""
    extract = extracts.filter(col("extract_date") == date_literal(run_date))
    return snapshot.dimension.build(extract, build_time(run_date))


def replay_extracts(
    warehouse: Warehouse, extracts: Mapping[Snapshot, DataFrame]
) -> DataFrame:
    """Run the snapshot job for each historical extract date in order and return per-run metrics."""

    def replay_snapshot(snapshot: Snapshot) -> list[tuple]:
        columns = snapshot.dimension.columns(at_time("extract_date", BUILD_TIME))
        source_df = extracts[snapshot].select(
            *columns, col("extract_date").alias("run_date")
        )
        run_dates = distinct_dates(source_df, "run_date")
        run_metrics = {
            run_date: warehouse.mark(snapshot.name, run_date) for run_date in run_dates
        }
        pending_dates = [
            run_date for run_date, metrics in run_metrics.items() if metrics is None
        ]
        for run_date, metrics in snapshot.merge_runs(
            warehouse.snapshot(snapshot.name), source_df, pending_dates
        ):
            warehouse.set_mark(snapshot.name, run_date, metrics)
            logger.info("%s for %s: %s", snapshot.name, run_date, metrics)
            run_metrics[run_date] = metrics
        return [
            (snapshot.name, day, *map(run_metrics[day].get, RUN_METRICS))
            for day in run_metrics
        ]

    runs_by_snapshot = run_concurrently(warehouse.spark, replay_snapshot, extracts)
    metrics_schema = ", ".join(f"{name} bigint" for name in RUN_METRICS)
    return literal_frame(
        warehouse.spark,
        [run for runs in runs_by_snapshot.values() for run in runs],
        f"snapshot_name string, run_date date, {metrics_schema}",
    )


def merge_and_diff(
    warehouse: Warehouse, snapshot: Snapshot, source_df: DataFrame, run_date: date
) -> DataFrame:
    """Merge a run into an existing snapshot and return one row per key that differs.

    In addition to the SCD merge actions, a key is reported as ``stale`` if only untracked
    attributes differ; its open version retains the old values. ``old`` and ``new`` hold the stored
    and incoming rows, and ``versions`` counts the key's stored versions after the merge.
    """
    table = warehouse.snapshot(snapshot.name)
    key = snapshot.dimension.natural_key
    open_before_merge = table.read(part=OPEN)
    run_snapshots(warehouse, run_date, {snapshot: source_df})

    tracked_action = nullif(
        history.classify_change(snapshot.tracked), lit(history.UNCHANGED)
    )
    stale_action = when(
        history.any_column_changed(snapshot.dimension.attributes), STALE
    )
    diff_df = (
        history.join_old_and_new(open_before_merge, source_df, key)
        .select(
            key, coalesce(tracked_action, stale_action).alias("action"), "old", "new"
        )
        .filter(col("action").isNotNull())
    )
    return diff_df.join(
        table.read().groupBy(key).agg(count("*").alias("versions")), key
    )
