"""Helpers for change data capture (CDC) feeds with duplicate and out-of-order events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, max_by, struct

CHANGE_ORDER = ["changed_at", "change_id"]

LATE_AFTER_MINUTES = 60


def get_latest_changes(
    changes: DataFrame, key_cols: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Return the latest change for each key, by ``changed_at`` and then ``change_id``.

    This is an aggregation, so duplicates and input order don't matter, results of several batches
    can be merged the same way, and partial aggregation reduces hot keys before the shuffle.
    Extra ``aggregates`` over a key's changes replace columns of the same name.
    """
    payload_cols = [
        name for name in changes.columns if name not in (*key_cols, *aggregates)
    ]
    latest = max_by(struct(*payload_cols), struct(*CHANGE_ORDER)).alias("latest")
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        changes.groupBy(*key_cols)
        .agg(latest, *extra_aggs)
        .select(*key_cols, "latest.*", *aggregates)
    )


def is_delete() -> Column:
    """Return whether a change is a delete. Every other kind is a full-row upsert."""
    return col("change_kind").eqNullSafe("delete")


def arrival_delay() -> Column:
    """Return the interval between a change's event time and its arrival time."""
    return col("received_at") - col("changed_at")


def is_late() -> Column:
    """Return whether a change took more than an hour to arrive."""
    return arrival_delay() > expr(f"INTERVAL {LATE_AFTER_MINUTES} MINUTES")
