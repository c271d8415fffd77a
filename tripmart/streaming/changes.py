"""Streaming jobs that maintain tables from the flight booking change feed.

The feed contains duplicate and out-of-order changes. Each job deduplicates against a log of the
changes it has processed, regardless of how far apart the duplicates arrive. The stored results are
independent of arrival order and batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    minute,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tripmart.functions.dates import hour_start
from tripmart.functions.measures import sum_columns, total
from tripmart.operators.changes import get_latest_changes, is_delete, is_late
from tripmart.sources.schemas import FLIGHT_KEY
from tripmart.storage.keyed import KeyedTable
from tripmart.storage.scratch import materialize
from tripmart.storage.warehouse import Warehouse
from tripmart.streaming.plumbing import (
    ApplyBatch,
    append_batch,
    get_version_before_batch,
    build_exactly_once_writer,
)

BOOKING_STATES = "booking_states"
HOURLY_CHANGES = "hourly_changes"
LATE_CHANGES = "late_changes"
BOOKING_SESSIONS = "booking_sessions"

SESSION_GAP_MINUTES = 30


def booking_states(warehouse: Warehouse, changes: DataFrame) -> DataStreamWriter:
    """Maintain the latest change and the change count (``changes``) for each changed booking."""
    table = KeyedTable(warehouse.live(BOOKING_STATES), FLIGHT_KEY)

    def merge_changes(df: DataFrame) -> DataFrame:
        return get_latest_changes(df, FLIGHT_KEY, changes=F.sum("changes"))

    def upsert_states(batch_df: DataFrame, batch_id: int) -> None:
        table.combine(
            batch_df.withColumn("changes", lit(1).cast("bigint")),
            merge_changes,
            batch=batch_id,
        )

    return _build_change_feed_writer(warehouse, BOOKING_STATES, changes, upsert_states)


def read_booking_states(warehouse: Warehouse) -> DataFrame:
    """Return the latest state of each changed booking, including soft-deleted bookings."""
    return (
        KeyedTable(warehouse.live(BOOKING_STATES), FLIGHT_KEY)
        .read()
        .select(
            *FLIGHT_KEY,
            col("change_id").alias("last_change_id"),
            col("changed_at").alias("last_changed_at"),
            "departure_date",
            "price",
            is_delete().alias("deleted"),
            "changes",
        )
    )


def hourly_changes(warehouse: Warehouse, changes: DataFrame) -> DataStreamWriter:
    """Count inserts, updates and deletes per hour. Count and store late changes separately."""
    table = warehouse.live(HOURLY_CHANGES)
    on_time_kind = when(~is_late(), col("change_kind"))
    measures = {
        "inserts": count_if(on_time_kind == "insert"),
        "updates": count_if(on_time_kind == "update"),
        "deletes": count_if(on_time_kind == "delete"),
        "inserted_value": total(when(on_time_kind == "insert", col("price"))),
        "late_changes": count_if(is_late()),
    }

    def update_hourly_totals(batch_df: DataFrame, batch_id: int) -> None:
        by_hour = batch_df.groupBy(hour_start("changed_at").alias("hour_start"))
        hourly_df = by_hour.agg(
            *[measure.alias(name) for name, measure in measures.items()]
        )
        if table.exists():
            hourly_df = (
                table.read()
                .unionByName(hourly_df)
                .groupBy("hour_start")
                .agg(*sum_columns(*measures))
            )
        append_batch(warehouse.live(LATE_CHANGES), batch_df.filter(is_late()), batch_id)
        table.replace(hourly_df, batch=batch_id)

    return _build_change_feed_writer(
        warehouse, HOURLY_CHANGES, changes, update_hourly_totals
    )


def booking_sessions(warehouse: Warehouse, changes: DataFrame) -> DataStreamWriter:
    """Group each customer's changes into sessions with a maximum gap of 30 minutes.

    A late change may extend a stored session or merge two. Changes in the same fixed 30-minute
    bucket always share a session, so each batch is pre-aggregated by bucket. This limits the sort
    to one row per bucket, even for high-volume customers such as agencies. Stored sessions outside
    the batch's time range (padded by the gap) are neither sorted nor rewritten.
    """
    table = _get_session_table(warehouse)
    time_bucket = struct(
        hour_start("changed_at"), floor(minute("changed_at") / SESSION_GAP_MINUTES)
    )
    customer_changes = changes.filter(col("customer_id").isNotNull())
    activity_stream = customer_changes.select(
        "change_id", "change_kind", "changed_at", "customer_id"
    )

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        buckets_df = batch_df.groupBy("customer_id", time_bucket.alias("slot")).agg(
            F.min("changed_at").alias("session_start"),
            F.max("changed_at").alias("session_end"),
            count("*").alias("changes"),
            count_if(is_delete()).alias("deletes"),
        )
        sessions_df = buckets_df.drop("slot")
        affected_df = None
        if table.stored.exists():
            existing_df = table.read(among=batch_df.select("customer_id"))
            affected_df = materialize(
                existing_df.filter(_is_within_session_gap(batch_df))
            )
            sessions_df = affected_df.unionByName(sessions_df)
        table.upsert(merge_sessions(sessions_df), outdated=affected_df, batch=batch_id)

    return _build_change_feed_writer(
        warehouse, BOOKING_SESSIONS, activity_stream, upsert_sessions
    )


def merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge each customer's sessions that overlap or are within the session gap of each other."""
    customer_window = Window.partitionBy("customer_id").orderBy(
        "session_start", "session_end"
    )
    max_previous_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("session_start") > max_previous_end + _session_gap()
    return (
        sessions_df.withColumn("after_pause", is_new_session)
        .withColumn("session_no", count_if("after_pause").over(customer_window))
        .groupBy("customer_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *sum_columns("changes", "deletes"),
        )
        .drop("session_no")
    )


def read_booking_sessions(warehouse: Warehouse) -> DataFrame:
    """Return all stored sessions, including those that may still be open."""
    return _get_session_table(warehouse).read()


def _get_session_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(
        warehouse.live(BOOKING_SESSIONS), ["customer_id", "session_start"]
    )


def _session_gap() -> Column:
    return expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES")


def _is_within_session_gap(batch_df: DataFrame) -> Column:
    """Return a predicate matching sessions within the session gap of the batch's time range."""
    bounds = F.min("changed_at") - _session_gap(), F.max("changed_at") + _session_gap()
    bound_strings = batch_df.agg(*[bound.cast("string") for bound in bounds]).first()
    lower_bound, upper_bound = (
        lit(value).cast("timestamp_ntz") for value in bound_strings
    )
    return (col("session_end") >= lower_bound) & (col("session_start") <= upper_bound)


def _build_change_feed_writer(
    warehouse: Warehouse, name: str, changes: DataFrame, apply_batch: ApplyBatch
) -> DataStreamWriter:
    """Wrap ``build_exactly_once_writer`` to deduplicate changes within and across batches.

    Unlike a streaming ``dropDuplicates``, the change log avoids unbounded executor state, and
    duplicates are combined before the shuffle. Log files containing only older IDs are skipped.
    """
    change_log = warehouse.live(f"{name}_log")

    def apply_new_changes(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.distinct()
        if batch_id > 0:
            min_change_id = batch_df.agg(F.min("change_id")).first()[0]
            processed_df = change_log.read(
                get_version_before_batch(change_log, batch_id)
            )
            processed_df = processed_df.filter(col("change_id") >= lit(min_change_id))
            new_df = new_df.join(processed_df, "change_id", "left_anti")
        apply_batch(append_batch(change_log, new_df, batch_id), batch_id)

    return build_exactly_once_writer(warehouse, name, changes, apply_new_changes)
