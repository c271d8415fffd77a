"""Daily monitoring of upstream change feeds and file deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from tripmart.operators.changes import (
    CHANGE_ORDER,
    get_latest_changes,
    arrival_delay,
    is_late,
)
from tripmart.operators.frames import union_all
from tripmart.operators.joins import lookup_join
from tripmart.plans.bookings import filter_not_null
from tripmart.sources.csv_records import LANDED_FILES, SOUND, parse_records
from tripmart.sources.schemas import FLIGHT_KEY, PRIMARY_KEYS, SOURCE_SCHEMAS
from tripmart.storage.scratch import materialize

KEY_CHANGE_TYPES = ("added", "changed", "unchanged", "removed")


def summarize_change_feed_health(changes: DataFrame) -> DataFrame:
    """Summarize the feed's change counts, duplicates and delays by arrival date.

    A change counts as ``overtaken`` if it arrived out of order, after the latest change for its
    booking. A consumer applying the feed in arrival order would overwrite newer data with it.
    """
    feed = changes.select(*FLIGHT_KEY, *CHANGE_ORDER, "received_at")
    deduplicated = feed.groupBy(*feed.columns).agg((count("*") - 1).alias("repeats"))
    latest_change_received_at = col("received_at").alias("decided_at")
    latest_changes = get_latest_changes(feed, FLIGHT_KEY).select(
        *FLIGHT_KEY, latest_change_received_at
    )
    return (
        lookup_join(deduplicated, latest_changes, FLIGHT_KEY, keys_from=feed)
        .groupBy(col("received_at").cast("date").alias("received_date"))
        .agg(
            count("*").alias("changes"),
            F.sum("repeats").alias("repeats"),
            count_if(is_late()).alias("late_changes"),
            count_if(col("decided_at") < col("received_at")).alias("overtaken_changes"),
            F.max(arrival_delay()).cast("bigint").alias("max_delay_seconds"),
        )
    )


def count_delivery_changes(records: DataFrame) -> DataFrame:
    """Count each file's added, changed, unchanged and removed keys since its previous delivery.

    A truncated full extract loads without error but shows up here as removed keys. Only valid
    records with no null key columns are counted. An existing key with conflicting rows in one
    file counts as changed.
    """
    delivery_key = ["file_name", "run_date"]
    file_window = Window.partitionBy("file_name").orderBy("run_date")
    adjacent_run_dates = materialize(
        records.filter(col("file_name").isin(*LANDED_FILES))
        .select(*delivery_key)
        .distinct()
        .withColumn("date_before", lag("run_date").over(file_window))
        .withColumn("date_after", lead("run_date").over(file_window))
    )
    hash_if_consistent = when(F.min("content") == F.max("content"), F.min("content"))
    hashes_by_key = (
        union_all(_hash_records(records, table) for table in LANDED_FILES.values())
        .groupBy(*delivery_key, "key")
        .agg(hash_if_consistent.alias("content"))
    )

    # Each window partition has at most one row per run date.
    key_window = Window.partitionBy("file_name", "key").orderBy("run_date")
    in_previous_run = lag("run_date").over(key_window) == col("date_before")
    hash_matches = lag("content").over(key_window) == col("content")
    not_removed = lead("run_date").over(key_window).eqNullSafe(col("date_after"))
    change_type = (
        when(in_previous_run & hash_matches, "unchanged")
        .when(in_previous_run, "changed")
        .otherwise("added")
    )
    removal_date = when(~not_removed, col("date_after")).alias("run_date")
    events = array(
        struct("run_date", change_type.alias("event")),
        struct(removal_date, lit("removed").alias("event")),
    )
    return (
        lookup_join(hashes_by_key, adjacent_run_dates, delivery_key, keys_from=records)
        .select("file_name", events.alias("events"))
        .select("file_name", inline("events"))
        .filter(col("run_date").isNotNull())
        .groupBy(*delivery_key)
        .agg(
            *[
                count_if(col("event") == event).alias(f"{event}_keys")
                for event in KEY_CHANGE_TYPES
            ]
        )
    )


def _hash_records(records: DataFrame, table: str) -> DataFrame:
    """Reduce each valid record to its key and a row hash to avoid shuffling full rows."""
    valid_records = parse_records(records, table).filter(col("status") == SOUND)
    return filter_not_null(valid_records, *PRIMARY_KEYS[table]).select(
        "file_name",
        "run_date",
        to_json(struct(*PRIMARY_KEYS[table])).alias("key"),
        xxhash64(to_json(struct(*SOURCE_SCHEMAS[table].names))).alias("content"),
    )
