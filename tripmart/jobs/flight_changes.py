"""Apply the flight bookings change data capture (CDC) feed between full extracts."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, bool_or, col, count, lit, when

from tripmart.functions.dates import calendar_day, date_literal, parse_date
from tripmart.functions.measures import (
    price_aggregates,
    rounded_mean,
    sum_columns,
    total,
)
from tripmart.operators.changes import get_latest_changes, is_delete
from tripmart.operators.frames import union_all
from tripmart.operators.joins import lookup_join
from tripmart.sources.schemas import FLIGHT_COLUMNS, FLIGHT_KEY, SCHEMAS
from tripmart.storage.keyed import KeyedTable
from tripmart.storage.scratch import materialize, scratch_folder
from tripmart.storage.tables import StoredTable
from tripmart.storage.warehouse import Warehouse

CHANGE_COLUMNS = ["change_id", "change_kind", "changed_at"]
METRIC_COLUMNS = ["bookings", "price_sum", "price_count"]


def daily_batches(changes: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield one batch of changes per received date, in date order. The feed is read only once."""
    spark = changes.sparkSession
    folder = scratch_folder(spark, "batches") / "by_day"
    by_day = changes.withColumn("day", col("received_at").cast("date"))
    by_day.hint("rebalance", "day").write.parquet(str(folder), partitionBy="day")
    for partition in folder.names():
        batch = spark.read.schema(changes.schema).parquet(str(folder / partition))
        yield date.fromisoformat(partition.removeprefix("day=")), batch


class FlightBookingsTable:
    """The stored flight bookings, kept up to date from the change feed.

    Each changed booking stores its latest change's metadata, and deleted bookings remain as
    tombstones, so a late or duplicate change can't overwrite a newer one or undo a delete.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = KeyedTable(warehouse.live("current_flights"), FLIGHT_KEY)

    def start(self, flights: DataFrame, **metadata: Any) -> None:
        """Overwrite the table with a deduplicated full extract."""
        feed_schema = SCHEMAS["flight_changes"]
        null_columns = {
            name: lit(None).cast(feed_schema[name].dataType) for name in CHANGE_COLUMNS
        }
        bookings = flights.select(*FLIGHT_COLUMNS).distinct()
        self.table.replace(bookings.withColumns(null_columns), **metadata)

    def follow(self, staging: StoredTable) -> None:
        """Reload the table from staging, unless it is already based on that staging version."""
        version = staging.version()
        if self.table.stored.version().note.get("staging_version") != version.number:
            extract_date = version.note.get("run_date")
            self.start(
                staging.read(version),
                staging_version=version.number,
                extracted=extract_date,
            )

    def merge(self, changes: DataFrame) -> None:
        """Upsert a batch of changes atomically and idempotently.

        Changes made before the extract date are skipped, as the extract already includes them.
        """
        batch = changes.select(*FLIGHT_COLUMNS, *CHANGE_COLUMNS)
        if extract_date := self.table.stored.version().note.get("extracted"):
            batch = batch.filter(
                col("changed_at") >= lit(extract_date).cast("timestamp_ntz")
            )
        # The scan skips the extract's files, in which every change_id is null.
        applied_changes = self.table.read_layers(among=batch).filter(
            col("change_id").isNotNull()
        )
        self.table.upsert(
            get_latest_changes(batch.unionByName(applied_changes), FLIGHT_KEY)
        )

    def read(self) -> DataFrame:
        """Read the non-deleted bookings; ``last_change_id`` is null for those never changed."""
        active_bookings = self.table.read().filter(~is_delete())
        return active_bookings.select(
            *FLIGHT_COLUMNS, col("change_id").alias("last_change_id")
        )


def append_new_bookings(table: StoredTable, changes: DataFrame) -> DataFrame:
    """Append the feed's inserts to a table of flight bookings, one batch per received date.

    Returns each batch's size, with the table's cumulative row count and price total. Appends don't
    modify existing parts, so one scan of the stored parts gives the metrics after every batch.
    """
    inserts = changes.filter(col("change_kind") == "insert").distinct()
    batch_dates = {}
    for day, batch in daily_batches(inserts):
        part = f"inserts-{day}"
        table.append(batch.select(*FLIGHT_COLUMNS), part)
        batch_dates[part] = date_literal(day)

    version = table.version()
    null_date = lit(None).cast("date")
    bookings = union_all(
        table.read(version, part).withColumn(
            "batch_date", batch_dates.get(part, null_date)
        )
        for part in version.parts
    )
    # The unpartitioned window is safe because its input has only one row per day.
    cumulative_window = Window.orderBy(asc_nulls_first("batch_date"))
    return (
        bookings.groupBy("batch_date")
        .agg(count("*").alias("appended_rows"), total("price").alias("price"))
        .select(
            "batch_date",
            "appended_rows",
            F.sum("appended_rows").over(cumulative_window).alias("table_rows"),
            F.sum("price").over(cumulative_window).alias("price_total"),
        )
        .filter(col("batch_date").isNotNull())
    )


def daily_flight_figures(flights: DataFrame, run_date: date) -> DataFrame:
    """Aggregate additive metrics by ``fact_date``, which is null for dates outside the calendar."""
    fact_date = calendar_day(parse_date("departure_date"), run_date).alias("fact_date")
    return flights.groupBy(fact_date).agg(
        count("*").alias("bookings"), *price_aggregates()
    )


def restate_daily_figures(
    table: StoredTable, flights: DataFrame, changes: DataFrame, run_date: date
) -> DataFrame:
    """Incrementally update an extract's stored ``daily_flight_figures`` with subsequent changes.

    Only changed bookings are aggregated: their old rows are subtracted from the daily metrics and
    their new rows added. Dates left without bookings are dropped. The baseline is always the table
    version recorded for the extract, so rerunning with the same or a longer feed never
    double-counts a change. Returns the old and new metrics for each affected date.
    """
    latest_changes = materialize(
        get_latest_changes(
            changes.select(*FLIGHT_KEY, *CHANGE_COLUMNS, "departure_date", "price"),
            FLIGHT_KEY,
        )
    )
    superseded = lookup_join(
        flights, latest_changes.select(*FLIGHT_KEY), FLIGHT_KEY, "inner"
    )
    removed = daily_flight_figures(superseded, run_date)
    added = daily_flight_figures(latest_changes.filter(~is_delete()), run_date)
    deltas = added.unionByName(
        removed.withColumns({name: -col(name) for name in METRIC_COLUMNS})
    )

    latest_version = table.version()
    extract_version = latest_version.note.get("extract_version", latest_version.number)
    baseline = table.read_version(extract_version).withColumn("is_old", lit(True))

    def sum_baseline(name: str) -> Column:
        return total(when(col("is_old"), col(name)))

    daily_metrics = materialize(
        baseline.unionByName(deltas.withColumn("is_old", lit(False)))
        .groupBy("fact_date")
        .agg(
            bool_or(~col("is_old")).alias("is_touched"),
            sum_baseline("bookings").alias("old_total"),
            rounded_mean(sum_baseline("price_sum"), sum_baseline("price_count")).alias(
                "old_avg_price"
            ),
            *sum_columns(*METRIC_COLUMNS),
        )
    )
    booked_days = daily_metrics.filter(col("bookings") > 0).select(
        "fact_date", *METRIC_COLUMNS
    )
    table.replace(booked_days, extract_version=extract_version)
    return daily_metrics.filter("is_touched").select(
        "fact_date",
        "old_total",
        col("bookings").alias("new_total"),
        "old_avg_price",
        rounded_mean(col("price_sum"), col("price_count")).alias("new_avg_price"),
    )
