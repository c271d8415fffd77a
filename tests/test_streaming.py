"""Tests for streaming jobs with late data, duplicates across batches, and crashes."""

from datetime import date, datetime, timedelta
from functools import partial, partialmethod

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import dayofmonth, monotonically_increasing_id

from tests.support import assert_matches_sql, table, to_sorted_tuples
from tripmart.clock import DEFAULT_RUN_DATE, build_time
from tripmart.plans.star_schema import build_dimensions
from tripmart.sources.parquet import read_source, read_table
from tripmart.storage.ranges import RANGE_BITS
from tripmart.storage.tables import StoredTable
from tripmart.streaming import bookings, changes, history, plumbing
from tripmart.streaming.crosscheck_sql import (
    STREAM_BOOKING_SESSIONS_SQL,
    STREAM_DAILY_BOOKINGS_SQL,
    STREAM_HOTEL_SNAPSHOT_SQL,
    STREAM_HOURLY_CHANGES_SQL,
    STREAM_TRIP_PACKAGES_SQL,
)
from tripmart.streaming.plumbing import read_inbox

NOON = datetime(2025, 1, 12, 12)
BOOKING_TABLES = ["flight_bookings", "hotel_bookings"]
CHANGE_FEED_TABLES = ["flight_changes"]

# Maps each live table to its job, its input tables and the SQL for its expected final contents.
JOBS = {
    "daily_bookings": (
        partial(bookings.daily_bookings, run_date=DEFAULT_RUN_DATE),
        BOOKING_TABLES,
        STREAM_DAILY_BOOKINGS_SQL,
    ),
    "trip_packages": (bookings.trip_packages, BOOKING_TABLES, STREAM_TRIP_PACKAGES_SQL),
    "hourly_changes": (
        changes.hourly_changes,
        CHANGE_FEED_TABLES,
        STREAM_HOURLY_CHANGES_SQL,
    ),
    "booking_sessions": (
        changes.booking_sessions,
        CHANGE_FEED_TABLES,
        STREAM_BOOKING_SESSIONS_SQL,
    ),
    "hotel_history": (
        history.hotel_history,
        ["hotel_extracts"],
        STREAM_HOTEL_SNAPSHOT_SQL,
    ),
}


def deliver(warehouse, name, rows):
    rows = table(warehouse.spark, name, rows) if isinstance(rows, list) else rows
    rows.coalesce(1).write.parquet(f"{warehouse.root}/inbox/{name}", mode="append")


def run_available_now(warehouse, job, *names):
    streams = [
        read_inbox(warehouse.spark, f"{warehouse.root}/inbox", name) for name in names
    ]
    job(warehouse, *streams).trigger(availableNow=True).start().awaitTermination()


def change(change_id, minutes, delay=0, **overrides):
    changed_at = NOON + timedelta(minutes=minutes)
    timestamps = {
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(minutes=delay),
    }
    booking = {
        "trip_id": 1,
        "flight_number": "AB1",
        "seat_number": "1A",
        "customer_id": 1,
    }
    return {
        "change_id": change_id,
        "change_kind": "update",
        **timestamps,
        **booking,
        **overrides,
    }


@pytest.mark.parametrize("name", JOBS)
def test_output_is_exactly_once_with_crashes_around_commit(
    warehouse, awkward_folder, name
):
    job, inputs, sql = JOBS[name]
    commit = StoredTable.commit

    def crash_on_commit(stored, *args, is_committed):
        is_target = str(stored.path) == str(warehouse.live(name).path)
        version = commit(stored, *args) if is_committed or not is_target else None
        if is_target:
            raise OSError("power cut")
        return version

    def deliver_half(half):
        for source in inputs:
            df = read_table(warehouse.spark, awkward_folder, source)
            deliver(
                warehouse, source, df.filter(monotonically_increasing_id() % 2 == half)
            )

    deliver_half(0)
    run_available_now(warehouse, job, *inputs)
    deliver_half(1)
    for is_committed in (False, True):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                StoredTable,
                "commit",
                partialmethod(crash_on_commit, is_committed=is_committed),
            )
            with pytest.raises(StreamingQueryException, match="power cut"):
                run_available_now(warehouse, job, *inputs)
    for source in inputs:
        deliver(warehouse, source, [])
    run_available_now(warehouse, job, *inputs)
    assert_matches_sql(warehouse.tables()[name], sql, awkward_folder)


def test_late_change_merges_two_sessions(warehouse):
    def process_batch(*batch):
        deliver(warehouse, "flight_changes", list(batch))
        run_available_now(warehouse, changes.booking_sessions, "flight_changes")
        return to_sorted_tuples(changes.read_booking_sessions(warehouse))

    assert len(process_batch(change(1, 0), change(2, 60))) == 2
    merged_sessions = process_batch(change(3, 30, change_kind="delete"), change(1, 0))
    assert merged_sessions == [(1, NOON, NOON + timedelta(hours=1), 3, 1)]


def test_batch_writes_only_sessions_near_its_event_time(warehouse):
    for batch in (
        [change(hour, 60 * hour) for hour in range(24)],
        [change(99, 60 * 5 - 10)],
    ):
        deliver(warehouse, "flight_changes", batch)
        run_available_now(warehouse, changes.booking_sessions, "flight_changes")
    sessions = to_sorted_tuples(changes.read_booking_sessions(warehouse))
    assert len(sessions) == 24 and sessions[5][1] == NOON + timedelta(minutes=290)
    assert warehouse.live(changes.BOOKING_SESSIONS).read().count() == 24 + 2


def create_row_per_range(source, ranges):
    def create_row(key):
        day = "2025-01-12"
        seat = {"flight_number": "AB1", "seat_number": "1A"}
        return {
            "flight_bookings": {"trip_id": key, **seat, "departure_date": day},
            "hotel_bookings": {"trip_id": key, "check_in_date": day},
            "hotel_extracts": {"hotel_id": key, "extract_date": DEFAULT_RUN_DATE},
            "flight_changes": change(
                key + len(ranges), 0, trip_id=key, customer_id=key
            ),
        }[source]

    return [create_row(range_id << RANGE_BITS) for range_id in ranges]


@pytest.mark.parametrize(
    ("job", "inputs"),
    [
        (bookings.trip_packages, BOOKING_TABLES),
        (changes.booking_states, CHANGE_FEED_TABLES),
        (changes.booking_sessions, CHANGE_FEED_TABLES),
        (history.hotel_history, ["hotel_extracts"]),
    ],
)
def test_small_batch_reads_only_affected_key_ranges(
    warehouse, monkeypatch, job, inputs
):
    read, partitions_read = StoredTable.read, []

    def record_read(stored, version=None, part=None):
        partitions_read.extend((version or stored.version()).parts)
        return read(stored, version, part)

    monkeypatch.setattr(StoredTable, "read", record_read)
    for ranges in (range(6), [3]):
        partitions_read.clear()
        for source in inputs:
            deliver(warehouse, source, create_row_per_range(source, ranges))
        run_available_now(warehouse, job, *inputs)
    assert {
        partition.split("@")[1] for partition in partitions_read if "@" in partition
    } == {"3"}


def test_out_of_order_change_does_not_restore_deleted_booking(warehouse):
    deletion = change(1, 10, change_kind="delete", price=5)
    for batch in ([deletion], [change(2, 0, price=9), deletion]):
        deliver(warehouse, "flight_changes", batch)
        run_available_now(warehouse, changes.booking_states, "flight_changes")
    states = changes.read_booking_states(warehouse)
    result = states.select("last_change_id", "price", "deleted", "changes")
    assert to_sorted_tuples(result) == [(1, 5, True, 2)]


def test_late_changes_are_written_to_side_output_once(warehouse):
    for _ in range(2):
        deliver(
            warehouse,
            "flight_changes",
            [change(1, 0, delay=60), change(2, 59, delay=61)],
        )
        run_available_now(warehouse, changes.hourly_changes, "flight_changes")
    assert to_sorted_tuples(warehouse.live(changes.HOURLY_CHANGES).read()) == [
        (NOON, 0, 1, 0, 0, 1)
    ]
    assert to_sorted_tuples(
        warehouse.live(changes.LATE_CHANGES).read().select("change_id")
    ) == [(2,)]


def test_deduplicates_against_compacted_batches(warehouse, monkeypatch):
    monkeypatch.setattr(plumbing, "GATHERED_BATCHES", 2)
    for batch in (
        [change(1, 0)],
        [change(2, 1)],
        [change(3, 2)],
        [change(1, 0), change(3, 2)],
    ):
        deliver(warehouse, "flight_changes", batch)
        run_available_now(warehouse, changes.hourly_changes, "flight_changes")
    assert to_sorted_tuples(warehouse.live(changes.HOURLY_CHANGES).read()) == [
        (NOON, 0, 3, 0, 0, 0)
    ]
    log = warehouse.live("hourly_changes_log")
    assert list(log.version().parts) == ["before-2", "batch-2", "batch-3"]


def test_late_extract_splits_existing_version(warehouse):
    def process_batch(*extracts):
        rows = [
            {"hotel_id": 0, "extract_date": date(2025, 1, d), "city": c}
            for d, c in extracts
        ]
        deliver(warehouse, "hotel_extracts", rows)
        run_available_now(warehouse, history.hotel_history, "hotel_extracts")
        versions = history.read_hotel_history(warehouse)
        return to_sorted_tuples(
            versions.select(dayofmonth("valid_from"), dayofmonth("valid_to"), "city")
        )

    assert process_batch((2, "Aville"), (4, "Aville")) == [(2, None, "Aville")]
    split_versions = process_batch((1, "Aville"), (3, "Btown"))
    assert split_versions == [(1, 3, "Aville"), (3, 4, "Btown"), (4, None, "Aville")]


def test_daily_fact_resumes_with_extended_date_dimension(warehouse):
    def process_batch(run_date):
        deliver(
            warehouse,
            "flight_bookings",
            [{"trip_id": 1, "departure_date": "2025-01-12"}],
        )
        deliver(warehouse, "hotel_bookings", [])
        run_available_now(
            warehouse,
            partial(bookings.daily_bookings, run_date=run_date),
            *BOOKING_TABLES,
        )
        return [
            row[:2]
            for row in to_sorted_tuples(warehouse.live(bookings.DAILY_BOOKINGS).read())
        ]

    assert process_batch(date(2025, 1, 11)) == [(None, 1)]
    assert process_batch(date(2025, 1, 12)) == [(date(2025, 1, 12), 2)]


def test_malformed_flight_records_are_quarantined(spark, warehouse, awkward_folder):
    # The second record is intentionally truncated.
    lines = ["1,1,AB1,1.0,9004,1,2,10:00:00,2024-01-05,tbd,First,1A,100", "2,1,AB1"]
    metadata = {"run_date": DEFAULT_RUN_DATE, "file_name": "flight_bookings.csv"}
    records = [
        {**metadata, "record_id": n, "record_text": line}
        for n, line in enumerate(lines)
    ]
    dimensions = build_dimensions(
        read_source(spark, awkward_folder), build_time(DEFAULT_RUN_DATE)
    )
    deliver(warehouse, "raw_records", records)
    run_available_now(
        warehouse,
        partial(bookings.branch_flight_facts, dimensions=dimensions),
        "raw_records",
    )

    assert to_sorted_tuples(
        warehouse.live(bookings.BRANCH_FLIGHTS).read().select("record_id")
    ) == [(0,)]
    quarantined = warehouse.quarantine(bookings.BRANCH_FLIGHTS).read()
    assert to_sorted_tuples(quarantined.select("record_text", "reason")) == [
        (lines[1], "bad_shape")
    ]
