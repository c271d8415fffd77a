"""Test the daily job's stages: completion markers, restarts, failure handling and outputs."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support import table, to_sorted_tuples
from tripmart.jobs import daily, drills
from tripmart.jobs.backfill import DAILY_FACT_BY_RUN, backfill_daily_fact
from tripmart.jobs.daily import DataTestsFailedError, StageFailedError, run_daily_elt
from tripmart.jobs.drills import run_restart_drill
from tripmart.jobs.snapshot import run_snapshots
from tripmart.plans.bookings import all_bookings
from tripmart.sources.schemas import SOURCE_SCHEMAS

FRIDAY = date(2025, 1, 10)
SATURDAY = date(2025, 1, 11)


def source(spark, country="Aland", departure="2025-01-10"):
    booking = {
        "trip_id": 1,
        "flight_number": "AB1",
        "seat_number": "1A",
        "customer_id": 1,
    }
    rows = {
        "customers": [{"customer_id": 1, "customer_country": country}],
        "flight_bookings": [{**booking, "departure_date": departure, "price": 100}],
    }
    return lambda: {
        name: table(spark, name, rows.get(name, [])) for name in SOURCE_SCHEMAS
    }


def unreachable_source():
    raise ConnectionError("the source is down")


def get_file_mtimes(warehouse):
    return {
        path: path.stat().st_mtime_ns for path in Path(str(warehouse.root)).rglob("*")
    }


def create_raw_records(spark, *records):
    columns = ["record_id", "run_date", "file_name", "record_text"]
    return table(
        spark,
        "raw_records",
        [dict(zip(columns, (n, *r))) for n, r in enumerate(records)],
    )


def test_restarted_job_writes_facts_without_sorting(spark, warehouse, writes_sort):
    attempts = run_restart_drill(warehouse, source(spark), FRIDAY)
    assert (2, "transform", "done", 1, 0, 100) in to_sorted_tuples(attempts)
    assert set(writes_sort.values()) == {False}


def test_restart_drill_reads_each_unchanged_output_once(spark, warehouse, monkeypatch):
    reads = []

    def spy_all_bookings(flights, hotel_bookings):
        reads.append(frozenset(flights.inputFiles()))
        return all_bookings(flights, hotel_bookings)

    monkeypatch.setattr(drills, "all_bookings", spy_all_bookings)
    booking = {"trip_id": 1, "departure_date": "2025-01-10", "price": 100}
    flights = table(
        spark,
        "flight_bookings",
        [booking, booking, {"seat_number": "NA", "price": -5}, {}],
    )
    tables = source(spark)() | {"flight_bookings": flights}
    totals = (4, 0, 195)
    null_totals = (None, None, None)
    assert to_sorted_tuples(run_restart_drill(warehouse, lambda: tables, FRIDAY)) == [
        (1, "extract", "done", *totals),
        (1, "load", "failed", *null_totals),
        (1, "transform", "not_started", *null_totals),
        (2, "extract", "skipped", *totals),
        (2, "load", "done", *totals),
        (2, "transform", "done", *totals),
        *[(3, stage, "skipped", *totals) for stage in daily.STAGES],
    ]
    assert len(reads) == len(set(reads)) == 3


def test_job_partitions_flights_by_year_without_sorting(spark, warehouse, writes_sort):
    recent_days = ["2022-01-01", "2025-01-10", "2025-01-10"]
    days = [*recent_days, "2021-12-31", "2026-01-01", "2023-02-29", None]
    flights = table(
        spark,
        "flight_bookings",
        [{"trip_id": 1, "departure_date": day} for day in days],
    )
    run_daily_elt(
        warehouse, lambda: source(spark)() | {"flight_bookings": flights}, FRIDAY
    )
    fact = warehouse.model("fact_flight_bookings")
    row_counts = {
        partition: fact.read(part=partition).count()
        for partition in fact.version().parts
    }
    assert row_counts == {"2022": 1, "2025": 2, "other": 4}
    assert set(writes_sort.values()) == {False}


def test_job_writes_each_booking_fact_once_without_sorting(
    spark, warehouse, writes_sort
):
    run_daily_elt(warehouse, source(spark), FRIDAY)
    for fact in ("fact_flight_bookings", "fact_hotel_bookings"):
        assert [has_sort for path, has_sort in writes_sort.items() if fact in path] == [
            False
        ]


def test_consecutive_daily_runs_and_snapshots_end_to_end(spark, warehouse):
    with pytest.raises(LookupError):
        run_snapshots(warehouse, FRIDAY)
    assert set(run_daily_elt(warehouse, source(spark), FRIDAY).values()) == {"done"}
    mtimes_before = get_file_mtimes(warehouse)
    assert set(run_daily_elt(warehouse, unreachable_source, FRIDAY).values()) == {
        "skipped"
    }
    assert get_file_mtimes(warehouse) == mtimes_before

    run_daily_elt(warehouse, source(spark, "Bland", departure="2025-01-12"), SATURDAY)
    assert to_sorted_tuples(warehouse.model("fact_daily_bookings").read()) == [
        (None, 1, 0, 100.0, 0.0)
    ]
    results = warehouse.audit("data_tests").read()
    assert to_sorted_tuples(results.groupBy("run_date").count()) == [
        (FRIDAY, 45),
        (SATURDAY, 45),
    ]
    assert to_sorted_tuples(results.filter("NOT passed")) == [
        ("fact_flight_bookings", "departure_date", "foreign_key", 1, False, SATURDAY)
    ]

    # A delayed snapshot job still reads the dimension version built for each run date.
    for run_date in (FRIDAY, SATURDAY):
        run_snapshots(warehouse, run_date)
    history = warehouse.snapshot("dim_customer_snapshot").read()
    assert to_sorted_tuples(history.select("customer_country", "dbt_valid_to")) == [
        ("Aland", datetime(2025, 1, 11, 5)),
        ("Bland", None),
    ]


def test_failed_stage_leaves_no_marker_and_blocks_downstream_stages(spark, warehouse):
    with pytest.raises(StageFailedError) as exc_info:
        run_daily_elt(
            warehouse, source(spark, departure="2030-01-01"), FRIDAY, strict=True
        )
    assert isinstance(exc_info.value.__cause__, DataTestsFailedError)
    assert list(exc_info.value.outcomes.values()) == ["done", "done", "failed"]
    assert warehouse.mark("transform", FRIDAY) is None

    with pytest.raises(StageFailedError) as exc_info:
        run_daily_elt(warehouse, unreachable_source, FRIDAY, force=True)
    assert list(exc_info.value.outcomes.values()) == [
        "failed",
        "not_started",
        "not_started",
    ]

    assert set(
        run_daily_elt(warehouse, source(spark), FRIDAY, strict=True).values()
    ) == {"done"}
    assert to_sorted_tuples(warehouse.model("fact_daily_bookings").read()) == [
        (FRIDAY, 1, 0, 100.0, 0.0)
    ]


def test_job_fails_on_missing_source_table(warehouse):
    with pytest.raises(StageFailedError) as exc_info:
        run_daily_elt(warehouse, dict, FRIDAY)
    assert "flight_bookings" in str(exc_info.value.__cause__)


def test_backfill_overwrites_only_dates_in_range(spark, warehouse):
    def create_raw_bookings(price):
        record = f"1,1,1,2025-01-11,2025-01-12,{price},True"
        return create_raw_records(
            spark, *[(day, "hotel_bookings.csv", record) for day in (FRIDAY, SATURDAY)]
        )

    friday_row = (FRIDAY, None, 0, 1, 0.0, 100.0)
    backfill_daily_fact(warehouse, create_raw_bookings(100))
    backfilled_df = backfill_daily_fact(
        warehouse, create_raw_bookings(200), SATURDAY, SATURDAY
    )
    assert to_sorted_tuples(backfilled_df) == [
        friday_row,
        (SATURDAY, SATURDAY, 0, 1, 0.0, 200.0),
    ]

    assert to_sorted_tuples(
        backfill_daily_fact(warehouse, create_raw_bookings("much"), first=SATURDAY)
    ) == [friday_row]
    quarantined_df = warehouse.quarantine(DAILY_FACT_BY_RUN).read()
    assert to_sorted_tuples(quarantined_df.select("run_date", "reason")) == [
        (SATURDAY, "bad_value")
    ]
