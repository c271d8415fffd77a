"""Tests for incremental updates to stored tables between full builds."""

from datetime import date, datetime
from hashlib import md5

from tests.support import table, to_sorted_tuples
from tripmart.clock import build_time
from tripmart.jobs.corrections import infer_members, repair_customer_keys
from tripmart.jobs.flight_changes import (
    FlightBookingsTable,
    append_new_bookings,
    daily_flight_figures,
    restate_daily_figures,
)
from tripmart.plans.dimensions import CUSTOMERS
from tripmart.plans.facts import build_flight_fact, with_dimension_keys
from tripmart.plans.star_schema import build_dimensions, rebuild_models, write_models
from tripmart.quality.checks import run_tests
from tripmart.quality.model_tests import MODEL_TESTS
from tripmart.sources.schemas import SOURCE_SCHEMAS

RUN_DATE = date(2025, 1, 18)


def seat(trip_id, price=100, **overrides):
    return {
        "trip_id": trip_id,
        "flight_number": "AB1",
        "seat_number": "1A",
        "price": price,
        **overrides,
    }


def change(change_id, kind, hour, booking):
    timestamps = {
        "changed_at": datetime(2025, 1, 12, hour),
        "received_at": datetime(2025, 1, 13),
    }
    return {"change_id": change_id, "change_kind": kind, **timestamps, **booking}


def test_late_and_replayed_batches_do_not_overwrite_newer_changes(spark, warehouse):
    target = FlightBookingsTable(warehouse)
    target.start(table(spark, "flight_bookings", [seat(1), seat(2), seat(3), seat(3)]))
    extract_files = set(target.read().inputFiles())
    newer = [change(1, "delete", 9, seat(1)), change(3, "update", 9, seat(2, None))]
    older = [change(9, "update", 8, seat(1, 5)), change(2, "delete", 9, seat(2))]
    for batch in (newer, older, [change(4, "update", 1, seat(4, 7))], older):
        target.merge(table(spark, "flight_changes", batch))

    bookings = target.read().select("trip_id", "price", "last_change_id")
    assert to_sorted_tuples(bookings) == [(2, None, 3), (3, 100, None), (4, 7, 4)]
    assert extract_files < set(bookings.inputFiles())


def test_current_bookings_resync_from_new_extract(spark, warehouse):
    target = FlightBookingsTable(warehouse)
    staging = warehouse.staging("flight_bookings")
    change_feed = table(spark, "flight_changes", [change(1, "update", 9, seat(1, 5))])

    def sync_and_read_prices():
        target.follow(staging)
        return to_sorted_tuples(target.read().select("trip_id", "price"))

    staging.replace(table(spark, "flight_bookings", [seat(1)]), run_date="2025-01-11")
    target.follow(staging)
    target.merge(change_feed)
    assert sync_and_read_prices() == [(1, 5)]

    staging.replace(
        table(spark, "flight_bookings", [seat(1, 7), seat(2)]), run_date="2025-01-13"
    )
    target.follow(staging)
    target.merge(change_feed)
    assert sync_and_read_prices() == [(1, 7), (2, 100)]


def test_append_new_bookings_is_idempotent(spark, warehouse):
    target = warehouse.staging("flight_bookings")
    target.replace(table(spark, "flight_bookings", [seat(1)]))
    change_feed = table(
        spark, "flight_changes", [change(1, "insert", 9, seat(2, 5))] * 2
    )
    for _ in range(2):
        assert to_sorted_tuples(append_new_bookings(target, change_feed)) == [
            (date(2025, 1, 13), 1, 2, 105)
        ]


def test_restatement_drops_empty_days_keeps_unaffected_days_and_is_idempotent(
    spark, warehouse
):
    rescheduled = seat(1, departure_date="2025-01-01")
    unchanged = seat(2, 50, departure_date="2025-01-02")
    flights = table(spark, "flight_bookings", [rescheduled, rescheduled, unchanged])
    update = change(1, "update", 9, seat(1, 70, departure_date="2025-01-03"))
    change_feed = table(spark, "flight_changes", [update])
    target = warehouse.live("figures")
    target.replace(daily_flight_figures(flights, RUN_DATE))
    for _ in range(2):
        report = restate_daily_figures(target, flights, change_feed, RUN_DATE)
        assert to_sorted_tuples(report) == [
            (date(2025, 1, 1), 2, 0, 100, 0),
            (date(2025, 1, 3), 0, 1, 0, 70),
        ]
        assert to_sorted_tuples(target.read()) == [
            (date(2025, 1, 2), 1, 50, 1),
            (date(2025, 1, 3), 1, 70, 1),
        ]


def test_repair_backfills_customer_keys_without_rewriting_linked_rows(spark, warehouse):
    def build_customer_dim(*ids):
        df = table(
            spark, "customers", [{"customer_id": customer_id} for customer_id in ids]
        )
        return CUSTOMERS.build(df, build_time(RUN_DATE))

    ids = [1, 2, 2, 3, 4, None]
    flights = table(
        spark, "flight_bookings", [seat(n or 0, customer_id=n) for n in ids]
    )
    target = warehouse.model("fact_flight_bookings")
    foreign_keys = {"customer_id": CUSTOMERS}
    target.replace(
        with_dimension_keys(
            flights, foreign_keys, {CUSTOMERS.name: build_customer_dim(1)}
        )
    )

    repair_customer_keys(target, build_customer_dim(2))
    linked_partitions = {
        name: path for name, path in target.version().parts.items() if "linked" in name
    }
    report = repair_customer_keys(target, build_customer_dim(3)).select(
        "customer_id", "status"
    )
    assert to_sorted_tuples(report) == [
        (3, "repaired"),
        (4, "still_unknown"),
        (None, "no_customer"),
    ]
    assert (
        linked_partitions and linked_partitions.items() < target.version().parts.items()
    )
    assert to_sorted_tuples(target.read().select("customer_id", "sk_customer_id")) == [
        (n, md5(str(n).encode()).hexdigest() if n in (1, 2, 3) else None) for n in ids
    ]


def test_infer_members_resolves_unmatched_ids_and_is_idempotent(spark, warehouse):
    rows_by_table = {
        "customers": [{"customer_id": 1, "customer_country": "Aland"}],
        "flight_bookings": [seat(1, customer_id=1), seat(2, customer_id=2), seat(3)],
        "hotel_bookings": [{"trip_id": 2, "customer_id": 2}],
    }
    staging = {
        name: table(spark, name, rows_by_table.get(name, [])) for name in SOURCE_SCHEMAS
    }
    write_models(warehouse, build_dimensions(staging, build_time(RUN_DATE)), RUN_DATE)
    for _ in range(2):
        inferred = infer_members(warehouse, staging, RUN_DATE)
        assert to_sorted_tuples(inferred) == [
            ("dim_customers", "2", md5(b"2").hexdigest())
        ]

    customers = warehouse.model(CUSTOMERS.name).read()
    fact = build_flight_fact(staging["flight_bookings"], warehouse.tables())
    joined = fact.join(customers, "sk_customer_id").select(
        "trip_id", "customer_country"
    )
    assert to_sorted_tuples(joined) == [(1, "Aland"), (2, None)]


def test_rebuild_with_inferred_members_resolves_unmatched_ids_and_passes_data_tests(
    spark, warehouse
):
    rows_by_table = {"hotel_bookings": [{"trip_id": 2, "hotel_id": 9}]}
    staging = {
        name: table(spark, name, rows_by_table.get(name, [])) for name in SOURCE_SCHEMAS
    }
    models = rebuild_models(warehouse, staging, RUN_DATE, infer_members=True)
    joined = models["fact_hotel_bookings"].join(models["dim_hotels"], "sk_hotel_id")
    assert to_sorted_tuples(joined.select("trip_id", "hotel_name")) == [
        (2, "(not yet known)")
    ]
    assert run_tests(models, MODEL_TESTS).filter("NOT passed").isEmpty()
