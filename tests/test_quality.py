"""Tests for data quality checks, using tables that violate each rule."""

from collections import Counter
from dataclasses import astuple
from datetime import date

import pytest

from tests.support import (
    create_df,
    session_settings,
    table,
    to_sorted_tuples,
    write_tables,
)
from tripmart.analytics.volumes import detect_volume_anomalies
from tripmart.clock import build_time
from tripmart.plans import facts
from tripmart.plans.snapshots import CUSTOMER_SNAPSHOT
from tripmart.plans.star_schema import build_dimensions
from tripmart.quality.checks import DataTest, run_tests
from tripmart.quality.gate import publish_valid_stays
from tripmart.quality.histories import check_history
from tripmart.quality.model_tests import MODEL_TESTS, check_fact_dates
from tripmart.quality.queries import warehouse_data_tests
from tripmart.quality.source_keys import check_primary_key
from tripmart.storage.scratch import materialize
from tripmart.storage.tables import StoredTable

RUN_DATE = date(2025, 1, 11)


def test_model_tests_are_declared_on_expected_columns():
    date_key = ("dim_date", "date_id")
    expected = [("dim_hotels", "hotel_name", "not_null", None)]
    for name in ("customer", "airline", "airport", "aircraft", "hotel"):
        for prefix, test in [("sk", "primary_key"), ("nk", "unique")]:
            column = f"dim_{name}s", f"{prefix}_{name}_id"
            expected += [(*column, "not_null", None), (*column, test, None)]
    required_columns = (
        "date_id year quarter month day week day_of_week created_at updated_at".split()
    )
    expected += [("dim_date", column, "not_null", None) for column in required_columns]
    expected += [(*date_key, test, None) for test in ("unique", "primary_key")]
    expected += [
        (f"fact_{kind}_bookings", "trip_id", "not_null", None)
        for kind in ("flight", "hotel")
    ]
    foreign_keys = [
        ("flight", "departure_date", date_key),
        ("flight", "sk_customer_id", ("dim_customers", "sk_customer_id")),
        ("flight", "sk_airline_id", ("dim_airlines", "sk_airline_id")),
        ("flight", "sk_aircraft_id", ("dim_aircrafts", "sk_aircraft_id")),
        ("flight", "sk_airport_src", ("dim_airports", "sk_airport_id")),
        ("flight", "sk_airport_dst", ("dim_airports", "sk_airport_id")),
        ("hotel", "check_in_date", date_key),
        ("hotel", "check_out_date", date_key),
        ("hotel", "sk_customer_id", ("dim_customers", "sk_customer_id")),
        ("hotel", "sk_hotel_id", ("dim_hotels", "sk_hotel_id")),
        ("daily", "fact_date", date_key),
    ]
    expected += [
        (f"fact_{kind}_bookings", name, "foreign_key", ref)
        for kind, name, ref in foreign_keys
    ]
    assert len(set(expected)) == 45
    assert Counter(map(astuple, MODEL_TESTS)) == Counter(expected)


def test_data_tests_build_full_fact_tables_without_sorting(
    spark, tmp_path, writes_sort
):
    days = ["2009-12-31", "2024-06-01", "2025-01-12", "2026-01-01", None]
    stays = [
        {"trip_id": trip_id, "check_in_date": day} for trip_id, day in enumerate(days)
    ]
    results = warehouse_data_tests(spark, write_tables(tmp_path, hotel_bookings=stays))
    assert to_sorted_tuples(results.filter("NOT passed")) == [
        ("fact_hotel_bookings", "check_in_date", "foreign_key", 3, False)
    ]
    assert set(writes_sort.values()) == {False}


def test_facts_with_unknown_ids_are_validated_without_sorting(
    spark, tmp_path, monkeypatch, capsys, without_broadcasts
):
    stage_by = StoredTable.stage_by

    def explain_and_stage(stored, rows, part):
        rows.explain()
        return stage_by(stored, rows, part)

    monkeypatch.setattr(StoredTable, "stage_by", explain_and_stage)
    hotels = [{"hotel_id": 7, "hotel_name": "Inn"}]
    booked_ids = [7, 8, 8, None]
    stays = [
        {"trip_id": 1, "hotel_id": hotel, "check_in_date": "2009-12-31"}
        for hotel in booked_ids
    ]
    folder = write_tables(tmp_path, hotel_bookings=stays, hotel=hotels)
    assert to_sorted_tuples(
        warehouse_data_tests(spark, folder).filter("NOT passed")
    ) == [("fact_hotel_bookings", "check_in_date", "foreign_key", 4, False)]
    plans = capsys.readouterr().out
    assert "Exchange" in plans and "Sort" not in plans


def test_large_dimension_ids_are_not_broadcast(spark, tmp_path, monkeypatch, capsys):
    unknown_ids = []

    def explain_and_materialize(df):
        unknown_ids.extend(to_sorted_tuples(df))
        df.explain()
        return materialize(df)

    monkeypatch.setattr(facts, "materialize", explain_and_materialize)
    hotels = [
        {"hotel_id": hotel, "hotel_name": "Inn"} for hotel in [*range(4000), 7, None]
    ]
    stays = [
        {"trip_id": 1, "hotel_id": hotel} for hotel in (0, 7, 7, -1, 4000, 4000, None)
    ]
    folder = write_tables(tmp_path, hotel_bookings=stays, hotel=hotels)
    # The hotel IDs exceed this threshold in memory, but their file-based size estimate is below it.
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "48k"}):
        assert to_sorted_tuples(
            warehouse_data_tests(spark, folder).filter("NOT passed")
        ) == [
            ("dim_hotels", "nk_hotel_id", "not_null", 1, False),
            ("dim_hotels", "nk_hotel_id", "unique", 1, False),
            ("dim_hotels", "sk_hotel_id", "primary_key", 1, False),
        ]
    assert unknown_ids == [(-1,), (4000,)]
    plans = capsys.readouterr().out
    assert "Exchange" in plans and "Broadcast" not in plans and "Sort" not in plans


def test_run_tests_counts_failures_for_each_test_type(spark):
    child_rows = [(1, ""), (3, None), (3, "NA"), (None, "a")]
    models = {
        "parent": create_df(spark, "id int", zip([1, 1, 1, 2, None, None])),
        "child": create_df(spark, "ref long, note string", child_rows),
        "nothing": create_df(spark, "id long", []),
    }
    failures = {
        DataTest("child", "note", "not_null"): 1,
        DataTest("child", "ref", "foreign_key", ("parent", "id")): 2,
        DataTest("nothing", "id", "primary_key"): 0,
        DataTest("parent", "id", "not_null"): 2,
        DataTest("parent", "id", "primary_key"): 3,
        DataTest("parent", "id", "unique"): 1,
    }
    assert to_sorted_tuples(run_tests(models, list(failures))) == [
        (test.model, test.column, test.test, count, count == 0)
        for test, count in failures.items()
    ]


@pytest.mark.parametrize(
    "test, parent", [("sorted", None), ("foreign_key", None), ("unique", ("a", "b"))]
)
def test_invalid_data_test_definition_is_rejected(test, parent):
    with pytest.raises(ValueError):
        DataTest("model", "column", test, parent)


def test_keys_with_nulls_are_not_counted_as_duplicates(spark):
    keys = [
        (1, "a"),
        (1, "a"),
        (1, "a"),
        (1, "A"),
        (1, ""),
        (1, None),
        (1, None),
        (None, "a"),
    ]
    seats = create_df(spark, "trip long, seat string", keys)
    results = check_primary_key("seats", seats, ["trip", "seat"])
    assert to_sorted_tuples(results) == [("seats", 8, 3, 1, 3, False)]


def test_fact_date_checks_count_affected_bookings(spark):
    null_date_rows = [(None, 5, 0), (None, 0, 7)]
    rows = [
        *null_date_rows,
        (RUN_DATE, 1, 2),
        (RUN_DATE, 3, 4),
        (date(2025, 1, 1), 9, 9),
    ]
    schema = "fact_date date, total_flight_bookings long, total_hotel_bookings long"
    results = check_fact_dates(create_df(spark, schema, rows))
    assert to_sorted_tuples(results) == [("not_null", 2, 5, 7), ("unique", 1, 4, 6)]


def test_quarantined_stays_preserve_source_values(spark, warehouse):
    valid = {"trip_id": 1, "hotel_id": 0, "check_in_date": "2025-01-11"}
    invalid = {
        "trip_id": 2,
        "customer_id": 9,
        "check_out_date": "2023-02-29",
        "price": 50,
    }
    source = {
        "hotel": table(spark, "hotel", [{"hotel_id": 0}]),
        "customers": table(spark, "customers", []),
    }
    dimensions = build_dimensions(source, build_time(RUN_DATE))
    stays = table(spark, "hotel_bookings", [valid, valid, invalid])
    publish_valid_stays(warehouse, stays, dimensions, RUN_DATE)

    (published,) = warehouse.model("fact_hotel_bookings").read().collect()
    assert (published.trip_id, published.check_in_date, published.copies) == (
        1,
        RUN_DATE,
        2,
    )
    assert published.sk_hotel_id == dimensions["dim_hotels"].first().sk_hotel_id
    assert to_sorted_tuples(warehouse.quarantine("fact_hotel_bookings").read()) == [
        (2, 9, None, None, "2023-02-29", 50, None, 1, "customer_id,check_out_date")
    ]


def test_invalid_history_fails_every_check(spark):
    # Each row is (customer ID, country, valid-from day, valid-to day).
    versions = [
        *[(1, "sound", 1, 2), (1, None, 2, None)],
        (2, "closed for good", 1, 2),
        *[(3, "open twice", 1, None), (3, "again", 2, None)],
        *[(4, "same after a gap", 1, 2), (4, "same after a gap", 3, None)],
        *[(5, "empty", 1, 1), (5, "later", 2, None)],
    ]
    history = create_df(
        spark, "id long, country string, start int, end int", versions
    ).selectExpr(
        "IF(id = 2, NULL, md5(string(id))) AS sk_customer_id",
        "id AS nk_customer_id",
        "country AS customer_country",
        "make_timestamp_ntz(2025, 1, start, 5, 0, 0) AS dbt_valid_from",
        "make_timestamp_ntz(2025, 1, end, 5, 0, 0) AS dbt_valid_to",
    )
    assert to_sorted_tuples(
        check_history(CUSTOMER_SNAPSHOT, history).select("rule", "failures")
    ) == [
        ("differs_from_previous", 1),
        ("ends_after_its_start", 1),
        ("ends_where_next_starts", 3),
        ("key_follows_from_id", 1),
        ("latest_is_open", 1),
    ]


def test_detects_volume_drop_and_spike_with_weekly_seasonality(spark):
    days = spark.range(140).selectExpr(
        "id", f"date_sub(DATE '{RUN_DATE}', int(id)) AS day"
    )
    baseline = "IF(weekday(day) = 6, 300, 100) + id % 5"
    volume = f"({baseline}) * CASE id WHEN 3 THEN 0 WHEN 20 THEN 2 ELSE 1 END"
    flights = days.selectExpr(
        "string(day) AS departure_date",
        f"explode(array_repeat(100L, int({volume}))) AS price",
    )
    anomalies = detect_volume_anomalies(
        flights, table(spark, "hotel_bookings", []), RUN_DATE
    )
    after_warmup = anomalies.filter("date_id >= DATE '2024-11-01'").select(
        "date_id", "direction"
    )
    assert to_sorted_tuples(after_warmup) == [
        (date(2024, 12, 22), "spike"),
        (date(2025, 1, 8), "drop"),
    ]
