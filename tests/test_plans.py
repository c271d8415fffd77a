"""Tests for the physical plans of the queries that matter most at scale."""

import re
from datetime import date

import pytest

from tests.support import get_sample_dir, session_settings, table, to_sorted_tuples
from tripmart.analytics import fares
from tripmart.clock import DEFAULT_RUN_DATE, build_time
from tripmart.functions.keys import surrogate_key
from tripmart.operators.frames import union_all
from tripmart.operators.history import detect_changes
from tripmart.operators.joins import can_broadcast
from tripmart.plans import facts
from tripmart.plans.bookings import parse_date_columns
from tripmart.plans.dimensions import build_calendar
from tripmart.plans.star_schema import (
    FLIGHT_FACT,
    build_dimensions,
    read_period,
    rebuild_models,
)
from tripmart.quality.checks import run_tests
from tripmart.quality.loading import type_drift
from tripmart.quality.model_tests import MODEL_TESTS
from tripmart.sources.parquet import read_source, read_table

BUILT_AT = build_time(DEFAULT_RUN_DATE)

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def source(spark):
    return read_source(spark, get_sample_dir("sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_plan_nodes(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_flight_fact_broadcasts_small_dimensions_without_shuffle(source, plan_of):
    plan = plan_of(
        facts.build_flight_fact(
            source["flight_bookings"], build_dimensions(source, BUILT_AT)
        )
    )
    assert (
        count_plan_nodes(plan, "BroadcastHashJoin"),
        count_plan_nodes(plan, "Exchange"),
    ) == (5, 0)


def test_large_dimensions_use_salted_join_instead_of_broadcast(
    source, plan_of, without_broadcasts
):
    plan = plan_of(
        facts.build_hotel_fact(
            source["hotel_bookings"], build_dimensions(source, BUILT_AT)
        )
    )
    assert "Broadcast" not in plan and "_salt" in plan


def test_large_dimension_with_few_unmatched_ids_avoids_fact_shuffle(
    spark, source, plan_of
):
    flights = source["flight_bookings"]
    dimensions = build_dimensions(source, BUILT_AT)
    expected = to_sorted_tuples(facts.build_flight_fact(flights, dimensions))

    extra_customers = spark.range(10**12, 10**12 + 2_000_000).toDF("nk_customer_id")
    extra_customers = extra_customers.withColumn(
        "sk_customer_id", surrogate_key("nk_customer_id")
    )
    dimensions["dim_customers"] = union_all(
        [dimensions["dim_customers"], extra_customers]
    )
    assert not can_broadcast(dimensions["dim_customers"].select("nk_customer_id"))
    fact = facts.build_flight_fact(flights, dimensions)
    assert count_plan_nodes(plan_of(fact), "Exchange") == 0
    assert to_sorted_tuples(fact) == expected


def test_non_broadcastable_unmatched_ids_use_shuffled_hash_join_without_sort(
    spark, plan_of
):
    ids = [(1, 7), (1, 7), (1, 8), (2, 7), (2, None), (None, 8)]
    rows = [
        {"trip_id": 1, "customer_id": customer, "hotel_id": hotel}
        for customer, hotel in ids
    ]
    dim_sources = {
        "customers": table(spark, "customers", [{"customer_id": 1}]),
        "hotel": table(spark, "hotel", [{"hotel_id": 7}]),
    }
    stays = table(spark, "hotel_bookings", rows)
    dimensions = build_dimensions(dim_sources, BUILT_AT)
    expected = to_sorted_tuples(facts.build_hotel_fact(stays, dimensions))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        fact = facts.build_hotel_fact(stays, dimensions)
        plan = plan_of(fact)
        assert (
            count_plan_nodes(plan, "ShuffledHashJoin"),
            count_plan_nodes(plan, "Sort"),
        ) == (2, 0)
        assert "BuildLeft" not in plan
        assert to_sorted_tuples(fact) == expected


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_duplicate_dimension_keys_do_not_fan_out_bookings(
    spark, source, broadcast_limit
):
    stays = source["hotel_bookings"]
    dimensions = build_dimensions(source, BUILT_AT)
    expected = to_sorted_tuples(facts.build_hotel_fact(stays, dimensions))
    duplicated_dims = {name: df.union(df) for name, df in dimensions.items()}
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert (
            to_sorted_tuples(facts.build_hotel_fact(stays, duplicated_dims)) == expected
        )


def test_daily_fact_prunes_columns_and_has_no_joins(source, plan_of):
    flights = parse_date_columns(source["flight_bookings"], "departure_date")
    stays = parse_date_columns(source["hotel_bookings"], "check_in_date")
    plan = plan_of(facts.build_daily_fact(flights, stays, DEFAULT_RUN_DATE))
    assert re.findall("ReadSchema: struct<(.*)>", plan) == [
        "trip_id:bigint,departure_date:string,price:bigint",
        "trip_id:bigint,check_in_date:string,price:bigint",
    ]
    assert "Join" not in plan


def test_date_string_filters_are_pushed_down(source, plan_of):
    plan = plan_of(
        fares.compute_price_elasticity(source["flight_bookings"], DEFAULT_RUN_DATE)
    )
    (pushed_filters,) = re.findall("PushedFilters: (.*)", plan)
    assert "GreaterThanOrEqual(departure_date,2010-01-01)" in pushed_filters
    assert "GreaterThan(price,0)" in pushed_filters


def test_read_period_prunes_year_partitions(source, warehouse):
    fact = rebuild_models(warehouse, source, DEFAULT_RUN_DATE)[FLIGHT_FACT]
    for end_date, expected_partitions in [
        (date(2023, 6, 1), {"2023"}),
        (date(2026, 6, 1), None),
    ]:
        actual = read_period(warehouse, FLIGHT_FACT, date(2023, 5, 1), end_date)
        expected = fact.filter(f"departure_date BETWEEN '2023-05-01' AND '{end_date}'")
        assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
        scanned_partitions = {
            re.search("table_part=(.*)/", file)[1] for file in actual.inputFiles()
        }
        assert scanned_partitions == (
            expected_partitions or {"2023", "2024", "2025", "other"}
        )


def test_detect_changes_compares_hashes_without_sorting_full_rows(
    source, warehouse, plan_of
):
    hotels = build_dimensions(source, BUILT_AT)["dim_hotels"].selectExpr(
        "*", "1 AS run_date"
    )
    plan = plan_of(
        detect_changes(hotels, hotels, "nk_hotel_id", ["city", "hotel_score"])
    )
    exchanges = re.findall(r"\) Exchange\nInput.*", plan)
    assert exchanges and not re.search("city|hotel_name", "".join(exchanges))
    assert "SortAggregate" not in plan


@pytest.mark.parametrize("job", [type_drift])
def test_all_raw_file_types_share_one_scan(spark, plan_of, job):
    records = read_table(spark, get_sample_dir("sf0.001"), "raw_records")
    assert count_plan_nodes(plan_of(job(records)), "Scan parquet") == 1


def test_all_data_tests_share_one_scan_per_model(source, warehouse, plan_of):
    plan = plan_of(
        run_tests(rebuild_models(warehouse, source, DEFAULT_RUN_DATE), MODEL_TESTS)
    )
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (9, 3)


def test_calendar_uses_iso_weeks_with_calendar_years(spark):
    calendar = build_calendar(spark, date(2016, 1, 1), BUILT_AT).orderBy("date_id")
    assert calendar.tail(1)[0][:7] == (date(2016, 1, 1), 2016, 1, 1, 1, 53, "Friday   ")
    assert build_calendar(spark, date(2009, 12, 31), BUILT_AT).isEmpty()
