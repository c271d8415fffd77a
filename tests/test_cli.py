"""End-to-end CLI tests covering an operator's daily workflows."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import assert_matches_sql, get_sample_dir, to_sorted_tuples
from tripmart.catalog import discover_queries
from tripmart.cli import main
from tripmart.jobs.crosscheck_sql import (
    DAILY_SNAPSHOT_RUN_SQL,
    ELT_BACKFILL_SQL,
    FLIGHT_CHANGES_MERGE_SQL,
    LOAD_STAGING_TABLES_SQL,
)
from tripmart.plans.crosscheck_sql import (
    FACT_DAILY_BOOKINGS_SQL,
    REPORT_LATEST_DAYS_SQL,
)
from tripmart.streaming.crosscheck_sql import STREAM_HOTEL_SNAPSHOT_SQL


@pytest.fixture
def tables():
    return get_sample_dir("sf0.001")


@pytest.fixture
def run(spark, warehouse):
    return lambda *args: main([*args, "--warehouse", str(warehouse.root)], spark)


@pytest.fixture
def result_of(spark, run, tmp_path_factory):
    def run_and_read_output(*args):
        output_path = str(tmp_path_factory.mktemp("output") / "rows")
        assert run(*args, "--output", output_path) == 0
        return spark.read.parquet(output_path)

    return run_and_read_output


def test_daily_workflow_end_to_end(spark, run, result_of, tables, capsys):
    assert run("daily", "--tables", tables, "--run-date", "2025-01-11") == 0
    assert run("snapshot", "--run-date", "2025-01-11") == 0
    assert_matches_sql(result_of("report", "days"), REPORT_LATEST_DAYS_SQL, tables)

    query = "SELECT nk_hotel_id FROM dim_hotel_snapshot WHERE nk_hotel_id = :id"
    assert to_sorted_tuples(result_of("sql", query, "--parameters", '{"id": 0}')) == [
        (0,)
    ]

    assert run("test") == 1
    assert "departure_date" in capsys.readouterr().out
    assert run("test", "histories") == 0
    for suite in ("source-keys", "source-references", "source-values"):
        assert run("test", suite) == 1
        assert "flight_bookings" in capsys.readouterr().out

    assert run("publish") == 0
    assert "snapshots.dim_hotel_snapshot" in capsys.readouterr().out
    assert_matches_sql(
        spark.table("final.fact_daily_bookings"), FACT_DAILY_BOOKINGS_SQL, tables
    )


def test_update_and_delete_print_affected_row_counts(spark, warehouse, run, capsys):
    warehouse.staging("numbers").replace(spark.range(5))
    warehouse.staging("chosen").replace(spark.range(2))
    run(
        "update",
        "numbers",
        "--set",
        "id=id * :n",
        "--where",
        "id = 4",
        "--parameters",
        '{"n": 2}',
    )
    run("delete", "numbers", "--where", "true", "--among", "SELECT id FROM chosen")
    assert capsys.readouterr().out.split() == ["1", "2"]
    assert to_sorted_tuples(spark.table("staging.numbers")) == [(2,), (3,), (8,)]


def test_export_and_query_over_jdbc(spark, warehouse, run, capsys):
    jdbc_args = [
        "--jdbc-url",
        "jdbc:derby:memory:exports;create=true",
        "--schema",
        "shop",
    ]
    warehouse.model("numbers").replace(spark.range(100))
    run("export", "numbers", *jdbc_args)
    query = 'SELECT SUM("id") AS total FROM "shop"."numbers" WHERE "id" >= :least'
    main(["database-sql", query, "--parameters", '{"least": 98}', *jdbc_args], spark)
    assert "197" in capsys.readouterr().out


def test_unused_lists_directories_without_deleting_them(spark, warehouse, run, capsys):
    version_dirs = []
    for n_rows in (1, 2, 3):
        file_uri, *_ = (
            warehouse.model("numbers").replace(spark.range(n_rows)).inputFiles()
        )
        version_dirs.append(Path(urlparse(file_uri).path).parent)
    run("unused", "--keep", "2")
    assert capsys.readouterr().out.split() == [str(version_dirs[0])]
    assert all(version_dir.exists() for version_dir in version_dirs)


def test_load_landed_and_append_csv_populate_staging(
    warehouse, run, result_of, tables, tmp_path
):
    loaded_df = result_of("load-landed", "--tables", tables)
    assert_matches_sql(loaded_df, LOAD_STAGING_TABLES_SQL, tables)

    csv_path = tmp_path / "more.csv"
    csv_path.write_text(
        "hotel_id,hotel_name,hotel_address,city,country,hotel_score\n-1,Inn,,,NA,7\n"
    )
    run("append-csv", "hotel", str(csv_path))
    appended_df = warehouse.staging("hotel").read().filter("hotel_id = -1")
    assert to_sorted_tuples(appended_df) == [(-1, "Inn", None, None, None, 7.0)]


def test_replay_history_is_idempotent(result_of, awkward_folder):
    for _ in range(2):
        runs = result_of("replay-history", "--tables", awkward_folder)
        assert_matches_sql(runs, DAILY_SNAPSHOT_RUN_SQL, awkward_folder)


def test_backfill(run, result_of, tables):
    run("backfill", "--tables", tables, "--first", "2025-01-09", "--last", "2025-01-11")
    backfilled_df = result_of("sql", "FROM fact_daily_bookings_by_run")
    assert_matches_sql(backfilled_df, ELT_BACKFILL_SQL, tables)


def test_merge_changes(spark, warehouse, run, result_of, tables):
    flights = spark.read.parquet(f"{tables}/flight_bookings.parquet")
    warehouse.staging("flight_bookings").replace(flights)
    run("merge-changes", "--tables", tables)
    active_flights_sql = """
        SELECT * EXCEPT (change_id, change_kind, changed_at), change_id AS last_change_id
        FROM current_flights WHERE change_kind IS DISTINCT FROM 'delete'
    """
    assert_matches_sql(
        result_of("sql", active_flights_sql), FLIGHT_CHANGES_MERGE_SQL, tables
    )


def test_stream_processes_available_data_and_stops(run, result_of, tables, tmp_path):
    inbox = tmp_path / "inbox" / "hotel_extracts"
    inbox.mkdir(parents=True)
    shutil.copy(Path(tables) / "hotel_extracts.parquet", inbox)
    run("stream", "hotel_history", "--inbox", str(inbox.parent))
    assert_matches_sql(
        result_of("sql", "FROM hotel_history"), STREAM_HOTEL_SNAPSHOT_SQL, tables
    )


def test_every_query_is_listed_with_description(spark, capsys):
    main(["queries"], spark)
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())
