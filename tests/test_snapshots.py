"""Tests for SCD Type 2 snapshots across successive runs."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth

from tests.support import table, to_sorted_tuples
from tripmart.clock import build_time
from tripmart.jobs.history_repair import classify_versions, repair_history
from tripmart.jobs.snapshot import run_snapshots
from tripmart.plans.dimensions import HOTELS
from tripmart.plans.snapshots import HOTEL_SNAPSHOT, RUN_METRICS, ConflictingRowsError
from tripmart.quality.histories import check_history
from tripmart.storage.transactions import StatementRejectedError, transaction

NAN = float("nan")


def dimension(warehouse, day, *hotels):
    rows = [
        dict(zip(["hotel_id", "hotel_name", "city", "hotel_score"], row))
        for row in hotels
    ]
    return HOTELS.build(
        table(warehouse.spark, "hotel", rows), build_time(date(2025, 1, day))
    )


def run_hotel_snapshot(warehouse, day, *hotels):
    """Run the snapshot; return new, changed, unchanged and absent key counts and total versions."""
    inputs = {HOTEL_SNAPSHOT: dimension(warehouse, day, *hotels)}
    metrics = run_snapshots(warehouse, date(2025, 1, day), inputs)[HOTEL_SNAPSHOT]
    return [metrics[name] for name in RUN_METRICS]


def versions(warehouse):
    validity_days = [dayofmonth(name) for name in ("dbt_valid_from", "dbt_valid_to")]
    history = warehouse.snapshot(HOTEL_SNAPSHOT.name).read()
    return to_sorted_tuples(
        history.select("nk_hotel_id", *validity_days, "hotel_name", "city")
    )


def test_only_tracked_column_changes_create_versions(warehouse):
    first = [
        (1, "Inn", "Aville", NAN),
        (2, "Lodge", None, None),
        (3, "Gone", "Cburg", 1.0),
    ]
    second = [
        (1, "Renamed", "Aville", NAN),
        (2, "Lodge", "", None),
        (2, "Lodge", "", None),
    ]
    assert run_hotel_snapshot(warehouse, 1, *first) == [3, 0, 0, 0, 3]
    assert run_hotel_snapshot(warehouse, 2, *second) == [0, 1, 1, 1, 4]
    assert run_hotel_snapshot(warehouse, 3) == [0, 0, 0, 3, 4]
    assert run_hotel_snapshot(
        warehouse, 4, (1, "Renamed", "aville", NAN), *first[1:]
    ) == [0, 2, 1, 0, 6]
    assert versions(warehouse) == [
        (1, 1, 4, "Inn", "Aville"),
        (1, 4, None, "Renamed", "aville"),
        (2, 1, 2, "Lodge", None),
        (2, 2, 4, "Lodge", ""),
        (2, 4, None, "Lodge", None),
        (3, 1, None, "Gone", "Cburg"),
    ]


def test_closed_versions_are_never_rewritten(warehouse):
    snapshot_table = warehouse.snapshot(HOTEL_SNAPSHOT.name)
    run_hotel_snapshot(warehouse, 1, (1, "Inn", "Aville"))
    run_hotel_snapshot(warehouse, 2, (1, "Inn", "Btown"))
    closed_files = snapshot_table.read(part="closed-2025-01-02").inputFiles()
    run_hotel_snapshot(warehouse, 3, (1, "Inn", "Cburg"))
    assert closed_files and set(closed_files) < set(snapshot_table.read().inputFiles())


def test_rerun_is_idempotent_even_without_run_marker(warehouse):
    run_hotel_snapshot(warehouse, 1, (1, "Inn", "Aville"))
    updated_df = dimension(warehouse, 3, (1, "Inn", "Btown"))
    HOTEL_SNAPSHOT.merge(
        warehouse.snapshot(HOTEL_SNAPSHOT.name), updated_df, date(2025, 1, 3)
    )
    before = versions(warehouse)

    assert run_hotel_snapshot(warehouse, 3, (1, "Inn", "Btown")) == [0, 1, 0, 0, 2]
    assert run_hotel_snapshot(warehouse, 1, (1, "Inn", "Aville")) == [1, 0, 0, 0, 1]
    with pytest.raises(ValueError, match="later than"):
        run_hotel_snapshot(warehouse, 2, (1, "Inn", "Cburg"))
    assert versions(warehouse) == before


def test_conflicting_rows_are_rejected_and_retry_succeeds(warehouse):
    run_hotel_snapshot(warehouse, 1, (1, "Inn", "Aville"))
    with pytest.raises(ConflictingRowsError):
        run_hotel_snapshot(warehouse, 2, (1, "Inn", "Btown"), (1, None, "Btown"))
    assert versions(warehouse) == [(1, 1, None, "Inn", "Aville")]
    assert run_hotel_snapshot(warehouse, 2, (1, "Inn", "Btown")) == [0, 1, 0, 0, 2]


def test_snapshot_resumes_after_dml_on_history(warehouse):
    snapshot_table = warehouse.snapshot(HOTEL_SNAPSHOT.name)
    run_hotel_snapshot(warehouse, 1, (1, "Inn", "Aville"), (2, "Lodge", "Aville"))
    run_hotel_snapshot(warehouse, 2, (1, "Inn", "Btown"), (2, "Lodge", "Btown"))
    with transaction(snapshot_table) as txn:
        assert txn.delete("nk_hotel_id = 2") == 2
        with pytest.raises(StatementRejectedError):
            txn.update({"dbt_valid_to": "NULL"})
        with pytest.raises(StatementRejectedError):
            txn.insert(snapshot_table.read())
    assert run_hotel_snapshot(warehouse, 3, (1, "Inn", "Cburg")) == [0, 1, 0, 0, 3]
    assert [version[:3] for version in versions(warehouse)] == [
        (1, 1, 2),
        (1, 2, 3),
        (1, 3, None),
    ]


def test_repaired_history_is_valid_and_accepts_new_runs(spark, warehouse):
    invalid_history = [
        (1, "Aville"),
        (None, "Lost"),
        (3, "Typo"),
        (3, "Btown"),
        (4, "Btown"),
    ]
    rows = [
        {"version_id": version_id, "nk_hotel_id": 1, "hotel_name": "Inn", "city": city}
        | {"dbt_valid_from": day and datetime(2025, 1, day, 6)}
        for version_id, (day, city) in enumerate(invalid_history)
    ]
    repair_history(warehouse, HOTEL_SNAPSHOT, table(spark, "hotel_history", rows))
    quarantined = (
        warehouse.quarantine(HOTEL_SNAPSHOT.name).read().select("city", "action")
    )
    assert to_sorted_tuples(quarantined) == [
        ("Btown", "merged"),
        ("Lost", "undated"),
        ("Typo", "superseded"),
    ]

    assert run_hotel_snapshot(warehouse, 4, (1, "Inn", "Cburg")) == [0, 1, 0, 0, 3]
    assert [version[1:3] for version in versions(warehouse)] == [
        (1, 3),
        (3, 4),
        (4, None),
    ]
    history = warehouse.snapshot(HOTEL_SNAPSHOT.name).read()
    assert check_history(HOTEL_SNAPSHOT, history).filter("NOT passed").isEmpty()
    reclassified = classify_versions(
        HOTEL_SNAPSHOT, history.withColumn("version_id", F.hash("dbt_scd_id"))
    )
    assert to_sorted_tuples(reclassified.select("action").distinct()) == [("kept",)]
