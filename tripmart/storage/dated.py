"""Out-of-order run handling for tables that every run overwrites.

Each table records its ``run_date`` in the commit metadata, and an older run must never overwrite
newer data. A run that finishes after a later one writes to a separate backfill table, which its
downstream stages and the history job read instead.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tripmart.storage.tables import StoredTable, Version


def resolve_table_for_run(table: StoredTable, run_date: date) -> StoredTable:
    """Return the write target: ``table``, or a backfill table if it already holds a later run."""
    return (
        _get_backfill_table(table, run_date)
        if _is_from_later_run(table.version(), run_date)
        else table
    )


def read_run(table: StoredTable, run_date: date, version_number: int) -> DataFrame:
    """Read a version written by a run, using the run's backfill table if it exists."""
    backfill_table = _get_backfill_table(table, run_date)
    return (backfill_table if backfill_table.exists() else table).read_version(
        version_number
    )


def get_version_as_of(
    table: StoredTable, run_date: date
) -> tuple[StoredTable, Version]:
    """Return the main or backfill table and its latest version as of ``run_date``."""
    backfill_table = _get_backfill_table(table, run_date)
    table = backfill_table if backfill_table.exists() else table
    version = table.version()
    while _is_from_later_run(version, run_date):
        version = table.version(version.number - 1)
    return table, version


def _is_from_later_run(version: Version, run_date: date) -> bool:
    return version.note.get("run_date", "") > run_date.isoformat()


def _get_backfill_table(table: StoredTable, run_date: date) -> StoredTable:
    return StoredTable(table.path / "overtaken" / run_date)
