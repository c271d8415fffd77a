"""Directory layout of a warehouse."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tripmart.storage.files import SharedPath
from tripmart.storage.keyed import current_rows
from tripmart.storage.scratch import scratch_folder
from tripmart.storage.tables import StoredTable

AREAS = ("staging", "models", "snapshots", "live", "quarantine", "audit")

# Maps each published warehouse area to its catalog schema.
VIEW_SCHEMAS = {"staging": "staging", "models": "final", "snapshots": "snapshots"}


class Warehouse:
    """Resolves job output locations under the warehouse root::

        raw/<run date>/<table>.csv/     extracts, as CSV part files
        staging/<table>/                typed copies of the latest extracts
        models/<name>/                  dimension and fact tables
        snapshots/<name>/               SCD Type 2 histories
        live/<name>/                    tables maintained by change feeds and streams
        quarantine/<name>/              rejected rows and their rejection reasons
        audit/<name>/                   test results by run date
        marks/<run date>/<stage>/       stage completion markers and reports
        progress/<name>/                streaming checkpoints

    ``schemas`` maps each area to the catalog schema that completed jobs publish it to.
    """

    def __init__(
        self, spark: SparkSession, root: str, schemas: Mapping[str, str] = VIEW_SCHEMAS
    ):
        self.spark = spark
        self.root = SharedPath(spark, root)
        self.schemas = schemas

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty, unpublished scratch warehouse that is deleted on application exit."""
        return cls(spark, str(scratch_folder(spark, "warehouse")), schemas={})

    def raw(self, run_date: date) -> SharedPath:
        """Return the raw extract directory for a run date."""
        return self.root / "raw" / run_date

    def staging(self, name: str) -> StoredTable:
        """Return the typed staging copy of a source table."""
        return StoredTable(self.root / "staging" / name)

    def model(self, name: str) -> StoredTable:
        """Return a dimension or fact table."""
        return StoredTable(self.root / "models" / name)

    def snapshot(self, name: str) -> StoredTable:
        """Return the SCD Type 2 history table for a dimension."""
        return StoredTable(self.root / "snapshots" / name)

    def live(self, name: str) -> StoredTable:
        """Return a table maintained by a change feed or stream."""
        return StoredTable(self.root / "live" / name)

    def progress(self, name: str) -> SharedPath:
        """Return the checkpoint directory for a streaming query."""
        return self.root / "progress" / name

    def quarantine(self, name: str) -> StoredTable:
        """Return the quarantine table for rows rejected from the named table."""
        return StoredTable(self.root / "quarantine" / name)

    def audit(self, name: str) -> StoredTable:
        """Return an audit table of run results."""
        return StoredTable(self.root / "audit" / name)

    def stored(self, area: str) -> dict[str, StoredTable]:
        """Return the committed tables in one of the ``AREAS``, keyed by name."""
        tables = {
            name: StoredTable(self.root / area / name)
            for name in (self.root / area).names()
        }
        return {name: table for name, table in tables.items() if table.exists()}

    def find(self, name: str) -> StoredTable:
        """Look up a table by name in all areas except quarantine."""
        for area in AREAS:
            if area != "quarantine" and name in (tables := self.stored(area)):
                return tables[name]
        raise LookupError(f"the warehouse has no table {name}")

    def tables(self) -> dict[str, DataFrame]:
        """Return all non-quarantine tables as DataFrames keyed by name, for SQL queries."""
        tables_by_area = [self.stored(area) for area in AREAS if area != "quarantine"]
        return {
            name: current_rows(table)
            for area_tables in tables_by_area
            for name, table in area_tables.items()
        }

    def unused_folders(self, versions_to_keep: int = 1) -> list[str]:
        """List data directories not referenced by each table's latest versions."""
        tables = [table for area in AREAS for table in self.stored(area).values()]
        return [
            folder
            for table in tables
            for folder in table.unused_folders(versions_to_keep)
        ]

    def mark(self, stage: str, run_date: date) -> dict[str, Any] | None:
        """Return a stage's completion report for a run date, or None if it is still pending."""
        marker_dir = self.root / "marks" / run_date / stage
        marker_names = marker_dir.names()
        return (
            json.loads((marker_dir / marker_names[-1]).read_text())
            if marker_names
            else None
        )

    def latest_finished(self, stage: str) -> date | None:
        """Return the latest run date for which a stage has completed, if any."""
        run_dates = map(date.fromisoformat, reversed((self.root / "marks").names()))
        return next(
            (
                run_date
                for run_date in run_dates
                if self.mark(stage, run_date) is not None
            ),
            None,
        )

    def set_mark(
        self, stage: str, run_date: date, report: Mapping[str, Any] | None
    ) -> None:
        """Persist a stage's completion marker for a run date. A None report resets it to pending."""
        marker_dir = self.root / "marks" / run_date / stage
        (marker_dir / f"{len(marker_dir.names()) + 1:04d}.json").create_text(
            json.dumps(report)
        )
