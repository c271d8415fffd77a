"""SCD Type 2 snapshot tables for customers and hotels."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from tripmart.clock import SNAPSHOT_TIME
from tripmart.functions.dates import at_time, date_literal, time_literal
from tripmart.operators import history
from tripmart.operators.frames import empty_frame
from tripmart.operators.joins import lookup_join
from tripmart.plans.dimensions import CUSTOMERS, HOTELS, Dimension
from tripmart.sources.schemas import SOURCE_SCHEMAS
from tripmart.storage.scratch import materialize, materialize_by
from tripmart.storage.tables import StoredTable

OPEN = "open"
RUN_METRICS = [
    "new_keys",
    "changed_keys",
    "unchanged_keys",
    "absent_keys",
    "total_versions",
]


class ConflictingRowsError(ValueError):
    """Raised when an extract has conflicting rows for one ID, making its state ambiguous."""


@dataclass(frozen=True)
class Snapshot:
    """SCD Type 2 history of a dimension. A change in a ``tracked`` column creates a new version.

    ``extracts`` names the input table with the dimension's historical extracts, and
    ``taken_over`` names the one with history migrated from another warehouse.
    """

    name: str
    dimension: Dimension
    tracked: tuple[str, ...]
    extracts: str
    taken_over: str

    def read(self, table: StoredTable, part: str | None = None) -> DataFrame:
        """Read all stored versions or a single partition. Empty before the first run."""
        if table.exists():
            return table.read(part=part)
        empty_df = empty_frame(table.spark, SOURCE_SCHEMAS[self.dimension.source])
        version_columns = history.version_metadata_columns(
            self.dimension.natural_key, time_literal(datetime.min)
        )
        return self.dimension.build(empty_df, datetime.min).withColumns(version_columns)

    def merge(
        self, table: StoredTable, df: DataFrame, run_date: date
    ) -> dict[str, int]:
        """Atomically merge one run date's dimension rows into the stored history.

        Only the partition with open versions is rewritten. Versions closed by the run go into
        their own immutable partition. Repeating the latest run is a no-op, and an earlier date
        raises ``ValueError``. Returns the ``RUN_METRICS``.
        """
        run_df = df.withColumn("run_date", date_literal(run_date))
        return dict(self.merge_runs(table, run_df, [run_date]))[run_date]

    def merge_runs(
        self, table: StoredTable, df: DataFrame, run_dates: Sequence[date]
    ) -> Iterator[tuple[date, dict[str, int]]]:
        """Like ``merge``, for rows with a ``run_date``: commit each date in order, yielding metrics.

        The input is scanned twice regardless of the number of dates: once to compare keys and
        hashes, and once to fetch the few rows that start a new version.
        """
        metadata = table.version().note
        latest_run = date.fromisoformat(metadata.get("run_date", date.min.isoformat()))
        if min(run_dates, default=latest_run) < latest_run:
            raise ValueError(
                f"{self.name} already holds {latest_run}, later than {min(run_dates)}"
            )
        if latest_run in run_dates:
            yield latest_run, metadata["figures"]
        pending_dates = sorted(
            run_date for run_date in run_dates if run_date > latest_run
        )
        if not pending_dates:
            return

        key = self.dimension.natural_key
        df = df.filter(col("run_date").isin(*map(date_literal, pending_dates)))
        actions_df = materialize(
            history.detect_changes(self.read(table, OPEN), df, key, self.tracked)
        )
        upsert_keys = actions_df.filter(col("action") != history.UNCHANGED).select(
            key, "run_date"
        )
        changes_df = lookup_join(
            df, upsert_keys, upsert_keys.columns, "inner", nulls_match=True
        ).distinct()
        version_columns = history.version_metadata_columns(
            key, at_time("run_date", SNAPSHOT_TIME)
        )
        new_versions_df = materialize_by(
            changes_df.withColumns(version_columns), "run_date"
        )
        action_counts = _count_actions(actions_df)
        open_count, version_count = self._size(table)

        for run_date in pending_dates:
            conflicts, new, changed, unchanged = action_counts.get(
                run_date, (0, 0, 0, 0)
            )
            if conflicts:
                raise ConflictingRowsError(
                    f"{self.dimension.source} of {run_date} disagree on an id"
                )
            absent = open_count - changed - unchanged
            open_count = open_count + new
            version_count = version_count + new + changed
            metrics = dict(
                zip(RUN_METRICS, [new, changed, unchanged, absent, version_count])
            )
            run_versions_df = new_versions_df.filter(
                f"run_date = DATE '{run_date}'"
            ).drop("run_date")
            merged_df = history.apply_scd2_changes(
                self.read(table, OPEN), run_versions_df, key
            )
            write_versions(table, merged_df, run_date, metrics)
            yield run_date, metrics

    def _size(self, table: StoredTable) -> tuple[int, int]:
        """Return open and total version counts, from the last run's metrics unless edited since."""
        metadata = table.version().note
        if metadata.get("edited"):
            return self.read(table, OPEN).count(), self.read(table).count()
        *key_counts, version_count = (
            metadata.get("figures", {}).get(name, 0) for name in RUN_METRICS
        )
        return sum(key_counts), version_count


def write_versions(
    table: StoredTable,
    versions_df: DataFrame,
    run_date: date,
    metrics: dict[str, int],
    afresh: bool = False,
) -> None:
    """Commit open versions and those closed by this run. ``afresh`` overwrites the full history."""
    part = when(col("dbt_valid_to").isNull(), OPEN).otherwise(f"closed-{run_date}")
    metadata = {
        "run_date": str(run_date),
        "figures": metrics,
        "managed_columns": ["dbt_valid_to"],
    }
    partitions_to_drop = table.version().parts if afresh else [OPEN]
    table.replace_parts(versions_df, part, partitions_to_drop, edited=False, **metadata)


def _count_actions(actions_df: DataFrame) -> dict[date, tuple[int, ...]]:
    """Count conflicting, new, changed and unchanged keys per run date."""
    actions = history.NEW, history.CHANGED, history.UNCHANGED
    conditions = [col("action") == action for action in actions]
    counts_df = actions_df.groupBy("run_date").agg(
        *map(count_if, [col("conflicting"), *conditions])
    )
    return {row.run_date: row[1:] for row in counts_df.collect()}


CUSTOMER_SNAPSHOT = Snapshot(
    "dim_customer_snapshot",
    CUSTOMERS,
    ("customer_country",),
    "customer_extracts",
    "customer_history",
)
HOTEL_SNAPSHOT = Snapshot(
    "dim_hotel_snapshot",
    HOTELS,
    ("city", "country", "hotel_score"),
    "hotel_extracts",
    "hotel_history",
)

SNAPSHOTS = (CUSTOMER_SNAPSHOT, HOTEL_SNAPSHOT)
