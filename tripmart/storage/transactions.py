"""Atomic insert, update and delete transactions on a stored table."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_extract

from tripmart.functions.text import quoted
from tripmart.operators.joins import lookup_join
from tripmart.session import run_concurrently
from tripmart.sources.sql import run_query
from tripmart.storage.scratch import materialize
from tripmart.storage.tables import (
    SchemaMismatchError,
    StoredTable,
    Version,
    conform_to_schema,
    observe_row_counts,
)

logger = logging.getLogger(__name__)

Parameters = Mapping[str, Any] | None

# Captures a data file's directory relative to the table root, as recorded in the manifest.
_DATA_FOLDER_PATTERN = r".*/(data/[0-9a-f]{32}(?:/[^/]+)?)/[^/]+$"


class StatementRejectedError(ValueError):
    """Raised when a statement would violate an invariant of the job that owns the table."""


class Transaction:
    """A sequence of statements that see each other's changes, hidden from readers until commit.

    Conditions and new values are Spark SQL expressions with ``:name`` parameter markers.
    ``among`` restricts a statement to the rows that match it on all of its columns, like a semi
    join. Each statement returns the number of affected rows.

    Only partitions with matching rows are rewritten. Partition names and commit metadata are
    preserved, so the owning job can keep using the table. Tables maintained by a change feed or
    stream are rejected, as are statements that could put a row in the wrong partition.
    """

    def __init__(self, table: StoredTable):
        self._table = table
        self._pending = table.version()
        if self._pending.schema is None:
            raise FileNotFoundError(f"no table has been stored at {table.path}")
        if self._pending.note.keys() & {"key", "batch"}:
            raise StatementRejectedError(
                f"{table.path} follows a feed; send the change through that"
            )

    def read(self) -> DataFrame:
        """Read the table, including this transaction's uncommitted changes."""
        return self._table.read(self._pending)

    def insert(self, df: DataFrame) -> int:
        """Insert rows, matching columns by name."""
        self._check_settable(self._pending.schema.names)
        df, observation = observe_row_counts(
            conform_to_schema(df, self._pending.schema)
        )
        folder = self._table.stage(df)
        self._pending = replace(
            self._pending, parts={**self._pending.parts, folder: folder}
        )
        return observation.get["rows"]

    def update(
        self,
        assignments: Mapping[str, str],
        condition: str = "true",
        parameters: Parameters = None,
        among: DataFrame | None = None,
    ) -> int:
        """Update the matching rows. All expressions are evaluated against the original values."""
        dtypes = dict(self.read().dtypes)
        if unknown_columns := sorted(set(assignments) - set(dtypes)):
            raise SchemaMismatchError(f"the table has no columns {unknown_columns}")
        self._check_settable(assignments)
        select_exprs = [
            (
                f"IF(_matches, CAST(({assignments[name]}) AS {dtype}), {quoted(name)}) AS {quoted(name)}"
                if name in assignments
                else quoted(name)
            )
            for name, dtype in dtypes.items()
        ]
        return self._rewrite(select_exprs, "true", condition, parameters, among)

    def delete(
        self,
        condition: str = "true",
        parameters: Parameters = None,
        among: DataFrame | None = None,
    ) -> int:
        """Delete the matching rows. A condition that evaluates to null doesn't match."""
        select_exprs = list(map(quoted, self._pending.schema.names))
        return self._rewrite(select_exprs, "NOT _matches", condition, parameters, among)

    def commit(self) -> None:
        """Atomically make all pending changes visible to readers."""
        pending = self._pending
        self._table.commit(
            pending, pending.schema, pending.parts, {**pending.note, "edited": True}
        )

    def _check_settable(self, columns: Iterable[str]) -> None:
        if managed_columns := sorted(
            set(columns) & set(self._pending.note.get("managed_columns", []))
        ):
            raise StatementRejectedError(
                f"only the job that writes {self._table.path} may set {managed_columns}"
            )

    def _rewrite(
        self,
        select_exprs: list[str],
        output_filter: str,
        condition: str,
        parameters: Parameters,
        among: DataFrame | None,
    ) -> int:
        """Rewrite affected partitions, applying ``output_filter``, and return the match count."""
        table, pending = self._table, self._pending
        if not pending.parts:
            return 0
        if among is not None:
            keys_df = materialize(among.distinct()).withColumn("_listed", lit(True))
            condition = f"_listed AND ({condition})"

        def read_with_match_flag(version: Version) -> DataFrame:
            df = table.read(version).select(
                "*", col("_metadata.file_path").alias("_file")
            )
            if among is not None:
                df = lookup_join(df, keys_df, among.columns)
            query = (
                f"SELECT {', '.join(select_exprs)}, _file, _matches "
                f"FROM (SELECT *, ({condition}) IS TRUE AS _matches FROM target)"
            )
            return run_query(table.spark, query, parameters, {"target": df})

        file_counts_df = (
            read_with_match_flag(pending).filter("_matches").groupBy("_file").count()
        )
        folder_counts = (
            file_counts_df.groupBy(regexp_extract("_file", _DATA_FOLDER_PATTERN, 1))
            .sum("count")
            .collect()
        )
        match_counts = {unquote(folder): count for folder, count in folder_counts}

        def rewrite_partition(partition_name: str) -> str:
            return table.stage(
                read_with_match_flag(pending.only([partition_name]))
                .filter(output_filter)
                .drop("_file", "_matches")
            )

        folder_to_partition = {folder: name for name, folder in pending.parts.items()}
        staged = run_concurrently(
            table.spark,
            rewrite_partition,
            [folder_to_partition[folder] for folder in match_counts],
        )
        self._pending = replace(pending, parts={**pending.parts, **staged})
        return sum(match_counts.values())


@contextmanager
def transaction(table: StoredTable) -> Iterator[Transaction]:
    """Open a transaction that commits on success and rolls back if the block raises."""
    txn = Transaction(table)
    try:
        yield txn
    except Exception as error:
        logger.error("changes to %s were rolled back: %s", table.path, error)
        raise
    txn.commit()
