"""Merge-on-read upserts whose cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tripmart.functions.measures import zero_if_null
from tripmart.operators.frames import union_all
from tripmart.storage.tables import StoredTable, Version

LAYER_COLUMN = "_layer"
MAX_LAYERS = 16

_BASE_LAYER = "all"


class KeyedTable:
    """A merge-on-read table in which an upsert replaces all rows for each incoming key.

    Changed keys are spread across all files, so copy-on-write would rewrite the whole table for
    every batch. Instead, each upsert appends a delta layer, and reads resolve each key to its
    latest layer. The table is compacted when it reaches ``max_layers``. Key columns must not be
    null. The first must be an integer id: layers are range-partitioned on it, so looking up a
    few keys scans only a few files.
    """

    def __init__(
        self, table: StoredTable, key: Sequence[str], max_layers: int = MAX_LAYERS
    ):
        self.stored = table
        self.key = list(key)
        self.max_layers = max_layers

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``among`` on its key columns."""
        version = self._version(among)
        stored_df = self.stored.read(version)
        df = self._restricted(stored_df, among)
        if version.without(_BASE_LAYER).parts:
            # Read the delta layers separately so Spark's size estimate reflects how small they are.
            delta_df = self.stored.read(version.without(_BASE_LAYER))
            latest_layer_df = delta_df.groupBy(*self.key).agg(
                F.max(F.abs(LAYER_COLUMN)).alias("_top")
            )
            df = df.join(latest_layer_df, self.key, "left").filter(
                col(LAYER_COLUMN) == zero_if_null("_top")
            )
        return df.select(*stored_df.drop(LAYER_COLUMN).columns)

    def read_layers(self, among: DataFrame | None = None) -> DataFrame:
        """Like ``read``, but include superseded rows. Cheaper if the caller picks the latest."""
        stored_df = self.stored.read(self._version(among)).filter(
            col(LAYER_COLUMN) >= 0
        )
        return self._restricted(stored_df, among).drop(LAYER_COLUMN)

    def upsert(
        self, rows: DataFrame, outdated: DataFrame | None = None, **note: Any
    ) -> None:
        """Atomically upsert ``rows`` and delete the existing rows for the ``outdated`` keys."""
        version = self.stored.version()
        layer = version.note.get("layers", len(version.parts))
        if not layer:
            self.replace(rows, **note)
            return
        rows = rows.withColumn(LAYER_COLUMN, lit(layer))
        if outdated is not None:
            # A negative layer marks a tombstone: it hides its key's older rows and is never returned.
            rows = union_all(
                [rows, outdated.select(*self.key, lit(-layer).alias(LAYER_COLUMN))]
            )
        self.stored.append(
            rows, f"layer-{layer}", self.key[0], layers=layer + 1, **note
        )
        if layer + 1 >= self.max_layers:
            self.replace(self.read(), **{**version.note, **note})

    def combine(
        self, rows: DataFrame, reducer: Callable[[DataFrame], DataFrame], **note: Any
    ) -> None:
        """Union ``rows`` with the existing rows for their keys, apply ``reducer`` and upsert."""
        if self.stored.exists():
            rows = self.read(among=rows).unionByName(rows)
        self.upsert(reducer(rows), **note)

    def replace(self, rows: DataFrame, **note: Any) -> None:
        """Overwrite the table with ``rows`` as a single base layer."""
        base_version = self.stored.version()
        rows = rows.withColumn(LAYER_COLUMN, lit(0))
        partitions = self.stored.stage_ranges(rows, _BASE_LAYER, self.key[0])
        self.stored.commit(
            base_version,
            rows.schema,
            partitions,
            {**note, "key": self.key, "layers": 1},
        )

    def _version(self, among: DataFrame | None) -> Version:
        version = self.stored.version()
        return version if among is None else version.near(among, self.key[0])

    def _restricted(self, rows: DataFrame, among: DataFrame | None) -> DataFrame:
        if among is None:
            return rows
        join_keys = [column for column in self.key if column in among.columns]
        return rows.join(among.select(*join_keys).distinct(), join_keys, "left_semi")


def current_rows(table: StoredTable) -> DataFrame:
    """Read any stored table, excluding superseded rows if it is a keyed table."""
    key = table.version().note.get("key")
    return KeyedTable(table, key).read() if key else table.read()
