"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing the new data, so a failure loses both. Here
every write goes to a new directory, and a small numbered manifest, written last, lists the
directories that make up the table::

    <table>/data/<random name>/part-*.parquet
    <table>/versions/00000007.json

Readers see either the old version or the new one, never a mix. A table supports one writer at a
time; a commit based on a stale version is rejected. This module never deletes data.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Container, Mapping
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when
from pyspark.sql.types import StructType

from tripmart.functions.text import quoted
from tripmart.operators.frames import empty_frame
from tripmart.session import writer_with_settings
from tripmart.storage.files import SharedPath
from tripmart.storage.ranges import prune_partitions, range_partition_name, whole_part

_PARTITION_COLUMN = "table_part"

# Each open Parquet file buffers a row group, plus a dictionary and a page per column. With a
# PartitionSpec, a task's open files share these limits, which are within one file's defaults.
PARTITIONED_WRITE_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.dictionary.page.size": 2**20,
    "parquet.page.row.count.limit": 20_000,
}


class SchemaMismatchError(ValueError):
    """Raised when column names or types don't match the table's schema."""


@dataclass(frozen=True)
class Version:
    """A table version: its schema, partition directories and commit metadata (``note``)."""

    number: int = 0
    schema: StructType | None = None
    parts: Mapping[str, str] = field(default_factory=dict)
    note: Mapping[str, Any] = field(default_factory=dict)

    def only(self, partition_names: Container[str]) -> Version:
        """Return a copy containing only the named partitions."""
        partitions = {
            name: folder
            for name, folder in self.parts.items()
            if name in partition_names
        }
        return Version(self.number, self.schema, partitions, self.note)

    def without(self, partition_name: str) -> Version:
        """Return a copy excluding the named partition and all of its id ranges."""
        return self.only(
            {name for name in self.parts if whole_part(name) != partition_name}
        )

    def near(self, rows: DataFrame, id_column: str) -> Version:
        """Return a copy pruned to the partitions that may contain the ids in ``rows``."""
        return self.only(set(prune_partitions(list(self.parts), rows, id_column)))


@dataclass(frozen=True)
class PartitionSpec:
    """List partitioning with a small set of partition names known in advance.

    ``parts`` maps each partition name to the ``value`` of its rows. All other rows, including
    those with a null value, go to the default partition ``rest``.
    """

    value: Column
    parts: Mapping[str, Any]
    rest: str

    def conditions(self) -> dict[str, Column]:
        """Return a predicate for each partition. Every row matches exactly one."""
        predicates = {name: self.value == value for name, value in self.parts.items()}
        is_listed = coalesce(self.value.isin(*self.parts.values()), lit(False))
        return predicates | {self.rest: ~is_listed}


class StoredTable:
    """A table that supports full and partition overwrites with snapshot isolation for readers."""

    def __init__(self, path: SharedPath):
        self.path = path
        self.spark = path.spark

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._manifest(1).exists()

    def version(self, version_number: int | None = None) -> Version:
        """Load a committed version, by default the latest. Version 0 means no commits yet."""
        if version_number is None:
            manifest_names = (self.path / "versions").names()
            version_number = (
                int(manifest_names[-1].removesuffix(".json")) if manifest_names else 0
            )
        if version_number == 0:
            return Version()
        manifest = json.loads(self._manifest(version_number).read_text())
        schema = StructType.fromJson(manifest["schema"])
        return Version(version_number, schema, manifest["parts"], manifest["note"])

    def read(
        self, version: Version | None = None, part: str | None = None
    ) -> DataFrame:
        """Read a version, by default the latest, optionally limited to one partition."""
        version = version or self.version()
        if version.schema is None:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        folders = [
            folder for name, folder in version.parts.items() if part in (None, name)
        ]
        if not folders:
            return empty_frame(self.spark, version.schema)
        paths = [str(self.path / folder) for folder in folders]
        return self.spark.read.schema(version.schema).parquet(*paths)

    def read_version(self, version_number: int) -> DataFrame:
        """Read the table as of the given version."""
        return self.read(self.version(version_number))

    def replace(
        self, rows: DataFrame, part: Column | PartitionSpec | None = None, **note: Any
    ) -> DataFrame:
        """Overwrite the table, optionally partitioned by ``part``, and return the written rows."""
        base_version = self.version()
        partitions = (
            {"all": self.stage(rows)} if part is None else self.stage_by(rows, part)
        )
        return self.read(self.commit(base_version, rows.schema, partitions, note))

    def append(
        self,
        rows: DataFrame,
        part: str | None = None,
        range_column: str | None = None,
        **note: Any,
    ) -> DataFrame:
        """Append rows, preserving existing data and commit metadata, and return the written rows.

        Columns are resolved by name and must match the table's exactly. Reusing a ``part`` name
        overwrites that partition, which makes repeated loads idempotent. ``range_column`` is an
        optional id column on which to range-partition the new rows.
        """
        base_version = self.version()
        if base_version.schema is not None:
            rows = conform_to_schema(rows, base_version.schema)
        part = part or f"append-{base_version.number + 1}"
        staged = self.stage_ranges(rows, part, range_column)
        partitions = {**base_version.without(part).parts, **staged}
        return self.read(
            self.commit(
                base_version, rows.schema, partitions, {**base_version.note, **note}
            ).only(staged)
        )

    def replace_parts(
        self,
        rows: DataFrame,
        part: Column | PartitionSpec,
        dropped: Container[str] = (),
        **note: Any,
    ) -> DataFrame:
        """Overwrite the partitions that ``part`` assigns rows to, and return the written rows.

        Existing partitions in ``dropped`` are removed. All other partitions and the commit
        metadata are preserved.
        """
        base_version = self.version()
        retained = {
            name: folder
            for name, folder in base_version.parts.items()
            if name not in dropped
        }
        if retained:
            rows = conform_to_schema(rows, base_version.schema)
        staged = self.stage_by(rows, part)
        note = {**base_version.note, **note}
        return self.read(
            self.commit(base_version, rows.schema, retained | staged, note).only(staged)
        )

    def stage(self, rows: DataFrame, partition_by: str | None = None) -> str:
        """Write rows to a new directory that is invisible to readers until committed."""
        folder = f"data/{uuid.uuid4().hex}"
        rows.write.parquet(str(self.path / folder), partitionBy=partition_by)
        return folder

    def stage_by(self, rows: DataFrame, part: Column | PartitionSpec) -> dict[str, str]:
        """Stage one directory per non-empty partition.

        Rows are computed once. With a partition expression, each task sorts all its rows first by
        default. With a ``PartitionSpec``, rows stream to one open file per partition, which suits
        large tables.
        """
        if isinstance(part, PartitionSpec):
            return self._stage_apart(rows, part.conditions())
        return self._parts_in(
            self.stage(
                rows.withColumn(_PARTITION_COLUMN, part), partition_by=_PARTITION_COLUMN
            )
        )

    def stage_ranges(
        self, rows: DataFrame, part: str, range_column: str | None
    ) -> dict[str, str]:
        """Stage a partition as one directory per id range, or just one without ``range_column``."""
        if range_column is None:
            return {part: self.stage(rows)}
        rebalanced_df = rows.withColumn(
            _PARTITION_COLUMN, range_partition_name(part, range_column)
        ).hint("rebalance", _PARTITION_COLUMN)
        return self.stage_by(rebalanced_df, col(_PARTITION_COLUMN))

    def commit(
        self,
        base_version: Version,
        schema: StructType,
        partitions: Mapping[str, str],
        note: Mapping[str, Any],
    ) -> Version:
        """Commit the version after ``base_version``, raising ``FileExistsError`` on a conflict."""
        manifest = {"schema": schema.jsonValue(), "parts": partitions, "note": note}
        self._manifest(base_version.number + 1).create_text(json.dumps(manifest))
        return Version(base_version.number + 1, schema, partitions, note)

    def unused_folders(self, versions_to_keep: int = 1) -> list[str]:
        """List data directories not referenced by the latest versions, for retention cleanup."""
        if versions_to_keep < 1:
            raise ValueError("the newest version must be kept")
        latest_number = self.version().number
        retained_versions = map(
            self.version,
            range(max(latest_number - versions_to_keep + 1, 1), latest_number + 1),
        )
        referenced_folders = {
            folder.split("/")[1]
            for version in retained_versions
            for folder in version.parts.values()
        }
        data_path = self.path / "data"
        return [
            str(data_path / name)
            for name in data_path.names()
            if name not in referenced_folders
        ]

    def _stage_apart(
        self, rows: DataFrame, conditions: Mapping[str, Column]
    ) -> dict[str, str]:
        folder = f"data/{uuid.uuid4().hex}"
        partition_expr = coalesce(
            *[when(condition, name) for name, condition in conditions.items()]
        )
        # A task falls back to sorting its remaining rows once it has this many files open.
        settings = {
            "spark.sql.maxConcurrentOutputFileWriters": str(len(conditions) + 1)
        }
        buffer_options = {
            option: size // len(conditions)
            for option, size in PARTITIONED_WRITE_OPTIONS.items()
        }
        writer = writer_with_settings(
            rows.withColumn(_PARTITION_COLUMN, partition_expr), settings
        )
        writer.options(**buffer_options).partitionBy(_PARTITION_COLUMN).parquet(
            str(self.path / folder)
        )
        return {
            unquote(name): partition_folder
            for name, partition_folder in self._parts_in(folder).items()
        }

    def _parts_in(self, folder: str) -> dict[str, str]:
        names = (self.path / folder).names()
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{name}"
            for name in names
        }

    def _manifest(self, version_number: int) -> SharedPath:
        return self.path / "versions" / f"{version_number:08d}.json"


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Reorder columns to match ``schema``, raising on missing, extra or mistyped columns."""
    expected_dtypes = [
        (column.name, column.dataType.simpleString()) for column in schema
    ]
    if sorted(rows.dtypes) != sorted(expected_dtypes):
        raise SchemaMismatchError(
            f"the table has columns {expected_dtypes}, the rows have {rows.dtypes}"
        )
    return rows.select(*map(quoted, schema.names))


def observe_row_counts(
    rows: DataFrame, **conditions: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation with the total row count (``rows``) and a count per condition."""
    observation = Observation()
    count_exprs = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return (
        rows.observe(observation, count("*").alias("rows"), *count_exprs),
        observation,
    )
