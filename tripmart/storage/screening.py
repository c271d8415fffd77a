"""Write valid rows and quarantine invalid ones in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from tripmart.storage.tables import StoredTable, Version, conform_to_schema

_REJECTED = "rejected"


@dataclass(frozen=True)
class ScreenedRows:
    """Rows and their validation results, to be written to a table with the given ``columns``.

    ``rejection`` is null for valid rows. For invalid rows, it is a struct of the fields to write
    to the quarantine table.
    """

    rows: DataFrame
    columns: Sequence[str]
    rejection: Column

    @property
    def schema(self) -> StructType:
        """The schema of the valid rows."""
        return StructType([self.rows.schema[name] for name in self.columns])

    def replace(
        self, table: StoredTable, quarantine: StoredTable, part: str, **note: Any
    ) -> None:
        """Overwrite the table with the valid rows. Other quarantine partitions are preserved."""
        base_version = table.version()
        table.commit(
            base_version,
            self.schema,
            self.stage(table, quarantine, lit(part), [part]),
            note,
        )

    def append(
        self, table: StoredTable, quarantine: StoredTable, part: str, **note: Any
    ) -> None:
        """Append the valid rows to the table, replacing any existing partition named ``part``."""
        base_version = table.version()
        schema = conform_to_schema(
            self.rows.select(*self.columns), base_version.schema or self.schema
        ).schema
        partitions = {
            **base_version.without(part).parts,
            **self.stage(table, quarantine, lit(part), [part]),
        }
        table.commit(base_version, schema, partitions, {**base_version.note, **note})

    def stage(
        self,
        table: StoredTable,
        quarantine: StoredTable,
        part: Column,
        partition_names: Sequence[str],
    ) -> dict[str, str]:
        """Stage the valid rows and overwrite the named quarantine partitions with the rest.

        ``part`` maps each row to one of ``partition_names`` and may only use columns that the
        quarantine table also has. Valid and rejected rows are written in one pass, and only the
        few rejected rows are then copied to the quarantine table.
        """
        df = self.rows.select(
            *self.columns, self.rejection.alias("_why"), part.alias("_part")
        )
        target_partition = when(col("_why").isNull(), col("_part")).otherwise(_REJECTED)
        staged = table.stage_by(df, target_partition)
        rejected_df = table.read(Version(schema=df.schema, parts=staged), _REJECTED)
        quarantine.replace_parts(
            rejected_df.select("_why.*"), part, dropped=partition_names
        )
        return {name: folder for name, folder in staged.items() if name != _REJECTED}
