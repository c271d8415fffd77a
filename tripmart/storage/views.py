"""Catalog views that expose stored tables by name to SQL clients and dashboards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from tripmart.functions.text import quoted
from tripmart.session import run_concurrently
from tripmart.storage.dated import get_version_as_of
from tripmart.storage.tables import StoredTable, Version
from tripmart.storage.warehouse import Warehouse


def publish_views(warehouse: Warehouse, models_as_of: date = date.max) -> list[str]:
    """Create or replace a view over each table's latest version, and return the view names.

    Model versions from runs after ``models_as_of`` are skipped. Each view stays pinned to its
    version until it is republished, so readers never see a build in progress.
    """
    spark, view_sources = warehouse.spark, {}
    for area, schema in warehouse.schemas.items():
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)}")
        for name, stored_table in warehouse.stored(area).items():
            table, version = get_version_as_of(
                stored_table, models_as_of if area == "models" else date.max
            )
            if version.number:
                view_sources[schema, name] = table, version

    def publish_view(view: tuple[str, str]) -> None:
        table, version = view_sources[view]
        spark.sql(
            f"CREATE OR REPLACE VIEW {'.'.join(map(quoted, view))} "
            f"TBLPROPERTIES ('run_date' = '{version.note.get('run_date', '')}') "
            f"AS {_build_select_sql(table, version)}"
        )

    return list(map(".".join, run_concurrently(spark, publish_view, view_sources)))


def shown_run_date(spark: SparkSession, view_name: str) -> date | None:
    """Return a published view's ``run_date`` property, or None if it is empty."""
    run_date_str = spark.sql(f"SHOW TBLPROPERTIES {view_name} ('run_date')").first()[
        "value"
    ]
    return date.fromisoformat(run_date_str) if run_date_str else None


def _build_select_sql(table: StoredTable, version: Version) -> str:
    if not version.parts:
        null_columns = [
            f"CAST(NULL AS {column.dataType.simpleString()}) AS {quoted(column.name)}"
            for column in version.schema
        ]
        return f"SELECT {', '.join(null_columns)} WHERE false"
    path_glob = table.path / ("{" + ",".join(version.parts.values()) + "}")
    columns = ", ".join(map(quoted, version.schema.names))
    return f"SELECT {columns} FROM parquet.{quoted(str(path_glob))}"
