"""Data quality checks for SCD Type 2 history tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, struct, when

from tripmart.functions.keys import surrogate_key
from tripmart.operators.frames import union_all
from tripmart.plans.snapshots import SNAPSHOTS, Snapshot
from tripmart.quality.values import check_rules


def check_history(snapshot: Snapshot, versions: DataFrame) -> DataFrame:
    """Check that each key's versions have no gaps or overlaps, as point-in-time joins require.

    Each window partition holds one key's versions and grows by at most one row per run.
    """
    dimension = snapshot.dimension
    version_window = Window.partitionBy(dimension.natural_key).orderBy("dbt_valid_from")
    valid_to = col("dbt_valid_to")
    next_valid_from = lead("dbt_valid_from").over(version_window)
    tracked_values = struct(*snapshot.tracked)
    expected_key = surrogate_key(dimension.natural_key)
    rules = {
        "latest_is_open": when(next_valid_from.isNull(), valid_to.isNull()),
        "ends_where_next_starts": when(
            next_valid_from.isNotNull(), valid_to.eqNullSafe(next_valid_from)
        ),
        "ends_after_its_start": valid_to > col("dbt_valid_from"),
        "differs_from_previous": tracked_values
        != lag(tracked_values).over(version_window),
        "key_follows_from_id": col(dimension.surrogate_key).eqNullSafe(expected_key),
    }
    return check_rules(snapshot.name, versions, rules)


def check_histories(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run the history checks on every snapshot in the warehouse."""
    return union_all(
        check_history(snapshot, tables[snapshot.name]) for snapshot in SNAPSHOTS
    )


def count_stale_attributes(
    snapshot: Snapshot, open_versions: DataFrame, current_dimension: DataFrame
) -> DataFrame:
    """Count, per attribute, the open versions that differ from the current dimension value.

    Untracked attributes keep the values they had when the version was created, so these counts show
    which ones are worth tracking. A tracked attribute is stale only until the next run.
    """
    joined = open_versions.alias("old").join(
        current_dimension.alias("new"), snapshot.dimension.natural_key
    )
    match_rules = {
        name: col(f"old.{name}").eqNullSafe(col(f"new.{name}"))
        for name in snapshot.dimension.attributes
    }
    return check_rules(snapshot.name, joined, match_rules).select(
        col("table_name").alias("snapshot_name"),
        col("rule").alias("column_name"),
        col("rule").isin(*snapshot.tracked).alias("tracked"),
        col("checked_rows").alias("compared_keys"),
        col("failures").alias("stale_keys"),
    )
