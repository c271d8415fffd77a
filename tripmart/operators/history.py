"""Change detection and slowly changing dimension (SCD) Type 2 history.

All comparisons are exact and null-safe: null equals only null, and NaN equals only NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    expr,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from tripmart.functions.keys import surrogate_key
from tripmart.operators.frames import union_all

NEW = "new"
ABSENT = "absent"
CHANGED = "changed"
UNCHANGED = "unchanged"


def join_old_and_new(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Full outer join to one row per key, with ``old`` and ``new`` row structs, null where missing.

    Keys must be unique in ``old_df``. Exact duplicates in ``new_df`` are dropped.
    """
    incoming = new_df.distinct().select(key, struct(*new_df.columns).alias("new"))
    return old_df.select(key, struct(*old_df.columns).alias("old")).join(
        incoming, key, "full"
    )


def any_column_changed(columns: Sequence[str]) -> Column:
    """Return whether the ``old`` and ``new`` rows differ in any of the given columns."""
    old, new = (
        struct(*[f"{side}.{name}" for name in columns]) for side in ("old", "new")
    )
    return old != new


def classify_change(tracked_cols: Sequence[str]) -> Column:
    """Classify a key as new, absent, changed or unchanged from its ``old`` and ``new`` structs."""
    return (
        when(col("old").isNull(), NEW)
        .when(col("new").isNull(), ABSENT)
        .when(any_column_changed(tracked_cols), CHANGED)
        .otherwise(UNCHANGED)
    )


def version_metadata_columns(key: str, valid_from: Column) -> dict[str, Column]:
    """Build the four dbt snapshot metadata columns for a version starting at ``valid_from``."""
    return {
        "dbt_scd_id": surrogate_key(key, valid_from),
        "dbt_updated_at": valid_from,
        "dbt_valid_from": valid_from,
        "dbt_valid_to": lit(None).cast("timestamp_ntz"),
    }


def detect_changes(
    current_versions: DataFrame,
    incoming: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Determine the ``action`` for each key and ``run_date`` in the incoming rows.

    A key is ``new``, ``changed`` if a tracked column differs from its previous state, or otherwise
    ``unchanged``. ``conflicting`` flags keys with differing rows on the same date. Only keys and
    64-bit hashes are shuffled, reduced to one row per key and date regardless of duplicates.
    Closed versions are not read, so run time doesn't grow with the history.
    """
    state_hash = _null_safe_hash(tracked_cols)
    row_hash = _null_safe_hash(incoming.columns)
    daily_states = incoming.groupBy(key, "run_date").agg(
        F.min(state_hash).alias("state"),
        (F.min(row_hash) != F.max(row_hash)).alias("conflicting"),
    )
    previous_hash = lag("state").over(
        Window.partitionBy(key).orderBy(asc_nulls_first("run_date"))
    )
    is_changed = previous_hash != col("state")
    action = (
        when(previous_hash.isNull(), NEW).when(is_changed, CHANGED).otherwise(UNCHANGED)
    )
    return (
        union_all(
            [daily_states, current_versions.select(key, state_hash.alias("state"))]
        )
        .select(key, "run_date", action.alias("action"), "conflicting")
        .filter(col("run_date").isNotNull())
    )


def apply_scd2_changes(
    current_versions: DataFrame, new_versions: DataFrame, key: str
) -> DataFrame:
    """Return the versions that are current after a run, plus those that the run closes.

    Each row of ``new_versions``, for a new or changed key, closes any current version of that key.
    All other versions are left as they are, even if their untracked columns have changed.
    """
    end_times = new_versions.selectExpr(
        f"{key} AS _key", "dbt_valid_from AS dbt_valid_to"
    )
    updated = current_versions.drop("dbt_valid_to").join(
        end_times, expr(f"{key} <=> _key"), "left"
    )
    return updated.drop("_key").unionByName(new_versions)


def _null_safe_hash(columns: Sequence[str]) -> Column:
    """Hash the columns together with their null flags, because ``xxhash64`` skips nulls."""
    return xxhash64(*columns, *map(isnull, columns))


def build_history_from_extracts(
    extracts: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the full SCD Type 2 history from dated extracts, with ``valid_from`` and ``valid_to`` dates.

    A version starts at a key's first row and at each row whose tracked values differ from the
    previous row; it takes ``passthrough_cols`` from its starting row. Rows are deduplicated first,
    which leaves at most one row per key and extract date.
    """
    window = Window.partitionBy(key).orderBy("valid_from")
    is_new_version = lag("valid_from").over(window).isNull()
    for name in tracked_cols:
        is_new_version |= ~lag(name).over(window).eqNullSafe(col(name))
    return (
        extracts.select(
            key,
            col("extract_date").alias("valid_from"),
            *passthrough_cols,
            *tracked_cols,
        )
        .distinct()
        .withColumn("starts", is_new_version)
        .filter("starts")
        .withColumn("valid_to", lead("valid_from").over(window))
        .select(key, "valid_from", "valid_to", *passthrough_cols, *tracked_cols)
    )
