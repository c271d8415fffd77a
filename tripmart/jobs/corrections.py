"""Correct individual models without a full rebuild."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from tripmart.clock import build_time
from tripmart.functions.text import concat_matching_names
from tripmart.operators import history
from tripmart.operators.frames import union_all
from tripmart.plans.dimensions import CUSTOMERS, DIMENSIONS, Dimension
from tripmart.plans.facts import with_dimension_keys
from tripmart.plans.placeholders import build_inferred_members
from tripmart.session import run_concurrently
from tripmart.sources.schemas import FLIGHT_KEY
from tripmart.storage.tables import PartitionSpec, StoredTable, Version
from tripmart.storage.warehouse import Warehouse

AWAITING_CUSTOMER = "awaiting-customer"
INFERRED = "inferred"


def overwrite_dimension(
    warehouse: Warehouse, dimension: Dimension, source_df: DataFrame, run_date: date
) -> DataFrame:
    """Overwrite a dimension table (SCD Type 1) and return the changes.

    Each key's ``action`` is ``added``, ``dropped`` or ``altered``. Audit timestamps are ignored.
    """
    table = warehouse.model(dimension.name)
    old_df = table.read()
    new_df = table.replace(
        dimension.build(source_df, build_time(run_date)), **table.version().note
    )

    changed_cols = concat_matching_names(
        {col: history.any_column_changed([col]) for col in dimension.attributes}
    )
    action = (
        when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "dropped")
        .when(changed_cols.isNotNull(), "altered")
    )
    return (
        history.join_old_and_new(old_df, new_df, dimension.natural_key)
        .withColumn("action", action)
        .filter(F.col("action").isNotNull())
        .select(
            dimension.natural_key,
            coalesce("new", "old")[dimension.surrogate_key].alias(
                dimension.surrogate_key
            ),
            "action",
            when(F.col("action") == "altered", changed_cols).alias("changed_columns"),
        )
    )


def infer_members(
    warehouse: Warehouse, staging: Mapping[str, DataFrame], run_date: date
) -> DataFrame:
    """Add inferred members to the dimension tables and return their keys and ``dimension`` name.

    Inferred members are written to a separate partition, so a rerun overwrites them.
    """

    def append_inferred(dimension: Dimension) -> DataFrame:
        table = warehouse.model(dimension.name)
        known_df = table.read(table.version().without(INFERRED))
        inferred_df = build_inferred_members(
            dimension, known_df, staging, build_time(run_date)
        )
        return table.append(inferred_df, INFERRED).select(
            lit(dimension.name).alias("dimension"),
            F.col(dimension.natural_key).cast("string").alias("natural_key"),
            F.col(dimension.surrogate_key).alias("surrogate_key"),
        )

    return union_all(
        run_concurrently(warehouse.spark, append_inferred, DIMENSIONS).values()
    )


def write_repairable_fact(table: StoredTable, fact_df: DataFrame) -> None:
    """Overwrite a booking fact table, writing rows with no customer key to a separate partition."""
    base = table.version()
    metadata = {"repairable": True, "managed_columns": ["sk_customer_id"]}
    table.replace_parts(
        fact_df, _split_by_customer_match(base), dropped=base.parts, **metadata
    )


def repair_customer_keys(table: StoredTable, customers_df: DataFrame) -> DataFrame:
    """Backfill customer keys in the flight fact table for late-arriving dimension members.

    Only the ``AWAITING_CUSTOMER`` partition is read and rewritten; an unpartitioned table is split
    first. Returns the previously unmatched rows with their current keys and repair ``status``.
    """
    if not table.version().note.get("repairable"):
        write_repairable_fact(table, table.read())
    base = table.version()
    unmatched_df = table.read(base, AWAITING_CUSTOMER).drop("sk_customer_id")
    keyed_df = with_dimension_keys(
        unmatched_df, {"customer_id": CUSTOMERS}, {CUSTOMERS.name: customers_df}
    )
    rewritten_df = table.replace_parts(
        keyed_df.select(*base.schema.names),
        _split_by_customer_match(base),
        [AWAITING_CUSTOMER],
        **base.note,
    )
    status = (
        when(F.col("sk_customer_id").isNotNull(), "repaired")
        .when(F.col("customer_id").isNull(), "no_customer")
        .otherwise("still_unknown")
    )
    return rewritten_df.select(
        *FLIGHT_KEY, "customer_id", "sk_customer_id", status.alias("status")
    )


def _split_by_customer_match(base: Version) -> PartitionSpec:
    has_customer_key = F.col("sk_customer_id").isNotNull()
    return PartitionSpec(
        has_customer_key, {f"linked-{base.number + 1}": True}, AWAITING_CUSTOMER
    )
