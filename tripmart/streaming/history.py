"""SCD Type 2 hotel history built from extracts that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tripmart.operators.history import build_history_from_extracts
from tripmart.plans.snapshots import HOTEL_SNAPSHOT
from tripmart.storage.keyed import KeyedTable
from tripmart.storage.warehouse import Warehouse
from tripmart.streaming.plumbing import append_batch, build_exactly_once_writer

HOTEL_HISTORY = "hotel_history"
HOTEL_OBSERVATIONS = "hotel_sightings"

UNTRACKED_COLUMNS = ["hotel_name"]


def hotel_history(warehouse: Warehouse, extracts: DataFrame) -> DataStreamWriter:
    """Maintain the hotel history table, correcting it for late-arriving extracts.

    A late row can split a version, and the second half then starts at a row that had no changes
    when it arrived. All extract rows are therefore retained, and each batch rebuilds the history
    of the hotels it contains.
    """
    observations_table = warehouse.live(HOTEL_OBSERVATIONS)
    tracked_columns = HOTEL_SNAPSHOT.tracked

    def upsert_history(batch_df: DataFrame, batch_id: int) -> None:
        new_df = append_batch(
            observations_table, batch_df.distinct(), batch_id, "hotel_id"
        )
        pruned_df = observations_table.read(
            observations_table.version().near(new_df, "hotel_id")
        )
        affected_df = pruned_df.join(new_df.select("hotel_id"), "hotel_id", "left_semi")
        versions_df = build_history_from_extracts(
            affected_df, "hotel_id", tracked_columns, UNTRACKED_COLUMNS
        )
        _get_history_table(warehouse).upsert(versions_df, batch=batch_id)

    extracts_stream = extracts.select(
        "hotel_id", "extract_date", *UNTRACKED_COLUMNS, *tracked_columns
    )
    return build_exactly_once_writer(
        warehouse, HOTEL_HISTORY, extracts_stream, upsert_history
    )


def read_hotel_history(warehouse: Warehouse) -> DataFrame:
    """Return one row per hotel version. The current version has a null ``valid_to``."""
    return _get_history_table(warehouse).read()


def _get_history_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse.live(HOTEL_HISTORY), ["hotel_id"])
