"""Quality gate that validates hotel bookings before they are published."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, struct, when

from tripmart.functions.dates import calendar_day
from tripmart.functions.text import concat_matching_names
from tripmart.operators.frames import union_all
from tripmart.plans.bookings import STAY_DATE_COLUMNS, parse_date_columns
from tripmart.plans.facts import HOTEL_FOREIGN_KEYS, with_dimension_keys
from tripmart.plans.star_schema import HOTEL_FACT
from tripmart.storage.screening import ScreenedRows
from tripmart.storage.warehouse import Warehouse


def publish_valid_stays(
    warehouse: Warehouse,
    stays: DataFrame,
    dimensions: Mapping[str, DataFrame],
    run_date: date,
) -> DataFrame:
    """Deduplicate stays, publish valid ones to the hotel fact table and quarantine the rest.

    Nulls pass every foreign key check; unknown IDs, invalid dates and dates outside the calendar
    fail. Quarantined bookings keep their original values. Both outputs record the row count before
    deduplication in ``copies``. Returns each trip's destination and failed columns, read back from
    the written tables.
    """
    deduplicated = stays.groupBy(*stays.columns).agg(count("*").alias("copies"))
    keyed = with_dimension_keys(
        deduplicated, HOTEL_FOREIGN_KEYS, dimensions, keys_from=stays
    )
    typed = parse_date_columns(
        keyed.withColumn("given", struct(*deduplicated.columns)), *STAY_DATE_COLUMNS
    )

    resolved_keys = {column: col(f"sk_{column}") for column in HOTEL_FOREIGN_KEYS}
    resolved_keys |= {
        column: calendar_day(col(column), run_date) for column in STAY_DATE_COLUMNS
    }
    failed_columns = concat_matching_names(
        {
            name: col(f"given.{name}").isNotNull() & key.isNull()
            for name, key in resolved_keys.items()
        }
    )
    rejected_record = when(
        failed_columns.isNotNull(),
        col("given").withField("failed_columns", failed_columns),
    )

    fact = warehouse.model(HOTEL_FACT)
    quarantine = warehouse.quarantine(HOTEL_FACT)
    partition = run_date.isoformat()
    ScreenedRows(typed, keyed.columns, rejected_record).replace(
        fact, quarantine, partition
    )
    outputs = {"published": fact.read(), "quarantine": quarantine.read(part=partition)}
    stored = union_all(
        df.withColumn("destination", lit(destination))
        for destination, df in outputs.items()
    )
    return stored.select("trip_id", "copies", "destination", "failed_columns")
