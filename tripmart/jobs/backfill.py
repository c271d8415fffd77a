"""Backfill past run dates from their landed records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, inline, lag, lit, struct

from tripmart.functions.dates import date_literal, parse_date
from tripmart.plans.bookings import FLIGHT, HOTEL, BOOKING_KINDS
from tripmart.plans.facts import build_daily_fact_from_totals, aggregate_daily_totals
from tripmart.session import run_concurrently
from tripmart.sources.csv_records import damage_report, data_records
from tripmart.storage.scratch import materialize
from tripmart.storage.tables import StoredTable
from tripmart.storage.warehouse import Warehouse

DAILY_FACT_BY_RUN = "fact_daily_bookings_by_run"


def backfill_daily_fact(
    warehouse: Warehouse,
    records_df: DataFrame,
    first: date = date.min,
    last: date = date.max,
) -> DataFrame:
    """Write the daily fact as of each run date in a range and return the full table.

    Each run date uses only its own files and calendar, but all are computed in a single pass. The
    fact and quarantine tables are partitioned by run date, so reprocessing some dates leaves the
    others untouched.
    """
    in_range_df = records_df.filter(
        col("run_date").between(date_literal(first), date_literal(last))
    )

    def parse_bookings(table: str, kind: str, date_col: str) -> DataFrame:
        return data_records(in_range_df, table).select(
            "run_date",
            lit(kind).alias("kind"),
            "trip_id",
            parse_date(date_col).alias("day"),
            "price",
            damage_report().alias("damage"),
        )

    flights_df = parse_bookings("flight_bookings", FLIGHT, "departure_date")
    parsed_df = materialize(
        flights_df.unionByName(parse_bookings("hotel_bookings", HOTEL, "check_in_date"))
    )
    totals_df = aggregate_daily_totals(
        parsed_df.filter("damage IS NULL"), col("run_date"), by=["run_date"]
    )

    fact = warehouse.model(DAILY_FACT_BY_RUN)
    quarantine = warehouse.quarantine(DAILY_FACT_BY_RUN)
    outputs = {
        fact: build_daily_fact_from_totals(totals_df, by=["run_date"]),
        quarantine: parsed_df.filter("damage IS NOT NULL").select("damage.*"),
    }
    run_concurrently(
        warehouse.spark,
        lambda table: _overwrite_date_partitions(table, outputs[table], first, last),
        outputs,
    )
    return fact.read()


def find_restatements(facts_by_run: DataFrame) -> DataFrame:
    """Return the metrics per booking kind and day that changed between consecutive run dates.

    Restatements show how long bookings keep arriving or changing after their fact date. Dates
    beyond the previous run's calendar are new rather than restated, so they are excluded.
    """
    metrics = [
        struct(
            lit(kind).alias("kind"),
            col(f"total_{kind}_bookings").alias("total"),
            col(f"avg_{kind}_price").alias("avg_price"),
        )
        for kind in BOOKING_KINDS
    ]
    metrics_df = facts_by_run.select("run_date", "fact_date", inline(array(*metrics)))
    # The unpartitioned window only processes one row per run date.
    previous_run = lag("run_date").over(Window.orderBy("run_date"))
    run_pairs_df = (
        facts_by_run.select("run_date")
        .distinct()
        .withColumn("previous_run", previous_run)
    )

    def get_metrics(prefix: str, run_col: str) -> DataFrame:
        df = metrics_df.toDF(
            run_col, "fact_date", "kind", f"{prefix}_total", f"{prefix}_avg_price"
        )
        return df.join(run_pairs_df, run_col).filter(
            col("fact_date") <= col("previous_run")
        )

    join_keys = ["run_date", "previous_run", "fact_date", "kind"]
    joined_df = (
        get_metrics("old", "previous_run")
        .join(get_metrics("new", "run_date"), join_keys, "full")
        .fillna(0)
    )
    return joined_df.filter("old_total <> new_total OR old_avg_price <> new_avg_price")


def _overwrite_date_partitions(
    table: StoredTable, df: DataFrame, first: date, last: date
) -> None:
    to_drop = [
        part
        for part in table.version().parts
        if first <= date.fromisoformat(part) <= last
    ]
    table.replace_parts(
        df, col("run_date"), dropped=to_drop, managed_columns=["run_date"]
    )
