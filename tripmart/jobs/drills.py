"""Recovery drills: inject failures into jobs running on real data to verify no data is lost."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tripmart.functions.dates import DATE_PATTERN
from tripmart.functions.measures import total
from tripmart.jobs import daily
from tripmart.jobs.extract import EXTRACT, extract_path
from tripmart.jobs.load import LOAD
from tripmart.operators.frames import literal_frame, union_all
from tripmart.plans.bookings import BOOKING_KINDS, all_bookings
from tripmart.plans.star_schema import (
    FACT_DATE_COLUMNS,
    FLIGHT_FACT,
    HOTEL_FACT,
    MODELS,
)
from tripmart.session import run_concurrently
from tripmart.sources.csv_files import read_csv
from tripmart.sources.schemas import SOURCE_SCHEMAS
from tripmart.storage.files import SharedPath
from tripmart.storage.scratch import scratch_folder
from tripmart.storage.tables import StoredTable
from tripmart.storage.transactions import Transaction, transaction
from tripmart.storage.views import shown_run_date
from tripmart.storage.warehouse import VIEW_SCHEMAS, Warehouse

BOOKING_TABLES = ("flight_bookings", "hotel_bookings")

OUTAGE_MESSAGE = "drill: storage went away"
ROWS_BEFORE_OUTAGE = 100

Statement = Callable[[Transaction], int]
BookingMetrics = tuple[int, int, int]

_schema_name_lock = threading.Lock()


class SimulatedOutageError(OSError):
    """A storage failure injected by a drill."""


class _CommitFailureTable(StoredTable):
    def commit(self, *args):
        raise SimulatedOutageError(f"{OUTAGE_MESSAGE} before {self.path} was committed")


class _LoadFailureWarehouse(Warehouse):
    """A warehouse in which the flight bookings are written to staging but never committed."""

    def staging(self, name: str) -> StoredTable:
        table = super().staging(name)
        return _CommitFailureTable(table.path) if name == "flight_bookings" else table


class _TransformFailureWarehouse(Warehouse):
    """A warehouse in which the flight fact is stored but the hotel fact is never committed."""

    def model(self, name: str) -> StoredTable:
        table = super().model(name)
        return _CommitFailureTable(table.path) if name == HOTEL_FACT else table


def run_restart_drill(
    warehouse: Warehouse, source: daily.Source, run_date: date
) -> DataFrame:
    """Fail the daily job during the load stage, then rerun it twice.

    Returns the outcome per attempt and stage. Completed stages also report the booking counts and
    price total of their stored output after that attempt.
    """
    rows, metrics_cache = [], {}
    for attempt, warehouse_cls in enumerate(
        (_LoadFailureWarehouse, Warehouse, Warehouse), start=1
    ):
        try:
            attempt_warehouse = warehouse_cls(
                warehouse.spark, str(warehouse.root), warehouse.schemas
            )
            outcomes = daily.run_daily_elt(attempt_warehouse, source, run_date)
        except daily.StageFailedError as error:
            if not isinstance(error.__cause__, SimulatedOutageError):
                raise
            outcomes = error.outcomes
        completed = [
            stage
            for stage in outcomes
            if outcomes[stage] in (daily.DONE, daily.SKIPPED)
        ]
        metrics = run_concurrently(
            warehouse.spark,
            lambda stage: _get_stored_metrics(
                warehouse, stage, run_date, metrics_cache
            ),
            completed,
        )
        for stage, outcome in outcomes.items():
            rows.append(
                (attempt, stage, outcome, *metrics.get(stage, (None, None, None)))
            )
    return literal_frame(
        warehouse.spark,
        rows,
        "attempt int, stage string, outcome string, "
        "flight_rows bigint, hotel_rows bigint, price_total bigint",
    )


def _get_stored_metrics(
    warehouse: Warehouse,
    stage: str,
    run_date: date,
    cache: dict[frozenset, BookingMetrics],
) -> BookingMetrics:
    """Return the flight and hotel booking counts and price total of a stage's current output.

    ``cache`` is keyed by the metadata of the output's files, so metrics are recomputed if any file
    was added, removed or rewritten, regardless of the outcome the job reported.
    """
    folders, tables = _read_stored_bookings(warehouse, stage, run_date)
    cache_key = frozenset(
        file_stamp for folder in folders for file_stamp in folder.file_stamps()
    )
    if cache_key not in cache:
        counts = [count_if(col("kind") == kind) for kind in BOOKING_KINDS]
        cache[cache_key] = tuple(
            all_bookings(*tables).agg(*counts, total("price")).first()
        )
    return cache[cache_key]


def _read_stored_bookings(
    warehouse: Warehouse, stage: str, run_date: date
) -> tuple[list[SharedPath], list[DataFrame]]:
    """Return the paths and DataFrames of the flight and hotel bookings written by a stage."""
    spark = warehouse.spark
    if stage == EXTRACT:
        paths = {
            name: extract_path(warehouse, run_date, name) for name in BOOKING_TABLES
        }
        tables = [
            read_csv(spark, path, SOURCE_SCHEMAS[name]) for name, path in paths.items()
        ]
        return [SharedPath(spark, path) for path in paths.values()], tables
    if stage == LOAD:
        stored_tables = [warehouse.staging(name) for name in BOOKING_TABLES]
    else:
        stored_tables = [warehouse.model(name) for name in (FLIGHT_FACT, HOTEL_FACT)]
    return [table.path for table in stored_tables], [
        table.read() for table in stored_tables
    ]


def run_publishing_drill(
    warehouse: Warehouse,
    records: DataFrame,
    shared_tables: Mapping[str, DataFrame],
    last_date: date,
) -> DataFrame:
    """Run three consecutive dates, failing the second and retrying it after the third.

    Returns the run date and metrics of each model's published view after each of the four attempts.
    """
    spark, rows = warehouse.spark, []
    attempts = [
        (2, Warehouse),
        (1, _TransformFailureWarehouse),
        (0, Warehouse),
        (1, Warehouse),
    ]
    with _isolated_schema(spark, VIEW_SCHEMAS["models"]) as schema:
        for attempt, (days_before, warehouse_cls) in enumerate(attempts, start=1):
            attempt_warehouse = warehouse_cls(
                spark, str(warehouse.root), {"models": schema}
            )
            try:
                daily.run_landed_elt(
                    attempt_warehouse,
                    records,
                    shared_tables,
                    last_date - timedelta(days_before),
                )
            except daily.StageFailedError as error:
                if not isinstance(error.__cause__, SimulatedOutageError):
                    raise
            rows += [
                (attempt, *metrics)
                for metrics in _collect_published_metrics(spark, schema)
            ]
    columns = "attempt int, model string, shown_run_date date, row_count bigint, price_total bigint"
    return literal_frame(spark, rows, columns)


@contextmanager
def _isolated_schema(spark: SparkSession, name: str) -> Iterator[str]:
    """Create a temporary catalog schema for a drill's views, suffixing the name if it is in use."""
    with _schema_name_lock:
        if spark.catalog.databaseExists(name):
            name = f"{name}_{uuid.uuid4().hex}"
        folder = scratch_folder(spark, "catalog") / name
        spark.sql(f"CREATE SCHEMA {name} LOCATION :folder", {"folder": str(folder)})
    try:
        yield name
    finally:
        spark.sql(f"DROP SCHEMA {name} CASCADE")


def _collect_published_metrics(spark: SparkSession, schema: str) -> list[tuple]:
    def compute_metrics(model: str) -> DataFrame:
        price_total = total("price") if model in FACT_DATE_COLUMNS else lit(None)
        aggs = (
            lit(model).alias("model"),
            count("*").alias("rows"),
            price_total.alias("prices"),
        )
        return spark.table(f"{schema}.{model}").agg(*aggs)

    return [
        (model, shown_run_date(spark, f"{schema}.{model}"), row_count, price_total)
        for model, row_count, price_total in union_all(
            map(compute_metrics, MODELS)
        ).collect()
    ]


def build_repricing_statements(run_date: date, surcharge: int = 25) -> list[Statement]:
    """Build statements that surcharge future flights, fail mid-update and drop negative prices."""

    def surcharge_future_flights(txn: Transaction) -> int:
        return txn.update(
            {"price": "price + :surcharge"},
            "price IS NOT NULL AND departure_date RLIKE :date_form "
            "AND try_cast(departure_date AS DATE) > :run_date",
            {"surcharge": surcharge, "date_form": DATE_PATTERN, "run_date": run_date},
        )

    def double_prices_and_fail(txn: Transaction) -> int:
        price_expr = (
            "IF(monotonically_increasing_id() < :rows, price * 2, raise_error(:outage))"
        )
        outage_params = {"rows": ROWS_BEFORE_OUTAGE, "outage": OUTAGE_MESSAGE}
        txn.update({"price": price_expr}, parameters=outage_params)
        # If the table is too small to fail mid-write, fail before the commit instead.
        raise SimulatedOutageError(OUTAGE_MESSAGE)

    def drop_negative_prices(txn: Transaction) -> int:
        return txn.delete("price < 0")

    return [surcharge_future_flights, double_prices_and_fail, drop_negative_prices]


def run_rollback_drill(
    table: StoredTable, statements: Sequence[Statement]
) -> DataFrame:
    """Run each statement in its own transaction and report the table's metrics after each."""
    reports = []
    for statement_no, statement in enumerate(statements, start=1):
        try:
            with transaction(table) as txn:
                status, affected_rows = "committed", statement(txn)
        except Exception as error:
            if OUTAGE_MESSAGE not in str(error):
                raise
            status, affected_rows = "rolled_back", 0
        reports.append(
            table.read().agg(
                lit(statement_no).alias("statement_no"),
                lit(status).alias("status"),
                lit(affected_rows).cast("bigint").alias("affected_rows"),
                count("*").alias("table_rows"),
                total("price").alias("price_total"),
            )
        )
    return union_all(reports)
