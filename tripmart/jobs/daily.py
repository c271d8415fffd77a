"""The daily job: extract, load, transform and test, for one run date."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from tripmart.functions.dates import date_literal
from tripmart.jobs.extract import EXTRACT, extract_tables
from tripmart.jobs.load import LOAD, load_extract, stage_delivery
from tripmart.plans.star_schema import rebuild_models
from tripmart.quality.checks import run_tests
from tripmart.quality.model_tests import MODEL_TESTS
from tripmart.sources.schemas import SOURCE_SCHEMAS
from tripmart.storage.dated import read_run, resolve_table_for_run
from tripmart.storage.views import publish_views
from tripmart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

TRANSFORM = "transform"
STAGES = (EXTRACT, LOAD, TRANSFORM)

DONE = "done"
SKIPPED = "skipped"
FAILED = "failed"
NOT_STARTED = "not_started"

TEST_RESULTS = "data_tests"

Source = Callable[[], Mapping[str, DataFrame]]


class StageFailedError(RuntimeError):
    """A stage failed. ``__cause__`` is the original error, and ``outcomes`` covers all stages."""

    def __init__(self, stage: str, outcomes: Mapping[str, str]):
        super().__init__(f"the {stage} stage failed")
        self.outcomes = dict(outcomes)


class DataTestsFailedError(RuntimeError):
    """The models were built, but some of their data tests failed."""


def run_daily_elt(
    warehouse: Warehouse,
    source: Source,
    run_date: date,
    force: bool = False,
    strict: bool = False,
    infer_members: bool = False,
) -> dict[str, str]:
    """Run the stages that haven't completed for the run date, and return every stage's outcome.

    ``source`` returns the source tables by name and is only called if the extract stage runs. Each
    completed stage writes a completion marker, so rerunning an interrupted job resumes it. A failed
    stage writes no marker, and downstream stages don't start. ``force`` reruns all stages.

    Failed data tests are logged and stored, and don't roll back the build. With ``strict`` they
    also fail the transform stage. ``infer_members`` adds inferred dimension rows for unknown ids.

    A successful run publishes the models of the latest completed run date. A date that completes
    out of order is kept for the history job, but doesn't replace the newer models.
    """
    if force or warehouse.mark(EXTRACT, run_date) is None:
        for stage in reversed(STAGES):
            if warehouse.mark(stage, run_date) is not None:
                warehouse.set_mark(stage, run_date, None)

    steps = {
        EXTRACT: lambda: _extract(warehouse, source, run_date),
        LOAD: lambda: _load(warehouse, run_date),
        TRANSFORM: lambda: _transform(warehouse, run_date, strict, infer_members),
    }
    return _run_stages(warehouse, run_date, steps)


def run_landed_elt(
    warehouse: Warehouse,
    records: DataFrame,
    shared_tables: Mapping[str, DataFrame],
    run_date: date,
) -> dict[str, str]:
    """Load a branch's landed extract records, then build and publish the models.

    ``shared_tables`` holds the aircraft, airlines and airports, which branch extracts omit.
    """

    def load() -> None:
        versions = stage_delivery(warehouse, records, shared_tables, run_date)
        warehouse.set_mark(LOAD, run_date, {"versions": versions})

    def transform() -> None:
        models = rebuild_models(
            warehouse, read_staging_tables(warehouse, run_date), run_date
        )
        _mark_built(warehouse, models, run_date)

    return _run_stages(warehouse, run_date, {LOAD: load, TRANSFORM: transform})


def publish(warehouse: Warehouse) -> list[str]:
    """Publish the tables as catalog views, using the models of the latest completed run."""
    return publish_views(warehouse, warehouse.latest_finished(TRANSFORM) or date.min)


def _run_stages(
    warehouse: Warehouse, run_date: date, steps: Mapping[str, Callable[[], None]]
) -> dict[str, str]:
    outcomes = dict.fromkeys(steps, NOT_STARTED)
    for stage, step in steps.items():
        if warehouse.mark(stage, run_date) is not None:
            outcomes[stage] = SKIPPED
        else:
            try:
                step()
            except Exception as error:
                logger.error("%s for %s failed: %s", stage, run_date, error)
                raise StageFailedError(stage, outcomes | {stage: FAILED}) from error
            outcomes[stage] = DONE
        logger.info("%s for %s: %s", stage, run_date, outcomes[stage])
    publish(warehouse)
    return outcomes


def _extract(warehouse: Warehouse, source: Source, run_date: date) -> None:
    tables = source()
    if missing := sorted(SOURCE_SCHEMAS.keys() - tables.keys()):
        raise LookupError(f"the source lacks the tables {missing}")
    extract_tables(warehouse, tables, run_date)


def _load(warehouse: Warehouse, run_date: date) -> None:
    versions = load_extract(
        warehouse, run_date, warehouse.mark(EXTRACT, run_date)["id"]
    )
    if missing := sorted(SOURCE_SCHEMAS.keys() - versions.keys()):
        raise FileNotFoundError(f"the extract of {run_date} lacks the tables {missing}")
    warehouse.set_mark(LOAD, run_date, {"versions": versions})


def _transform(
    warehouse: Warehouse, run_date: date, strict: bool, infer_members: bool
) -> None:
    staging = read_staging_tables(warehouse, run_date)
    models = rebuild_models(warehouse, staging, run_date, infer_members=infer_members)
    failures = audit_models(warehouse, models, run_date)
    if strict and failures:
        raise DataTestsFailedError(
            f"{len(failures)} of {len(MODEL_TESTS)} data tests failed"
        )
    _mark_built(warehouse, models, run_date, failed_tests=failures)


def _mark_built(
    warehouse: Warehouse, names: Iterable[str], run_date: date, **metadata: Any
) -> None:
    tables = {
        name: resolve_table_for_run(warehouse.model(name), run_date) for name in names
    }
    versions = {name: table.version().number for name, table in tables.items()}
    warehouse.set_mark(TRANSFORM, run_date, {"versions": versions, **metadata})


def read_staging_tables(warehouse: Warehouse, run_date: date) -> dict[str, DataFrame]:
    """Read the staging table versions for a run date, even if another date was loaded since."""
    versions = warehouse.mark(LOAD, run_date)["versions"]
    return {
        name: read_run(warehouse.staging(name), run_date, versions[name])
        for name in versions
    }


def read_built_model(warehouse: Warehouse, name: str, run_date: date) -> DataFrame:
    """Read the version of a model that the daily job built for a run date."""
    marker = warehouse.mark(TRANSFORM, run_date)
    if marker is None:
        raise LookupError(f"the daily job hasn't finished for {run_date}")
    return read_run(warehouse.model(name), run_date, marker["versions"][name])


def audit_models(
    warehouse: Warehouse, models: Mapping[str, DataFrame], run_date: date
) -> list[dict[str, Any]]:
    """Run the data tests, store all results under the run date and return the failed ones."""
    results = run_tests(models, MODEL_TESTS).withColumn(
        "run_date", date_literal(run_date)
    )
    stored = warehouse.audit(TEST_RESULTS).append(results, run_date.isoformat())
    failed = (
        stored.filter("NOT passed")
        .select("model", "column_name", "test", "failures")
        .collect()
    )
    for result in failed:
        logger.warning("%s.%s fails its %s test %d times", *result)
    logger.info(
        "%d of %d data tests passed", len(MODEL_TESTS) - len(failed), len(MODEL_TESTS)
    )
    return [result.asDict() for result in failed]
