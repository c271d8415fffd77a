"""Replay stored tables through a streaming job for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import methodcaller

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from tripmart.functions.measures import zero_if_null
from tripmart.session import run_concurrently
from tripmart.storage.files import SharedPath
from tripmart.storage.scratch import scratch_folder
from tripmart.streaming.plumbing import read_inbox

NUM_DELIVERIES = 3


@dataclass(frozen=True, eq=False)
class Feed:
    """An input table's rows, with an expression that assigns each row a delivery index."""

    table: str
    rows: DataFrame
    delivery: Column

    @classmethod
    def in_order(cls, table: str, rows: DataFrame, order_by: Column) -> Feed:
        """Split rows into roughly equal deliveries, ordered by a numeric or temporal expression."""
        quantiles = [index / NUM_DELIVERIES for index in range(1, NUM_DELIVERIES)]
        boundaries = rows.agg(
            percentile_approx(order_by, quantiles).cast("array<string>")
        ).first()[0]
        order_type = rows.select(order_by).schema[0].dataType
        above_boundary_flags = [
            (order_by > lit(boundary).cast(order_type)).cast("int")
            for boundary in boundaries or []
        ]
        return cls(table, rows, zero_if_null(sum(above_boundary_flags, lit(0))))

    @classmethod
    def scattered(cls, table: str, rows: DataFrame) -> Feed:
        """Split rows into roughly equal, unordered deliveries by row hash."""
        return cls(table, rows, pmod(xxhash64(*rows.columns), lit(NUM_DELIVERIES)))

    def deliver(self, inbox: SharedPath, delivery_index: int) -> None:
        """Write one delivery. An empty delivery still creates a file and triggers a micro-batch."""
        self.rows.filter(self.delivery == delivery_index).write.parquet(
            str(inbox / self.table / delivery_index)
        )


def replay(job: Callable[..., DataStreamWriter], *feeds: Feed) -> None:
    """Run a job with one input stream per feed until all deliveries are processed.

    The job is stopped after each delivery and resumed from its checkpoint for the next.
    """
    spark = feeds[0].rows.sparkSession
    inbox = scratch_folder(spark, "inbox")
    for feed in feeds:
        (inbox / feed.table).make_folder()
    writer = job(*[read_inbox(spark, str(inbox), feed.table) for feed in feeds])
    for delivery_index in range(NUM_DELIVERIES):
        run_concurrently(spark, methodcaller("deliver", inbox, delivery_index), feeds)
        writer.trigger(availableNow=True).start().awaitTermination()
